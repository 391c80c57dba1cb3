-- Shared definitions for the reference SQL of the validation and reconciliation
-- jobs, written for DuckDB over the landing tables. $WS stands for the set of
-- characters stripped from both ends of every value.
required_columns AS (
    SELECT * FROM (VALUES
        ('sales_orders', 'order_id', 0, 'text'),
        ('sales_orders', 'order_date', 1, 'text'),
        ('sales_orders', 'sku', 2, 'text'),
        ('sales_orders', 'product_name', 3, 'text'),
        ('sales_orders', 'quantity_sold', 4, 'integer'),
        ('sales_orders', 'unit_price', 5, 'price'),
        ('sales_orders', 'channel', 6, 'text'),
        ('sales_orders', 'status', 7, 'text'),
        ('inventory_snapshot', 'snapshot_date', 0, 'text'),
        ('inventory_snapshot', 'sku', 1, 'text'),
        ('inventory_snapshot', 'product_name', 2, 'text'),
        ('inventory_snapshot', 'opening_stock', 3, 'integer'),
        ('inventory_snapshot', 'received_qty', 4, 'integer'),
        ('inventory_snapshot', 'system_closing_stock', 5, 'integer'),
        ('inventory_snapshot', 'warehouse_count', 6, 'integer'),
        ('warehouse_adjustments', 'adjustment_id', 0, 'text'),
        ('warehouse_adjustments', 'adjustment_date', 1, 'text'),
        ('warehouse_adjustments', 'sku', 2, 'text'),
        ('warehouse_adjustments', 'adjustment_qty', 3, 'integer'),
        ('warehouse_adjustments', 'reason', 4, 'text'),
        ('warehouse_adjustments', 'posted_to_erp', 5, 'text')
    ) AS t(source, column_name, position, kind)
),
header_names AS (
    SELECT file_id, unnest(string_split(
        CASE WHEN starts_with(header, chr(65279)) THEN substr(header, 2) ELSE header END, ',')) AS name
    FROM extract_files
    WHERE header IS NOT NULL AND header <> ''
),
header_counts AS (
    SELECT file_id, name, count(*) AS n FROM header_names GROUP BY file_id, name
),
missing_columns AS (
    SELECT f.file_id, r.column_name
    FROM extract_files f
    JOIN required_columns r ON r.source = f.source
    LEFT JOIN header_counts h ON h.file_id = f.file_id AND h.name = r.column_name
    WHERE coalesce(h.n, 0) <> 1
),
file_checks AS (
    SELECT f.*,
        f.file_id NOT IN (SELECT file_id FROM missing_columns) AS header_ok,
        (SELECT count(*) FROM missing_columns m WHERE m.file_id = f.file_id) AS missing_count,
        f.revision = max(f.revision) OVER (PARTITION BY f.source, f.feed, f.business_date) AS is_current
    FROM extract_files f
),
record_values AS (
    SELECT file_id, record_no, 'sales_orders' AS source, order_id AS raw_key, unnest([
        {'c': 'order_id', 'v': order_id}, {'c': 'order_date', 'v': order_date},
        {'c': 'sku', 'v': sku}, {'c': 'product_name', 'v': product_name},
        {'c': 'quantity_sold', 'v': quantity_sold}, {'c': 'unit_price', 'v': unit_price},
        {'c': 'channel', 'v': channel}, {'c': 'status', 'v': status}]) AS cv
    FROM order_lines
    UNION ALL
    SELECT file_id, record_no, 'inventory_snapshot', sku, unnest([
        {'c': 'snapshot_date', 'v': snapshot_date}, {'c': 'sku', 'v': sku},
        {'c': 'product_name', 'v': product_name}, {'c': 'opening_stock', 'v': opening_stock},
        {'c': 'received_qty', 'v': received_qty}, {'c': 'system_closing_stock', 'v': system_closing_stock},
        {'c': 'warehouse_count', 'v': warehouse_count}])
    FROM stock_snapshots
    UNION ALL
    SELECT file_id, record_no, 'warehouse_adjustments', adjustment_id, unnest([
        {'c': 'adjustment_id', 'v': adjustment_id}, {'c': 'adjustment_date', 'v': adjustment_date},
        {'c': 'sku', 'v': sku}, {'c': 'adjustment_qty', 'v': adjustment_qty},
        {'c': 'reason', 'v': reason}, {'c': 'posted_to_erp', 'v': posted_to_erp}])
    FROM stock_adjustments
),
value_checks AS (
    SELECT v.file_id, v.record_no, v.source, trim(v.raw_key, $WS) AS record_key,
        v.cv.c AS column_name, v.cv.v AS raw_value, trim(v.cv.v, $WS) AS s, r.position, r.kind
    FROM record_values v JOIN required_columns r ON r.source = v.source AND r.column_name = v.cv.c
),
value_violations AS (
    SELECT file_id, record_no, source, record_key, column_name, raw_value, position,
        CASE
            WHEN s IS NULL OR s = '' THEN 'blank_value'
            WHEN kind = 'integer' AND NOT (regexp_full_match(s, '[+-]?[0-9]+')
                AND try_cast(s AS BIGINT) IS NOT NULL) THEN 'bad_number'
            WHEN kind = 'price' AND NOT (regexp_full_match(s, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
                AND try_cast(s AS DECIMAL(38, 6)) IS NOT NULL) THEN 'bad_number'
        END AS rule
    FROM value_checks
),
record_keys AS (
    SELECT file_id, record_no, trim(order_id, $WS) AS record_key, order_id AS raw_value,
        'order_id' AS column_name FROM order_lines
    UNION ALL
    SELECT file_id, record_no, trim(sku, $WS), sku, 'sku' FROM stock_snapshots
    UNION ALL
    SELECT file_id, record_no, trim(adjustment_id, $WS), adjustment_id, 'adjustment_id' FROM stock_adjustments
),
repeated_keys AS (
    SELECT file_id, record_key FROM record_keys
    WHERE record_key IS NOT NULL AND record_key <> ''
    GROUP BY file_id, record_key HAVING count(*) > 1
),
all_violations AS (
    SELECT f.file_id, 'missing_column' AS rule, m.column_name, 1::BIGINT AS record_no,
        NULL::VARCHAR AS record_key, NULL::VARCHAR AS raw_value
    FROM file_checks f JOIN missing_columns m ON m.file_id = f.file_id
    UNION ALL
    SELECT v.file_id, v.rule, v.column_name, v.record_no, v.record_key, v.raw_value
    FROM value_violations v JOIN file_checks f ON f.file_id = v.file_id AND f.header_ok
    WHERE v.rule IS NOT NULL
    UNION ALL
    SELECT k.file_id, 'duplicate_key', k.column_name, k.record_no, k.record_key, k.raw_value
    FROM record_keys k
    JOIN repeated_keys d ON d.file_id = k.file_id AND d.record_key = k.record_key
    JOIN file_checks f ON f.file_id = k.file_id AND f.header_ok
),
current_files AS (
    SELECT * FROM file_checks WHERE is_current
),
cross_file_records AS (
    SELECT c.business_date, c.source, k.record_key, count(DISTINCT k.file_id) AS files, count(*) AS n
    FROM record_keys k JOIN current_files c ON c.file_id = k.file_id
    WHERE k.record_key IS NOT NULL AND k.record_key <> ''
    GROUP BY ALL
),
expected_sources AS (
    SELECT DISTINCT f.business_date, f.feed, s.source
    FROM extract_files f
    CROSS JOIN (SELECT DISTINCT source FROM required_columns) s
),
absent_sources AS (
    SELECT e.business_date, e.source FROM expected_sources e
    WHERE NOT EXISTS (SELECT 1 FROM extract_files f WHERE f.business_date = e.business_date
        AND f.feed = e.feed AND f.source = e.source)
),
day_decisions AS (
    SELECT d.business_date,
        (coalesce((SELECT count(*) FROM all_violations v JOIN current_files c ON c.file_id = v.file_id
                   WHERE c.business_date = d.business_date), 0)
         + coalesce((SELECT count(*) FROM absent_sources a WHERE a.business_date = d.business_date), 0)
         + coalesce((SELECT sum(n) FROM cross_file_records x WHERE x.business_date = d.business_date
                     AND x.files > 1), 0))::BIGINT AS violation_count,
        coalesce((SELECT string_agg(DISTINCT a.source, ', ' ORDER BY a.source) FROM absent_sources a
                  WHERE a.business_date = d.business_date), '') AS missing_sources,
        (SELECT count(*) FROM current_files c WHERE c.business_date = d.business_date)::BIGINT AS current_files
    FROM (SELECT DISTINCT business_date FROM extract_files) d
),
accepted_files AS (
    SELECT c.file_id, c.business_date, c.feed FROM current_files c
    JOIN day_decisions d ON d.business_date = c.business_date AND d.violation_count = 0
),
staged_sales AS (
    SELECT a.business_date, trim(o.order_id, $WS) AS order_id, trim(o.order_date, $WS) AS order_date,
        trim(o.sku, $WS) AS sku, trim(o.product_name, $WS) AS product_name,
        CAST(trim(o.quantity_sold, $WS) AS BIGINT) AS quantity_sold,
        CAST(trim(o.unit_price, $WS) AS DECIMAL(18, 6)) AS unit_price,
        trim(o.channel, $WS) AS channel, trim(o.status, $WS) AS status
    FROM order_lines o JOIN accepted_files a ON a.file_id = o.file_id
),
staged_inventory AS (
    SELECT a.business_date, trim(s.snapshot_date, $WS) AS snapshot_date, trim(s.sku, $WS) AS sku,
        trim(s.product_name, $WS) AS product_name,
        CAST(trim(s.opening_stock, $WS) AS BIGINT) AS opening_stock,
        CAST(trim(s.received_qty, $WS) AS BIGINT) AS received_qty,
        CAST(trim(s.system_closing_stock, $WS) AS BIGINT) AS system_closing_stock,
        CAST(trim(s.warehouse_count, $WS) AS BIGINT) AS warehouse_count
    FROM stock_snapshots s JOIN accepted_files a ON a.file_id = s.file_id
),
staged_adjustments AS (
    SELECT a.business_date, trim(j.adjustment_id, $WS) AS adjustment_id,
        trim(j.adjustment_date, $WS) AS adjustment_date, trim(j.sku, $WS) AS sku,
        CAST(trim(j.adjustment_qty, $WS) AS BIGINT) AS adjustment_qty,
        trim(j.reason, $WS) AS reason, trim(j.posted_to_erp, $WS) AS posted_to_erp
    FROM stock_adjustments j JOIN accepted_files a ON a.file_id = j.file_id
)
