-- name: run_acceptance
SELECT business_date, violation_count = 0 AS accepted, violation_count, missing_sources, current_files
FROM day_decisions;
-- name: reconcile
SELECT * EXCLUDE (in_inventory) FROM reconciliation;
-- name: extract_violations
SELECT f.file_name, f.business_date, f.source, v.rule, v.column_name, v.record_no, v.record_key, v.raw_value
FROM all_violations v JOIN extract_files f ON f.file_id = v.file_id;
-- name: check_required_columns
SELECT f.file_id, f.file_name, f.source, coalesce(f.header <> '', false) AS has_header,
    coalesce((SELECT string_agg(m.column_name, ', ' ORDER BY m.column_name) FROM missing_columns m
              WHERE m.file_id = f.file_id), '') AS missing_columns,
    NOT EXISTS (SELECT 1 FROM missing_columns m WHERE m.file_id = f.file_id) AS ok
FROM extract_files f;
-- name: check_blank_values
SELECT v.file_id, v.record_no, v.column_name, v.raw_value
FROM value_violations v JOIN file_checks f ON f.file_id = v.file_id AND f.header_ok
WHERE v.rule = 'blank_value';
-- name: load_counts
SELECT c.business_date, c.source, count(*)::BIGINT AS files,
    sum((SELECT count(*) FROM (SELECT file_id FROM order_lines UNION ALL SELECT file_id FROM stock_snapshots
         UNION ALL SELECT file_id FROM stock_adjustments) r WHERE r.file_id = c.file_id))::BIGINT AS records
FROM current_files c GROUP BY c.business_date, c.source;
-- name: stage_sales_orders
SELECT * FROM staged_sales;
-- name: stage_inventory_snapshot
SELECT * FROM staged_inventory;
-- name: stage_warehouse_adjustments
SELECT * FROM staged_adjustments;
-- name: filter_completed_sales
SELECT * FROM staged_sales WHERE status = 'Completed';
-- name: filter_posted_adjustments
SELECT * FROM staged_adjustments WHERE posted_to_erp = 'Yes';
-- name: filter_unposted_adjustments
SELECT * FROM staged_adjustments WHERE posted_to_erp = 'No';
-- name: sales_by_sku
SELECT business_date, sku, product_name, sold_qty, sales_value::DECIMAL(38, 2) AS sales_value FROM sold;
-- name: posted_adjustments_by_sku
SELECT business_date, sku, sum(adjustment_qty)::BIGINT AS posted_adjustment_qty, count(*)::BIGINT AS adjustments
FROM staged_adjustments WHERE posted_to_erp = 'Yes' GROUP BY ALL;
-- name: unposted_adjustments_by_sku
SELECT business_date, sku, sum(adjustment_qty)::BIGINT AS unposted_adjustment_qty, count(*)::BIGINT AS adjustments
FROM staged_adjustments WHERE posted_to_erp = 'No' GROUP BY ALL;
-- name: unposted_reasons_by_sku
SELECT business_date, sku, string_agg(reason, '; ' ORDER BY adjustment_id, reason) AS unposted_reasons
FROM staged_adjustments WHERE posted_to_erp = 'No' GROUP BY ALL;
-- name: sku_universe
SELECT business_date, sku, count(stocked_name) > 0 AS in_inventory, count(sold_name) > 0 AS has_sales
FROM facts GROUP BY ALL HAVING in_inventory OR has_sales;
-- name: exceptions
SELECT * EXCLUDE (in_inventory) FROM reconciliation WHERE reconciliation_status <> 'MATCHED';
-- name: review_order
SELECT business_date, sku,
    row_number() OVER (PARTITION BY business_date ORDER BY reconciliation_status DESC,
        abs(system_variance) DESC, sku)::INTEGER AS review_rank,
    reconciliation_status, system_variance
FROM reconciliation WHERE reconciliation_status <> 'MATCHED';
-- name: status_summary
SELECT business_date, reconciliation_status, count(*)::BIGINT AS sku_count,
    sum(sales_value)::DECIMAL(38, 2) AS sales_value,
    sum(abs(system_variance))::BIGINT AS absolute_system_variance,
    sum(abs(warehouse_variance))::BIGINT AS absolute_warehouse_variance
FROM reconciliation GROUP BY ALL;
-- name: business_impact
SELECT business_date, count(*)::BIGINT AS total_skus,
    count(*) FILTER (WHERE reconciliation_status = 'MATCHED')::BIGINT AS matched_skus,
    count(*) FILTER (WHERE reconciliation_status <> 'MATCHED')::BIGINT AS exceptions,
    sum(sales_value)::DECIMAL(38, 2) AS sales_value
FROM reconciliation GROUP BY ALL;
-- name: rule_missing_inventory
SELECT business_date, sku, sold_qty, sales_value, posted_adjustment_qty FROM reconciliation WHERE NOT in_inventory;
-- name: rule_oversell_risk
SELECT business_date, sku, opening_stock + received_qty + posted_adjustment_qty AS available_qty, sold_qty,
    sold_qty - (opening_stock + received_qty + posted_adjustment_qty) AS shortfall, reconciliation_status
FROM reconciliation WHERE opening_stock + received_qty + posted_adjustment_qty < sold_qty;
-- name: rule_system_mismatch
SELECT business_date, sku, expected_closing_stock, system_closing_stock, system_variance, reconciliation_status
FROM reconciliation WHERE system_variance <> 0;
-- name: rule_warehouse_mismatch
SELECT business_date, sku, system_closing_stock, warehouse_count, warehouse_variance, reconciliation_status
FROM reconciliation WHERE warehouse_variance <> 0;
-- name: rule_unposted_adjustment
SELECT business_date, sku, unposted_adjustment_qty, unposted_reasons, reconciliation_status
FROM reconciliation WHERE unposted_adjustment_qty <> 0;
-- name: top_variance_skus
SELECT * FROM (
    SELECT business_date, row_number() OVER (PARTITION BY business_date ORDER BY abs(system_variance) DESC, sku)::INTEGER
        AS variance_rank, sku, system_variance, reconciliation_status
    FROM reconciliation WHERE system_variance <> 0) WHERE variance_rank <= 10;
-- name: negative_system_stock
SELECT business_date, sku, system_closing_stock, expected_closing_stock, warehouse_count, reconciliation_status
FROM reconciliation WHERE in_inventory AND system_closing_stock < 0;
-- name: run_totals
SELECT
    (SELECT count(*) FROM day_decisions WHERE violation_count = 0)::BIGINT AS days_accepted,
    (SELECT count(*) FROM day_decisions WHERE violation_count > 0)::BIGINT AS days_rejected,
    (SELECT count(*) FROM order_lines o JOIN accepted_files a ON a.file_id = o.file_id)::BIGINT AS sales_rows,
    (SELECT count(*) FROM stock_snapshots o JOIN accepted_files a ON a.file_id = o.file_id)::BIGINT AS inventory_rows,
    (SELECT count(*) FROM stock_adjustments o JOIN accepted_files a ON a.file_id = o.file_id)::BIGINT AS adjustment_rows,
    (SELECT count(*) FROM reconciliation)::BIGINT AS skus_reconciled,
    (SELECT count(*) FROM reconciliation WHERE reconciliation_status <> 'MATCHED')::BIGINT AS exceptions_found,
    (SELECT coalesce(sum(sales_value), 0) FROM reconciliation)::DECIMAL(38, 2) AS total_sales_value;
-- name: status_transitions
SELECT from_status, to_status, count(*)::BIGINT AS transitions, count(DISTINCT sku)::BIGINT AS skus
FROM (SELECT sku, lag(reconciliation_status) OVER (PARTITION BY sku ORDER BY business_date) AS from_status,
          reconciliation_status AS to_status FROM reconciliation)
WHERE from_status IS NOT NULL GROUP BY ALL;
-- name: chronic_exception_skus
SELECT sku, count(*)::BIGINT AS days_seen,
    count(*) FILTER (WHERE reconciliation_status <> 'MATCHED')::BIGINT AS exception_days,
    (SELECT r2.reconciliation_status FROM reconciliation r2 WHERE r2.sku = r.sku AND r2.reconciliation_status <> 'MATCHED'
     GROUP BY r2.reconciliation_status ORDER BY count(*) DESC, r2.reconciliation_status LIMIT 1) AS top_status,
    sum(abs(system_variance))::BIGINT AS total_abs_system_variance
FROM reconciliation r GROUP BY sku
HAVING count(*) FILTER (WHERE reconciliation_status <> 'MATCHED') >= 5;
-- name: sku_exception_streaks
SELECT sku, min(business_date) AS streak_start, max(business_date) AS streak_end, count(*)::BIGINT AS days,
    list_sort(list(DISTINCT reconciliation_status)) AS statuses
FROM (
    SELECT e.sku, e.business_date, e.reconciliation_status,
        d.day_index - row_number() OVER (PARTITION BY e.sku ORDER BY d.day_index) AS run
    FROM reconciliation e
    JOIN (SELECT business_date, row_number() OVER (ORDER BY business_date) AS day_index
          FROM day_decisions WHERE violation_count = 0) d ON d.business_date = e.business_date
    WHERE e.reconciliation_status <> 'MATCHED')
GROUP BY sku, run;
-- name: stock_continuity_breaks
SELECT t.business_date, t.sku, p.system_closing_stock AS previous_closing, t.opening_stock,
    t.opening_stock - p.system_closing_stock AS gap
FROM staged_inventory t JOIN staged_inventory p ON p.sku = t.sku AND p.business_date = t.business_date - 1
WHERE t.opening_stock <> p.system_closing_stock;
-- name: stock_roll_forward
SELECT business_date, sku,
    first_value(opening_stock) OVER w + sum(received_qty - sold_qty + posted_adjustment_qty) OVER w AS projected_closing,
    system_closing_stock,
    system_closing_stock - (first_value(opening_stock) OVER w
        + sum(received_qty - sold_qty + posted_adjustment_qty) OVER w) AS drift
FROM reconciliation WHERE in_inventory
WINDOW w AS (PARTITION BY sku ORDER BY business_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW);
-- name: unrecognised_flag_values
SELECT column_name, value, count(*)::BIGINT AS records, count(DISTINCT business_date)::BIGINT AS business_dates
FROM (
    SELECT 'status' AS column_name, trim(o.status, $WS) AS value, c.business_date
    FROM order_lines o JOIN current_files c ON c.file_id = o.file_id
    UNION ALL
    SELECT 'channel', trim(o.channel, $WS), c.business_date
    FROM order_lines o JOIN current_files c ON c.file_id = o.file_id
    UNION ALL
    SELECT 'posted_to_erp', trim(j.posted_to_erp, $WS), c.business_date
    FROM stock_adjustments j JOIN current_files c ON c.file_id = j.file_id)
WHERE value IS NOT NULL AND value <> ''
    AND NOT (column_name = 'status' AND value IN ('Completed', 'Cancelled'))
    AND NOT (column_name = 'channel' AND value IN ('Online', 'Retail', 'Wholesale'))
    AND NOT (column_name = 'posted_to_erp' AND value IN ('Yes', 'No'))
GROUP BY ALL;
-- name: cross_file_duplicate_orders
SELECT order_id, count(DISTINCT business_date)::BIGINT AS days, min(business_date) AS first_date,
    max(business_date) AS last_date, count(*)::BIGINT AS records,
    count(DISTINCT (order_id, order_date, sku, product_name, quantity_sold, unit_price, channel, status)) = 1
        AND count(*) = count(order_date) AND count(*) = count(sku) AND count(*) = count(product_name)
        AND count(*) = count(quantity_sold) AND count(*) = count(unit_price)
        AND count(*) = count(channel) AND count(*) = count(status) AS identical
FROM (
    SELECT c.business_date, trim(o.order_id, $WS) AS order_id, trim(o.order_date, $WS) AS order_date,
        trim(o.sku, $WS) AS sku, trim(o.product_name, $WS) AS product_name,
        trim(o.quantity_sold, $WS) AS quantity_sold, trim(o.unit_price, $WS) AS unit_price,
        trim(o.channel, $WS) AS channel, trim(o.status, $WS) AS status
    FROM order_lines o JOIN current_files c ON c.file_id = o.file_id)
WHERE order_id IS NOT NULL AND order_id <> ''
GROUP BY order_id HAVING count(DISTINCT business_date) >= 2;
-- name: late_order_lines
SELECT business_date,
    CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        THEN (business_date - try_strptime(order_date, '%Y-%m-%d')::DATE)::INTEGER END AS lag_days,
    count(*)::BIGINT AS lines,
    coalesce(sum(quantity_sold) FILTER (WHERE status = 'Completed'), 0)::BIGINT AS completed_qty
FROM staged_sales GROUP BY ALL;
-- name: adjustment_reason_summary
SELECT reason, CASE posted_to_erp WHEN 'Yes' THEN 'posted' WHEN 'No' THEN 'unposted' ELSE 'other' END AS posting,
    count(*)::BIGINT AS adjustments, sum(adjustment_qty)::BIGINT AS net_qty, sum(abs(adjustment_qty))::BIGINT AS abs_qty,
    count(DISTINCT sku)::BIGINT AS skus
FROM staged_adjustments GROUP BY ALL;
-- name: completed_sales_by_channel
SELECT business_date, channel, count(*)::BIGINT AS lines, sum(quantity_sold)::BIGINT AS units,
    round(sum(quantity_sold * unit_price), 2)::DECIMAL(38, 2) AS sales_value
FROM staged_sales WHERE status = 'Completed' GROUP BY ALL;
-- name: dropped_adjustment_skus
SELECT a.business_date, a.sku, count(*)::BIGINT AS adjustments, sum(adjustment_qty)::BIGINT AS net_qty,
    coalesce(sum(adjustment_qty) FILTER (WHERE posted_to_erp = 'Yes'), 0)::BIGINT AS posted_qty,
    coalesce(sum(adjustment_qty) FILTER (WHERE posted_to_erp = 'No'), 0)::BIGINT AS unposted_qty
FROM staged_adjustments a
WHERE NOT EXISTS (SELECT 1 FROM figures u WHERE u.business_date = a.business_date AND u.sku = a.sku)
GROUP BY ALL;
-- name: ignored_adjustment_flags
SELECT a.business_date, a.sku, count(*)::BIGINT AS adjustments, sum(adjustment_qty)::BIGINT AS ignored_qty,
    list_sort(list(DISTINCT posted_to_erp)) AS flags,
    EXISTS (SELECT 1 FROM figures u WHERE u.business_date = a.business_date AND u.sku = a.sku) AS in_universe
FROM staged_adjustments a WHERE posted_to_erp NOT IN ('Yes', 'No') GROUP BY ALL;
-- name: product_name_conflicts
SELECT n.sku, n.names, s.snapshot_name, g.greatest_sales_name,
    coalesce(s.snapshot_name, g.greatest_sales_name) AS reported_name
FROM (SELECT sku, count(DISTINCT product_name)::BIGINT AS names
      FROM (SELECT sku, product_name FROM staged_sales UNION ALL SELECT sku, product_name FROM staged_inventory)
      GROUP BY sku HAVING count(DISTINCT product_name) >= 2) n
LEFT JOIN (SELECT sku, max(product_name) AS snapshot_name FROM staged_inventory i
           WHERE business_date = (SELECT max(business_date) FROM staged_inventory i2 WHERE i2.sku = i.sku)
           GROUP BY sku) s ON s.sku = n.sku
LEFT JOIN (SELECT sku, max(product_name) AS greatest_sales_name FROM staged_sales WHERE status = 'Completed'
           GROUP BY sku) g ON g.sku = n.sku;
-- name: extract_arrival_delays
SELECT source, feed, business_date, min(arrived_at) AS first_arrival,
    arg_max(arrived_at, revision) AS last_arrival, count(*)::BIGINT AS revisions,
    epoch_us(min(arrived_at) - (business_date + 1)::TIMESTAMP) / 3600000000.0 AS hours_after_day_end,
    epoch_us(arg_max(arrived_at, revision) - min(arrived_at)) / 3600000000.0 AS correction_hours
FROM extract_files GROUP BY source, feed, business_date;
-- name: feed_delivery_quality
SELECT feed, count(*)::BIGINT AS slots, sum(files)::BIGINT AS files, sum(faulty_first)::BIGINT AS faulty_first,
    count(*) FILTER (WHERE NOT current_faulty AND earlier_faulty)::BIGINT AS corrected,
    count(*) FILTER (WHERE current_faulty)::BIGINT AS uncorrected,
    count(*) FILTER (WHERE first_arrival > (business_date + 1)::TIMESTAMP + INTERVAL 24 HOUR)::BIGINT AS late
FROM (
    SELECT f.feed, f.source, f.business_date, count(*) AS files,
        count(*) FILTER (WHERE f.revision = 1 AND v.n > 0) AS faulty_first,
        bool_or(f.is_current AND coalesce(v.n, 0) > 0) AS current_faulty,
        bool_or(NOT f.is_current AND coalesce(v.n, 0) > 0) AS earlier_faulty,
        min(f.arrived_at) AS first_arrival
    FROM file_checks f LEFT JOIN (SELECT file_id, count(*) AS n FROM all_violations GROUP BY file_id) v
        ON v.file_id = f.file_id
    GROUP BY ALL)
GROUP BY feed;
-- name: redelivery_changes
WITH pairs AS (
    SELECT file_id, lag(file_id) OVER w AS previous_file_id, revision, header, lag(header) OVER w AS previous_header
    FROM extract_files WINDOW w AS (PARTITION BY source, feed, business_date ORDER BY revision, file_id)
),
recs AS (
    SELECT file_id, [trim(order_id, $WS), trim(order_date, $WS), trim(sku, $WS), trim(product_name, $WS),
        trim(quantity_sold, $WS), trim(unit_price, $WS), trim(channel, $WS), trim(status, $WS)] AS v FROM order_lines
    UNION ALL
    SELECT file_id, [trim(snapshot_date, $WS), trim(sku, $WS), trim(product_name, $WS), trim(opening_stock, $WS),
        trim(received_qty, $WS), trim(system_closing_stock, $WS), trim(warehouse_count, $WS)] FROM stock_snapshots
    UNION ALL
    SELECT file_id, [trim(adjustment_id, $WS), trim(adjustment_date, $WS), trim(sku, $WS), trim(adjustment_qty, $WS),
        trim(reason, $WS), trim(posted_to_erp, $WS)] FROM stock_adjustments
),
counts AS (SELECT file_id, v, count(*) AS n FROM recs GROUP BY ALL)
SELECT p.file_id, p.previous_file_id,
    (SELECT count(*) FROM recs r WHERE r.file_id = p.previous_file_id)::BIGINT AS old_records,
    (SELECT count(*) FROM recs r WHERE r.file_id = p.file_id)::BIGINT AS new_records,
    coalesce((SELECT sum(greatest(a.n - coalesce((SELECT b.n FROM counts b WHERE b.file_id = p.previous_file_id
        AND b.v IS NOT DISTINCT FROM a.v), 0), 0)) FROM counts a WHERE a.file_id = p.file_id), 0)::BIGINT AS records_added,
    coalesce((SELECT sum(greatest(a.n - coalesce((SELECT b.n FROM counts b WHERE b.file_id = p.file_id
        AND b.v IS NOT DISTINCT FROM a.v), 0), 0)) FROM counts a WHERE a.file_id = p.previous_file_id), 0)::BIGINT AS records_removed,
    p.header IS DISTINCT FROM p.previous_header AS header_changed
FROM pairs p WHERE p.revision > 1 AND p.previous_file_id IS NOT NULL;
-- name: status_distribution
SELECT business_date, reconciliation_status, sku_count,
    round(100.0 * sku_count / max(sku_count) OVER (PARTITION BY business_date), 1)::DOUBLE AS pct_of_largest
FROM (SELECT business_date, reconciliation_status, count(*)::BIGINT AS sku_count FROM reconciliation GROUP BY ALL);
-- name: daily_status_trend
SELECT d.business_date, s.status AS reconciliation_status,
    (SELECT count(*) FROM reconciliation r WHERE r.business_date = d.business_date
        AND r.reconciliation_status = s.status)::BIGINT AS sku_count,
    coalesce((SELECT count(*) FROM reconciliation r WHERE r.business_date = d.business_date
        AND r.reconciliation_status = s.status)::DOUBLE
        / nullif((SELECT count(*) FROM reconciliation r WHERE r.business_date = d.business_date), 0), 0.0) AS share
FROM (SELECT business_date FROM day_decisions WHERE violation_count = 0) d
CROSS JOIN (SELECT unnest(['MATCHED', 'MISSING_INVENTORY_RECORD', 'OVERSELL_RISK', 'UNPOSTED_WAREHOUSE_ADJUSTMENT',
    'SYSTEM_STOCK_MISMATCH', 'WAREHOUSE_COUNT_MISMATCH']) AS status) s;
-- name: weekly_status_rollup
SELECT week_start, reconciliation_status, count(*)::BIGINT AS sku_days, count(DISTINCT sku)::BIGINT AS skus,
    count(DISTINCT business_date)::BIGINT AS days, sum(sales_value)::DECIMAL(38, 2) AS sales_value
FROM (SELECT date_trunc('week', business_date)::DATE AS week_start, reconciliation_status, sku, business_date,
          sales_value FROM reconciliation)
GROUP BY week_start, reconciliation_status
UNION ALL
SELECT date_trunc('week', business_date)::DATE, 'ALL', count(*)::BIGINT, count(DISTINCT sku)::BIGINT,
    count(DISTINCT business_date)::BIGINT, sum(sales_value)::DECIMAL(38, 2)
FROM reconciliation GROUP BY 1;
-- name: all_rule_hits
SELECT business_date, sku, hits AS rules_hit, reconciliation_status, greatest(len(hits) - 1, 0)::INTEGER AS hidden_rules
FROM (SELECT business_date, sku, reconciliation_status, list_filter([
        CASE WHEN NOT in_inventory THEN 'MISSING_INVENTORY_RECORD' END,
        CASE WHEN expected_closing_stock < 0 THEN 'OVERSELL_RISK' END,
        CASE WHEN unposted_adjustment_qty <> 0 THEN 'UNPOSTED_WAREHOUSE_ADJUSTMENT' END,
        CASE WHEN system_variance <> 0 THEN 'SYSTEM_STOCK_MISMATCH' END,
        CASE WHEN warehouse_variance <> 0 THEN 'WAREHOUSE_COUNT_MISMATCH' END], lambda x: x IS NOT NULL) AS hits
      FROM reconciliation);
-- name: exception_follow_up
SELECT r.business_date, r.sku, r.reconciliation_status, r.system_variance, r.warehouse_variance, o.owner, o.action
FROM reconciliation r LEFT JOIN status_owners o ON o.reconciliation_status = r.reconciliation_status
WHERE r.reconciliation_status <> 'MATCHED';
-- name: unsold_stocked_skus
SELECT r.business_date, r.sku, r.system_closing_stock, r.warehouse_count, r.reconciliation_status
FROM reconciliation r
WHERE r.in_inventory AND NOT EXISTS (SELECT 1 FROM sold s WHERE s.business_date = r.business_date AND s.sku = r.sku);
-- name: exceptions_by_feed
SELECT feed, business_date, count(*)::BIGINT AS skus,
    count(*) FILTER (WHERE reconciliation_status <> 'MATCHED')::BIGINT AS exceptions,
    count(*) FILTER (WHERE reconciliation_status = 'MISSING_INVENTORY_RECORD')::BIGINT AS missing,
    count(*) FILTER (WHERE reconciliation_status = 'OVERSELL_RISK')::BIGINT AS oversell,
    count(*) FILTER (WHERE reconciliation_status = 'UNPOSTED_WAREHOUSE_ADJUSTMENT')::BIGINT AS unposted,
    count(*) FILTER (WHERE reconciliation_status = 'SYSTEM_STOCK_MISMATCH')::BIGINT AS system,
    count(*) FILTER (WHERE reconciliation_status = 'WAREHOUSE_COUNT_MISMATCH')::BIGINT AS warehouse
FROM (
    SELECT r.business_date, r.reconciliation_status,
        coalesce(
            (SELECT min(a.feed) FROM stock_snapshots s JOIN accepted_files a ON a.file_id = s.file_id
             WHERE a.business_date = r.business_date AND trim(s.sku, $WS) = r.sku),
            (SELECT min(a.feed) FROM order_lines o JOIN accepted_files a ON a.file_id = o.file_id
             WHERE a.business_date = r.business_date AND trim(o.sku, $WS) = r.sku
                AND trim(o.status, $WS) = 'Completed')) AS feed
    FROM reconciliation r)
GROUP BY ALL;
-- name: stock_value_at_risk
SELECT business_date, sku, reconciliation_status, unit_value,
    round(abs(system_variance) * unit_value, 2) AS system_value_at_risk,
    round(abs(warehouse_variance) * unit_value, 2) AS warehouse_value_at_risk
FROM (
    SELECT *, CASE WHEN sum(sold_qty) FILTER (WHERE sold_qty > 0) OVER w > 0
        THEN (sum(sales_value) FILTER (WHERE sold_qty > 0) OVER w)::DOUBLE
              / sum(sold_qty) FILTER (WHERE sold_qty > 0) OVER w END AS unit_value
    FROM reconciliation
    WINDOW w AS (PARTITION BY sku ORDER BY business_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
WHERE reconciliation_status <> 'MATCHED';
-- name: reconcile_by_day
WITH dated_sales AS (
    SELECT CASE WHEN regexp_full_match(trim(o.order_date, $WS), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
               THEN try_strptime(trim(o.order_date, $WS), '%Y-%m-%d')::DATE END AS business_date,
        trim(o.sku, $WS) AS sku, trim(o.product_name, $WS) AS product_name,
        CAST(trim(o.quantity_sold, $WS) AS BIGINT) AS quantity_sold,
        CAST(trim(o.unit_price, $WS) AS DECIMAL(18, 6)) AS unit_price, trim(o.status, $WS) AS status
    FROM order_lines o JOIN accepted_files a ON a.file_id = o.file_id
),
dated_inventory AS (
    SELECT * FROM (
        SELECT CASE WHEN regexp_full_match(trim(s.snapshot_date, $WS), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   THEN try_strptime(trim(s.snapshot_date, $WS), '%Y-%m-%d')::DATE END AS business_date,
            trim(s.sku, $WS) AS sku, trim(s.product_name, $WS) AS product_name,
            CAST(trim(s.opening_stock, $WS) AS BIGINT) AS opening_stock,
            CAST(trim(s.received_qty, $WS) AS BIGINT) AS received_qty,
            CAST(trim(s.system_closing_stock, $WS) AS BIGINT) AS system_closing_stock,
            CAST(trim(s.warehouse_count, $WS) AS BIGINT) AS warehouse_count,
            a.business_date AS file_date, s.file_id, s.record_no
        FROM stock_snapshots s JOIN accepted_files a ON a.file_id = s.file_id)
    WHERE business_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY business_date, sku ORDER BY file_date DESC, file_id, record_no) = 1
),
dated_adjustments AS (
    SELECT CASE WHEN regexp_full_match(trim(j.adjustment_date, $WS), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
               THEN try_strptime(trim(j.adjustment_date, $WS), '%Y-%m-%d')::DATE END AS business_date,
        trim(j.adjustment_id, $WS) AS adjustment_id, trim(j.sku, $WS) AS sku,
        CAST(trim(j.adjustment_qty, $WS) AS BIGINT) AS adjustment_qty,
        trim(j.reason, $WS) AS reason, trim(j.posted_to_erp, $WS) AS posted_to_erp
    FROM stock_adjustments j JOIN accepted_files a ON a.file_id = j.file_id
),
$DATED
SELECT business_date, sku, product_name, opening_stock, received_qty, sold_qty, posted_adjustment_qty,
    system_closing_stock, warehouse_count, sales_value, unposted_adjustment_qty, unposted_reasons,
    expected_closing_stock, system_variance, warehouse_variance, reconciliation_status
FROM dated_reconciliation WHERE business_date IS NOT NULL;
-- name: adjustment_posting_lag
SELECT reason,
    CASE WHEN regexp_full_match(adjustment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        THEN (business_date - try_strptime(adjustment_date, '%Y-%m-%d')::DATE)::INTEGER END AS lag_days,
    count(*)::BIGINT AS adjustments, sum(adjustment_qty)::BIGINT AS net_qty, count(DISTINCT sku)::BIGINT AS skus
FROM staged_adjustments WHERE posted_to_erp = 'Yes' GROUP BY ALL;
-- name: stale_extract_check
WITH dated_files AS (
    SELECT file_id, source, feed, business_date,
        lag(file_id) OVER (PARTITION BY source, feed ORDER BY business_date) AS previous_file_id
    FROM current_files
),
plain_records AS (
    SELECT file_id, trim(order_date, $WS) AS own_date,
        [trim(x, $WS) FOR x IN [order_id, order_date, sku, product_name, quantity_sold, unit_price, channel, status]] AS contents
    FROM order_lines
    UNION ALL
    SELECT file_id, trim(snapshot_date, $WS), [trim(x, $WS) FOR x IN
        [snapshot_date, sku, product_name, opening_stock, received_qty, system_closing_stock, warehouse_count]]
    FROM stock_snapshots
    UNION ALL
    SELECT file_id, trim(adjustment_date, $WS), [trim(x, $WS) FOR x IN
        [adjustment_id, adjustment_date, sku, adjustment_qty, reason, posted_to_erp]]
    FROM stock_adjustments
),
-- The nth equal record of a file repeats the nth of the file before.
numbered_records AS (
    SELECT *, hash(contents) AS content_hash, row_number() OVER (PARTITION BY file_id, contents) AS nth FROM plain_records
)
SELECT f.file_id, f.source, f.feed, f.business_date, f.previous_file_id, count(r.file_id)::BIGINT AS records,
    count(p.file_id)::BIGINT AS repeated_records,
    count(*) FILTER (WHERE r.file_id IS NOT NULL
        AND r.own_date IS DISTINCT FROM strftime(f.business_date, '%Y-%m-%d'))::BIGINT AS other_date_records
FROM dated_files f
LEFT JOIN numbered_records r ON r.file_id = f.file_id
LEFT JOIN numbered_records p ON p.file_id = f.previous_file_id AND p.content_hash = r.content_hash AND p.nth = r.nth
GROUP BY ALL;
-- name: missing_inventory_evidence
SELECT m.business_date, m.sku, m.sold_qty,
    (SELECT max(i.business_date) FROM staged_inventory i WHERE i.sku = m.sku AND i.business_date < m.business_date)
        AS last_stocked_date,
    (SELECT arg_max(i.system_closing_stock, i.business_date) FROM staged_inventory i
     WHERE i.sku = m.sku AND i.business_date < m.business_date) AS last_closing_stock,
    (SELECT min(i.business_date) FROM staged_inventory i WHERE i.sku = m.sku AND i.business_date > m.business_date)
        AS next_stocked_date,
    (SELECT arg_min(i.opening_stock, i.business_date) FROM staged_inventory i
     WHERE i.sku = m.sku AND i.business_date > m.business_date) AS next_opening_stock,
    coalesce((SELECT list_sort(list(DISTINCT i.sku)) FROM staged_sales s
     JOIN staged_inventory i ON i.business_date = s.business_date AND lower(i.product_name) = lower(s.product_name)
     WHERE s.status = 'Completed' AND s.sku = m.sku AND s.business_date = m.business_date), []) AS same_name_skus
FROM reconciliation m WHERE NOT m.in_inventory;
-- name: variance_explanations
WITH resent AS (
    SELECT s.business_date, s.sku, sum(s.quantity_sold)::BIGINT AS qty FROM staged_sales s
    WHERE s.status = 'Completed' AND EXISTS (
        SELECT 1 FROM order_lines o JOIN current_files c ON c.file_id = o.file_id
        WHERE trim(o.order_id, $WS) = s.order_id AND trim(o.status, $WS) = 'Completed'
          AND c.business_date < s.business_date)
    GROUP BY ALL
)
SELECT r.business_date, r.sku, r.reconciliation_status, r.system_variance, coalesce(x.qty, 0)::BIGINT AS resent_qty,
    r.system_variance - coalesce(x.qty, 0) AS unexplained_system_variance, r.warehouse_variance,
    r.unposted_adjustment_qty, r.warehouse_variance - r.unposted_adjustment_qty AS unexplained_warehouse_variance
FROM reconciliation r LEFT JOIN resent x ON x.business_date = r.business_date AND x.sku = r.sku
WHERE r.reconciliation_status <> 'MATCHED';
-- name: record_accounting
WITH delivered AS (
    SELECT 'sales_orders' AS source, file_id, coalesce(trim(status, $WS) = 'Completed', false) AS counted, NULL AS sku
    FROM order_lines
    UNION ALL SELECT 'inventory_snapshot', file_id, true, NULL FROM stock_snapshots
    UNION ALL SELECT 'warehouse_adjustments', file_id, coalesce(trim(posted_to_erp, $WS) IN ('Yes', 'No'), false),
        coalesce(trim(sku, $WS), '') FROM stock_adjustments
)
SELECT d.source, f.business_date,
    CASE WHEN f.file_id IS NULL THEN 'UNKNOWN_FILE'
        WHEN d.file_id NOT IN (SELECT file_id FROM current_files) THEN 'SUPERSEDED'
        WHEN d.file_id NOT IN (SELECT file_id FROM accepted_files) THEN 'REJECTED_DAY'
        WHEN NOT d.counted THEN 'NOT_COUNTED'
        WHEN d.sku IS NOT NULL AND (f.business_date, d.sku) NOT IN (SELECT (business_date, sku) FROM reconciliation)
            THEN 'OUTSIDE_UNIVERSE'
        ELSE 'RECONCILED' END AS fate,
    count(*)::BIGINT AS records
FROM delivered d LEFT JOIN extract_files f ON f.file_id = d.file_id AND f.source = d.source
GROUP BY ALL;
-- name: unfilled_order_lines
WITH short_days AS (
    SELECT r.business_date, r.sku, greatest(0, r.opening_stock + r.received_qty + r.posted_adjustment_qty
        - (SELECT ifnull(sum(least(s.quantity_sold, 0)), 0) FROM staged_sales s
           WHERE s.business_date = r.business_date AND s.sku = r.sku AND s.status = 'Completed')) AS stock
    FROM reconciliation r WHERE r.reconciliation_status = 'OVERSELL_RISK'
),
queue AS (
    SELECT s.*, d.stock, ifnull(sum(s.quantity_sold) OVER (PARTITION BY s.business_date, s.sku ORDER BY s.order_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS taken_before
    FROM staged_sales s JOIN short_days d ON d.business_date = s.business_date AND d.sku = s.sku
    WHERE s.status = 'Completed' AND s.quantity_sold > 0
)
SELECT business_date, order_id, sku, channel, quantity_sold,
    (quantity_sold - least(quantity_sold, greatest(stock - taken_before, 0)))::BIGINT AS short_qty
FROM queue WHERE stock - taken_before < quantity_sold;
-- name: feed_sku_overlap
WITH delivered AS (
    SELECT a.business_date, a.feed, trim(o.sku, $WS) AS sku, CAST(trim(o.quantity_sold, $WS) AS BIGINT) AS units, 'sold' AS kind
    FROM order_lines o JOIN accepted_files a ON a.file_id = o.file_id WHERE trim(o.status, $WS) = 'Completed'
    UNION ALL
    SELECT a.business_date, a.feed, trim(s.sku, $WS), 0, 'stocked'
    FROM stock_snapshots s JOIN accepted_files a ON a.file_id = s.file_id
),
holders AS (
    SELECT *, max(feed) FILTER (kind = 'stocked') OVER (PARTITION BY business_date, sku) AS holder FROM delivered
)
SELECT business_date, sku, ifnull(list_sort(list(DISTINCT feed) FILTER (kind = 'sold')), []) AS selling_feeds,
    any_value(holder) AS stocking_feed, sum(units)::BIGINT AS sold_qty,
    ifnull(sum(units) FILTER (feed IS DISTINCT FROM holder), 0)::BIGINT AS sold_elsewhere_qty
FROM holders GROUP BY business_date, sku HAVING count(DISTINCT feed) > 1;
-- name: month_end_close
WITH stock_days AS (
    SELECT *, ifnull(opening_stock - lag(system_closing_stock) OVER (PARTITION BY sku ORDER BY business_date), 0) AS gap
    FROM reconciliation WHERE in_inventory
),
months AS (
    SELECT date_trunc('month', business_date)::DATE AS month_start, sku, sum(sales_value)::DECIMAL(38, 2) AS sales_value,
        ifnull(sum(sold_qty) FILTER (NOT in_inventory), 0)::BIGINT AS unstocked_sold_qty
    FROM reconciliation GROUP BY ALL
)
SELECT m.month_start, m.sku,
    coalesce((SELECT arg_max(d.system_closing_stock, d.business_date) FROM stock_days d
              WHERE d.sku = m.sku AND d.business_date < m.month_start),
             arg_min(s.opening_stock, s.business_date), 0)::BIGINT AS opening_stock,
    ifnull(sum(s.received_qty), 0)::BIGINT AS received_qty, ifnull(sum(s.sold_qty), 0)::BIGINT AS sold_qty,
    ifnull(sum(s.posted_adjustment_qty), 0)::BIGINT AS posted_adjustment_qty,
    ifnull(sum(s.gap), 0)::BIGINT AS carryover_gap, ifnull(sum(s.system_variance), 0)::BIGINT AS system_variance,
    ifnull((SELECT arg_max(d.system_closing_stock, d.business_date) FROM stock_days d
            WHERE d.sku = m.sku AND d.business_date < m.month_start + INTERVAL 1 MONTH), 0)::BIGINT AS system_closing_stock,
    ifnull((SELECT arg_max(d.warehouse_count, d.business_date) FROM stock_days d
            WHERE d.sku = m.sku AND d.business_date < m.month_start + INTERVAL 1 MONTH), 0)::BIGINT AS warehouse_count,
    m.unstocked_sold_qty, m.sales_value
FROM months m LEFT JOIN stock_days s ON s.sku = m.sku AND date_trunc('month', s.business_date) = m.month_start
GROUP BY m.month_start, m.sku, m.unstocked_sold_qty, m.sales_value;
-- name: provisional_reconciliation
WITH sound_feeds AS (
    SELECT c.business_date, c.feed FROM current_files c
    JOIN day_decisions d ON d.business_date = c.business_date AND d.violation_count > 0
    GROUP BY ALL HAVING count(DISTINCT c.source) = 3 AND bool_and(c.header_ok)
),
usable_files AS (
    SELECT c.* FROM current_files c JOIN sound_feeds f ON f.business_date = c.business_date AND f.feed = c.feed
),
held_back AS (
    SELECT v.file_id, v.record_no FROM all_violations v JOIN usable_files u ON u.file_id = v.file_id
    UNION
    SELECT k.file_id, k.record_no FROM record_keys k JOIN usable_files u ON u.file_id = k.file_id
    JOIN cross_file_records x ON x.business_date = u.business_date AND x.source = u.source
        AND x.record_key = k.record_key AND x.files > 1
),
dated_sales AS (
    SELECT u.business_date, trim(o.sku, $WS) AS sku, trim(o.product_name, $WS) AS product_name,
        try_cast(trim(o.quantity_sold, $WS) AS BIGINT) AS quantity_sold,
        try_cast(trim(o.unit_price, $WS) AS DECIMAL(18, 6)) AS unit_price, trim(o.status, $WS) AS status
    FROM order_lines o JOIN usable_files u ON u.file_id = o.file_id
    WHERE NOT EXISTS (SELECT 1 FROM held_back h WHERE h.file_id = o.file_id AND h.record_no = o.record_no)
),
dated_inventory AS (
    SELECT u.business_date, trim(s.sku, $WS) AS sku, trim(s.product_name, $WS) AS product_name,
        try_cast(trim(s.opening_stock, $WS) AS BIGINT) AS opening_stock,
        try_cast(trim(s.received_qty, $WS) AS BIGINT) AS received_qty,
        try_cast(trim(s.system_closing_stock, $WS) AS BIGINT) AS system_closing_stock,
        try_cast(trim(s.warehouse_count, $WS) AS BIGINT) AS warehouse_count
    FROM stock_snapshots s JOIN usable_files u ON u.file_id = s.file_id
    WHERE NOT EXISTS (SELECT 1 FROM held_back h WHERE h.file_id = s.file_id AND h.record_no = s.record_no)
),
dated_adjustments AS (
    SELECT u.business_date, trim(j.adjustment_id, $WS) AS adjustment_id, trim(j.sku, $WS) AS sku,
        try_cast(trim(j.adjustment_qty, $WS) AS BIGINT) AS adjustment_qty,
        trim(j.reason, $WS) AS reason, trim(j.posted_to_erp, $WS) AS posted_to_erp
    FROM stock_adjustments j JOIN usable_files u ON u.file_id = j.file_id
    WHERE NOT EXISTS (SELECT 1 FROM held_back h WHERE h.file_id = j.file_id AND h.record_no = j.record_no)
),
$DATED,
held_back_skus AS (
    SELECT u.business_date, r.sku, count(*) AS n FROM held_back h JOIN usable_files u ON u.file_id = h.file_id
    JOIN (SELECT file_id, record_no, trim(sku, $WS) AS sku FROM order_lines
          UNION ALL SELECT file_id, record_no, trim(sku, $WS) FROM stock_snapshots
          UNION ALL SELECT file_id, record_no, trim(sku, $WS) FROM stock_adjustments) r
        ON r.file_id = h.file_id AND r.record_no = h.record_no
    GROUP BY ALL
)
SELECT d.business_date, d.sku, product_name, opening_stock, received_qty, sold_qty, posted_adjustment_qty,
    system_closing_stock, warehouse_count, sales_value, unposted_adjustment_qty, unposted_reasons,
    expected_closing_stock, system_variance, warehouse_variance, reconciliation_status, ifnull(h.n, 0)::BIGINT AS quarantined_records
FROM dated_reconciliation d LEFT JOIN held_back_skus h ON h.business_date = d.business_date AND h.sku = d.sku;
