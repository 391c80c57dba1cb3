-- Every stock record, completed sale and correction as one row of figures about a SKU's day.
facts AS (
    SELECT business_date, sku, product_name AS stocked_name, opening_stock, received_qty,
        system_closing_stock, warehouse_count
    FROM staged_inventory
    UNION ALL BY NAME
    SELECT business_date, sku, product_name AS sold_name, quantity_sold, quantity_sold * unit_price AS amount
    FROM staged_sales WHERE status = 'Completed'
    UNION ALL BY NAME
    SELECT business_date, sku, adjustment_id, reason,
        if(posted_to_erp = 'Yes', adjustment_qty, NULL) AS booked,
        if(posted_to_erp = 'No', adjustment_qty, NULL) AS pending
    FROM staged_adjustments
),
figures AS (
    SELECT business_date, sku, coalesce(max(stocked_name), max(sold_name)) AS product_name,
        ifnull(sum(opening_stock), 0)::BIGINT AS opening_stock,
        ifnull(sum(received_qty), 0)::BIGINT AS received_qty,
        ifnull(sum(quantity_sold), 0)::BIGINT AS sold_qty,
        ifnull(sum(booked), 0)::BIGINT AS posted_adjustment_qty,
        ifnull(sum(system_closing_stock), 0)::BIGINT AS system_closing_stock,
        ifnull(sum(warehouse_count), 0)::BIGINT AS warehouse_count,
        ifnull(round(sum(amount), 2), 0)::DECIMAL(38, 2) AS sales_value,
        ifnull(sum(pending), 0)::BIGINT AS unposted_adjustment_qty,
        ifnull(string_agg(reason, '; ' ORDER BY adjustment_id, reason) FILTER (pending IS NOT NULL), '')
            AS unposted_reasons,
        count(stocked_name) > 0 AS in_inventory
    FROM facts GROUP BY business_date, sku
    HAVING count(stocked_name) + count(sold_name) > 0
),
sold AS (
    SELECT business_date, sku, max(sold_name) AS product_name, sum(quantity_sold)::BIGINT AS sold_qty,
        round(sum(amount), 2) AS sales_value
    FROM facts WHERE sold_name IS NOT NULL GROUP BY ALL
),
reconciliation AS (
    SELECT * EXCLUDE (in_inventory),
        opening_stock + received_qty + posted_adjustment_qty - sold_qty AS expected_closing_stock,
        system_closing_stock - expected_closing_stock AS system_variance,
        warehouse_count - system_closing_stock AS warehouse_variance,
        coalesce(
            if(in_inventory, NULL, 'MISSING_INVENTORY_RECORD'),
            if(expected_closing_stock < 0, 'OVERSELL_RISK', NULL),
            if(unposted_adjustment_qty = 0, NULL, 'UNPOSTED_WAREHOUSE_ADJUSTMENT'),
            if(system_variance = 0, NULL, 'SYSTEM_STOCK_MISMATCH'),
            if(warehouse_variance = 0, NULL, 'WAREHOUSE_COUNT_MISMATCH'),
            'MATCHED'
        ) AS reconciliation_status,
        in_inventory
    FROM figures
)
