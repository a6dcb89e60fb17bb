-- uses: spelled_numbers
SELECT
    snapshot_date,
    upper(replace(
        regexp_replace(coalesce(stock_code, 'NAN'), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), 'ß', 'ss'
    )) AS stock_code,
    warehouse,
    number AS on_hand_qty,
    loaded_at,
    CASE
        WHEN warehouse IN ('WH-London ', 'WH_London', 'Main') THEN 'WH-London'
        WHEN warehouse = 'Warehouse North' THEN 'WH-North'
        ELSE coalesce(warehouse, 'UNKNOWN')
    END AS warehouse_clean,
    coalesce(number < 0, false) AS is_negative_stock,
    number IS NULL AS is_missing_qty
FROM stock_counts LEFT JOIN spelled_numbers ON text = on_hand_qty
