-- uses: clean_inventory
SELECT metric, metric_value::DOUBLE AS metric_value, NULL::VARCHAR AS metric_text
FROM (
    SELECT
        count(*) AS "Snapshots",
        count(*) FILTER (is_negative_stock) AS "Negative Stock Rows",
        count(*) FILTER (is_missing_qty) AS "Missing Qty Rows",
        count(DISTINCT warehouse) AS "Unique Warehouses (raw)"
    FROM clean_inventory
) UNPIVOT (metric_value FOR metric IN (COLUMNS(*)))
