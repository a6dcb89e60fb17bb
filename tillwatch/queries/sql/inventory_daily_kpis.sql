-- uses: clean_inventory
SELECT
    snapshot_date AS kpi_date,
    count(*) AS snapshots,
    count(*) FILTER (is_negative_stock) AS negative_stock_count,
    count(*) FILTER (is_missing_qty) AS missing_qty_count,
    coalesce(round(fsum(on_hand_qty), 6), 0) AS total_on_hand,
    100 * (negative_stock_count + missing_qty_count) / snapshots AS inconsistency_rate_pct
FROM clean_inventory
WHERE snapshot_date IS NOT NULL
GROUP BY snapshot_date
