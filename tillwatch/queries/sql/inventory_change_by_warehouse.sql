-- uses: inventory_alerts, clean_inventory
SELECT
    alert_date,
    warehouse_clean,
    count(*) FILTER (snapshot_date = alert_date) AS snapshots,
    count(*) FILTER (snapshot_date = alert_date AND is_bad) AS bad_counts,
    coalesce(avg(if(is_bad, 100, 0)) FILTER (snapshot_date < alert_date), 0) AS usual_rate_pct,
    bad_counts - snapshots * usual_rate_pct / 100 AS excess_counts
FROM inventory_alerts
JOIN (SELECT *, is_negative_stock OR is_missing_qty AS is_bad FROM clean_inventory)
    ON snapshot_date BETWEEN alert_date - 21 AND alert_date
GROUP BY alert_date, warehouse_clean
HAVING snapshots > 0
