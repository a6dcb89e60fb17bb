-- uses: inventory_alerts
SELECT
    alert_date,
    kpi,
    severity,
    unnest([1, 2, 3]) AS cause_rank,
    unnest([
        'Warehouse count process failure or system sync lag',
        'Unrecorded returns put back into stock incorrectly',
        'Theft / shrinkage or data entry error'
    ]) AS cause,
    unnest([0.55, 0.3, 0.15])::DOUBLE AS probability
FROM inventory_alerts
