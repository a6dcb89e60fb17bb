-- uses: zscore_alerts, forest_alert_count
SELECT coalesce(name, 'All') AS kpi, coalesce(level, 'All') AS severity, count(*) AS alert_count
FROM (
    SELECT kpi AS name, severity AS level FROM zscore_alerts
    UNION ALL
    SELECT 'MultiKPI_Anomaly', 'High' FROM (SELECT unnest(range(flagged)) FROM forest_alert_count)
)
GROUP BY CUBE (name, level)
