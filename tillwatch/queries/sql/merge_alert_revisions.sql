-- uses: country_alerts_by_run
SELECT
    country,
    alert_date,
    kpi,
    CASE WHEN count(*) = 2 THEN 'kept' WHEN min(run) = 'on_time' THEN 'withdrawn' ELSE 'raised' END AS revision,
    min(kpi_value) FILTER (run = 'on_time') AS old_kpi_value,
    min(kpi_value) FILTER (run = 'complete') AS new_kpi_value,
    min(severity) FILTER (run = 'on_time') AS old_severity,
    min(severity) FILTER (run = 'complete') AS new_severity
FROM country_alerts_by_run
GROUP BY country, alert_date, kpi
