-- uses: country_alerts
SELECT *, row_number() OVER (PARTITION BY country ORDER BY alert_date, severity = 'High', kpi <> 'Profit') AS alert_no
FROM country_alerts
