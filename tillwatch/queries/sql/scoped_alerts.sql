-- uses: dedupe_alerts, country_alerts
-- Requested alerts, whose null scope stands for the whole shop, and each country's detected alerts.
SELECT NULL::VARCHAR AS scope, alert_date, kpi, severity FROM dedupe_alerts
UNION ALL
SELECT country, alert_date, kpi, severity FROM country_alerts
