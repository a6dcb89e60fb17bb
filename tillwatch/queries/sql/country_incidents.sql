-- uses: country_alerts
WITH starts AS (
    SELECT DISTINCT country, alert_date AS start_date
    FROM country_alerts this
    WHERE NOT EXISTS (
        SELECT * FROM country_alerts WHERE country = this.country AND this.alert_date - alert_date IN (1, 2)
    )
)
SELECT
    starts.country,
    start_date,
    max(alert_date) AS end_date,
    count(*) AS alert_count,
    count(*) FILTER (severity = 'High') AS high_count,
    string_agg(DISTINCT kpi, ', ' ORDER BY kpi) AS kpis
FROM country_alerts ASOF JOIN starts ON starts.country = country_alerts.country AND alert_date >= start_date
GROUP BY starts.country, start_date
