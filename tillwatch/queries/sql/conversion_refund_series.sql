-- uses: daily_kpis, conversion_alerts
SELECT
    kpi_date,
    conversion_rate,
    refund_rate_pct,
    kpi_date IN (SELECT alert_date FROM conversion_alerts) AS is_conversion_alert
FROM daily_kpis
