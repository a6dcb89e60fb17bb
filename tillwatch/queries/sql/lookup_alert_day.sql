-- uses: daily_kpis
SELECT alert_requests.*, conversion_rate, conversion_rate_7d_avg, kpi_date IS NOT NULL AS day_found
FROM alert_requests LEFT JOIN daily_kpis ON kpi_date = alert_date
