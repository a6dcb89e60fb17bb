-- uses: dedupe_alerts, daily_kpis
SELECT
    alert_date, kpi, severity, cause_rank, cause, probability::DOUBLE AS probability,
    conversion_rate, conversion_rate_7d_avg, dayname(alert_date) AS weekday_name
FROM dedupe_alerts
LEFT JOIN daily_kpis ON kpi_date = alert_date
JOIN (
    VALUES
        (true, 1, 'Traffic Quality / Channel Mix Shift', 0.4),
        (true, 2, 'Site / Checkout Friction (technical)', 0.3),
        (true, 3, 'Pricing or Promotion Change', 0.2),
        (true, 4, 'Seasonality / Day-of-Week Effect', 0.1),
        (false, 1, 'Insufficient data', 1.0)
) causes (traded, cause_rank, cause, probability) ON traded = (kpi_date IS NOT NULL)
WHERE kpi = 'ConversionRate'
