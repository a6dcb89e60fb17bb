-- uses: daily_refunds
SELECT kpi_date, alert_date, (alert_date - kpi_date)::INTEGER AS days_before, refund_amount
FROM (SELECT DISTINCT alert_date FROM alert_requests)
JOIN daily_refunds ON kpi_date BETWEEN alert_date - 21 AND alert_date
