-- uses: country_daily_kpis
SELECT country, kpi_date, gross_revenue, refund_amount, refund_rate_pct FROM country_daily_kpis
