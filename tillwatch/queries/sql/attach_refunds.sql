-- uses: daily_kpis
SELECT kpi_date, gross_revenue, refund_amount FROM daily_kpis
