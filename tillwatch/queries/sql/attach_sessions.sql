-- uses: daily_kpis
SELECT kpi_date, orders, sessions FROM daily_kpis
