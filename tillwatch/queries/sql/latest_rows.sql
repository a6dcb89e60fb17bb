-- uses: country_daily_kpis
SELECT * FROM country_daily_kpis QUALIFY row_number() OVER (PARTITION BY country ORDER BY kpi_date DESC) <= 60
