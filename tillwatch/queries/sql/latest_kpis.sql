-- uses: daily_kpi_values, inventory_kpi_values
SELECT 'Last_60_Days_KPIs' AS sheet, * FROM daily_kpi_values QUALIFY dense_rank() OVER (ORDER BY kpi_date DESC) <= 60
UNION ALL
SELECT 'Inventory_Recent', * FROM inventory_kpi_values QUALIFY dense_rank() OVER (ORDER BY kpi_date DESC) <= 30
