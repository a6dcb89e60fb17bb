-- uses: daily_kpi_values, supplier_kpi_values, inventory_kpi_values
SELECT 'daily_kpis' AS table_name, kpi_date::VARCHAR AS period_label, '' AS supplier_clean, metric, metric_value
FROM daily_kpi_values
UNION ALL SELECT 'supplier_weekly_kpis', * FROM supplier_kpi_values
UNION ALL SELECT 'inventory_daily_kpis', kpi_date::VARCHAR, '', metric, metric_value FROM inventory_kpi_values
