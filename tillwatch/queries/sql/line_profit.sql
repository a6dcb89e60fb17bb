-- uses: enrich_sales
SELECT
    sale_date AS kpi_date,
    coalesce(round(fsum(line_revenue - line_cost), 6), 0) AS profit,
    coalesce(round(fsum(line_profit), 6), 0) AS line_profit
FROM enrich_sales
WHERE sale_date IS NOT NULL
GROUP BY sale_date
