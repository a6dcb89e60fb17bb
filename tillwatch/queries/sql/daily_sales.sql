-- uses: enrich_sales
SELECT
    sale_date AS kpi_date,
    coalesce(round(fsum(line_revenue_abs), 6), 0) AS gross_revenue,
    coalesce(round(fsum(line_revenue), 6), 0) AS net_revenue,
    coalesce(round(fsum(line_cost), 6), 0) AS total_cost,
    count(DISTINCT invoice_no) AS orders,
    coalesce(sum(if(quantity > 0, quantity, 0)), 0)::BIGINT AS units_sold,
    coalesce(sum(if(quantity < 0, -quantity, 0)), 0)::BIGINT AS return_units,
    count(*) FILTER (is_return) AS return_rows,
    count(DISTINCT customer_id) AS unique_customers
FROM enrich_sales
WHERE sale_date IS NOT NULL
GROUP BY sale_date
