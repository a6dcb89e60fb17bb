-- uses: sales_by_segment
SELECT
    year_month,
    dimension,
    segment,
    coalesce(round(fsum(line_revenue_abs), 6), 0) AS gross_revenue,
    coalesce(round(fsum(line_revenue), 6), 0) - coalesce(round(fsum(line_cost), 6), 0) AS profit,
    CASE WHEN gross_revenue > 0 THEN 100 * profit / gross_revenue END AS profit_margin_pct,
    count(DISTINCT invoice_no) AS orders,
    count(DISTINCT customer_id) AS unique_customers
FROM sales_by_segment
GROUP BY year_month, dimension, segment
