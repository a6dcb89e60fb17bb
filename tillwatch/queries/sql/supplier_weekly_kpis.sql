-- uses: enrich_sales
SELECT
    year_week,
    supplier_clean,
    coalesce(round(fsum(line_revenue_abs), 6), 0) AS revenue,
    sum(quantity)::BIGINT AS units,
    round(fsum(unit_price), 6) / count(*) AS avg_unit_price,
    count(DISTINCT invoice_no) AS orders
FROM enrich_sales
WHERE quantity > 0 AND year_week IS NOT NULL AND supplier_clean IS NOT NULL
GROUP BY year_week, supplier_clean
