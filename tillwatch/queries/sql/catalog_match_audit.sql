-- uses: clean_sales, clean_products
WITH codes AS (
    SELECT
        stock_code,
        coalesce(listings, 0) AS catalog_rows,
        coalesce(lines, 0) AS sales_lines,
        coalesce(revenue, 0) AS gross_revenue
    FROM (SELECT stock_code, count(*) AS listings FROM clean_products GROUP BY ALL)
    FULL JOIN (
        SELECT stock_code, count(*) AS lines, round(fsum(line_revenue_abs), 6) AS revenue FROM clean_sales GROUP BY ALL
    ) USING (stock_code)
)
SELECT
    stock_code,
    CASE catalog_rows WHEN 0 THEN 'unlisted' WHEN 1 THEN 'unsold' ELSE 'repeated' END AS finding,
    catalog_rows,
    sales_lines,
    gross_revenue,
    if(catalog_rows > 1, gross_revenue * (catalog_rows - 1), 0) AS excess_revenue
FROM codes
WHERE catalog_rows <> 1 OR sales_lines = 0
