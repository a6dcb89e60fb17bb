-- uses: clean_sales
SELECT stock_code, sale_date, sum(quantity)::BIGINT AS units_sold
FROM clean_sales
WHERE quantity > 0 AND sale_date IS NOT NULL
GROUP BY stock_code, sale_date
