-- uses: clean_products
SELECT supplier_clean, count(*) AS sku_count FROM clean_products GROUP BY ALL
