-- uses: enrich_sales
SELECT
    *,
    unnest(['country', 'supplier', 'category', 'all']) AS dimension,
    unnest([coalesce(label, '(none)') FOR label IN [country, supplier_clean, category_clean, 'all']]) AS segment
FROM enrich_sales
WHERE sale_date IS NOT NULL
