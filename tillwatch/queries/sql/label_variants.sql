-- uses: clean_sales, clean_products, clean_inventory, clean_returns
WITH labels AS (
    SELECT field_name, label, regexp_replace(lower(label), '[^\pL\p{Nd}]', '', 'g') AS folded, count(*) AS row_count
    FROM (
        SELECT 'country' AS field_name, country AS label FROM clean_sales
        UNION ALL SELECT 'supplier_clean', supplier_clean FROM clean_products
        UNION ALL SELECT 'category_clean', category_clean FROM clean_products
        UNION ALL SELECT 'warehouse_clean', warehouse_clean FROM clean_inventory
        UNION ALL SELECT 'return_reason_clean', return_reason_clean FROM clean_returns
    )
    WHERE label IS NOT NULL
    GROUP BY ALL
)
SELECT *, first_value(label) OVER (PARTITION BY field_name, folded ORDER BY row_count DESC, label) AS main_label
FROM labels
QUALIFY count(*) OVER (PARTITION BY field_name, folded) > 1
