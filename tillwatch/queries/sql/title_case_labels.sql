SELECT
    category,
    count(*) AS row_count,
    list_aggregate(
        [upper(run[1]) || lower(run[2:])
            FOR run IN regexp_extract_all(coalesce(category, 'Unknown'), '[\p{Lu}\p{Ll}\p{Lt}]+|(?s:.)|^')],
        'string_agg', ''
    ) AS category_title
FROM product_catalog
GROUP BY category
