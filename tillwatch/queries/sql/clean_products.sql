SELECT
    upper(replace(regexp_replace(stock_code, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), 'ß', 'ss')) AS stock_code,
    upper(replace(
        regexp_replace(coalesce(description, 'UNKNOWN'), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), 'ß', 'ss'
    )) AS description,
    supplier,
    CASE
        WHEN isfinite(cost_price) THEN abs(cost_price)
        WHEN isfinite(unit_price_median) THEN unit_price_median * 0.55
    END AS cost_price,
    CASE WHEN isfinite(unit_price_median) THEN unit_price_median END AS unit_price_median,
    CASE
        WHEN isfinite(lead_time_days) THEN lead_time_days
        ELSE (SELECT median(lead_time_days) FROM product_catalog WHERE isfinite(lead_time_days))
    END AS lead_time_days,
    category,
    CASE
        WHEN supplier IN ('ACME SUPPLIES', 'acme-supplies') THEN 'Acme Supplies Ltd'
        WHEN supplier = 'Global Trade Co.' THEN 'GlobalTrade Co'
        WHEN supplier = 'PACIFIC IMPORTERS LLC' THEN 'Pacific Importers'
        WHEN supplier = 'Euro Parts' THEN 'EuroParts GmbH'
        WHEN supplier = 'Unknown Vendor' OR supplier IS NULL THEN 'UNKNOWN'
        ELSE regexp_replace(supplier, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
    END AS supplier_clean,
    CASE
        WHEN category = 'home decor' THEN 'Home Decor'
        WHEN category = 'LIGHTING' THEN 'Lighting'
        WHEN category = 'Unknown' OR category IS NULL THEN 'Other'
        ELSE category
    END AS category_clean
FROM product_catalog
