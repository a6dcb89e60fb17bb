SELECT
    stock_code,
    CASE
        WHEN isfinite(lead_time_days) THEN lead_time_days
        ELSE (SELECT median(lead_time_days) FROM product_catalog WHERE isfinite(lead_time_days))
    END AS lead_time_days
FROM product_catalog
