SELECT
    stock_code,
    CASE
        WHEN isfinite(cost_price) THEN abs(cost_price)
        WHEN isfinite(unit_price_median) THEN unit_price_median * 0.55
    END AS cost_price
FROM product_catalog
