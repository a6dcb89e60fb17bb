-- uses: scoped_return_reasons
SELECT * EXCLUDE (top_stock_code, top_refund_amount) RENAME (scope AS country)
FROM scoped_return_reasons
WHERE scope IS NOT NULL
