-- uses: scoped_return_reasons
SELECT scope AS country, alert_date, top_stock_code, top_refund_amount
FROM scoped_return_reasons
WHERE scope IS NOT NULL AND reason_rank = 1
