-- uses: enrich_sales
SELECT *, (row_number() OVER (ORDER BY refund_amount DESC, stock_code))::INTEGER AS sku_rank
FROM (
    SELECT stock_code, round(fsum(-quantity * unit_price), 6) AS refund_amount, count(*) AS return_line_count
    FROM enrich_sales
    WHERE quantity < 0
    GROUP BY stock_code
)
WHERE refund_amount > 0
QUALIFY sku_rank <= 20
