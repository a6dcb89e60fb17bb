-- uses: clean_sales, clean_products
WITH costed AS (
    SELECT
        invoice_no, stock_code, quantity, unit_price, invoice_date, customer_id, country, is_return,
        sale_date, year_week, year_month, line_revenue, line_revenue_abs, supplier_clean, category_clean,
        coalesce(cost_price, unit_price * 0.55) AS cost_price
    FROM clean_sales LEFT JOIN clean_products USING (stock_code)
)
SELECT *, abs(quantity) * cost_price AS line_cost, line_revenue - quantity * cost_price AS line_profit
FROM costed
