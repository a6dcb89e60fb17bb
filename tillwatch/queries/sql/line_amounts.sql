-- uses: clean_sales
SELECT quantity, unit_price, quantity_abs, line_revenue, line_revenue_abs FROM clean_sales
