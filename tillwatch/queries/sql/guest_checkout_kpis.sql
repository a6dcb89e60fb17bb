-- uses: clean_sales
SELECT *, gross_revenue / nullif(sum(gross_revenue) OVER (PARTITION BY year_week), 0) AS revenue_share
FROM (
    SELECT
        year_week,
        customer_id IS NULL AS is_guest,
        count(*) AS line_count,
        count(*) FILTER (is_return) AS return_rows,
        count(DISTINCT invoice_no) AS orders,
        coalesce(round(fsum(line_revenue_abs), 6), 0) AS gross_revenue,
        coalesce(round(fsum(line_revenue), 6), 0) AS net_revenue
    FROM clean_sales
    WHERE sale_date IS NOT NULL
    GROUP BY year_week, is_guest
)
