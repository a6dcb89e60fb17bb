-- uses: scoped_alerts, enrich_sales
-- Every profit alert with each sales line of its scope and of the 22 days up to it.
SELECT scope, alert_date, sale_date >= alert_date - 7 AS is_recent, invoice_no, stock_code, is_return, line_revenue_abs
FROM (SELECT *, alert_date - unnest(range(22))::INTEGER AS day FROM scoped_alerts WHERE kpi = 'Profit')
LEFT JOIN (SELECT *, unnest(list_distinct([country]) || [NULL]) AS part_of FROM enrich_sales)
    ON part_of IS NOT DISTINCT FROM scope AND sale_date = day
