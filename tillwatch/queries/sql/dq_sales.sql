-- uses: clean_sales
SELECT metric, metric_value, NULL AS metric_text
FROM (
    SELECT
        count(*)::DOUBLE AS "Total Rows",
        count(DISTINCT invoice_no)::DOUBLE AS "Unique Invoices",
        count(DISTINCT stock_code)::DOUBLE AS "Unique SKUs",
        (count(*) FILTER (is_return))::DOUBLE AS "Returns (neg qty)",
        round_even(avg(if(customer_id IS NULL, 100, 0)) * 10, 0) / 10 AS "Missing CustomerID %",
        round_even(avg(if(description = 'UNKNOWN', 100, 0)) * 10, 0) / 10 AS "Missing Description %"
    FROM clean_sales
) UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (COLUMNS(*)))
UNION ALL
SELECT 'Date Range', NULL, min(sale_date) || ' → ' || max(sale_date) FROM clean_sales
