-- uses: profit_alerts, enrich_sales
WITH RECURSIVE lines AS MATERIALIZED (
    SELECT
        alert_date,
        if(direction = 'Drop', -1, 1) AS sign,
        [coalesce(label, '(none)') FOR label IN [country, supplier_clean, category_clean, stock_code]] AS segments,
        coalesce(line_revenue - line_cost, 0) / if(sale_date >= alert_date - 7, 8, -14) AS change
    FROM profit_alerts JOIN enrich_sales ON sale_date BETWEEN alert_date - 21 AND alert_date
), steps (alert_date, used, picked, profit_change) AS (
    SELECT DISTINCT alert_date, []::INTEGER[], []::VARCHAR[], 0::DOUBLE FROM lines
    UNION ALL
    SELECT alert_date, list_append(used, position), list_append(picked, segment), total
    FROM (
        SELECT alert_date, used, picked, position, segments[position] AS segment, fsum(change) AS total
        FROM (SELECT *, unnest([1, 2, 3, 4]) AS position FROM steps JOIN lines USING (alert_date))
        WHERE list_select(segments, used) = picked AND NOT list_contains(used, position)
        GROUP BY alert_date, sign, used, picked, position, segment
        QUALIFY sign * total >= max(sign * total) OVER (PARTITION BY alert_date) - 1e-7
    )
    QUALIFY row_number() OVER (PARTITION BY alert_date ORDER BY position, segment) = 1
)
SELECT
    alert_date,
    len(used)::INTEGER AS step_no,
    ['country', 'supplier_clean', 'category_clean', 'stock_code'][used[-1]] AS dimension,
    picked[-1] AS segment,
    profit_change
FROM steps
WHERE len(used) > 0
