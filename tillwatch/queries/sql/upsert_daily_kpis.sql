-- uses: daily_kpis, clean_sales, clean_returns
SELECT
    daily_kpis.*,
    CASE WHEN latest < '2024-07-01' THEN 1 WHEN latest < '2025-02-01' THEN 2 ELSE 3 END AS last_delivery
FROM daily_kpis
JOIN (
    SELECT kpi_date, max(loaded_at) AS latest
    FROM (
        SELECT sale_date AS kpi_date, loaded_at FROM clean_sales
        UNION ALL SELECT return_date, loaded_at FROM clean_returns
    )
    GROUP BY kpi_date
) USING (kpi_date)
