-- uses: daily_sales, clean_sessions
SELECT
    *,
    100 * orders / nullif(sessions, 0) AS conversion_rate,
    sessions / nullif(sum(sessions) OVER (PARTITION BY year_month, dimension), 0) AS session_share
FROM (
    SELECT
        strftime(kpi_date, '%Y-%m') AS year_month,
        dimension,
        label,
        count(*) AS day_count,
        sum(orders)::BIGINT AS orders,
        coalesce(sum(sessions), 0) AS sessions
    FROM (
        SELECT *, unnest(['channel', 'device']) AS dimension, unnest([channel_clean, device_clean]) AS label
        FROM daily_sales JOIN clean_sessions ON visit_date = kpi_date
    )
    GROUP BY year_month, dimension, label
)
