-- uses: country_daily_kpis
WITH RECURSIVE days AS MATERIALIZED (
    SELECT
        country,
        kpi_date,
        profit,
        row_number() OVER (series ORDER BY kpi_date) AS position,
        (profit - avg(profit) OVER series) / stddev_samp(profit) OVER series AS z
    FROM country_daily_kpis
    WINDOW series AS (PARTITION BY country)
    QUALIFY count(*) OVER series >= 7 AND max(profit) OVER series > min(profit) OVER series
), walk (country, position, rise, fall) AS (
    SELECT DISTINCT country, 0::BIGINT, 0::DOUBLE, 0::DOUBLE FROM days
    UNION ALL
    SELECT
        days.country,
        days.position,
        greatest(if(greatest(rise, fall) > 5, 0, rise) + z - 0.5, 0),
        greatest(if(greatest(rise, fall) > 5, 0, fall) - z - 0.5, 0)
    FROM walk JOIN days ON days.country = walk.country AND days.position = walk.position + 1
)
SELECT
    country,
    kpi_date AS alert_date,
    if(rise > 5, 'Spike', 'Drop') AS direction,
    greatest(rise, fall) AS cusum,
    profit
FROM walk JOIN days USING (country, position)
WHERE cusum > 5
