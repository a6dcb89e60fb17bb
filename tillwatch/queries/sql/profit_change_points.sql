-- uses: country_daily_kpis
WITH RECURSIVE days AS MATERIALIZED (
    SELECT country, kpi_date, profit, 3 * var_samp(profit) OVER series * ln(count(*) OVER series) AS worthwhile
    FROM country_daily_kpis
    WINDOW series AS (PARTITION BY country)
), stretches (country, start_date, end_date) AS (
    SELECT country, min(kpi_date), max(kpi_date) FROM days GROUP BY country
    UNION ALL
    SELECT country, unnest([start_date, next_date]), unnest([kpi_date, end_date])
    FROM (
        SELECT *
        FROM (
            SELECT
                *,
                min(kpi_date) OVER later AS next_date,
                least(count(*) OVER earlier, count(*) OVER later) AS shorter,
                var_pop(profit) OVER stretch * count(*) OVER stretch
                    - var_pop(profit) OVER earlier * count(*) OVER earlier
                    - var_pop(profit) OVER later * count(*) OVER later AS saving
            FROM stretches JOIN days USING (country)
            WHERE kpi_date BETWEEN start_date AND end_date
            WINDOW
                stretch AS (PARTITION BY country, start_date),
                earlier AS (stretch ORDER BY kpi_date ROWS UNBOUNDED PRECEDING),
                later AS (stretch ORDER BY kpi_date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
        )
        WHERE shorter >= 14 AND saving > worthwhile
        QUALIFY row_number() OVER (PARTITION BY country, start_date ORDER BY saving DESC, kpi_date) = 1
    )
)
SELECT country, start_date, end_date, count(*) AS day_count, avg(profit) AS mean_profit
FROM (SELECT country, start_date, min(end_date) AS end_date FROM stretches GROUP BY country, start_date)
JOIN days USING (country)
WHERE kpi_date BETWEEN start_date AND end_date
GROUP BY country, start_date, end_date
