-- uses: country_daily_kpis
WITH days AS (
    SELECT country, kpi_date, profit, dayname(kpi_date) AS weekday, kpi_date - min(kpi_date) OVER series AS age
    FROM country_daily_kpis
    WINDOW series AS (PARTITION BY country)
    QUALIFY count(*) OVER series > 30
), weekdays AS (
    SELECT
        country,
        weekday,
        avg(profit) AS mean_profit,
        avg(age) AS mean_age,
        sum(regr_sxy(profit, age)) OVER series / nullif(sum(regr_sxx(profit, age)) OVER series, 0) AS slope
    FROM days
    GROUP BY country, weekday
    WINDOW series AS (PARTITION BY country)
), fitted AS (
    SELECT country, kpi_date, profit, mean_profit + coalesce(slope, 0) * (age - mean_age) AS expected_profit
    FROM days JOIN weekdays USING (country, weekday)
)
SELECT *, abs(residual) > greatest(2.5 * stddev_samp(residual) OVER (PARTITION BY country), 1e-6) AS is_outlier
FROM (SELECT *, if(abs(profit - expected_profit) <= 1e-6, 0, profit - expected_profit) AS residual FROM fitted)
