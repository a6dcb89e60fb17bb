-- uses: daily_demand
WITH RECURSIVE passes (stock_code, day_count, rounds, kept) AS (
    SELECT stock_code, count(*), 0, list(units_sold) FROM daily_demand GROUP BY stock_code HAVING count(*) >= 7
    UNION ALL
    SELECT stock_code, day_count, rounds + 1, remaining
    FROM (
        SELECT *, [units FOR units IN kept IF abs(units - mean) <= 2.5 * deviation] AS remaining
        FROM (SELECT *, list_avg(kept) AS mean, list_stddev_samp(kept) AS deviation FROM passes)
    )
    WHERE len(remaining) < len(kept)
)
SELECT
    stock_code,
    day_count,
    len(kept) AS kept_days,
    rounds,
    list_avg(kept) AS mean_units,
    list_stddev_samp(kept) AS std_units
FROM passes
QUALIFY rounds = max(rounds) OVER (PARTITION BY stock_code)
