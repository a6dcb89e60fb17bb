-- uses: daily_demand
SELECT
    stock_code,
    sale_date AS alert_date,
    units_sold,
    CASE WHEN count(units_sold) OVER frame >= 7 AND max(units_sold) OVER frame - min(units_sold) OVER frame > 0
        THEN (units_sold - avg(units_sold) OVER frame) / stddev_samp(units_sold) OVER frame
    END AS z_score,
    if(z_score < 0, 'Drop', 'Spike') AS direction
FROM daily_demand
WINDOW frame AS (PARTITION BY stock_code ORDER BY sale_date ROWS 13 PRECEDING)
QUALIFY abs(z_score) > 2.5
