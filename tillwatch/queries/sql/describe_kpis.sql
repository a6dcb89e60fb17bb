-- uses: inventory_daily_kpis, inventory_kpi_values
SELECT
    name AS metric,
    count(metric_value) AS value_count,
    avg(metric_value) AS mean_value,
    stddev_samp(metric_value) AS std_value,
    min(metric_value) AS min_value,
    quantile_cont(metric_value, 0.25) AS p25,
    quantile_cont(metric_value, 0.5) AS p50,
    quantile_cont(metric_value, 0.75) AS p75,
    max(metric_value) AS max_value
FROM (UNPIVOT (SELECT count(COLUMNS(* EXCLUDE (kpi_date))) FROM inventory_daily_kpis) ON COLUMNS(*))
LEFT JOIN inventory_kpi_values ON metric = name
GROUP BY name
