-- uses: inventory_daily_kpis
SELECT *
FROM (SELECT kpi_date, COLUMNS(* EXCLUDE (kpi_date))::DOUBLE FROM inventory_daily_kpis)
UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (COLUMNS(* EXCLUDE (kpi_date))))
