-- uses: supplier_weekly_kpis
SELECT *
FROM (
    SELECT year_week, supplier_clean, COLUMNS(* EXCLUDE (year_week, supplier_clean))::DOUBLE FROM supplier_weekly_kpis
)
UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (COLUMNS(* EXCLUDE (year_week, supplier_clean))))
