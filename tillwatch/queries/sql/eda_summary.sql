-- uses: kpi_summary_stats
SELECT metric, value_count, round_even(COLUMNS(* EXCLUDE (metric, value_count)) * 100, 0) / 100
FROM kpi_summary_stats
WHERE metric IN ('profit', 'conversion_rate', 'refund_rate_pct')
