-- uses: daily_refunds
SELECT
    *,
    CASE WHEN count(refund_amount) OVER week >= 3 THEN avg(refund_amount) OVER week END AS refund_amount_7d_avg,
    CASE WHEN count(refund_amount) OVER week >= 3 THEN stddev_samp(refund_amount) OVER week END AS refund_amount_7d_std
FROM daily_refunds
WINDOW week AS (ORDER BY kpi_date ROWS 6 PRECEDING)
