-- uses: scoped_alerts, scoped_refund_lift, scoped_return_skus, scoped_order_volume, scoped_return_reasons
WITH candidates (scope, alert_date, kpi, ordinal, cause, score) AS (
    SELECT scope, alert_date, 'Profit', 1, 'Elevated Refunds / Returns', least(0.2 + 0.6 * abs(lift), 0.95)
    FROM scoped_refund_lift
    UNION ALL
    SELECT scope, alert_date, 'Profit', 2, 'Specific SKU Return Spike', 0.55 FROM scoped_return_skus WHERE sku_rank = 1
    UNION ALL
    SELECT scope, alert_date, 'Profit', 3, 'Supplier Price / Mix Change', 0.35 FROM scoped_refund_lift
    UNION ALL
    SELECT scope, alert_date, 'Profit', 4, 'Order Volume Decline', 0.45 FROM scoped_order_volume WHERE declined
    UNION ALL
    SELECT scope, alert_date, 'Profit', 5, 'Unfavourable Product Mix', 0.25 FROM scoped_refund_lift
    UNION ALL
    SELECT scope, alert_date, 'RefundRate', reason_rank, 'Return Reason: ' || return_reason_clean, reason_share
    FROM scoped_return_reasons
    UNION ALL
    SELECT scope, alert_date, 'RefundRate', 4, 'Concentrated on SKU ' || top_stock_code, 0.35
    FROM scoped_return_reasons
    WHERE reason_rank = 1
    UNION ALL
    SELECT scope, alert_date, 'RefundRate', 1, 'Unspecified quality issue', 1
    FROM (
        SELECT scope, alert_date FROM scoped_alerts WHERE kpi = 'RefundRate'
        EXCEPT SELECT scope, alert_date FROM scoped_return_reasons
    )
)
SELECT *, round_even(score / list_sum(list(score) OVER alert) * 1000, 0) / 1000 AS probability
FROM candidates
WINDOW alert AS (
    PARTITION BY scope, alert_date, kpi ORDER BY ordinal ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
