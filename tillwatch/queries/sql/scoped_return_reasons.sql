-- uses: scoped_alerts, country_returns
WITH near AS (
    SELECT *
    FROM scoped_alerts
    JOIN (SELECT *, unnest(list_distinct([country]) || [NULL]) AS part_of FROM country_returns)
        ON part_of IS NOT DISTINCT FROM scope AND return_date BETWEEN alert_date - 3 AND alert_date
    WHERE kpi = 'RefundRate'
), reasons AS (
    SELECT
        scope,
        alert_date,
        (row_number() OVER (alert ORDER BY count(*) DESC, return_reason_clean))::INTEGER AS reason_rank,
        return_reason_clean,
        count(*) AS reason_count,
        count(*) / sum(count(*)) OVER alert AS reason_share
    FROM near
    GROUP BY scope, alert_date, return_reason_clean
    WINDOW alert AS (PARTITION BY scope, alert_date)
), products AS (
    SELECT scope, alert_date, stock_code, coalesce(round(fsum(refund_amount), 6), 0) AS amount
    FROM near
    GROUP BY scope, alert_date, stock_code
    QUALIFY row_number() OVER (PARTITION BY scope, alert_date ORDER BY amount DESC, stock_code) = 1
)
SELECT reasons.*, stock_code AS top_stock_code, amount AS top_refund_amount
FROM reasons JOIN products
    ON products.scope IS NOT DISTINCT FROM reasons.scope AND products.alert_date = reasons.alert_date
WHERE reason_rank <= 3
