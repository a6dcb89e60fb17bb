-- uses: dedupe_alerts
SELECT
    alert_date,
    kpi,
    severity,
    1 AS cause_rank,
    'Multi-dimensional anomaly – investigate Profit + Conversion + Refunds together' AS cause,
    1::DOUBLE AS probability
FROM dedupe_alerts
WHERE kpi NOT IN ('Profit', 'ConversionRate', 'RefundRate', 'InventoryInconsistency')
