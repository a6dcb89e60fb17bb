-- uses: profit_alerts, conversion_alerts, refund_alerts, inventory_alerts
SELECT * FROM profit_alerts
UNION ALL SELECT * FROM conversion_alerts
UNION ALL SELECT * FROM refund_alerts
UNION ALL SELECT * FROM inventory_alerts
