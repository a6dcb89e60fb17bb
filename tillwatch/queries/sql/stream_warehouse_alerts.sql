-- uses: warehouse_alerts
SELECT * FROM warehouse_alerts
