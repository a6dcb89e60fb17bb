-- uses: order_alerts
SELECT alert_no::INTEGER AS row_no, * EXCLUDE (alert_no) FROM order_alerts WHERE alert_no <= 15
