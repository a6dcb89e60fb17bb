-- uses: explain_profit, explain_conversion, explain_refunds, requested_inventory_causes, requested_other_causes
SELECT * FROM explain_profit
UNION ALL SELECT * EXCLUDE (conversion_rate, conversion_rate_7d_avg, weekday_name) FROM explain_conversion
UNION ALL SELECT * FROM explain_refunds
UNION ALL SELECT * FROM requested_inventory_causes
UNION ALL SELECT * FROM requested_other_causes
