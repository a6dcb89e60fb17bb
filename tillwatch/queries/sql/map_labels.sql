-- uses: clean_inventory
SELECT warehouse, count(*) AS row_count, warehouse_clean FROM clean_inventory GROUP BY ALL
