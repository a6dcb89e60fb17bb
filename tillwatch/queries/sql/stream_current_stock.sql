-- uses: clean_inventory
SELECT stock_code, warehouse_clean, snapshot_date, loaded_at, on_hand_qty, is_negative_stock, is_missing_qty
FROM clean_inventory
WHERE snapshot_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY stock_code, warehouse_clean ORDER BY snapshot_date DESC, loaded_at DESC, on_hand_qty DESC NULLS LAST
) = 1
