-- uses: clean_inventory
SELECT
    *,
    coalesce(
        last_value(on_hand_qty IGNORE NULLS) OVER (shelf ROWS UNBOUNDED PRECEDING),
        first_value(on_hand_qty IGNORE NULLS) OVER (shelf ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
    ) AS filled_qty
FROM (
    SELECT stock_code, warehouse_clean, snapshot_date, on_hand_qty
    FROM clean_inventory
    WHERE snapshot_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY stock_code, warehouse_clean, snapshot_date ORDER BY loaded_at DESC, on_hand_qty DESC NULLS LAST
    ) = 1
)
WINDOW shelf AS (PARTITION BY stock_code, warehouse_clean ORDER BY snapshot_date)
