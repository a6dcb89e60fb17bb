-- uses: spelled_numbers
SELECT
    number AS on_hand_qty,
    stock_counts.on_hand_qty AS raw_on_hand_qty,
    coalesce(number < 0, false) AS is_negative_stock,
    number IS NULL AS is_missing_qty
FROM stock_counts LEFT JOIN spelled_numbers ON text = on_hand_qty
