-- uses: stock_gap_fill
WITH numbered AS (
    SELECT *, row_number() OVER (shelf ORDER BY snapshot_date) AS position, count(*) OVER shelf AS counts
    FROM stock_gap_fill
    WINDOW shelf AS (PARTITION BY stock_code, warehouse_clean)
), negative AS (
    SELECT *, position - row_number() OVER (PARTITION BY stock_code, warehouse_clean ORDER BY position) AS run
    FROM numbered
    WHERE on_hand_qty < 0
)
SELECT
    stock_code,
    warehouse_clean,
    min(snapshot_date) AS start_date,
    max(snapshot_date) AS end_date,
    count(*) AS run_length,
    min(on_hand_qty) AS lowest_qty,
    max(position) = max(counts) AS is_open
FROM negative
GROUP BY stock_code, warehouse_clean, run
HAVING count(*) >= 2
