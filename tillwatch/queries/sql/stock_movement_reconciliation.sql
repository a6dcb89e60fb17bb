-- uses: stock_gap_fill, clean_sales
WITH spans AS (
    SELECT *, lag(snapshot_date) OVER (PARTITION BY stock_code ORDER BY snapshot_date) AS previous_date
    FROM (SELECT DISTINCT stock_code, snapshot_date FROM stock_gap_fill WHERE stock_code <> 'NAN')
    QUALIFY previous_date IS NOT NULL
), moved AS (
    SELECT
        spans.*,
        count(later.on_hand_qty - earlier.on_hand_qty) AS warehouses_compared,
        sum(later.on_hand_qty - earlier.on_hand_qty) AS stock_change
    FROM spans
    JOIN stock_gap_fill later USING (stock_code, snapshot_date)
    LEFT JOIN stock_gap_fill earlier
        ON earlier.stock_code = later.stock_code
        AND earlier.warehouse_clean = later.warehouse_clean
        AND earlier.snapshot_date = previous_date
    GROUP BY ALL
)
SELECT *, stock_change + units_sold - return_units AS unexplained_units
FROM (
    SELECT
        moved.*,
        coalesce(sum(if(quantity > 0, quantity, 0)), 0)::BIGINT AS units_sold,
        coalesce(sum(if(quantity < 0, -quantity, 0)), 0)::BIGINT AS return_units
    FROM moved
    LEFT JOIN clean_sales
        ON clean_sales.stock_code = moved.stock_code AND sale_date > previous_date AND sale_date <= snapshot_date
    GROUP BY ALL
)
