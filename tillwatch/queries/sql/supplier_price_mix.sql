-- uses: enrich_sales, supplier_weekly_kpis
WITH products AS (
    SELECT
        supplier_clean,
        year_week,
        stock_code,
        sum(quantity) AS units,
        round(fsum(line_revenue_abs), 6) / units AS price
    FROM enrich_sales
    WHERE quantity > 0
    GROUP BY supplier_clean, year_week, stock_code
), weeks AS (
    SELECT
        supplier_clean,
        year_week,
        lag(year_week) OVER supplier AS previous_week,
        revenue - lag(revenue) OVER supplier AS revenue_change,
        (units - lag(units) OVER supplier) * lag(revenue) OVER supplier / lag(units) OVER supplier AS volume_effect
    FROM supplier_weekly_kpis
    WINDOW supplier AS (PARTITION BY supplier_clean ORDER BY year_week)
), effects AS (
    SELECT
        weeks.*,
        coalesce(fsum((this.price - earlier.price) * this.units), 0) AS price_effect,
        revenue_change - price_effect - volume_effect AS mix_effect
    FROM weeks
    JOIN products this USING (supplier_clean, year_week)
    LEFT JOIN products earlier
        ON earlier.supplier_clean = this.supplier_clean
        AND earlier.stock_code = this.stock_code
        AND earlier.year_week = previous_week
    WHERE previous_week IS NOT NULL
    GROUP BY weeks.supplier_clean, weeks.year_week, previous_week, revenue_change, volume_effect
)
SELECT
    supplier_clean,
    year_week,
    previous_week,
    if(abs(revenue_change) <= 1e-6, 0, revenue_change) AS revenue_change,
    if(abs(price_effect) <= 1e-6, 0, price_effect) AS price_effect,
    if(abs(volume_effect) <= 1e-6, 0, volume_effect) AS volume_effect,
    if(abs(mix_effect) <= 1e-6, 0, mix_effect) AS mix_effect
FROM effects
