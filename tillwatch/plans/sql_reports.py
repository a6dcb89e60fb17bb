"""Standard Spark SQL reports over the published tables, also usable as templates for ad-hoc queries."""

from __future__ import annotations

from tillwatch.plans import stages
from tillwatch.plans.settings import Settings
from tillwatch.sources.sql_tables import register_sql_tables
from tillwatch.sources.store import TableStore

ENRICHED_VIEW = "sales_enriched"

PROFIT_TREND_SQL = """
SELECT
    kpi_date,
    round(profit, 2) AS profit,
    round(profit_margin_pct, 2) AS margin_pct,
    round(gross_revenue, 2) AS gross_revenue,
    round(refund_amount, 2) AS refunds
FROM daily_kpis
ORDER BY kpi_date
"""

CONVERSION_CHECK_SQL = """
WITH with_baseline AS (
    SELECT kpi_date, conversion_rate AS rate, conversion_rate_7d_avg AS usual
    FROM daily_kpis
    WHERE conversion_rate_7d_avg IS NOT NULL
)
SELECT
    kpi_date,
    round(rate, 3) AS conversion_rate,
    round(usual, 3) AS avg_7d,
    round(try_divide(100 * (rate - usual), usual), 1) AS pct_vs_7d
FROM with_baseline
ORDER BY kpi_date
"""

REFUND_SPIKES_SQL = """
WITH spikes AS (
    SELECT *
    FROM daily_kpis
    WHERE try_divide(refund_rate_pct - refund_rate_pct_7d_avg, refund_rate_pct_7d_std) > 2
)
SELECT
    kpi_date,
    round(refund_rate_pct, 2) AS refund_rate_pct,
    round(refund_rate_pct_7d_avg, 2) AS avg_7d,
    round(refund_amount, 2) AS refund_amount
FROM spikes
ORDER BY refund_rate_pct DESC, kpi_date
"""

TOP_RETURN_SKUS_SQL = f"""
WITH most_returned AS (
    SELECT stock_code, sum(line_revenue_abs) AS refund_amount, count(*) AS return_line_count
    FROM {ENRICHED_VIEW}
    WHERE quantity < 0
    GROUP BY stock_code
    HAVING refund_amount > 0
    ORDER BY round(refund_amount, 6) DESC, stock_code
    LIMIT 20
)
SELECT *, row_number() OVER (ORDER BY round(refund_amount, 6) DESC, stock_code) AS sku_rank
FROM most_returned
"""

REPORTS = {
    "profit_trend": PROFIT_TREND_SQL,
    "conversion_check": CONVERSION_CHECK_SQL,
    "refund_spikes": REFUND_SPIKES_SQL,
    "top_return_skus": TOP_RETURN_SKUS_SQL,
}


def publish_saved_tables(
    store: TableStore, settings: Settings = Settings(), database: str | None = None
) -> None:
    """Register a refresh's completed tables in Spark SQL, plus a temporary view of the enriched sales lines."""
    table_names = (
        *stages.CLEAN_TABLES,
        *stages.KPI_TABLES,
        "sales_sample",
        stages.ALERTS_TABLE,
        stages.CAUSES_TABLE,
    )
    completed_tables = [name for name in table_names if store.has(name)]
    register_sql_tables(store, completed_tables, database)
    if {"sales_clean", "products_clean"} <= set(completed_tables):
        stages.read_enriched_sales(store, settings).createOrReplaceTempView(
            ENRICHED_VIEW
        )
