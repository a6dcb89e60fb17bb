"""The daily, supplier and inventory KPI tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from tillwatch.functions.aggregates import stable_sum
from tillwatch.functions.numbers import percent
from tillwatch.operators.cleaning import COST_RATIO, normalize_text
from tillwatch.operators.costing import PRODUCT_LABELS, CostedSales, sales_measures
from tillwatch.operators.joins import left_join_lookup
from tillwatch.operators.series import forward_fill, series_window, rolling_baselines

# Assumed sessions per order for days before any traffic was recorded.
SESSIONS_PER_ORDER = 40

# Columns hashed to salt the sales lines of hot products when the catalog is too large to broadcast.
LINE_SALT_COLUMNS = ("invoice_no", "invoice_date", "quantity", "unit_price")

BASELINE_KPIS = ("profit", "conversion_rate", "refund_rate_pct", "gross_revenue")

DAILY_SALES_MEASURES = (
    "gross_revenue",
    "net_revenue",
    "total_cost",
    "orders",
    "units_sold",
    "return_units",
    "return_rows",
    "unique_customers",
)


def group_by_day(df: DataFrame, date_col: str, keys: Sequence[str] = ()) -> GroupedData:
    """Group by ``keys`` and ``date_col`` (aliased to ``kpi_date``), excluding rows with a null date."""
    return df.where(col(date_col).isNotNull()).groupBy(
        *keys, col(date_col).alias("kpi_date")
    )


def line_profit(sales: DataFrame, cost_ratio: float = COST_RATIO) -> DataFrame:
    """Add ``line_cost`` and ``line_profit``, imputing a missing cost from the line's unit price.

    A return adds to ``line_cost`` as a sale does, whereas ``line_profit`` credits its cost back. The profit
    KPI is revenue minus ``line_cost``, so it treats returned goods as written off.
    """
    cost = coalesce("cost_price", col("unit_price") * cost_ratio)
    return sales.withColumns(
        {
            "cost_price": cost,
            "line_cost": F.abs("quantity") * cost,
            "line_profit": col("line_revenue") - col("quantity") * cost,
        }
    )


def enrich_sales(
    sales: DataFrame, products: DataFrame, cost_ratio: float = COST_RATIO
) -> DataFrame:
    """Enrich cleaned sales lines with product supplier, category and cost, plus line-level cost and profit.

    Duplicate stock codes in the catalog fan out the join; ``quality.catalog_match_audit`` detects them.
    """
    catalog = products.select("stock_code", *PRODUCT_LABELS, "cost_price")
    joined = left_join_lookup(sales, catalog, "stock_code", LINE_SALT_COLUMNS)
    return line_profit(joined, cost_ratio)


def daily_sales(costed: CostedSales, keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate revenue, cost, orders, units, returns and customers for each day with sales."""
    return costed.daily(keys, *DAILY_SALES_MEASURES)


def daily_refunds(returns: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Sum the refund amount for each day with refunds."""
    return group_by_day(returns, "return_date", keys).agg(
        stable_sum("refund_amount").alias("refund_amount")
    )


def product_refunds(returns: DataFrame, products: DataFrame) -> DataFrame:
    """Sum refunds by day, country and stock code, and add the product's supplier and category.

    To avoid double-counting refunds, the catalog is deduplicated by stock code, keeping the first row in label order.
    """
    deduped_catalog = products.groupBy("stock_code").agg(
        F.min(struct(*PRODUCT_LABELS)).alias("first")
    )
    daily = daily_refunds(normalize_text(returns, "country"), ["country", "stock_code"])
    return daily.join(
        deduped_catalog.select("stock_code", "first.*"), "stock_code", "left"
    )


def attach_refunds(
    daily: DataFrame, refunds: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Add each day's ``refund_amount``, defaulting to 0. The left join drops refunds on days without sales."""
    joined = daily.join(refunds, [*keys, "kpi_date"], "left")
    return joined.withColumn("refund_amount", coalesce("refund_amount", lit(0.0)))


def attach_sessions(
    daily: DataFrame,
    sessions: DataFrame,
    sessions_per_order: float = SESSIONS_PER_ORDER,
) -> DataFrame:
    """Add daily ``sessions``, forward-filling gaps from earlier sales days and estimating the rest from orders."""
    traffic = sessions.select(col("visit_date").alias("kpi_date"), "sessions")
    filled_sessions = forward_fill("sessions", series_window())
    return daily.join(traffic, "kpi_date", "left").withColumn(
        "sessions", coalesce(filled_sessions, col("orders") * float(sessions_per_order))
    )


def profit_margin() -> Column:
    """Return ``profit`` as a percentage of ``gross_revenue``, or null if there is no revenue."""
    return when(col("gross_revenue") > 0, percent("profit", "gross_revenue"))


def with_profit(daily: DataFrame) -> DataFrame:
    """Add ``profit``: net revenue minus the cost of all goods sold or returned."""
    return daily.withColumn("profit", col("net_revenue") - col("total_cost"))


def with_conversion_rate(daily: DataFrame) -> DataFrame:
    """Add ``conversion_rate``: orders as a percentage of sessions, or null if there are no sessions."""
    return daily.withColumn("conversion_rate", percent("orders", "sessions"))


def with_refund_rate(daily: DataFrame) -> DataFrame:
    """Add ``refund_rate_pct``: refunds as a percentage of gross revenue, or 0 if there is no revenue."""
    rate = when(
        col("gross_revenue") > 0, percent("refund_amount", "gross_revenue")
    ).otherwise(0.0)
    return daily.withColumn("refund_rate_pct", rate)


def add_kpi_ratios(daily: DataFrame) -> DataFrame:
    """Add profit, margin, conversion rate and refund rate to daily totals that have refunds and sessions."""
    return (
        with_profit(daily)
        .withColumn("profit_margin_pct", profit_margin())
        .transform(with_conversion_rate)
        .transform(with_refund_rate)
    )


def kpis_from_totals(
    totals: DataFrame,
    sessions: DataFrame,
    sessions_per_order: float = SESSIONS_PER_ORDER,
) -> DataFrame:
    """Build the daily KPI table from daily sales totals that already include refunds."""
    ratios = add_kpi_ratios(
        attach_sessions(totals, sessions, sessions_per_order)
    ).select(
        *totals.columns,
        "profit",
        "profit_margin_pct",
        "sessions",
        "conversion_rate",
        "refund_rate_pct",
    )
    return rolling_baselines(ratios, BASELINE_KPIS)


def daily_kpis(
    costed: CostedSales,
    returns: DataFrame,
    sessions: DataFrame,
    sessions_per_order: float = SESSIONS_PER_ORDER,
) -> DataFrame:
    """Compute profit, margin, conversion rate and refund rate per sales day, with 7-row rolling baselines."""
    return kpis_from_totals(
        attach_refunds(daily_sales(costed), daily_refunds(returns)),
        sessions,
        sessions_per_order,
    )


def daily_profit(costed: CostedSales, keys: Sequence[str] = ()) -> DataFrame:
    """Compute daily profit and its baseline without requiring refund or traffic data."""
    return rolling_baselines(costed.daily(keys, "profit"), ["profit"], keys)


def daily_conversion(
    sales: DataFrame,
    sessions: DataFrame,
    sessions_per_order: float = SESSIONS_PER_ORDER,
) -> DataFrame:
    """Compute the daily conversion rate and its baseline without requiring cost or refund data."""
    orders = group_by_day(sales, "sale_date").agg(*sales_measures("orders"))
    rates = with_conversion_rate(attach_sessions(orders, sessions, sessions_per_order))
    return rolling_baselines(rates, ["conversion_rate"])


def daily_trade_kpis(
    costed: CostedSales,
    returns: DataFrame,
    keys: Sequence[str] = (),
    counts: Sequence[str] = ("orders",),
) -> DataFrame:
    """Compute daily profit, refund rate and their baselines for each series defined by ``keys``.

    Traffic is only available at shop level, so there is no conversion rate. The distinct ``counts`` dominate the
    compute cost and can be omitted.
    """
    return (
        costed.daily(keys, "gross_revenue", "net_revenue", "total_cost", *counts)
        .transform(attach_refunds, daily_refunds(returns, keys), keys)
        .transform(with_profit)
        .transform(with_refund_rate)
        .transform(rolling_baselines, ["profit", "refund_rate_pct"], keys)
        .drop("profit_7d_std", "refund_rate_pct_7d_std")
    )


def aggregate_supplier_weekly(
    costed: CostedSales, keys: Sequence[str], *measures: str
) -> DataFrame:
    """Aggregate ``revenue``, ``units`` and extra measures of goods sold by week, non-null supplier and ``keys``."""
    sold_lines = costed.where((col("quantity") > 0) & col("sale_date").isNotNull())
    return (
        sold_lines.totals(
            ["year_week", "supplier_clean", *keys],
            "gross_revenue",
            "units_sold",
            *measures,
        )
        .where(col("supplier_clean").isNotNull())
        .withColumnsRenamed({"gross_revenue": "revenue", "units_sold": "units"})
    )


def supplier_weekly_kpis(costed: CostedSales) -> DataFrame:
    """Compute revenue, units, unweighted mean price and orders per week and supplier, excluding returns."""
    return aggregate_supplier_weekly(costed, (), "avg_unit_price", "orders")


def inventory_daily_kpis(inventory: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count inventory snapshots per date and compute the percentage with a negative or missing quantity."""
    daily = group_by_day(inventory, "snapshot_date", keys).agg(
        count("*").alias("snapshots"),
        count_if("is_negative_stock").alias("negative_stock_count"),
        count_if("is_missing_qty").alias("missing_qty_count"),
        stable_sum("on_hand_qty").alias("total_on_hand"),
    )
    inconsistent_count = col("negative_stock_count") + col("missing_qty_count")
    return daily.withColumn(
        "inconsistency_rate_pct", percent(inconsistent_count, "snapshots")
    )
