"""KPI breakdowns by segment, customer type and traffic source."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    try_divide,
)

from tillwatch.functions import ColumnOrName
from tillwatch.functions.aggregates import stable_sum, whole_sum
from tillwatch.functions.dates import year_month
from tillwatch.functions.text import fill_null_label
from tillwatch.operators.costing import (
    DISTINCT_COUNTS,
    CostedSales,
    rollup_measures,
    sales_measures,
)
from tillwatch.operators.kpis import group_by_day, profit_margin, with_conversion_rate
from tillwatch.operators.reshape import union_all

# Maps each sales reporting dimension to its source column.
SEGMENT_DIMENSIONS = {
    "country": "country",
    "supplier": "supplier_clean",
    "category": "category_clean",
}


def explode_segments(
    dimensions: Mapping[str, ColumnOrName] = SEGMENT_DIMENSIONS,
) -> Column:
    """Generate one (``dimension``, ``segment``) row per dimension, so all can be aggregated in a single pass."""
    pairs = [
        struct(lit(name).alias("dimension"), fill_null_label(column).alias("segment"))
        for name, column in dimensions.items()
    ]
    return inline(array(*pairs))


def segment_totals(
    base_totals: DataFrame,
    period_column: str,
    *measures: Column,
    **dimensions: ColumnOrName,
) -> DataFrame:
    """Aggregate by period, dimension and segment. Rows are replicated per dimension, so keep the input small."""
    exploded = base_totals.select(
        "*", explode_segments(dimensions or SEGMENT_DIMENSIONS)
    )
    return exploded.groupBy(period_column, "dimension", "segment").agg(*measures)


def monthly_segment_kpis(costed: CostedSales) -> DataFrame:
    """Compute monthly revenue, profit, margin, orders and customers by country, supplier, category and overall.

    Monetary measures are summed at the finest grain and rolled up. Distinct counts are not additive, so they
    need a separate pass.
    """
    dated_sales = costed.where(col("sale_date").isNotNull())
    grain_columns = ["year_month", *SEGMENT_DIMENSIONS.values()]
    dimensions = {**SEGMENT_DIMENSIONS, "all": lit("all")}
    join_keys = ["year_month", "dimension", "segment"]
    base_totals = dated_sales.totals(
        grain_columns, "gross_revenue", "net_revenue", "total_cost"
    )
    monetary_totals = segment_totals(
        base_totals,
        "year_month",
        *rollup_measures("gross_revenue", "profit"),
        **dimensions,
    )
    distinct_counts = _monthly_distinct_counts(
        dated_sales.labelled([*grain_columns, *DISTINCT_COUNTS.values()])
    )
    return monetary_totals.withColumn("profit_margin_pct", profit_margin()).join(
        distinct_counts, join_keys
    )


def _monthly_distinct_counts(sales_lines: DataFrame) -> DataFrame:
    """Compute exact distinct counts of orders and customers per month, dimension and segment.

    Each order and each customer is aggregated to one row per month, holding the sets of segments it appears in.
    Those rows only need counting, which avoids a shuffle per dimension, and each set is bounded by the
    cardinality of its dimension.
    """
    key_columns = ["year_month", *DISTINCT_COUNTS.values()]
    # Colocate each order's lines for partial aggregation before the next shuffle. Rebalancing splits large partitions.
    rebalanced = sales_lines.hint("rebalance", *key_columns)
    segment_sets = [
        collect_set(fill_null_label(column)).alias(name)
        for name, column in SEGMENT_DIMENSIONS.items()
    ]
    return (
        union_all(
            *[
                rebalanced.groupBy(column, "year_month").agg(*segment_sets)
                for column in DISTINCT_COUNTS.values()
            ]
        )
        .withColumn("all", array(lit("all")))
        .unpivot(key_columns, [*SEGMENT_DIMENSIONS, "all"], "dimension", "segments")
        .withColumn("segment", explode("segments"))
        .groupBy("year_month", "dimension", "segment")
        .agg(*[count(column).alias(name) for name, column in DISTINCT_COUNTS.items()])
    )


def guest_checkout_kpis(sales: DataFrame) -> DataFrame:
    """Compute weekly line counts, returns, orders and revenue for guests and known customers."""
    weekly_kpis = (
        sales.where(col("sale_date").isNotNull())
        .groupBy("year_week", col("customer_id").isNull().alias("is_guest"))
        .agg(
            count("*").alias("line_count"),
            count_if("is_return").alias("return_rows"),
            *sales_measures("orders", "gross_revenue", "net_revenue"),
        )
    )
    weekly_revenue = F.sum("gross_revenue").over(Window.partitionBy("year_week"))
    return weekly_kpis.withColumn(
        "revenue_share", try_divide("gross_revenue", weekly_revenue)
    )


def conversion_by_traffic_mix(sales: DataFrame, sessions: DataFrame) -> DataFrame:
    """Compute monthly conversion rate and session share by each day's top channel and by its top device."""
    daily_kpis = (
        group_by_day(sales, "sale_date")
        .agg(*sales_measures("orders"))
        .join(sessions.withColumnRenamed("visit_date", "kpi_date"), "kpi_date")
    )
    monthly_kpis = (
        daily_kpis.select(
            "*",
            explode_segments({"channel": "channel_clean", "device": "device_clean"}),
        )
        .groupBy(
            year_month("kpi_date").alias("year_month"),
            "dimension",
            col("segment").alias("label"),
        )
        .agg(
            count("*").alias("day_count"),
            whole_sum("orders").alias("orders"),
            stable_sum("sessions").alias("sessions"),
        )
    )
    monthly_sessions = F.sum("sessions").over(
        Window.partitionBy("year_month", "dimension")
    )
    return with_conversion_rate(monthly_kpis).withColumn(
        "session_share", try_divide("sessions", monthly_sessions)
    )
