"""Approximate aggregations using mergeable sketches, for metrics whose exact value would shuffle every row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    percentile_approx,
    when,
    xxhash64,
)

from tillwatch.functions import ColumnOrName
from tillwatch.functions.aggregates import whole_sum
from tillwatch.functions.text import fill_null_label
from tillwatch.operators.kpis import group_by_day
from tillwatch.operators.lookback import (
    BASELINE_PERIOD,
    RECENT_PERIOD,
    RECENT_AND_BASELINE_PERIOD,
    lookback_join,
)
from tillwatch.operators.reshape import with_blank_row

# 2**14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

TOTAL_LABEL = "(all)"


def distinct_sketch(column: str) -> Column:
    """Build an HLL sketch of the non-null values. They are hashed first because sketches skip empty strings."""
    return hll_sketch_agg(when(col(column).isNotNull(), xxhash64(column)), SKETCH_BITS)


def merged_estimate(sketches: ColumnOrName) -> Column:
    """Estimate the distinct count of the union of a group's sketches.

    The estimate of a sketch that was never merged depends on insertion order. Merging the sketch with
    itself makes the estimate depend only on the set of values.
    """
    merged = hll_union_agg(sketches)
    return hll_sketch_estimate(hll_union(merged, merged))


def approx_distinct_counts(sales: DataFrame) -> DataFrame:
    """Estimate distinct orders, customers and products per country and month, merging the sketches for totals."""
    measure_columns = {
        "orders": "invoice_no",
        "unique_customers": "customer_id",
        "unique_skus": "stock_code",
    }
    sketches = [
        distinct_sketch(column).alias(name) for name, column in measure_columns.items()
    ]
    return (
        sales.where(col("sale_date").isNotNull())
        .groupBy(fill_null_label("country").alias("country"), "year_month")
        .agg(count("*").alias("line_count"), *sketches)
        .transform(with_blank_row)
        .cube("country", "year_month")
        .agg(
            whole_sum("line_count").alias("line_count"),
            *[merged_estimate(name).alias(name) for name in measure_columns],
            (grouping_id() == 0b11).alias("is_grand_total"),
        )
        .where("is_grand_total OR line_count > 0")
        .drop("is_grand_total")
        .fillna(TOTAL_LABEL, ["country", "year_month"])
    )


def daily_order_sketches(sales: DataFrame) -> DataFrame:
    """Build an invoice sketch and a customer sketch for each sales day."""
    return group_by_day(sales, "sale_date").agg(
        distinct_sketch("invoice_no").alias("orders"),
        distinct_sketch("customer_id").alias("customers"),
    )


def approx_order_volume(sketches: DataFrame) -> DataFrame:
    """Estimate distinct orders and customers in each day's recent and baseline periods from daily sketches."""
    alert_dates = sketches.select(col("kpi_date").alias("alert_date"))
    estimates = [
        merged_estimate(period.only(measure)).alias(f"{period_name}_{measure}")
        for measure in ("orders", "customers")
        for period_name, period in (
            ("recent", RECENT_PERIOD),
            ("baseline", BASELINE_PERIOD),
        )
    ]
    joined = lookback_join(alert_dates, sketches, RECENT_AND_BASELINE_PERIOD)
    return (
        joined.groupBy("alert_date")
        .agg(*estimates)
        .withColumnRenamed("alert_date", "kpi_date")
    )


def approx_price_quartiles(enriched_sales: DataFrame) -> DataFrame:
    """Estimate selling price quartiles per day and category. Each is an observed price, not an interpolation."""
    quartiles = percentile_approx("unit_price", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (
        enriched_sales.where((col("quantity") > 0) & col("sale_date").isNotNull())
        .groupBy("sale_date", fill_null_label("category_clean").alias("category_clean"))
        .agg(
            count("*").alias("line_count"),
            *[
                quartiles[index].alias(name)
                for index, name in enumerate(("p25", "p50", "p75"))
            ],
        )
    )
