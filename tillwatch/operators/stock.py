"""Operators on the stock count history of each product and warehouse."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lag,
    lead,
    lit,
    struct,
    unix_date,
    when,
)

from tillwatch.functions.aggregates import stable_sum, whole_sum
from tillwatch.operators.cleaning import MISSING_CODE, flag_stock
from tillwatch.operators.costing import sales_measures
from tillwatch.operators.kpis import group_by_day
from tillwatch.operators.series import fill_gaps, series_window

STOCK_KEYS = ("stock_code", "warehouse_clean")


def _select_count_by_precedence(
    counts: DataFrame, group_keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each group's highest-ranked dated count. Uses an aggregate to deduplicate before the shuffle."""
    return (
        counts.where(col("snapshot_date").isNotNull())
        .groupBy(*group_keys)
        .agg(F.max(struct(*order_by)).alias("standing"))
        .select(*group_keys, "standing.*")
    )


def dedupe_stock_counts(inventory: DataFrame) -> DataFrame:
    """Keep the most recently loaded count per product, warehouse and date, breaking ties by largest quantity."""
    return _select_count_by_precedence(
        inventory, [*STOCK_KEYS, "snapshot_date"], ["loaded_at", "on_hand_qty"]
    ).drop("loaded_at")


def current_stock(inventory: DataFrame) -> DataFrame:
    """Return the latest deduplicated count per product and warehouse, with its stock flags.

    Supports incremental updates: applying it to its own output plus newer counts matches a full recompute.
    """
    return flag_stock(
        _select_count_by_precedence(
            inventory, STOCK_KEYS, ["snapshot_date", "loaded_at", "on_hand_qty"]
        )
    )


def stock_gap_fill(inventory: DataFrame) -> DataFrame:
    """Deduplicate the counts and add ``filled_qty``, which forward-fills missing quantities."""
    deduped = dedupe_stock_counts(inventory).withColumn(
        "filled_qty", col("on_hand_qty")
    )
    return fill_gaps(deduped, ["filled_qty"], "snapshot_date", STOCK_KEYS)


def negative_stock_runs(inventory: DataFrame, min_length: int = 2) -> DataFrame:
    """Find runs of consecutive negative counts per product and warehouse, and flag those that are still open."""
    window = series_window(STOCK_KEYS, "snapshot_date")
    is_negative = coalesce(col("on_hand_qty") < 0, lit(False))
    return (
        dedupe_stock_counts(inventory)
        .withColumns(
            {
                "run": count_if(~is_negative).over(
                    window.rowsBetween(Window.unboundedPreceding, 0)
                ),
                "is_last": lead("snapshot_date").over(window).isNull(),
            }
        )
        .where(is_negative)
        .groupBy(*STOCK_KEYS, "run")
        .agg(
            F.min("snapshot_date").alias("start_date"),
            F.max("snapshot_date").alias("end_date"),
            count("*").alias("run_length"),
            F.min("on_hand_qty").alias("lowest_qty"),
            bool_or("is_last").alias("is_open"),
        )
        .where(col("run_length") >= min_length)
        .drop("run")
    )


def stock_movement_reconciliation(inventory: DataFrame, sales: DataFrame) -> DataFrame:
    """Reconcile each product's stock change between consecutive snapshot dates with its sales and returns.

    Only warehouses with a quantity on both dates are compared. Any change not explained by sales and returns
    is either restocking, which no source records, or shrinkage. Snapshots and daily sales are unioned into
    one timeline per product to avoid a range join.
    """
    has_stock_code = col("stock_code") != MISSING_CODE
    previous_count = lag(struct("snapshot_date", "on_hand_qty")).over(
        series_window(STOCK_KEYS, "snapshot_date")
    )
    qty_change = col("on_hand_qty") - col("previous.on_hand_qty")
    stock_changes = (
        dedupe_stock_counts(inventory.where(has_stock_code))
        .withColumn("previous", previous_count)
        .groupBy(
            "stock_code",
            "snapshot_date",
            col("previous.snapshot_date").alias("compared_with"),
        )
        .agg(
            count(qty_change).alias("warehouses"),
            stable_sum(qty_change).alias("difference"),
        )
        .withColumn("kpi_date", col("snapshot_date"))
    )
    daily_sales = group_by_day(
        sales.where(has_stock_code), "sale_date", ["stock_code"]
    ).agg(*sales_measures("units_sold", "return_units"))

    latest_first_window = Window.partitionBy("stock_code").orderBy(desc("kpi_date"))
    snapshot_window = Window.partitionBy("stock_code").orderBy(
        unix_date("snapshot_date")
    )
    is_comparable = col("compared_with") == col("previous_date")
    warehouses_compared = whole_sum(when(is_comparable, col("warehouses")))
    return (
        stock_changes.unionByName(daily_sales, allowMissingColumns=True)
        .withColumn("snapshot_date", F.min("snapshot_date").over(latest_first_window))
        .where(col("snapshot_date").isNotNull())
        .withColumn(
            "previous_date",
            F.max("snapshot_date").over(
                snapshot_window.rangeBetween(Window.unboundedPreceding, -1)
            ),
        )
        .where(col("previous_date").isNotNull())
        .groupBy("stock_code", "snapshot_date", "previous_date")
        .agg(
            warehouses_compared.alias("warehouses_compared"),
            when(
                warehouses_compared > 0,
                stable_sum(when(is_comparable, col("difference"))),
            ).alias("stock_change"),
            whole_sum("units_sold").alias("units_sold"),
            whole_sum("return_units").alias("return_units"),
        )
        .withColumn(
            "unexplained_units",
            col("stock_change") + col("units_sold") - col("return_units"),
        )
    )
