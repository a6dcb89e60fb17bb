"""Attribute the KPI change behind an alert to countries, suppliers, categories and products."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    broadcast,
    coalesce,
    col,
    get,
    lit,
    posexplode,
    struct,
    when,
)

from tillwatch.functions.aggregates import stable_sum
from tillwatch.functions.numbers import percent
from tillwatch.functions.text import fill_null_label
from tillwatch.operators.breakdowns import SEGMENT_DIMENSIONS, segment_totals
from tillwatch.operators.costing import CostedSales, rollup_measures
from tillwatch.operators.kpis import inventory_daily_kpis
from tillwatch.operators.lookback import (
    ALERT_DAY,
    BASELINE_PERIOD,
    RECENT_PERIOD,
    RECENT_AND_BASELINE_PERIOD,
    PRE_ALERT_PERIOD,
    Period,
    explode_lookback_days,
    lookback_join,
    near_alerts,
)
from tillwatch.operators.reshape import union_all
from tillwatch.sources.scratch import materialize

DIMENSIONS = ("country", "supplier_clean", "category_clean", "stock_code")

# Changes within this tolerance of each other are treated as ties.
CHANGE_TIE_TOLERANCE = 1e-7


def _daily_average(period: Period, column: str) -> Column:
    return stable_sum(period.only(column)) / period.days


def profit_change_by_segment(alerts: DataFrame, costed: CostedSales) -> DataFrame:
    """Compare recent and baseline average daily profit for each alert, by country, supplier and category."""
    lookback_sales = costed.transform(
        near_alerts, "sale_date", alerts, RECENT_AND_BASELINE_PERIOD
    )
    base_totals = lookback_sales.daily(
        list(SEGMENT_DIMENSIONS.values()), "net_revenue", "total_cost"
    )
    daily_profit = segment_totals(base_totals, "kpi_date", *rollup_measures("profit"))
    return (
        lookback_join(alerts, daily_profit, RECENT_AND_BASELINE_PERIOD)
        .groupBy(*alerts.columns, "dimension", "segment")
        .agg(
            _daily_average(RECENT_PERIOD, "profit").alias("recent_profit"),
            _daily_average(BASELINE_PERIOD, "profit").alias("baseline_profit"),
        )
        .withColumn("profit_change", col("recent_profit") - col("baseline_profit"))
    )


def inventory_change_by_warehouse(alerts: DataFrame, inventory: DataFrame) -> DataFrame:
    """Compute the excess of negative or missing stock counts over the baseline, per inventory alert and warehouse.

    Only warehouses with snapshots on the alert date are included. The baseline is the warehouse's own rate over
    the preceding three weeks, or 0 if it has no snapshots in that period.
    """
    lookback_inventory = near_alerts(
        inventory, "snapshot_date", alerts, RECENT_AND_BASELINE_PERIOD
    )
    daily_kpis = inventory_daily_kpis(
        lookback_inventory, ["warehouse_clean"]
    ).withColumn("bad_counts", col("negative_stock_count") + col("missing_qty_count"))
    baseline_rate = percent(
        F.sum(PRE_ALERT_PERIOD.only("bad_counts")),
        F.sum(PRE_ALERT_PERIOD.only("snapshots")),
    )
    return (
        lookback_join(alerts, daily_kpis, RECENT_AND_BASELINE_PERIOD)
        .groupBy(*alerts.columns, "warehouse_clean")
        .agg(
            *[
                F.sum(ALERT_DAY.only(name)).alias(name)
                for name in ("snapshots", "bad_counts")
            ],
            coalesce(baseline_rate, lit(0.0)).alias("usual_rate_pct"),
        )
        .where(col("snapshots").isNotNull())
        .withColumn(
            "excess_counts",
            col("bad_counts") - col("snapshots") * col("usual_rate_pct") / 100,
        )
    )


def profit_drill_down(
    alerts: DataFrame, costed: CostedSales, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Drill down, one dimension per step, to the segment that changed most in each profit alert's ``direction``.

    There is at most one alert per date, so the lookback days and each step's top segments are bounded by the
    date range and can be broadcast. Sales are scanned once and aggregated by day before joining to the alerts.
    """
    alerts = materialize(alerts.select("alert_date", "direction"))
    lookback_dates = explode_lookback_days(alerts, RECENT_AND_BASELINE_PERIOD)
    profit_changes = materialize(
        costed.transform(near_alerts, "sale_date", alerts, RECENT_AND_BASELINE_PERIOD)
        .daily(dimensions, "profit")
        .join(broadcast(lookback_dates), "kpi_date")
        .groupBy(
            "alert_date",
            "direction",
            *[fill_null_label(name).alias(name) for name in dimensions],
        )
        .agg(
            (
                _daily_average(RECENT_PERIOD, "profit")
                - _daily_average(BASELINE_PERIOD, "profit")
            ).alias("profit_change")
        )
    ).select(
        "alert_date",
        "direction",
        "profit_change",
        array(*dimensions).alias("segments"),
        array().cast("array<int>").alias("used"),
    )
    steps = []
    for step_no in range(1, len(dimensions) + 1):
        top_segments = materialize(_select_top_segment(profit_changes))
        steps.append(top_segments.withColumn("step_no", lit(step_no)))
        profit_changes = (
            profit_changes.join(
                broadcast(top_segments.drop("profit_change")), "alert_date"
            )
            .where(get("segments", "position") == col("segment"))
            .withColumn("used", array_append("used", col("position")))
            .drop("position", "segment")
        )
    dimension = get(lit(list(dimensions)), "position").alias("dimension")
    return union_all(*steps).select(
        "alert_date", "step_no", dimension, "segment", "profit_change"
    )


def _select_top_segment(profit_changes: DataFrame) -> DataFrame:
    """Select each alert's top segment among unused dimensions, breaking near ties by dimension order, then name."""
    change = col("profit_change")
    segment_changes = (
        profit_changes.select("*", posexplode("segments").alias("position", "segment"))
        .where(~array_contains("used", col("position")))
        .groupBy("alert_date", "direction", "position", "segment")
        .agg(stable_sum(change).alias("profit_change"))
        .withColumn(
            "strength", when(col("direction") == "Drop", -change).otherwise(change)
        )
    )
    max_changes = segment_changes.groupBy("alert_date").agg(
        F.max("strength").alias("strongest")
    )
    return (
        segment_changes.join(broadcast(max_changes), "alert_date")
        .where(col("strength") >= col("strongest") - CHANGE_TIE_TOLERANCE)
        .groupBy("alert_date")
        .agg(F.min(struct("position", "segment", "profit_change")).alias("pick"))
        .select("alert_date", "pick.*")
    )
