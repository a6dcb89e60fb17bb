"""Metrics over the lookback period of each alert, used to score its root causes.

Every function takes alerts with one row per series and ``alert_date`` and preserves their columns. Facts are
pre-aggregated to daily totals, so the work per alert does not depend on the number of sales lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    datediff,
    desc,
    lag,
    least,
    lit,
    rint,
    row_number,
    try_divide,
    when,
)

from tillwatch.functions.aggregates import stable_sum, whole_sum
from tillwatch.functions.numbers import snap_to_zero
from tillwatch.operators.costing import CostedSales
from tillwatch.operators.kpis import daily_refunds, group_by_day
from tillwatch.operators.lookback import (
    BASELINE_PERIOD,
    RECENT_PERIOD,
    RECENT_AND_BASELINE_PERIOD,
    REFUND_PERIOD,
    Period,
    lookback_join,
    near_alerts,
)
from tillwatch.operators.series import series_window

# Orders count as declined when the ratio of recent orders to weekly baseline orders is below this threshold.
DECLINE_RATIO = 0.8


def refund_lift(
    alerts: DataFrame, returns: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Add refund totals for the recent and baseline periods, and their relative difference as ``lift``.

    Eight days are compared with fourteen without scaling, so constant refunds give a lift of about -0.43.
    Without baseline refunds, the lift is 1 if there are recent refunds and 0 otherwise.
    """
    totals = (
        lookback_join(
            alerts,
            daily_refunds(returns, keys),
            RECENT_AND_BASELINE_PERIOD,
            keys,
            "left",
        )
        .groupBy(*alerts.columns)
        .agg(
            stable_sum(RECENT_PERIOD.only("refund_amount")).alias("recent_refunds"),
            stable_sum(BASELINE_PERIOD.only("refund_amount")).alias("baseline_refunds"),
        )
    )
    recent = snap_to_zero("recent_refunds", 1e-9)
    baseline = snap_to_zero("baseline_refunds", 1e-9)
    lift = (
        when(baseline > 0, (recent - baseline) / baseline)
        .when(recent > 0, 1.0)
        .otherwise(0.0)
    )
    return totals.withColumns(
        {"recent_refunds": recent, "baseline_refunds": baseline, "lift": lift}
    )


def order_volume_change(
    alerts: DataFrame,
    sales: DataFrame,
    keys: Sequence[str] = (),
    decline_ratio: float = DECLINE_RATIO,
) -> DataFrame:
    """Add distinct order counts for the recent period and an average baseline week, and a ``declined`` flag.

    Back orders make an invoice span several days, so daily distinct counts are not additive. An invoice is
    counted on its first day within a period, i.e. when the gap to its previous sale date extends past the
    period's start. Pre-aggregating by day and gap therefore gives exact distinct counts for any period without
    replicating invoices per alert.
    """
    period = RECENT_AND_BASELINE_PERIOD
    invoiced_sales = near_alerts(
        sales.where(col("invoice_no").isNotNull()), "sale_date", alerts, period
    )
    previous_day = lag("sale_date").over(
        series_window([*keys, "invoice_no"], "sale_date")
    )
    invoice_days = (
        invoiced_sales.select(*keys, "invoice_no", "sale_date")
        .distinct()
        .withColumn("gap", least(datediff("sale_date", previous_day), lit(period.days)))
    )
    daily = group_by_day(invoice_days, "sale_date", [*keys, "gap"]).agg(
        count("*").alias("invoices")
    )

    def count_orders(subperiod: Period) -> Column:
        return whole_sum(
            when(
                col("days_before") + col("gap") > subperiod.first,
                subperiod.only("invoices"),
            )
        )

    return (
        lookback_join(alerts, daily, period, keys, "left")
        .groupBy(*alerts.columns)
        .agg(
            count_orders(RECENT_PERIOD).alias("recent_orders"),
            (count_orders(BASELINE_PERIOD) / (BASELINE_PERIOD.days / 7)).alias(
                "baseline_orders"
            ),
        )
        .withColumn(
            "declined",
            coalesce(
                try_divide("recent_orders", "baseline_orders") < decline_ratio,
                lit(False),
            ),
        )
    )


def top_return_skus(
    alerts: DataFrame, costed: CostedSales, keys: Sequence[str] = (), top: int = 5
) -> DataFrame:
    """Return each alert's top products by returned value, based on sales lines in the recent period."""
    return_lines = costed.where("is_return").transform(
        near_alerts, "sale_date", alerts, RECENT_PERIOD
    )
    daily = return_lines.daily([*keys, "stock_code"], "gross_revenue")
    ranked = _top_products(alerts, daily, "gross_revenue", RECENT_PERIOD, keys, top)
    return ranked.withColumnRenamed("amount", "return_amount")


def top_refund_sku(
    alerts: DataFrame, returns: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the product with the highest refund amount in each alert's refund period."""
    daily = daily_refunds(
        near_alerts(returns, "return_date", alerts, REFUND_PERIOD),
        [*keys, "stock_code"],
    )
    ranked = _top_products(alerts, daily, "refund_amount", REFUND_PERIOD, keys, top=1)
    return ranked.select(
        *alerts.columns,
        col("stock_code").alias("top_stock_code"),
        col("amount").alias("top_refund_amount"),
    )


def top_return_reasons(
    alerts: DataFrame, returns: DataFrame, keys: Sequence[str] = (), top: int = 3
) -> DataFrame:
    """Rank the most frequent return reasons in each alert's refund period, with their share of its returns."""
    reason_col = "return_reason_clean"
    daily = group_by_day(returns, "return_date", [*keys, reason_col]).count()
    counts = (
        lookback_join(alerts, daily, REFUND_PERIOD, keys)
        .groupBy(*alerts.columns, reason_col)
        .agg(F.sum("count").alias("reason_count"))
    )
    # Free-text reasons can have high cardinality, so compute the total with an aggregation instead of a window.
    totals = counts.groupBy(*keys, "alert_date").agg(
        F.sum("reason_count").alias("all_returns")
    )
    return (
        _top_n_per_alert(
            counts, [desc("reason_count"), asc(reason_col)], "reason_rank", keys, top
        )
        .join(totals, [*keys, "alert_date"])
        .select(
            *alerts.columns,
            "reason_rank",
            reason_col,
            "reason_count",
            (col("reason_count") / col("all_returns")).alias("reason_share"),
        )
    )


def _top_products(
    alerts: DataFrame,
    daily: DataFrame,
    amount_col: str,
    period: Period,
    keys: Sequence[str],
    top: int,
) -> DataFrame:
    totals = (
        lookback_join(alerts, daily, period, keys)
        .groupBy(*alerts.columns, "stock_code")
        .agg(stable_sum(amount_col).alias("amount"))
    )
    sort_order = [rint(col("amount") * 1e6).desc(), asc("stock_code")]
    ranked = _top_n_per_alert(totals, sort_order, "sku_rank", keys, top)
    return ranked.select(*alerts.columns, "sku_rank", "stock_code", "amount")


def _top_n_per_alert(
    df: DataFrame, order: list[Column], rank_col: str, keys: Sequence[str], top: int
) -> DataFrame:
    """Keep the top N rows per alert. Spark applies the limit before the shuffle, so no task gets all of its rows."""
    alert_window = Window.partitionBy(*keys, "alert_date").orderBy(*order)
    return df.withColumn(rank_col, row_number().over(alert_window)).where(
        col(rank_col) <= top
    )
