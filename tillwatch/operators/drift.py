"""Rolling z-score drift detection for monitored KPIs (one rule each), suppliers and products."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)

from tillwatch.functions.numbers import round_half_even
from tillwatch.operators.costing import sales_measures
from tillwatch.operators.kpis import group_by_day
from tillwatch.operators.reshape import union_all, with_blank_row
from tillwatch.operators.series import (
    BASELINE_ROWS,
    DRIFT_THRESHOLD,
    FRAME_ROWS,
    rolling_zscore,
)


class AlertMode(StrEnum):
    """Controls which drift directions raise an alert and how they are labelled."""

    DROPS_AND_SPIKES = "drops_and_spikes"
    SPIKES_ONLY = "spikes_only"
    ANY_AS_SPIKE = "any_as_spike"


@dataclass(frozen=True)
class DriftRule:
    """Drift threshold, severity threshold and reporting precision for a KPI.

    Drops and spikes are classified against the KPI's 7-row average, not by the sign of the z-score.
    """

    kpi: str
    column: str
    threshold: float
    high_above: float | None = None
    frame_rows: int = FRAME_ROWS
    watch: AlertMode = AlertMode.DROPS_AND_SPIKES
    digits: int = 2


# Monitored KPIs and their thresholds. In a 14-row window |z| stays below 3.48, so with these settings a
# profit alert never reaches High severity.
PROFIT_RULE = DriftRule("Profit", "profit", threshold=2.5, high_above=3.5)
CONVERSION_RULE = DriftRule(
    "ConversionRate", "conversion_rate", threshold=2.0, high_above=3.0, digits=3
)
REFUND_RULE = DriftRule(
    "RefundRate",
    "refund_rate_pct",
    threshold=2.2,
    high_above=3.0,
    watch=AlertMode.SPIKES_ONLY,
)
INVENTORY_RULE = DriftRule(
    "InventoryInconsistency",
    "inconsistency_rate_pct",
    threshold=2.0,
    frame_rows=10,
    watch=AlertMode.ANY_AS_SPIKE,
)
DAILY_RULES = (PROFIT_RULE, CONVERSION_RULE, REFUND_RULE)

SWEEP_FRAMES = (7, 10, 14, 28)
SWEEP_THRESHOLD_TENTHS = (20, 22, 25, 30, 35)


def kpi_zscores(
    daily_kpis: DataFrame, rules: Sequence[DriftRule], keys: Sequence[str] = ()
) -> DataFrame:
    """Return the daily values of each rule's KPI with rolling statistics, z-score and drift flag."""
    return _score_kpis(daily_kpis, rules, keys).select(
        *keys,
        "kpi",
        "kpi_date",
        "kpi_value",
        "frame_mean",
        "frame_std",
        "z_score",
        "is_drift",
    )


def zscore_alerts(
    daily_kpis: DataFrame, rules: Sequence[DriftRule], keys: Sequence[str] = ()
) -> DataFrame:
    """Return one alert per triggered rule and day. Conditions are evaluated before values are rounded."""
    value = col("kpi_value")
    average = col("average")
    alert_mode = col("watch")
    should_alert = col("is_drift") & (
        (alert_mode != AlertMode.SPIKES_ONLY.value) | (value > average)
    )
    return (
        _score_kpis(daily_kpis, rules, keys)
        .where(should_alert)
        .select(
            *keys,
            col("kpi_date").alias("alert_date"),
            "kpi",
            round_half_even(value, col("digits")).alias("kpi_value"),
            round_half_even("z_score", 2).alias("z_score"),
            alert_direction(value < average),
            when(F.abs("z_score") > col("high_above"), "High")
            .otherwise("Medium")
            .alias("severity"),
        )
    )


def alert_direction(is_drop: Column) -> Column:
    """Return an alert's ``direction`` column: ``Drop`` if ``is_drop`` is true, otherwise ``Spike``."""
    return when(is_drop, "Drop").otherwise("Spike").alias("direction")


def _score_kpis(
    daily_kpis: DataFrame, rules: Sequence[DriftRule], keys: Sequence[str]
) -> DataFrame:
    """Score the KPIs in long format, so rules with the same frame size share one window."""
    scored_dfs = []
    for frame_rows in sorted({rule.frame_rows for rule in rules}):
        kpi_structs = array(
            *[
                _build_kpi_struct(rule)
                for rule in rules
                if rule.frame_rows == frame_rows
            ]
        )
        unpivoted = daily_kpis.select(*keys, "kpi_date", inline(kpi_structs))
        scored_dfs.append(
            rolling_zscore(
                unpivoted,
                "kpi_value",
                [*keys, "kpi"],
                frame_rows=frame_rows,
                threshold=col("threshold"),
            )
        )
    return union_all(*scored_dfs)


def _build_kpi_struct(rule: DriftRule) -> Column:
    has_direction = rule.watch != AlertMode.ANY_AS_SPIKE
    average = col(f"{rule.column}_{BASELINE_ROWS}d_avg") if has_direction else lit(None)
    return struct(
        lit(rule.kpi).alias("kpi"),
        col(rule.column).cast("double").alias("kpi_value"),
        average.cast("double").alias("average"),
        lit(float(rule.threshold)).alias("threshold"),
        lit(rule.high_above).cast("double").alias("high_above"),
        lit(AlertMode(rule.watch).value).alias("watch"),
        lit(rule.digits).alias("digits"),
    )


def warehouse_alerts(
    warehouse_kpis: DataFrame, rule: DriftRule = INVENTORY_RULE
) -> DataFrame:
    """Apply the inventory rule per warehouse and include the snapshot count with each alert."""
    scored = rolling_zscore(
        warehouse_kpis,
        rule.column,
        ["warehouse_clean"],
        frame_rows=rule.frame_rows,
        threshold=rule.threshold,
    )
    return scored.where("is_drift").select(
        "warehouse_clean",
        col("kpi_date").alias("alert_date"),
        "snapshots",
        round_half_even(rule.column, rule.digits).alias("kpi_value"),
        round_half_even("z_score", 2).alias("z_score"),
    )


def supplier_alerts(
    supplier_kpis: DataFrame, threshold: float = DRIFT_THRESHOLD
) -> DataFrame:
    """Detect drift in each supplier's weekly revenue, units and average unit price."""
    metrics = supplier_kpis.unpivot(
        ["supplier_clean", "year_week"],
        ["revenue", "units", "avg_unit_price"],
        "metric",
        "metric_value",
    )
    # Allow for floating-point error: the mean of a constant price varies slightly with the number of lines.
    scored = rolling_zscore(
        metrics,
        "metric_value",
        ["supplier_clean", "metric"],
        "year_week",
        threshold=threshold,
        flat_within=1e-9,
    )
    return scored.where("is_drift").select(
        *metrics.columns, "z_score", alert_direction(col("z_score") < 0)
    )


def daily_demand(sales: DataFrame) -> DataFrame:
    """Aggregate units sold by product and day, omitting days without sales."""
    sold_lines = sales.where(col("quantity") > 0)
    return group_by_day(sold_lines, "sale_date", ["stock_code"]).agg(
        *sales_measures("units_sold")
    )


def sku_demand_alerts(
    sales: DataFrame, threshold: float = DRIFT_THRESHOLD
) -> DataFrame:
    """Detect spikes and drops in each product's daily units sold, relative to its recent days with sales."""
    scored = rolling_zscore(
        daily_demand(sales), "units_sold", ["stock_code"], threshold=threshold
    )
    return scored.where("is_drift").select(
        "stock_code",
        col("kpi_date").alias("alert_date"),
        "units_sold",
        "z_score",
        alert_direction(col("z_score") < 0),
    )


def threshold_sweep(
    daily_kpis: DataFrame,
    column: str,
    key: str,
    frame_sizes: Sequence[int] = SWEEP_FRAMES,
    threshold_tenths: Sequence[int] = SWEEP_THRESHOLD_TENTHS,
) -> DataFrame:
    """Count scored rows, alerts and alerted series for each combination of frame size and threshold."""
    for size in frame_sizes:
        daily_kpis = rolling_zscore(
            daily_kpis, column, [key], frame_rows=size
        ).withColumnRenamed("z_score", f"z_{size}")
    zscore_structs = [
        struct(lit(size).alias("frame_rows"), col(f"z_{size}").alias("z"))
        for size in frame_sizes
    ]
    should_alert = F.abs("z") > col("threshold_tenths") / 10
    return (
        with_blank_row(daily_kpis)
        .select(key, inline(array(*zscore_structs)))
        .withColumn("threshold_tenths", explode(lit(list(threshold_tenths))))
        .groupBy("frame_rows", "threshold_tenths")
        .agg(
            count("z").alias("scored_rows"),
            count_if(should_alert).alias("alert_count"),
            count_distinct(when(should_alert, col(key))).alias("series_alerted"),
        )
    )
