"""Build, order, deduplicate, compare and correlate alerts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_position,
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    datediff,
    flatten,
    isnull,
    lag,
    lit,
    nullif,
    row_number,
    sort_array,
    struct,
    unix_date,
    when,
)

from tillwatch.operators import drift
from tillwatch.operators.anomalies import MULTI_KPI, multi_kpi_alerts
from tillwatch.operators.drift import DriftRule, zscore_alerts
from tillwatch.operators.forest import ForestSettings
from tillwatch.operators.lookback import RECENT_PERIOD
from tillwatch.operators.reshape import union_all

KPI_ORDER = (
    drift.PROFIT_RULE.kpi,
    drift.CONVERSION_RULE.kpi,
    drift.REFUND_RULE.kpi,
    drift.INVENTORY_RULE.kpi,
    MULTI_KPI,
)


def report_order() -> list[Column]:
    """Return the sort order for reports: date, severity (Medium before High), then KPI with unknown KPIs last."""
    kpi_rank = nullif(array_position(lit(list(KPI_ORDER)), col("kpi")), lit(0))
    return [
        col("alert_date"),
        col("severity").desc(),
        kpi_rank.asc_nulls_last(),
        col("kpi"),
    ]


def number_alerts(alerts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add ``alert_no``, the row number within each series in report order. Expects one alert per date and KPI."""
    return alerts.withColumn(
        "alert_no",
        row_number()
        .over(Window.partitionBy(*keys).orderBy(*report_order()))
        .cast("bigint"),
    )


def drift_alerts(
    daily_kpis: DataFrame,
    inventory_kpis: DataFrame,
    daily_rules: Sequence[DriftRule] = drift.DAILY_RULES,
    inventory_rule: DriftRule = drift.INVENTORY_RULE,
    forest_settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Combine alerts from the four z-score rules and the isolation forest, numbered in report order."""
    return number_alerts(
        zscore_alerts(daily_kpis, daily_rules)
        .unionByName(zscore_alerts(inventory_kpis, [inventory_rule]))
        .unionByName(multi_kpi_alerts(daily_kpis, forest_settings))
    )


def dedupe_alerts(alerts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Deduplicate alerts by date and KPI, counting occurrences and keeping the first severity in report order."""
    return alerts.groupBy(*keys, "alert_date", "kpi").agg(
        F.max("severity").alias("severity"), count("*").alias("request_count")
    )


def diff_alerts(
    saved_alerts: DataFrame, detected_alerts: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Label each alert in either table as ``raised``, ``withdrawn`` or ``kept``, with its old and new values."""
    join_keys = [*keys, "alert_date", "kpi"]

    def nest_values(alerts: DataFrame, alias: str) -> DataFrame:
        return alerts.select(*join_keys, struct("kpi_value", "severity").alias(alias))

    revision = (
        when(isnull("old"), "raised").when(isnull("new"), "withdrawn").otherwise("kept")
    )
    return (
        nest_values(saved_alerts, "old")
        .join(nest_values(detected_alerts, "new"), join_keys, "full")
        .select(
            *join_keys,
            revision.alias("revision"),
            col("old.kpi_value").alias("old_kpi_value"),
            col("new.kpi_value").alias("new_kpi_value"),
            col("old.severity").alias("old_severity"),
            col("new.severity").alias("new_severity"),
        )
    )


def alert_incidents(
    alerts: DataFrame, keys: Sequence[str] = (), max_gap_days: int = 2
) -> DataFrame:
    """Group each series' alerts into incidents, starting a new one when the gap exceeds ``max_gap_days``.

    One event often triggers alerts for several KPIs over several days, and such incidents should be triaged first.
    """
    date_window = Window.partitionBy(*keys).orderBy("alert_date")
    is_new_incident = (
        datediff("alert_date", lag("alert_date").over(date_window)) > max_gap_days
    )
    return (
        alerts.withColumn("starts_anew", is_new_incident)
        .withColumn("incident", count_if("starts_anew").over(date_window))
        .groupBy(*keys, "incident")
        .agg(
            F.min("alert_date").alias("start_date"),
            F.max("alert_date").alias("end_date"),
            count("*").alias("alert_count"),
            count_if(col("severity") == "High").alias("high_count"),
            array_join(sort_array(collect_set("kpi")), ", ").alias("kpis"),
        )
        .drop("incident")
    )


def shop_incidents(alerts: DataFrame, daily_kpis: DataFrame) -> DataFrame:
    """Return each date with shop-wide alerts, the KPIs that fired on it, and the incident it belongs to.

    An incident ends at the first trading day in ``daily_kpis`` with no alerts, so non-trading days never split one.
    """

    def format_kpis(kpis: Column) -> Column:
        return array_join(array_intersect(lit(list(KPI_ORDER)), kpis), ",")

    by_date = union_all(
        alerts, daily_kpis.select(col("kpi_date").alias("alert_date"))
    ).groupBy("alert_date")
    has_no_alerts = col("alert_count") == 0
    incident_window = Window.partitionBy("quiet_days_before")
    return (
        by_date.agg(
            count("kpi").alias("alert_count"),
            collect_set("kpi").alias("fired"),
            when(bool_or(col("severity") == "High"), "High")
            .otherwise("Medium")
            .alias("severity"),
        )
        .withColumn(
            "quiet_days_before",
            count_if(has_no_alerts).over(Window.orderBy("alert_date")),
        )
        .where(~has_no_alerts)
        .select(
            "alert_date",
            "alert_count",
            format_kpis(col("fired")).alias("kpis"),
            "severity",
            F.min("alert_date").over(incident_window).alias("incident_start"),
            F.max("alert_date").over(incident_window).alias("incident_end"),
            format_kpis(flatten(collect_list("fired").over(incident_window))).alias(
                "incident_kpis"
            ),
        )
    )


def profit_drops_after_refund_spikes(
    alerts: DataFrame,
    keys: Sequence[str] = (),
    lookback_days: int = RECENT_PERIOD.first,
) -> DataFrame:
    """Return each profit drop with the number of refund spikes in its lookback window and the latest such spike.

    Drops and spikes are in the same table, so a range window over calendar days avoids a range join.
    """
    is_spike = col("kpi") == drift.REFUND_RULE.kpi
    is_drop = (col("kpi") == drift.PROFIT_RULE.kpi) & (col("direction") == "Drop")
    lookback_window = (
        Window.partitionBy(*keys)
        .orderBy(unix_date("alert_date"))
        .rangeBetween(-lookback_days, 0)
    )
    spike = when(is_spike, struct("alert_date", "severity"))
    return (
        alerts.withColumns(
            {
                "spike_count": count(spike).over(lookback_window),
                "latest": F.max(spike).over(lookback_window),
            }
        )
        .where(is_drop)
        .select(
            *keys,
            "alert_date",
            col("z_score").alias("profit_z_score"),
            "spike_count",
            col("latest.alert_date").alias("spike_date"),
            col("latest.severity").alias("spike_severity"),
            datediff("alert_date", "latest.alert_date").alias("days_since_spike"),
        )
    )
