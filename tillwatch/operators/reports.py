"""Summary tables, extracts and chart data for stakeholders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    lit,
    percentile,
    row_number,
    stddev_samp,
)

from tillwatch.functions.aggregates import stable_sum, whole_sum
from tillwatch.functions.numbers import round_half_even
from tillwatch.operators import drift
from tillwatch.operators.alerts import report_order
from tillwatch.operators.reshape import (
    unpivot_metrics,
    numeric_columns,
    stack_tables,
    with_blank_row,
)

_ALERT_COLUMNS = (
    "alert_no",
    "alert_date",
    "kpi",
    "kpi_value",
    "z_score",
    "direction",
    "severity",
)
_CAUSE_COLUMNS = ("cause_rank", "cause", "probability", "evidence", "detail")

HEADLINE_KPIS = ("profit", "conversion_rate", "refund_rate_pct")


def describe_kpis(
    daily: DataFrame, columns: Sequence[str] | None = None, digits: int | None = None
) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and exact quartiles of each numeric column."""
    columns = list(columns or numeric_columns(daily))
    value = col("metric_value")
    quartiles = percentile(value, [0.25, 0.5, 0.75])
    statistics = {
        "mean_value": avg(value),
        "std_value": stddev_samp(value),
        "min_value": F.min(value),
        "p25": quartiles[0],
        "p50": quartiles[1],
        "p75": quartiles[2],
        "max_value": F.max(value),
    }
    if digits is not None:
        statistics = {
            name: round_half_even(statistic, digits)
            for name, statistic in statistics.items()
        }
    return (
        unpivot_metrics(with_blank_row(daily), [], columns)
        .groupBy("metric")
        .agg(
            F.count(value).alias("value_count"),
            *[statistic.alias(name) for name, statistic in statistics.items()],
        )
    )


def get_first_rows(
    df: DataFrame, order: Sequence[Column | str], count: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``count`` rows of each series in the given order, numbered by ``row_no``."""
    if not keys:
        df = df.orderBy(*order).limit(count)
    row_no = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.select(row_no.alias("row_no"), "*").where(col("row_no") <= count)


def get_latest_rows(df: DataFrame, count: int, keys: Sequence[str] = ()) -> DataFrame:
    """Return the latest ``count`` rows of each series by ``kpi_date``."""
    return get_first_rows(df, [desc("kpi_date")], count, keys).drop("row_no")


def latest_kpis(daily: DataFrame, inventory_kpis: DataFrame) -> DataFrame:
    """Return the latest 60 daily rows and 30 inventory rows in long format, labeled by summary workbook sheet."""
    sheets = {
        "Last_60_Days_KPIs": unpivot_metrics(get_latest_rows(daily, 60), ["kpi_date"]),
        "Inventory_Recent": unpivot_metrics(
            get_latest_rows(inventory_kpis, 30), ["kpi_date"]
        ),
    }
    return stack_tables(sheets, "sheet")


def preview_alerts(alerts: DataFrame, count: int = 20) -> DataFrame:
    """Return the first ``count`` alerts in report order."""
    return get_first_rows(alerts, report_order(), count)


def results_report(alerts: DataFrame, causes: DataFrame) -> DataFrame:
    """Left join numbered alerts to their ranked causes and assign ``row_no`` in report order."""
    ranked_causes = causes.select("alert_date", "kpi", *_CAUSE_COLUMNS)
    row_no = (
        row_number()
        .over(Window.orderBy("alert_no", "cause_rank"))
        .cast("bigint")
        .alias("row_no")
    )
    return alerts.join(ranked_causes, ["alert_date", "kpi"], "left").select(
        row_no, *_ALERT_COLUMNS, *_CAUSE_COLUMNS
    )


def first_causes(causes: DataFrame, count: int = 25) -> DataFrame:
    """Return the first ``count`` ranked causes in report order. The limit may truncate an alert's causes."""
    return get_first_rows(
        causes.drop("evidence", "detail"), [*report_order(), "cause_rank"], count
    )


def alert_summary(alerts: DataFrame) -> DataFrame:
    """Count alerts by KPI and severity, with subtotals labeled ``All`` and a grand total even for empty input."""
    return (
        alerts.cube("kpi", "severity")
        .count()
        .transform(with_blank_row)
        .fillna("All")
        .groupBy("kpi", "severity")
        .agg(whole_sum("count").alias("alert_count"))
    )


def top_cause_frequency(causes: DataFrame) -> DataFrame:
    """Count the alerts for which each cause ranks first, and average its probability over those alerts."""
    return (
        causes.where(col("cause_rank") == 1)
        .groupBy("cause")
        .agg(
            F.count("*").alias("alert_count"),
            (stable_sum("probability") / F.count("*")).alias("mean_probability"),
        )
    )


def profit_drift_series(daily: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return profit chart data: daily profit, its moving average and an ``is_drop`` flag for drop alerts."""
    drop_alerts = alerts.where(
        (col("kpi") == drift.PROFIT_RULE.kpi) & (col("direction") == "Drop")
    )
    return _flag_alert_days(
        daily.select("kpi_date", "profit", "profit_7d_avg"), drop_alerts, "is_drop"
    )


def conversion_refund_series(daily: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return conversion chart data: daily conversion and refund rates and an ``is_conversion_alert`` flag."""
    rates = daily.select("kpi_date", "conversion_rate", "refund_rate_pct")
    return _flag_alert_days(
        rates,
        alerts.where(col("kpi") == drift.CONVERSION_RULE.kpi),
        "is_conversion_alert",
    )


def _flag_alert_days(
    daily: DataFrame, alerts: DataFrame, flag_column: str
) -> DataFrame:
    alert_days = alerts.select(
        col("alert_date").alias("kpi_date"), lit(True).alias(flag_column)
    ).distinct()
    return daily.join(alert_days, "kpi_date", "left").fillna({flag_column: False})
