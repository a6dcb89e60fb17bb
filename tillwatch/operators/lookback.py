"""Join alerts to the facts in their lookback periods.

A range join on dates would compare every alert with every fact. Instead, each alert is exploded into one row
per lookback day, which allows an equi-join on the date.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    date_sub,
    explode,
    lit,
    sequence,
    unix_date,
    when,
)

from tillwatch.functions.dates import is_in_epoch_days, year_month


@dataclass(frozen=True)
class Period:
    """An inclusive range of calendar days, from ``first`` to ``last`` days before an alert."""

    first: int
    last: int = 0

    @property
    def days(self) -> int:
        """The number of days in the period."""
        return self.first - self.last + 1

    def holds(self) -> Column:
        """Return a predicate that checks whether a :func:`lookback_join` row falls within the period."""
        return col("days_before").between(self.last, self.first)

    def only(self, column: str) -> Column:
        """Return the column's value for rows within the period, and null otherwise."""
        return when(self.holds(), col(column))


RECENT_PERIOD = Period(7)
BASELINE_PERIOD = Period(21, 8)
RECENT_AND_BASELINE_PERIOD = Period(BASELINE_PERIOD.first)
REFUND_PERIOD = Period(3)
ALERT_DAY = Period(0)
PRE_ALERT_PERIOD = Period(BASELINE_PERIOD.first, 1)


def explode_lookback_days(alerts: DataFrame, period: Period) -> DataFrame:
    """Explode each alert into one row per day of the period, adding ``kpi_date`` and ``days_before``."""
    days_before = explode(sequence(lit(period.last), lit(period.first)))
    exploded = alerts.withColumn("days_before", days_before)
    return exploded.withColumn("kpi_date", date_sub("alert_date", "days_before"))


def near_alerts(
    facts: DataFrame, day: str, alerts: DataFrame, period: Period
) -> DataFrame:
    """Pre-filter facts to the dates within any alert's lookback period.

    The distinct dates are bounded by the calendar regardless of the number of alerts. They are collected to the
    driver and applied as a filter, which enables file skipping: explaining today's alerts reads three weeks of sales.
    """
    exploded = explode_lookback_days(alerts.select("alert_date"), period)
    days, months = exploded.agg(
        collect_set(unix_date("kpi_date")), collect_set(year_month("kpi_date"))
    ).first()
    if not days:
        return facts.limit(0)
    filtered = facts.where(is_in_epoch_days(day, days))
    # Stored sales are partitioned by month, so this filter enables partition pruning.
    return (
        filtered.where(col("year_month").isin(months))
        if "year_month" in facts.columns
        else filtered
    )


def lookback_join(
    alerts: DataFrame,
    daily_facts: DataFrame,
    period: Period,
    keys: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Join each alert to the facts of its series whose ``kpi_date`` falls within its lookback period.

    Alerts are unique per series and date, so each fact matches at most ``period.days`` alerts. For a single
    series, the exploded alerts are bounded by the calendar and safe to broadcast. With ``how="left"``, days
    without facts are retained, so an alert with an empty period is not dropped.
    """
    lookback_days = explode_lookback_days(alerts, period)
    if how == "inner" and not keys:
        lookback_days = broadcast(lookback_days)
    return lookback_days.join(daily_facts, [*keys, "kpi_date"], how)


def lookup_alert_day(
    alerts: DataFrame,
    daily: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add ``columns`` for each alert date, plus a ``day_found`` flag to distinguish a missing day from null values."""
    lookup = daily.select(
        *keys,
        col("kpi_date").alias("alert_date"),
        *columns,
        lit(True).alias("day_found"),
    )
    return alerts.join(lookup, [*keys, "alert_date"], "left").fillna(
        {"day_found": False}
    )
