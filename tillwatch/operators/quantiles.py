"""Exact quantiles and cumulative thresholds for columns too large to sort in one task."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    floor,
    lit,
    log1p,
    signum,
)

# Values share a bucket when their logarithms match to about five decimal places.
_BUCKETS_PER_LOG_UNIT = 100_000


def find_cumulative_crossing(
    histogram: DataFrame,
    order: Column,
    measures: Sequence[str],
    crosses: Column,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Find the rows where a running total crosses a threshold, without sorting an entire group.

    ``histogram`` has one row per group and value of ``order``, with additive ``measures``. Each measure
    ``m`` gets ``m_before``, its sum over the preceding rows, and ``m_total``. The ``crosses`` predicate uses
    these three columns and must be true for a contiguous range of rows whenever it is true for any row in it.
    It is evaluated on narrow value buckets first, so only the one or two buckets at the threshold are sorted.
    """
    bucketed = histogram.withColumn(
        "_bucket", floor(signum(order) * log1p(F.abs(order)) * _BUCKETS_PER_LOG_UNIT)
    )
    group_window = Window.partitionBy(*keys)
    candidate_buckets = (
        bucketed.groupBy(*keys, "_bucket")
        .agg(*[F.sum(name).alias(name) for name in measures])
        .withColumns(
            {
                f"{name}_before": _exclusive_running_sum(
                    name, group_window.orderBy("_bucket")
                )
                for name in measures
            }
            | {f"{name}_total": F.sum(name).over(group_window) for name in measures}
        )
        .where(crosses)
        .drop(*measures)
    )
    bucket_window = Window.partitionBy(*keys, "_bucket").orderBy(order)
    return (
        bucketed.join(
            candidate_buckets if keys else broadcast(candidate_buckets),
            [*keys, "_bucket"],
        )
        .withColumns(
            {
                f"{name}_before": col(f"{name}_before")
                + _exclusive_running_sum(name, bucket_window)
                for name in measures
            }
        )
        .where(crosses)
        .drop("_bucket")
    )


def _exclusive_running_sum(measure: str, window: WindowSpec) -> Column:
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(measure).over(preceding_window), lit(0))


def exact_quantile(
    df: DataFrame, column: str, probability: float, keys: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group with the linearly interpolated ``quantile`` of the non-null values.

    Spark's ``percentile`` collects every distinct value of a group in one task, and ``percentile_approx``
    does not interpolate. Without keys there is always one row, whose quantile is null if there are no values.
    """
    value = col(column)
    # Use decimal arithmetic to avoid floating-point error, so a position such as 0.95 * 60 is an exact integer.
    position = lit(Decimal(f"{probability:.12f}")) * (col("count_total") - 1)
    first_index = col("count_before")
    last_index = col("count_before") + col("count") - 1
    bounding_values = find_cumulative_crossing(
        df.where(value.isNotNull()).groupBy(*keys, column).count(),
        order=value,
        measures=["count"],
        crosses=(first_index <= ceil(position)) & (last_index >= floor(position)),
        keys=keys,
    )
    fraction = F.max((position % 1).cast("double"))
    lower, upper = F.min(value), F.max(value)
    return bounding_values.groupBy(*keys).agg(
        (lower + fraction * (upper - lower)).alias("quantile")
    )
