"""Gap filling, rolling baselines and z-scores of time series.

Window frames are row-based, not date-based: days when the shop was closed have no row and do not count toward a frame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    first,
    last,
    lit,
    stddev_samp,
    try_divide,
    when,
)

from tillwatch.session import get_shuffle_partitions

BASELINE_ROWS = 7
BASELINE_MIN_VALUES = 3
FRAME_ROWS = 14
FRAME_MIN_VALUES = 7
DRIFT_THRESHOLD = 2.5


def series_window(keys: Sequence[str] = (), order: str = "kpi_date") -> WindowSpec:
    """Return a window partitioned by ``keys`` and sorted ascending by ``order``."""
    return Window.partitionBy(*keys).orderBy(order)


def group_by_series(rows: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group rows so that a Python model can be applied to each series.

    The work is compute-heavy relative to its data size, so the partition count is set explicitly to keep Spark
    from coalescing small partitions.
    """
    if keys:
        rows = rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)
    return rows.groupBy(*keys)


def forward_fill(column: str, window: WindowSpec) -> Column:
    """Return the column's latest non-null value up to and including the current row."""
    return last(column, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )


def fill_gaps(
    rows: DataFrame, columns: Sequence[str], order: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Forward-fill nulls with no lookback limit, and backfill leading nulls from the first non-null value."""
    window = series_window(keys, order)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return rows.withColumns(
        {
            column: coalesce(
                forward_fill(column, window),
                first(column, ignorenulls=True).over(full_frame),
            )
            for column in columns
        }
    )


def rolling_baselines(
    rows: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = (),
    order: str = "kpi_date",
    frame_rows: int = BASELINE_ROWS,
    min_values: int = BASELINE_MIN_VALUES,
) -> DataFrame:
    """Add each column's trailing mean and sample standard deviation, e.g. ``profit_7d_avg`` and ``profit_7d_std``.

    Both are null when the frame contains fewer than ``min_values`` non-null values.
    """
    frame = series_window(keys, order).rowsBetween(1 - frame_rows, 0)
    baselines = {}
    for column in columns:
        mean, stddev = _frame_statistics(column, frame, min_values)
        baselines |= {
            f"{column}_{frame_rows}d_avg": mean,
            f"{column}_{frame_rows}d_std": stddev,
        }
    return rows.withColumns(baselines)


def rolling_zscore(
    rows: DataFrame,
    column: str,
    keys: Sequence[str] = (),
    order: str = "kpi_date",
    frame_rows: int = FRAME_ROWS,
    threshold: Column | float = DRIFT_THRESHOLD,
    min_values: int = FRAME_MIN_VALUES,
    flat_within: float = 0.0,
) -> DataFrame:
    """Add ``frame_mean``, ``frame_std``, ``z_score`` and ``is_drift`` (true when ``|z|`` exceeds ``threshold``).

    The frame ends at and includes the current row, so with n values ``|z|`` is at most ``(n - 1) / sqrt(n)``.
    The score is null if the frame has fewer than ``min_values`` values or their range is at most ``flat_within``.
    """
    frame = series_window(keys, order).rowsBetween(1 - frame_rows, 0)
    mean, stddev = _frame_statistics(column, frame, min_values)
    z_score = try_divide(col(column) - col("frame_mean"), "frame_std")
    if flat_within:
        z_score = when(
            F.max(column).over(frame) - F.min(column).over(frame) > flat_within, z_score
        )
    return (
        rows.withColumns({"frame_mean": mean, "frame_std": stddev})
        .withColumn("z_score", z_score)
        .withColumn("is_drift", coalesce(F.abs("z_score") > threshold, lit(False)))
    )


def _frame_statistics(
    column: str, frame: WindowSpec, min_values: int
) -> tuple[Column, Column]:
    has_min_values = count(column).over(frame) >= min_values
    return when(has_min_values, avg(column).over(frame)), when(
        has_min_values, stddev_samp(column).over(frame)
    )
