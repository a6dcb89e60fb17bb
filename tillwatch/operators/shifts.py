"""Level shift detection and robust baselines, for changes that a rolling baseline absorbs or is skewed by.

These algorithms are sequential or iterate until convergence, so each needs a whole series at a time. The
input is already aggregated to one row per series and day, and separate series are processed in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    collect_list,
    concat,
    count,
    greatest,
    inline,
    lit,
    pandas_udf,
    sort_array,
    stddev_samp,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import StructType

from tillwatch.operators.drift import alert_direction
from tillwatch.operators.series import DRIFT_THRESHOLD, FRAME_MIN_VALUES, FRAME_ROWS
from tillwatch.session import register_modules_by_value

register_modules_by_value(__name__)


def cusum_alerts(
    daily: DataFrame,
    column: str,
    keys: Sequence[str] = (),
    slack: float = 0.5,
    threshold: float = 5.0,
    min_rows: int = FRAME_MIN_VALUES,
) -> DataFrame:
    """Return alerts from Page's two-sided CUSUM, resetting both sums to 0 after each alert.

    Values are standardised over their whole series. Each sum accumulates the excess beyond ``slack``
    standard deviations on its side of the mean, and raises an alert when it exceeds ``threshold``.
    """
    window = Window.partitionBy(*keys)
    z_score = try_divide(
        col(column) - avg(column).over(window), stddev_samp(column).over(window)
    )
    histories = (
        daily.withColumn("z", when(count(column).over(window) >= min_rows, z_score))
        .where(col("z").isNotNull())
        .select(
            *keys,
            struct("kpi_date", col(column).cast("double").alias("value"), "z").alias(
                "day"
            ),
        )
        .groupBy(*keys)
        .agg(sort_array(collect_list("day")).alias("days"))
    )

    def build_state(
        upper: Column | float, lower: Column | float, alerts: Column
    ) -> Column:
        return struct(
            lit(upper).alias("upper"), lit(lower).alias("lower"), alerts.alias("alarms")
        )

    def update_state(state: Column, day: Column) -> Column:
        upper = greatest(state["upper"] + day["z"] - slack, lit(0.0))
        lower = greatest(state["lower"] - day["z"] - slack, lit(0.0))
        cusum = greatest(upper, lower)
        alert = struct(
            day["kpi_date"].alias("alert_date"),
            alert_direction(lower > upper),
            cusum.alias("cusum"),
            day["value"].alias("value"),
        )
        reset_state = build_state(0.0, 0.0, concat(state["alarms"], array(alert)))
        return when(cusum > threshold, reset_state).otherwise(
            build_state(upper, lower, state["alarms"])
        )

    empty_alerts = array().cast(
        "array<struct<alert_date: date, direction: string, cusum: double, value: double>>"
    )
    alerts = aggregate("days", build_state(0.0, 0.0, empty_alerts), update_state)[
        "alarms"
    ]
    return histories.select(*keys, inline(alerts)).withColumnRenamed("value", column)


def detect_change_points(
    daily: DataFrame,
    column: str,
    keys: Sequence[str] = (),
    min_rows: int = FRAME_ROWS,
    penalty: float = 3.0,
) -> DataFrame:
    """Split each series into stable segments by binary segmentation, and return their date ranges and means.

    A split must leave at least ``min_rows`` rows on each side, and reduce the squared error by more than
    ``penalty`` times the series' variance times the logarithm of its length.
    """
    points = daily.select(*keys, "kpi_date", column).where(col(column).isNotNull())

    def assign_segment_ids(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("kpi_date")
        change_points = _find_change_point_indices(
            series[column].to_numpy(np.float64), min_rows, penalty
        )
        return series.assign(
            stretch=np.searchsorted(change_points, np.arange(len(series)), side="right")
        )

    return (
        points.groupBy(*keys)
        .applyInPandas(
            assign_segment_ids, StructType(list(points.schema)).add("stretch", "long")
        )
        .groupBy(*keys, "stretch")
        .agg(
            F.min("kpi_date").alias("start_date"),
            F.max("kpi_date").alias("end_date"),
            count("*").alias("day_count"),
            avg(column).alias(f"mean_{column}"),
        )
        .drop("stretch")
    )


def _find_change_point_indices(
    values: np.ndarray, min_rows: int, penalty: float
) -> list[int]:
    """Return the sorted indices at which a new segment starts."""
    if np.ptp(values) == 0:
        return []
    min_gain = penalty * values.var(ddof=1) * np.log(len(values))
    change_points, pending = [], [(0, len(values))]
    while pending:
        start, end = pending.pop()
        length = end - start
        left_sizes = np.arange(min_rows, length - min_rows + 1)
        if not len(left_sizes):
            continue
        left_residual_sums = np.cumsum(values[start:end] - values[start:end].mean())[
            left_sizes - 1
        ]
        gains = left_residual_sums**2 * length / (left_sizes * (length - left_sizes))
        if gains.max() > min_gain:
            split_index = start + int(left_sizes[gains.argmax()])
            change_points.append(split_index)
            pending += [(start, split_index), (split_index, end)]
    return sorted(change_points)


def clipped_baselines(
    daily: DataFrame,
    column: str,
    keys: Sequence[str] = (),
    num_std: float = DRIFT_THRESHOLD,
    min_rows: int = FRAME_MIN_VALUES,
) -> DataFrame:
    """Compute each series' sigma-clipped mean and standard deviation, so that one spike cannot mask another.

    Days more than ``num_std`` standard deviations from the mean are removed iteratively until no outliers remain.
    The result also includes the total and retained day counts, and the number of iterations that removed a day.
    """
    if num_std < 1:
        raise ValueError("Clipping at less than one deviation could remove every day.")

    @pandas_udf("kept_days bigint, rounds int, mean double, std double")
    def sigma_clip_udf(histories: pd.Series) -> pd.DataFrame:
        return _sigma_clip(histories, num_std)

    return (
        daily.groupBy(*keys)
        .agg(
            count(column).alias("day_count"),
            sort_array(collect_list(column)).alias("history"),
        )
        .where(col("day_count") >= min_rows)
        .select(*keys, "day_count", sigma_clip_udf("history").alias("clipped"))
        .select(*keys, "day_count", "clipped.*")
    )


def _sigma_clip(histories: pd.Series, num_std: float) -> pd.DataFrame:
    """Apply vectorised sigma clipping to a batch; ``series_ids`` maps each remaining value to its series."""
    values = np.concatenate(histories.to_list()).astype(np.float64)
    series_ids = np.repeat(np.arange(len(histories)), histories.map(len))
    iterations = np.zeros(len(histories), dtype=np.int32)
    while True:
        counts = np.bincount(series_ids)
        mean = np.bincount(series_ids, values) / counts
        abs_deviation = np.abs(values - mean[series_ids])
        std = np.sqrt(
            np.bincount(series_ids, abs_deviation**2) / np.maximum(counts - 1, 1)
        )
        is_outlier = abs_deviation > num_std * std[series_ids]
        if not is_outlier.any():
            return pd.DataFrame(
                {"kept_days": counts, "rounds": iterations, "mean": mean, "std": std}
            )
        iterations[np.unique(series_ids[is_outlier])] += 1
        values = values[~is_outlier]
        series_ids = series_ids[~is_outlier]
