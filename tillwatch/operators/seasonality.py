"""Trend, weekday, seasonal and holiday models for detecting anomalies that calendar effects do not explain."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    cos,
    count,
    datediff,
    inline,
    isnull,
    last,
    lit,
    mode,
    sin,
    stddev_samp,
    struct,
    try_divide,
    unix_date,
    when,
)
from pyspark.sql.types import StructType

from tillwatch.functions.aggregates import stable_sum
from tillwatch.functions.numbers import snap_to_zero
from tillwatch.operators.breakdowns import segment_totals
from tillwatch.operators.cleaning import normalize_text
from tillwatch.operators.costing import CostedSales, rollup_measures
from tillwatch.operators.drift import alert_direction
from tillwatch.operators.kpis import product_refunds
from tillwatch.operators.reshape import union_all
from tillwatch.operators.series import group_by_series, series_window
from tillwatch.session import register_modules_by_value
from tillwatch.sources.scratch import materialize

register_modules_by_value(__name__)

SEGMENT_KEYS = ("dimension", "segment", "metric")
SEGMENT_METRICS = ("gross_revenue", "profit", "refund_amount")

_REFUND_METRIC = "refund_amount"
_BAND_COLUMNS = ("forecast", "band_low", "band_high")
_DAYS_PER_YEAR = 365.25
_FLOAT_TOLERANCE = 1e-6


def fit_weekday_model(
    daily: DataFrame,
    column: str,
    keys: Sequence[str] = (),
    z_threshold: float = 2.5,
    min_rows: int = 31,
) -> DataFrame:
    """Fit a linear trend with one intercept per weekday to each series, and flag days with outlying residuals.

    The least-squares slope equals that of regressing values on dates after centering both within each
    weekday (Frisch-Waugh-Lovell), so window averages give the exact fit without matrix operations.
    """
    per_series = Window.partitionBy(*keys)
    per_weekday = Window.partitionBy(*keys, F.weekday("kpi_date"))
    day = unix_date("kpi_date")
    value = col(column)
    x = col("centred_day")
    y = col("centred_value")
    slope = coalesce(
        try_divide(F.sum(x * y).over(per_series), F.sum(x * x).over(per_series)),
        lit(0.0),
    )
    return (
        daily.select(
            *keys, "kpi_date", column, count(column).over(per_series).alias("rows")
        )
        .where((col("rows") >= min_rows) & value.isNotNull())
        .withColumn("centred_day", day - avg(day).over(per_weekday))
        .withColumn("centred_value", value - avg(value).over(per_weekday))
        .withColumn("residual", y - slope * x)
        .withColumn("residual", snap_to_zero("residual", _FLOAT_TOLERANCE))
        .select(
            *keys,
            "kpi_date",
            column,
            (value - col("residual")).alias(f"expected_{column}"),
            "residual",
            (
                F.abs("residual")
                > stddev_samp("residual").over(per_series) * z_threshold
            ).alias("is_outlier"),
        )
    )


@dataclass(frozen=True)
class ForecastSettings:
    """Settings for the forecast model and its prediction band.

    The level is the mean of the last ``level_rows`` values. Each band limit is estimated separately from the ``tail``
    quantile of the last ``error_rows`` errors (at least ``min_errors`` are required), then scaled to ``band_width``
    standard deviations assuming that side is normal. Monetary values are power-transformed with ``money_power``, so a
    drop to one fifth is about as significant as a threefold rise. ``holidays`` extends the holiday calendar.
    """

    level_rows: int = 18
    yearly_waves: int = 3
    shrinkage: float = 3.0
    band_width: float = 3.0
    tail: float = 0.05
    error_rows: int = 150
    min_errors: int = 21
    money_power: float = 0.25
    holidays: tuple[date, ...] = ()


def segment_series(costed: CostedSales, returns: DataFrame) -> DataFrame:
    """Return daily revenue, profit and refunds for each country and supplier, in long format.

    Starting at its first sale or refund, a segment has a value for every trading day, so an outage appears as 0
    rather than a missing row. Refunds are also paid on non-trading days, so refund series include those days too.
    """
    dimensions = {"country": "country", "supplier": "supplier_clean"}
    daily_sales = costed.daily(
        list(dimensions.values()),
        "gross_revenue",
        "net_revenue",
        "total_cost",
        "line_count",
    )
    cells = union_all(daily_sales, product_refunds(returns, costed.products))
    measures = [
        *rollup_measures("gross_revenue", "profit", "line_count"),
        stable_sum(_REFUND_METRIC).alias(_REFUND_METRIC),
    ]
    totals = materialize(segment_totals(cells, "kpi_date", *measures, **dimensions))
    days = totals.groupBy("kpi_date").agg((F.max("line_count") > 0).alias("traded"))
    # Collect a single array for the whole shop; its size is bounded by the number of calendar days.
    calendar = days.agg(collect_list(struct("kpi_date", "traded"))).scalar()
    return (
        totals.groupBy("dimension", "segment")
        .agg(F.min("kpi_date").alias("first_date"))
        .withColumn("calendar", calendar)
        .select("dimension", "segment", "first_date", inline("calendar"))
        .where(col("kpi_date") >= col("first_date"))
        .join(totals, ["dimension", "segment", "kpi_date"], "left")
        .fillna(0.0, list(SEGMENT_METRICS))
        .unpivot(
            ["dimension", "segment", "kpi_date", "traded"],
            list(SEGMENT_METRICS),
            "metric",
            "metric_value",
        )
        .where(col("traded") | (col("metric") == _REFUND_METRIC))
        .drop("traded")
    )


def segment_forecasts(
    series: DataFrame,
    holidays: DataFrame,
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Run :func:`seasonal_forecasts` on :func:`segment_series` output, using scheduled ``holidays`` and closures.

    A holiday with a null country applies to every segment; otherwise it applies only to that country.
    """
    holiday_dates = normalize_text(holidays, "country").withColumnRenamed(
        "holiday_date", "kpi_date"
    )
    holidays_by_day = holiday_dates.groupBy("kpi_date").agg(
        bool_or(isnull("country")).alias("everywhere"),
        collect_set("country").alias("countries"),
    )
    in_country = (col("dimension") == "country") & array_contains(
        "countries", col("segment")
    )
    flagged = series.join(holidays_by_day, "kpi_date", "left").withColumn(
        "is_holiday", col("everywhere") | in_country
    )
    closures = holiday_dates.where("shop_closed").select("kpi_date")
    trading_days = series.where(col("metric") != _REFUND_METRIC).select("kpi_date")
    calendar = calendar_features(
        series.select("kpi_date"), trading_days, closures, settings
    )
    flagged = flagged.withColumn("is_amount", col("metric") != "profit")
    return seasonal_forecasts(
        flagged, "metric_value", SEGMENT_KEYS, settings, calendar, settings.money_power
    )


def calendar_features(
    days: DataFrame,
    trading_days: DataFrame,
    closures: DataFrame,
    settings: ForecastSettings,
) -> DataFrame:
    """Build a ``calendar`` array of features known in advance for each ``kpi_date`` in ``days``.

    The features are the one-hot weekday, yearly Fourier terms, a planned-closure flag, and flags for the days just
    before and after a closure (a longer trading gap than usually follows that weekday). The gap after the
    latest day has not been observed yet, so it is derived from the planned ``closures``.
    """
    day = col("kpi_date")
    traded = col("traded")
    closed = col("closed")
    sources = {"wanted": days, "traded": trading_days, "closed": closures}
    all_dates = union_all(
        *[table.select(day, lit(True).alias(name)) for name, table in sources.items()]
    )
    following_days = Window.orderBy(day.desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_days = series_window().rowsBetween(Window.unboundedPreceding, -1)
    typical_gap = mode(when(traded, col("to_trade")), deterministic=True).over(
        Window.partitionBy(F.weekday(day))
    )
    before_closure = coalesce(
        col("to_trade") > typical_gap, col("to_closure") <= typical_gap, lit(False)
    )
    flagged = (
        all_dates.groupBy(day)
        .agg(*[(count(name) > 0).alias(name) for name in sources])
        .withColumn(
            "to_trade", datediff(F.min(when(traded, day)).over(following_days), day)
        )
        .withColumn(
            "to_closure", datediff(F.min(when(closed, day)).over(following_days), day)
        )
        .withColumn("before_closure", when(traded, before_closure))
        .withColumn(
            "after_closure",
            traded & last("before_closure", ignorenulls=True).over(preceding_days),
        )
        .fillna(False)
    )
    year_angle = unix_date(day) * (2 * math.pi / _DAYS_PER_YEAR)
    features: list[Column] = [
        *[F.weekday(day) == weekday for weekday in range(7)],
        *[
            trig_fn(year_angle * harmonic)
            for harmonic in range(1, settings.yearly_waves + 1)
            for trig_fn in (sin, cos)
        ],
        closed,
        col("before_closure"),
        col("after_closure"),
    ]
    return flagged.where("wanted").select(
        day, array(*[feature.cast("double") for feature in features]).alias("calendar")
    )


def seasonal_forecasts(
    daily: DataFrame,
    column: str,
    keys: Sequence[str] = (),
    settings: ForecastSettings = ForecastSettings(),
    calendar: DataFrame | None = None,
    power: float = 1.0,
) -> DataFrame:
    """Compute daily one-step-ahead forecasts with prediction bands, and flag values outside their band.

    A forecast is the series' recent level plus a calendar effect from a ridge regression that is refit
    for each day. No value is used in its own forecast or band. The warm-up weeks of a series produce no rows.

    Values are modeled after a signed ``power`` transform. ``daily`` may include the flags ``is_holiday`` and ``is_amount``
    (for values expected to be non-negative). If ``calendar`` is omitted, the dates in ``daily`` are the trading days.
    """

    def get_flag(name: str) -> Column:
        return col(name).eqNullSafe(True) if name in daily.columns else lit(False)

    is_holiday = get_flag("is_holiday") | col("kpi_date").isin(list(settings.holidays))
    flags = is_holiday.alias("is_holiday"), get_flag("is_amount").alias("is_amount")
    observations = materialize(
        daily.select(*keys, "kpi_date", column, *flags).where(col(column).isNotNull())
    )
    if calendar is None:
        calendar = calendar_features(
            observations, observations, observations.limit(0), settings
        )

    def forecast_series(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("kpi_date")
        features = np.column_stack(
            [np.stack(series.pop("calendar").to_list()), series.pop("is_holiday")]
        )
        lower_bound = np.where(series.pop("is_amount"), 0.0, -np.inf)
        band = _forecast_band(
            _signed_power(series[column].to_numpy(np.float64), power),
            features,
            settings,
        )
        return series.assign(
            **dict(
                zip(
                    _BAND_COLUMNS,
                    np.maximum(_signed_power(band, 1 / power), lower_bound),
                )
            )
        )

    value = col(column)
    schema = StructType(list(observations.drop("is_holiday", "is_amount").schema))
    for name in _BAND_COLUMNS:
        schema.add(name, "double")
    return (
        group_by_series(observations.join(broadcast(calendar), "kpi_date"), keys)
        .applyInPandas(forecast_series, schema)
        .dropna(subset=list(_BAND_COLUMNS))
        .withColumn(
            "is_outside",
            ~value.between(
                col("band_low") - _FLOAT_TOLERANCE, col("band_high") + _FLOAT_TOLERANCE
            ),
        )
    )


def _signed_power(values: np.ndarray, power: float) -> np.ndarray:
    return np.sign(values) * np.abs(values) ** power


def _forecast_band(
    values: np.ndarray, features: np.ndarray, settings: ForecastSettings
) -> np.ndarray:
    """Return one row per ``_BAND_COLUMNS`` entry. Quantiles keep a few bulk orders or outages from widening the band for months."""
    forecast = _forecast_one_step_ahead(values, features, settings)
    errors = (
        pd.Series(values - forecast)
        .shift()
        .rolling(settings.error_rows, min_periods=settings.min_errors)
    )
    scale = settings.band_width / NormalDist().inv_cdf(1 - settings.tail)
    lower_quantile = errors.quantile(settings.tail, interpolation="lower").clip(upper=0)
    upper_quantile = errors.quantile(1 - settings.tail, interpolation="higher").clip(
        lower=0
    )
    return np.stack(
        [forecast, forecast + scale * lower_quantile, forecast + scale * upper_quantile]
    )


def _forecast_one_step_ahead(
    values: np.ndarray, features: np.ndarray, settings: ForecastSettings
) -> np.ndarray:
    """Forecast by ridge regression of values on calendar features, both centered on their trailing means.

    Cumulative sums of the normal equations give each day an expanding-window fit on the preceding days.
    """
    observed = pd.DataFrame(np.column_stack([values, features]))
    trailing_means = observed.rolling(settings.level_rows, min_periods=1).mean().shift()
    centered = (observed - trailing_means).fillna(0.0).to_numpy()
    y, x = centered[:, :1], centered[:, 1:]
    gram = np.cumsum(
        x[:, :, None] * x[:, None, :], axis=0
    ) + settings.shrinkage * np.eye(x.shape[1])
    weights = np.linalg.solve(gram, np.cumsum(x * y, axis=0)[:, :, None])[:, :, 0]
    calendar_effect = np.concatenate([[0.0], (x[1:] * weights[:-1]).sum(axis=1)])
    return trailing_means[0].to_numpy() + calendar_effect


def forecast_alerts(forecasts: DataFrame, column: str) -> DataFrame:
    """Return the :func:`seasonal_forecasts` rows outside their prediction band, with the alert direction."""
    outliers = (
        forecasts.where("is_outside")
        .drop("is_outside")
        .withColumnRenamed("kpi_date", "alert_date")
    )
    return outliers.select("*", alert_direction(col(column) < col("forecast")))
