from __future__ import annotations

from dataclasses import replace
from random import Random

import numpy as np
import pandas as pd
import pytest

from tests.helpers import day, make_time_series_df, collect_tuples, values
from tillwatch.operators import alerts, drift
from tillwatch.operators.series import rolling_baselines, rolling_zscore


def collect_zscore_alerts(spark, rule, readings):
    daily_df = rolling_baselines(
        make_time_series_df(spark, rule.column, only=readings), [rule.column]
    )
    return collect_tuples(
        drift.zscore_alerts(daily_df, [rule]),
        "alert_date",
        "z_score",
        "direction",
        "severity",
    )


def test_zscores_match_pandas_and_stay_within_theoretical_bound(spark):
    rng = Random(3)
    readings = [
        None if rng.random() < 0.3 else rng.lognormvariate(0, 2) for _ in range(200)
    ]
    windows = pd.Series(readings).rolling(14, min_periods=7)
    scored_df = rolling_zscore(
        make_time_series_df(spark, "value", only=readings), "value"
    ).orderBy("kpi_date")
    zscores = np.array(values(scored_df, "z_score"), dtype=float)
    np.testing.assert_allclose(
        zscores, (pd.Series(readings) - windows.mean()) / windows.std(), rtol=1e-9
    )
    assert np.nanmax(np.abs(zscores)) <= 13 / np.sqrt(14)


@pytest.mark.parametrize("readings", [[1.0] * 5 + [99.0], [0.1] * 20])
def test_zscore_is_null_for_short_or_constant_windows(spark, readings):
    scored_df = rolling_zscore(
        make_time_series_df(spark, "value", only=readings), "value"
    )
    assert set(collect_tuples(scored_df, "z_score", "is_drift")) == {(None, False)}


def test_high_severity_profit_alert_requires_longer_window(spark):
    readings = [100.0] * 27 + [-900.0]
    assert collect_zscore_alerts(spark, drift.PROFIT_RULE, readings) == [
        (day(27), -3.47, "Drop", "Medium")
    ]
    assert collect_zscore_alerts(
        spark, replace(drift.PROFIT_RULE, frame_rows=28), readings
    ) == [(day(27), -5.1, "Drop", "High")]


def test_refund_rule_alerts_on_spikes_but_not_drops(spark):
    assert collect_zscore_alerts(spark, drift.REFUND_RULE, [5.0] * 13 + [0.0]) == []
    assert collect_zscore_alerts(spark, drift.REFUND_RULE, [5.0] * 13 + [9.0]) == [
        (day(13), 3.47, "Spike", "High")
    ]


def test_direction_defaults_to_spike_without_recent_baseline(spark):
    readings = [2.0] * 7 + [None] * 6 + [0.5]
    assert collect_zscore_alerts(spark, drift.CONVERSION_RULE, readings) == [
        (day(13), -2.47, "Spike", "Medium")
    ]


def test_inventory_alert_is_medium_spike_even_for_negative_zscore(spark):
    assert collect_zscore_alerts(spark, drift.INVENTORY_RULE, [15.0] * 12 + [5.0]) == [
        (day(12), -2.85, "Spike", "Medium")
    ]


def test_alerts_follow_report_order_and_deduplication_prefers_medium_severity(spark):
    requests = [
        (day(1), "MultiKPI_Anomaly", "High"),
        (day(1), "Basket", "High"),
        (day(1), "ConversionRate", "High"),
        (day(1), "RefundRate", "High"),
        (day(1), "RefundRate", "Medium"),
        (day(0), "profit", "High"),
    ]
    alerts_df = spark.createDataFrame(
        requests, "alert_date date, kpi string, severity string"
    )
    assert collect_tuples(
        alerts.number_alerts(alerts.dedupe_alerts(alerts_df)),
        "alert_no",
        "kpi",
        "severity",
    ) == [
        (1, "profit", "High"),
        (2, "RefundRate", "Medium"),
        (3, "ConversionRate", "High"),
        (4, "MultiKPI_Anomaly", "High"),
        (5, "Basket", "High"),
    ]
