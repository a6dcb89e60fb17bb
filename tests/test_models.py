from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, lit, pmod, xxhash64

from tests.helpers import (
    assert_same_rows,
    day,
    make_time_series_df,
    collect_tuples,
    values,
)
from tillwatch.operators import seasonality, shifts
from tillwatch.operators.seasonality import ForecastSettings
from tillwatch.plans.shop import Shop
from tillwatch.queries import detection
from tillwatch.sources import schemas


def generate_noise(size, seed=11):
    return np.random.default_rng(seed).normal(size=size)


def test_cusum_resets_after_each_alert_and_skips_short_and_constant_series(spark):
    daily_df = make_time_series_df(
        spark, "profit", step=[0] * 25 + [10] * 25, short=[0, 0, 0, 99], flat=[0.1] * 40
    )
    alerts_df = shifts.cusum_alerts(daily_df, "profit", ["name"])
    assert collect_tuples(alerts_df, "name", "alert_date", "direction") == [
        ("step", day(10), "Drop"),
        ("step", day(21), "Drop"),
        ("step", day(35), "Spike"),
        ("step", day(46), "Spike"),
    ]


def test_change_points_match_injected_level_shifts(spark):
    shifted = generate_noise(150) + np.repeat([0, 20, 5], [40, 50, 60])
    daily_df = make_time_series_df(
        spark,
        "profit",
        shifted=shifted,
        steady=generate_noise(150),
        flat=[0.1] * 60,
        single=[3],
    )
    segments_df = shifts.detect_change_points(daily_df, "profit", ["name"]).select(
        "name", "start_date", "day_count"
    )
    unsplit_series = [
        ("steady", day(0), 150),
        ("flat", day(0), 60),
        ("single", day(0), 1),
    ]
    assert_same_rows(
        segments_df,
        [
            ("shifted", day(0), 40),
            ("shifted", day(40), 50),
            ("shifted", day(90), 60),
            *unsplit_series,
        ],
    )


def test_clipping_removes_outlier_masked_by_larger_outlier(spark):
    daily_df = make_time_series_df(
        spark, "units", masked=[4, 6] * 10 + [60, 5000], flat=[3] * 7, short=[1] * 6
    )
    baselines_df = shifts.clipped_baselines(daily_df, "units", ["name"]).drop("std")
    assert_same_rows(baselines_df, [("masked", 22, 20, 2, 5.0), ("flat", 7, 7, 0, 3.0)])


def test_weekday_model_matches_least_squares_fit(spark):
    offsets = np.array(
        [offset for offset in range(120) if offset % 7 != 6 and offset % 11]
    )
    profit = (
        3.0 * offsets
        + 40 * (offsets % 7)
        + generate_noise(len(offsets))
        + 30 * (offsets == 50)
    )
    profit_by_day = dict(zip(offsets, profit))
    daily_df = make_time_series_df(
        spark,
        "profit",
        long=[profit_by_day.get(offset) for offset in range(120)],
        short=generate_noise(30),
    )
    design_matrix = np.column_stack(
        [offsets, *[offsets % 7 == weekday for weekday in range(6)]]
    ).astype(float)
    fitted_df = seasonality.fit_weekday_model(daily_df, "profit", ["name"]).orderBy(
        "kpi_date"
    )
    np.testing.assert_allclose(
        values(fitted_df, "expected_profit"),
        design_matrix @ np.linalg.lstsq(design_matrix, profit)[0],
    )
    assert values(fitted_df.where("is_outlier"), "kpi_date") == [day(50)]


def test_perfect_fit_has_no_outliers(spark):
    daily_df = make_time_series_df(
        spark, "profit", exact=[0.1 * offset + offset % 7 for offset in range(60)]
    )
    assert set(
        collect_tuples(
            seasonality.fit_weekday_model(daily_df, "profit"), "residual", "is_outlier"
        )
    ) == {(0, False)}


def generate_seasonal_history():
    offsets = np.arange(700)
    return (
        500
        + 80 * (offsets % 7 == 5)
        + 100 * np.sin(offsets * 2 * np.pi / 365.25)
        + 5 * generate_noise(700)
    )


def test_forecasts_fit_seasonality_and_holidays_and_flag_residual_outliers(spark):
    history = generate_seasonal_history()
    holiday_offsets = range(10, 700, 23)
    history[holiday_offsets] += 40
    history[600] -= 60
    settings = ForecastSettings(holidays=tuple(map(day, holiday_offsets)))
    forecasts_df = seasonality.seasonal_forecasts(
        make_time_series_df(spark, "revenue", shop=history),
        "revenue",
        settings=settings,
    )
    second_year_df = forecasts_df.where(col("kpi_date") > day(365))
    assert (
        second_year_df.agg(avg(F.abs(col("revenue") - col("forecast")))).first()[0] < 6
    )
    alerts = collect_tuples(
        seasonality.forecast_alerts(second_year_df, "revenue"),
        "alert_date",
        "direction",
    )
    assert (day(600), "Drop") in alerts and len(alerts) <= 4


def test_forecasts_learn_post_closure_spike_from_history(spark):
    history = list(100 + generate_noise(500))
    for closure_offset in range(20, 480, 19):
        history[closure_offset], history[closure_offset + 1] = (
            None,
            history[closure_offset + 1] + 50,
        )
    forecasts_df = seasonality.seasonal_forecasts(
        make_time_series_df(spark, "revenue", shop=history), "revenue"
    )
    assert values(forecasts_df.where(col("kpi_date") == day(477)), "forecast") == [
        pytest.approx(150, abs=10)
    ]


def test_forecasts_have_no_lookahead_leakage(spark):
    history = generate_seasonal_history()[:120]
    modified_history = np.concatenate([history[:100], history[100:] * 3])
    forecasts_df = seasonality.seasonal_forecasts(
        make_time_series_df(spark, "revenue", a=history, b=modified_history),
        "revenue",
        ["name"],
    )
    early_df = forecasts_df.where(col("kpi_date") <= day(100)).drop(
        "revenue", "is_outside"
    )
    assert_same_rows(
        early_df.where("name = 'a'").drop("name"),
        early_df.where("name = 'b'").drop("name"),
    )


def test_out_of_sample_forecasts_cover_actuals_and_beat_naive_baseline(
    spark, medium_shop
):
    forecasts_pdf = (
        detection.seasonal_forecasts(spark, medium_shop).orderBy("kpi_date").toPandas()
    )
    assert set(forecasts_pdf["dimension"]) == {"country", "supplier"}
    assert 0 < forecasts_pdf["is_outside"].mean() < 0.05
    naive_forecast = forecasts_pdf.groupby(list(seasonality.SEGMENT_KEYS))[
        "metric_value"
    ].shift()
    model_mse, naive_mse = [
        ((forecasts_pdf["metric_value"] - prediction) ** 2).mean()
        for prediction in (forecasts_pdf["forecast"], naive_forecast)
    ]
    assert model_mse < 0.7 * naive_mse
    assert (
        detection.seasonal_forecast_alerts(spark, medium_shop).count()
        == forecasts_pdf["is_outside"].sum()
    )


@pytest.fixture(scope="module")
def shop_series(spark, medium_shop):
    shop = Shop(spark, medium_shop)
    return shop, seasonality.segment_series(shop.costed, shop.returns_clean)


def test_each_dimension_reconciles_to_total_dated_refunds(shop_series):
    shop, series_df = shop_series
    total_refunds = (
        shop.returns_clean.where(col("return_date").isNotNull())
        .agg(F.sum("refund_amount"))
        .first()[0]
    )
    totals_df = (
        series_df.where("metric = 'refund_amount'")
        .groupBy("dimension")
        .agg(F.sum("metric_value"))
    )
    assert dict(collect_tuples(totals_df)) == pytest.approx(
        {"country": total_refunds, "supplier": total_refunds}
    )


def test_both_interval_bounds_are_occasionally_breached_and_amounts_are_non_negative(
    shop_series,
):
    shop, series_df = shop_series
    forecasts_pdf = seasonality.segment_forecasts(series_df, shop.holidays).toPandas()
    assert (
        forecasts_pdf.query("metric != 'profit'")[["forecast", "band_low"]].min(
            axis=None
        )
        >= 0
    )
    dense_series = forecasts_pdf.query("metric == 'gross_revenue'").groupby(
        ["dimension", "segment"]
    )
    dense_series = dense_series.filter(
        lambda group: (group["metric_value"] > 0).mean() > 0.99
    )
    assert (dense_series["band_low"] > 0).mean() > 0.9
    for is_outside in (
        dense_series["metric_value"] < dense_series["band_low"],
        dense_series["metric_value"] > dense_series["band_high"],
    ):
        assert 0 < is_outside.mean() < 0.03


def test_outage_and_80_percent_drop_in_large_segments_trigger_alerts(spark, large_shop):
    shop = Shop(spark, large_shop)
    top_country, second_country = values(
        shop.sales_clean.groupBy("country").count().orderBy(desc("count")).limit(2),
        "country",
    )
    is_incident_date = col("sale_date") == day(435)
    country = col("country")
    is_dropped = is_incident_date & (
        (country == second_country)
        | (country == top_country) & (pmod(xxhash64("invoice_no"), lit(5)) > 0)
    )
    series_df = seasonality.segment_series(
        shop.costed.where(~is_dropped.eqNullSafe(True)), shop.returns_clean
    )
    forecasts_df = seasonality.segment_forecasts(series_df, shop.holidays)
    alerts_df = seasonality.forecast_alerts(forecasts_df, "metric_value").where(
        col("alert_date") == day(435)
    )
    drops_df = alerts_df.where("metric = 'gross_revenue' AND direction = 'Drop'")
    assert {top_country, second_country} <= set(values(drops_df, "segment"))


def test_latest_forecast_accounts_for_scheduled_closure_and_country_holiday(spark):
    history = list(100 + generate_noise(400))
    closure_offsets = range(20, 401, 20)
    holiday_offsets = range(19, 400, 38)
    for offset in closure_offsets:
        history[offset - 1] += 50
    history_with_holidays = [
        value + 30 * (offset in holiday_offsets) for offset, value in enumerate(history)
    ]
    series_df = make_time_series_df(
        spark, "metric_value", Vestria=history_with_holidays, Corvania=history
    ).select(
        "*",
        col("name").alias("segment"),
        lit("country").alias("dimension"),
        lit("profit").alias("metric"),
    )
    calendar_rows = [(day(offset), None, True) for offset in closure_offsets]
    calendar_rows += [(day(offset), " Vestria", False) for offset in holiday_offsets]
    holidays_df = spark.createDataFrame(calendar_rows, schemas.HOLIDAY_CALENDAR.schema)
    trading_days_df = series_df.where(
        ~col("kpi_date").isin([day(offset) for offset in closure_offsets])
    )
    latest_df = seasonality.segment_forecasts(trading_days_df, holidays_df).where(
        col("kpi_date") == day(399)
    )
    assert dict(collect_tuples(latest_df, "segment", "forecast")) == pytest.approx(
        {"Vestria": 180, "Corvania": 150}, abs=15
    )
