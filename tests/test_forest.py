from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, when

from tests.helpers import assert_same_rows, day, run_sql, collect_tuples, values
from tillwatch.operators import anomalies
from tillwatch.operators.anomalies import DAILY_FEATURES, DayDetector
from tillwatch.operators.forest import (
    ForestSettings,
    fit_forest,
    detect_series_anomalies,
)
from tillwatch.plans.shop import Shop
from tillwatch.queries import causes, detection
from tillwatch.queries.sql import inline_dependencies


def compute_reference_scores(
    train_points: np.ndarray, points: np.ndarray, num_trees: int = 400
) -> np.ndarray:
    """Compute anomaly scores with a much larger isolation forest, built recursively as in the original paper."""
    rng = np.random.default_rng(0)
    sample_size = min(256, len(train_points))

    def average_path_length(n):
        return (
            2 * (math.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n
            if n > 2
            else max(n - 1, 0)
        )

    def accumulate_path_lengths(sample, indices, depth):
        splittable_features = np.flatnonzero((sample != sample[:1]).any(axis=0))
        if depth == math.ceil(math.log2(sample_size)) or not len(splittable_features):
            path_lengths[indices] += depth + average_path_length(len(sample))
            return
        feature = rng.choice(splittable_features)
        threshold = rng.uniform(sample[:, feature].min(), sample[:, feature].max())
        accumulate_path_lengths(
            sample[sample[:, feature] <= threshold],
            indices[points[indices, feature] <= threshold],
            depth + 1,
        )
        accumulate_path_lengths(
            sample[sample[:, feature] > threshold],
            indices[points[indices, feature] > threshold],
            depth + 1,
        )

    path_lengths = np.zeros(len(points))
    for _ in range(num_trees):
        accumulate_path_lengths(
            rng.choice(train_points, sample_size, replace=False),
            np.arange(len(points)),
            0,
        )
    return 2 ** (-path_lengths / num_trees / average_path_length(sample_size))


def assert_scores_match_reference(scored_pdf, feature_cols):
    points = scored_pdf[list(feature_cols)].to_numpy(float)
    errors = np.abs(
        scored_pdf["anomaly_score"] - compute_reference_scores(points, points)
    )
    assert errors.max() < 0.1 and errors.mean() < 0.03
    assert (
        scored_pdf["is_anomaly"]
        == (
            scored_pdf["anomaly_score"] > np.percentile(scored_pdf["anomaly_score"], 95)
        )
    ).all()
    assert scored_pdf.groupby(list(feature_cols))["anomaly_score"].nunique().max() == 1


def make_daily_features_df(spark, num_days, outliers=()):
    points = np.random.default_rng(5).normal(size=(num_days, 4))
    points[list(outliers)] += 12
    schema = "kpi_date date, " + ", ".join(f"{name} double" for name in DAILY_FEATURES)
    return spark.createDataFrame(
        [(day(offset), *map(float, row)) for offset, row in enumerate(points)], schema
    )


def test_daily_scores_match_reference_forest(spark, small_shop):
    scored_pdf = detection.multi_kpi_anomalies(spark, small_shop).toPandas()
    assert_scores_match_reference(scored_pdf, DAILY_FEATURES)
    alert_dates = set(
        values(detection.multi_kpi_alerts(spark, small_shop), "alert_date")
    )
    assert alert_dates == set(scored_pdf["kpi_date"][scored_pdf["is_anomaly"]])
    assert_same_rows(
        causes.explain_multi_kpi(spark, small_shop).select("alert_date", "probability"),
        [(alert_date, 1.0) for alert_date in alert_dates],
    )
    assert len(alert_dates) == math.ceil((len(scored_pdf) - 1) / 20)


def test_country_scores_match_per_country_reference_forest(spark, awkward_shop):
    scored_pdf = detection.country_multi_kpi_anomalies(spark, awkward_shop).toPandas()
    counts_sql = """-- uses: country_daily_kpis
        SELECT country, count(*) FROM country_daily_kpis GROUP BY 1 HAVING count(*) > 30"""
    assert_same_rows(
        list(scored_pdf.groupby("country").size().items()),
        run_sql(awkward_shop, inline_dependencies(counts_sql))[1],
    )
    for _, country_pdf in scored_pdf.groupby("country"):
        assert_scores_match_reference(country_pdf, anomalies.SERIES_FEATURES)


def test_invoice_scores_match_reference_forest(spark, awkward_shop):
    scored_df = detection.invoice_anomalies(spark, awkward_shop)
    totals_sql = """-- uses: enrich_sales
        SELECT invoice_no, count(*), coalesce(sum(quantity), 0), coalesce(sum(line_revenue_abs), 0),
            coalesce(sum(line_revenue - line_cost), 0)
        FROM enrich_sales WHERE invoice_no IS NOT NULL GROUP BY 1"""
    assert_same_rows(
        scored_df.drop("anomaly_score", "is_anomaly"),
        run_sql(awkward_shop, inline_dependencies(totals_sql))[1],
    )
    assert_scores_match_reference(scored_df.toPandas(), anomalies.INVOICE_FEATURES)


def test_input_larger_than_training_pool_is_sampled_uniformly(spark):
    df = spark.range(60_000).select(
        "id", (col("id") / 1000).alias("x"), F.pow(col("id") % 97, 2).alias("y")
    )
    scored_pdf = fit_forest(df, ["x", "y"], "id").score(df).toPandas()
    points = scored_pdf[["x", "y"]].to_numpy()
    errors = np.abs(
        scored_pdf["anomaly_score"][::100]
        - compute_reference_scores(points, points[::100])
    )
    assert len(scored_pdf) == 60_000 and errors.max() < 0.1 and errors.mean() < 0.03


def test_detects_injected_outliers_regardless_of_partitioning(spark):
    daily_df = make_daily_features_df(spark, 61, outliers=[3, 30, 60])
    coalesced_df, repartitioned_df = (
        anomalies.multi_kpi_anomalies(df)
        for df in (daily_df.coalesce(1), daily_df.repartition(7))
    )
    assert sorted(collect_tuples(coalesced_df)) == sorted(
        collect_tuples(repartitioned_df)
    )
    assert set(values(coalesced_df.where("is_anomaly"), "kpi_date")) == {
        day(3),
        day(30),
        day(60),
    }


@pytest.mark.parametrize(("complete", "scored"), [(30, 0), (31, 31)])
def test_scoring_requires_more_than_thirty_complete_days(spark, complete, scored):
    conversion_rate = when(col("kpi_date") < day(complete), col("conversion_rate"))
    assert (
        anomalies.multi_kpi_anomalies(
            make_daily_features_df(spark, 40).withColumn(
                "conversion_rate", conversion_rate
            )
        ).count()
        == scored
    )


def test_anomalous_kpi_has_highest_contribution(spark):
    refund_rate = when(col("kpi_date") == day(20), 40.0).otherwise(
        col("refund_rate_pct")
    )
    daily_df = make_daily_features_df(spark, 61).withColumn(
        "refund_rate_pct", refund_rate
    )
    contributions_df = anomalies.multi_kpi_contributions(daily_df)
    anomaly_rows = collect_tuples(
        anomalies.multi_kpi_anomalies(daily_df).where("is_anomaly"),
        "kpi_date",
        "anomaly_score",
    )
    assert_same_rows(
        collect_tuples(contributions_df, "alert_date", "day_score"), anomaly_rows * 4
    )
    first, second, *_ = (
        contributions_df.where(col("alert_date") == day(20))
        .orderBy(desc("contribution"))
        .collect()
    )
    assert (first.metric, first.metric_value) == ("refund_rate_pct", 40)
    assert first.median_value == np.median(values(daily_df, "refund_rate_pct"))
    assert first.contribution > 0.15 > 0.05 > second.contribution


def test_series_are_scored_independently(spark):
    north_df = make_daily_features_df(spark, 50)
    south_df = make_daily_features_df(spark, 300, outliers=range(100))
    combined_df = north_df.withColumn("shop", lit("north")).union(
        south_df.withColumn("shop", lit("south"))
    )
    actual_df = (
        detect_series_anomalies(combined_df, DAILY_FEATURES, ["shop"])
        .where("shop = 'north'")
        .drop("shop")
    )
    assert sorted(collect_tuples(actual_df)) == sorted(
        collect_tuples(detect_series_anomalies(north_df, DAILY_FEATURES))
    )


def test_save_load_round_trip_preserves_scores(spark, store):
    detector = DayDetector.train(
        make_daily_features_df(spark, 80), ForestSettings(trees=30)
    )
    detector.save(store, "model")
    new_days_df = make_daily_features_df(spark, 5, outliers=range(5))
    reloaded_scores_df = DayDetector.load(store, "model").score(new_days_df)
    assert collect_tuples(reloaded_scores_df) == collect_tuples(
        detector.score(new_days_df)
    )
    assert values(reloaded_scores_df, "is_anomaly") == [True] * 5
    assert store.read("model").count() == 30


def test_score_new_days_trains_only_on_history(spark, small_shop):
    daily_pdf = (
        Shop(spark, small_shop).daily_kpis.dropna(subset=DAILY_FEATURES).toPandas()
    )
    is_new = daily_pdf["kpi_date"] >= detection.SCORING_START_DATE
    train_points, new_points = (
        daily_pdf.loc[mask, list(DAILY_FEATURES)].to_numpy()
        for mask in (~is_new, is_new)
    )
    expected = compute_reference_scores(
        train_points, np.vstack([new_points, train_points])
    )
    scored_pdf = (
        detection.score_new_days(spark, small_shop).orderBy("kpi_date").toPandas()
    )
    np.testing.assert_allclose(
        scored_pdf["anomaly_score"], expected[: len(new_points)], atol=0.1
    )
    np.testing.assert_allclose(
        scored_pdf["score_cut"],
        np.percentile(expected[len(new_points) :], 95),
        atol=0.03,
    )
    assert (
        scored_pdf["is_anomaly"]
        == (scored_pdf["anomaly_score"] > scored_pdf["score_cut"])
    ).all()


def test_each_tree_samples_from_all_rows_regardless_of_trees_per_task(
    spark, monkeypatch
):
    df = spark.range(40_000).withColumn("x", col("id").cast("double"))

    def fit_trees(trees_per_task):
        monkeypatch.setattr(
            "tillwatch.operators.forest._TREES_PER_TASK", trees_per_task
        )
        return sorted(collect_tuples(fit_forest(df, ["x"], "id").trees))

    assert fit_trees(25) == fit_trees(7)
    monkeypatch.setattr(
        "tillwatch.operators.trees.grow",
        lambda samples, _: [([], sample[:, 0], []) for sample in samples],
    )
    sampled_values = {
        value for _, _, _, sample, _ in fit_trees(25)[:25] for value in sample
    }
    assert len(sampled_values) == pytest.approx(
        40_000 * (1 - (1 - 256 / 40_000) ** 25), rel=0.02
    )
