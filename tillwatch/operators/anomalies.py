"""Detect anomalous days and invoices with isolation forests."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, col, inline, lit, median, percentile, struct

from tillwatch.operators.costing import CostedSales
from tillwatch.operators.forest import (
    ForestSettings,
    IsolationForest,
    fit_forest,
    detect_series_anomalies,
    detect_table_anomalies,
    flag_top_anomalies,
)
from tillwatch.sources.scratch import materialize
from tillwatch.sources.store import TableStore

MULTI_KPI = "MultiKPI_Anomaly"

DAILY_FEATURES = ("profit", "conversion_rate", "refund_rate_pct", "gross_revenue")
SERIES_FEATURES = ("profit", "orders", "refund_rate_pct", "gross_revenue")
INVOICE_FEATURES = ("line_count", "net_units", "gross_revenue", "profit")


def multi_kpi_anomalies(
    daily_kpis: DataFrame, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Compute a multivariate anomaly score for each day that has all four daily features."""
    return detect_series_anomalies(daily_kpis, DAILY_FEATURES, settings=settings)


def multi_kpi_alerts(
    daily_kpis: DataFrame, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Return the days flagged by :func:`multi_kpi_anomalies` as High alerts with a null KPI value and z-score."""
    null_double = lit(None).cast("double")
    return (
        multi_kpi_anomalies(daily_kpis, settings)
        .where("is_anomaly")
        .select(
            col("kpi_date").alias("alert_date"),
            lit(MULTI_KPI).alias("kpi"),
            null_double.alias("kpi_value"),
            null_double.alias("z_score"),
            lit("Anomaly").alias("direction"),
            lit("High").alias("severity"),
        )
    )


def multi_kpi_contributions(
    daily_kpis: DataFrame, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """For each flagged day and KPI, compute the score reduction from replacing only that KPI with its median."""
    daily_features = materialize(
        daily_kpis.select("kpi_date", *DAILY_FEATURES).dropna()
    )
    forest = fit_forest(daily_features, DAILY_FEATURES, "kpi_date", settings=settings)
    forest = replace(forest, trees=materialize(forest.trees))
    medians = struct(
        *[
            median(name).over(Window.partitionBy()).alias(name)
            for name in DAILY_FEATURES
        ]
    )

    def replace_with_median(metric: str) -> Column:
        median_value = col("medians")[metric]
        return struct(
            lit(metric).alias("metric"),
            col(metric).alias("metric_value"),
            median_value.alias("median_value"),
            *[
                (median_value if name == metric else col(name)).alias(name)
                for name in DAILY_FEATURES
            ],
        )

    counterfactuals = (
        flag_top_anomalies(
            forest.score(daily_features.withColumn("medians", medians)),
            settings.contamination,
        )
        .where("is_anomaly")
        .withColumnsRenamed({"kpi_date": "alert_date", "anomaly_score": "day_score"})
        .select(
            "alert_date",
            "day_score",
            inline(array(*map(replace_with_median, DAILY_FEATURES))),
        )
    )
    contribution = col("day_score") - col("anomaly_score")
    return (
        forest.score(counterfactuals)
        .withColumn("contribution", contribution)
        .drop(*DAILY_FEATURES, "anomaly_score")
    )


def series_anomalies(
    trade_kpis: DataFrame,
    keys: Sequence[str],
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Score each day with a separate forest per series, using order count in place of conversion rate."""
    return detect_series_anomalies(trade_kpis, SERIES_FEATURES, keys, settings)


def invoice_anomalies(
    costed: CostedSales, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Score each invoice on size and profit to identify bulk orders and large credit notes."""
    invoiced_sales = costed.where(col("invoice_no").isNotNull())
    invoices = invoiced_sales.totals(["invoice_no"], *INVOICE_FEATURES)
    return detect_table_anomalies(invoices, INVOICE_FEATURES, "invoice_no", settings)


@dataclass(frozen=True)
class DayDetector:
    """An isolation forest and score threshold fitted on historical days, for scoring new days without retraining."""

    forest: IsolationForest
    score_cut: float | None

    @classmethod
    def train(
        cls, history: DataFrame, settings: ForestSettings = ForestSettings()
    ) -> DayDetector:
        """Fit a detector on daily KPIs. With too few days, the detector has no trees and produces no scores."""
        history = materialize(history.select("kpi_date", *DAILY_FEATURES))
        forest = fit_forest(history, DAILY_FEATURES, "kpi_date", settings=settings)
        forest = replace(forest, trees=materialize(forest.trees))
        (threshold,) = (
            forest.score(history)
            .agg(percentile("anomaly_score", 1 - settings.contamination))
            .first()
        )
        return cls(forest, threshold)

    def save(self, store: TableStore, name: str) -> None:
        """Save the trees as a table, with the feature names and score threshold as table properties."""
        properties = {"features": self.forest.features, "score_cut": self.score_cut}
        store.write(name, self.forest.trees, properties=properties)

    @classmethod
    def load(cls, store: TableStore, name: str) -> DayDetector:
        """Load a saved detector."""
        properties = store.properties(name)
        return cls(
            IsolationForest(store.read(name), tuple(properties["features"])),
            properties["score_cut"],
        )

    def score(self, daily_kpis: DataFrame) -> DataFrame:
        """Score each day with no missing features, adding the threshold and flagging scores that exceed it."""
        scored = self.forest.score(daily_kpis.select("kpi_date", *self.forest.features))
        with_threshold = scored.withColumn(
            "score_cut", lit(self.score_cut).cast("double")
        )
        return with_threshold.withColumn(
            "is_anomaly", col("anomaly_score") > col("score_cut")
        )
