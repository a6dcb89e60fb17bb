"""Isolation forests for multivariate anomaly detection.

Spark samples the training rows, fits the trees in parallel and stores them in a DataFrame with one row per tree.
All randomness comes from seeded hashes of the row IDs, so scores are deterministic regardless of input order
or task retries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_min,
    col,
    count,
    explode,
    least,
    lit,
    pandas_udf,
    percent_rank,
    sequence,
    struct,
    transform,
)
from pyspark.sql.types import StructType

from tillwatch.functions.numbers import seeded_uniform
from tillwatch.operators import trees
from tillwatch.operators.joins import attach_group_value
from tillwatch.operators.quantiles import exact_quantile
from tillwatch.operators.sampling import oversample_size
from tillwatch.operators.series import group_by_series
from tillwatch.session import register_modules_by_value
from tillwatch.sources.scratch import materialize

register_modules_by_value(__name__, trees.__name__)

_TREE_ARRAY_COLUMNS = ["split_features", "cuts", "path_lengths"]
_TREE_SCHEMA = "tree int, sample_rows int, split_features array<bigint>, cuts array<double>, path_lengths array<double>"
_TREES_PER_TASK = 25


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters: forest size, fraction of rows to flag, and minimum row count required for fitting."""

    trees: int = 100
    sample_rows: int = 256
    contamination: float = 0.05
    min_rows: int = 31
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            self.trees < 1
            or min(self.sample_rows, self.min_rows) < 2
            or not 0 < self.contamination < 1
        ):
            raise ValueError(
                f"A forest needs a tree, two rows and a contamination between 0 and 1: {self}"
            )


@dataclass(frozen=True)
class IsolationForest:
    """A fitted model holding one forest per series and the feature columns it was trained on."""

    trees: DataFrame
    features: tuple[str, ...]
    keys: tuple[str, ...] = ()

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``anomaly_score``, dropping rows with missing features and series without a fitted forest."""
        df = df.dropna(subset=self.features)
        return self._score_each_series(df) if self.keys else self._score_in_place(df)

    def _score_in_place(self, df: DataFrame) -> DataFrame:
        """Score with a single broadcast forest. Its size depends only on the settings (under 1 MB by default)."""
        trees_pdf = self.trees.toArrow().to_pandas()
        if trees_pdf.empty:
            return df.limit(0).withColumn("anomaly_score", lit(None).cast("double"))
        model = df.sparkSession.sparkContext.broadcast(_deserialize_forest(trees_pdf))

        @pandas_udf("double")
        def anomaly_score(batch: pd.DataFrame) -> pd.Series:
            return pd.Series(trees.score(batch.to_numpy(np.float64), *model.value))

        return df.withColumn("anomaly_score", anomaly_score(struct(*self.features)))

    def _score_each_series(self, df: DataFrame) -> DataFrame:
        """Score each series by cogrouping it with its forest, as there may be too many forests to broadcast."""
        features = list(self.features)

        def score_series(
            series_pdf: pd.DataFrame, trees_pdf: pd.DataFrame
        ) -> pd.DataFrame:
            if trees_pdf.empty:
                return series_pdf.iloc[:0].assign(anomaly_score=0.0)
            scores = trees.score(
                series_pdf[features].to_numpy(np.float64),
                *_deserialize_forest(trees_pdf),
            )
            return series_pdf.assign(anomaly_score=scores)

        schema = StructType(list(df.schema)).add("anomaly_score", "double")
        cogrouped = group_by_series(df, self.keys).cogroup(
            group_by_series(self.trees, self.keys)
        )
        return cogrouped.applyInPandas(score_series, schema)


def _deserialize_forest(trees_pdf: pd.DataFrame) -> tuple[list[trees.Tree], int]:
    sorted_trees = trees_pdf.sort_values("tree")[_TREE_ARRAY_COLUMNS].itertuples(
        index=False, name=None
    )
    return list(sorted_trees), int(trees_pdf["sample_rows"].iloc[0])


def fit_forest(
    df: DataFrame,
    features: Sequence[str],
    id_col: str,
    keys: Sequence[str] = (),
    settings: ForestSettings = ForestSettings(),
) -> IsolationForest:
    """Fit a forest to every series with enough complete rows. ``id_col`` must be unique within a series.

    Each row gets one seeded random sampling key per tree, and each tree is fitted on the rows with its lowest keys.
    Rows whose keys are too high to be sampled are filtered before the shuffle, which bounds each task's input size.
    """
    complete_df = df.dropna(subset=features)
    counted = attach_group_value(
        complete_df,
        complete_df.groupBy(*keys).agg(count("*").alias("_rows")),
        "_rows",
        keys,
    )
    first_tree = col("_first_tree")
    task_tree_ids = sequence(
        first_tree, least(first_tree + _TREES_PER_TASK, lit(settings.trees)) - 1
    )
    candidates_df = (
        counted.where(col("_rows") >= settings.min_rows)
        .withColumn(
            "_first_tree", explode(lit(list(range(0, settings.trees, _TREES_PER_TASK))))
        )
        .withColumn(
            "_tickets",
            transform(
                task_tree_ids, lambda tree: seeded_uniform(settings.seed, id_col, tree)
            ),
        )
        .where(
            array_min("_tickets") * col("_rows") < oversample_size(settings.sample_rows)
        )
        .select(*keys, id_col, *features, "_first_tree", "_tickets")
    )

    def fit_trees(group_key: tuple, candidates_pdf: pd.DataFrame) -> pd.DataFrame:
        *series_key, first_tree_id = group_key
        candidates_pdf = candidates_pdf.sort_values(id_col)
        sampling_keys = np.stack(candidates_pdf["_tickets"].to_list(), axis=1)
        sample_indices = np.argsort(sampling_keys, kind="stable")[
            :, : settings.sample_rows
        ]
        tree_ids = range(first_tree_id, first_tree_id + len(sampling_keys))
        rngs = [np.random.default_rng([settings.seed, tree_id]) for tree_id in tree_ids]
        samples = candidates_pdf[list(features)].to_numpy(np.float64)[sample_indices]
        trees_pdf = pd.DataFrame(trees.grow(samples, rngs), columns=_TREE_ARRAY_COLUMNS)
        return trees_pdf.assign(
            tree=tree_ids,
            sample_rows=sample_indices.shape[1],
            **dict(zip(keys, series_key)),
        )

    schema = StructType([*df.select(*keys).schema, *StructType.fromDDL(_TREE_SCHEMA)])
    trees_df = group_by_series(candidates_df, [*keys, "_first_tree"]).applyInPandas(
        fit_trees, schema
    )
    return IsolationForest(trees_df, tuple(features), tuple(keys))


def score_cut(scored: DataFrame, contamination: float) -> float | None:
    """Return the score threshold for the top ``contamination`` fraction of a table of any size, or None if empty."""
    return exact_quantile(scored, "anomaly_score", 1 - contamination).first()[
        "quantile"
    ]


def flag_top_anomalies(
    scored: DataFrame, contamination: float, keys: Sequence[str] = ()
) -> DataFrame:
    """Set ``is_anomaly`` on the highest-scoring ``contamination`` fraction of days in each series.

    Thresholding the percent rank is equivalent to requiring a score strictly above the interpolated quantile.
    """
    rank = percent_rank().over(Window.partitionBy(*keys).orderBy("anomaly_score"))
    return scored.withColumn("is_anomaly", rank > round(1 - contamination, 12))


def detect_series_anomalies(
    df: DataFrame,
    features: Sequence[str],
    keys: Sequence[str] = (),
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Fit a forest to each daily series, score its rows and set ``is_anomaly`` on the highest scores."""
    daily = materialize(df.select(*keys, "kpi_date", *features))
    scored = fit_forest(daily, features, "kpi_date", keys, settings).score(daily)
    return flag_top_anomalies(scored, settings.contamination, keys)


def detect_table_anomalies(
    df: DataFrame,
    features: Sequence[str],
    id_col: str,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Fit one forest to a table of any size, score its rows and set ``is_anomaly`` on the highest scores."""
    df = materialize(df.select(id_col, *features))
    scored = materialize(fit_forest(df, features, id_col, settings=settings).score(df))
    return scored.withColumn(
        "is_anomaly", col("anomaly_score") > score_cut(scored, settings.contamination)
    )
