"""A quality classifier: a sparse rule ensemble over text statistics, scored as a Spark expression."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, struct, xxhash64

from tillwatch.llm.frames import get_id_and_text_columns, save
from tillwatch.llm.rule_ensemble import RuleEnsemble, fit_rules
from tillwatch.llm.text_statistics import STATISTICS, compute_text_statistics

MAX_EXAMPLES = 20_000
QUALITY_THRESHOLD = 0.5


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = MAX_EXAMPLES,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> RuleEnsemble:
    """Train a binary classifier on a seeded sample of at most ``max_examples`` labelled documents.

    That limit also bounds all broadcast and collected data. Labels other than 0 and 1, null ids and ids with
    conflicting labels are ignored, and duplicate rows count once. With no training examples, every text scores 0.5.
    """
    labels_df = labels.select(
        col(id_column).cast("long").alias("doc_id"),
        col(label_column).cast("int").alias("label"),
    )
    mean_labels_df = (
        labels_df.where(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    texts_df = docs.select(*get_id_and_text_columns(id_column, text_column))
    valid_labels_df = mean_labels_df.where(col("label").isin(0, 1)).join(
        texts_df.select("doc_id").distinct(), "doc_id"
    )
    sample_key = xxhash64("doc_id", lit(seed))
    sample_df = save(valid_labels_df.orderBy(sample_key, "doc_id").limit(max_examples))
    features_df = texts_df.join(broadcast(sample_df), "doc_id").withColumn(
        "statistics", compute_text_statistics(col("text"))
    )
    training_df = features_df.groupBy("doc_id", "label").agg(
        F.min("statistics").alias("statistics")
    )
    table = (
        training_df.select("doc_id", "label", "statistics.*")
        .toArrow()
        .sort_by("doc_id")
    )
    return fit_rules(
        {name: table[name].to_numpy() for name in STATISTICS},
        table["label"].to_numpy(),
        seed=seed,
    )


def score_quality(
    docs: DataFrame,
    model: RuleEnsemble,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, the ``score`` of its full text between 0 and 1, and the ``predicted`` label.

    The score depends only on the text, so null ids and duplicate rows are scored like any other row. Null texts
    are scored as empty strings. Other columns are ignored, and empty input returns no rows.
    """
    doc_id, text = get_id_and_text_columns(id_column, text_column)
    features_df = docs.select(doc_id, compute_text_statistics(text).alias("statistics"))
    scored_df = features_df.select(
        "doc_id", model.score(col("statistics")).alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def drop_low_quality(
    docs: DataFrame, model: RuleEnsemble, *, text_column: str = "text"
) -> DataFrame:
    """Keep the rows for which :func:`score_quality` predicts label 1, with all columns unchanged."""
    features_df = docs.select(
        compute_text_statistics(col(text_column)).alias("statistics"),
        struct("*").alias("row"),
    )
    return features_df.where(
        model.score(col("statistics")) >= QUALITY_THRESHOLD
    ).select("row.*")
