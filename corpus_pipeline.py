"""Pipeline from raw documents to packed training sequences: quality filtering, deduplication and packing.

Each stage takes the Spark session, the previous stage's output and the input data directory. All stages except the
last preserve their input columns, including any extra ones. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillwatch.llm.exact_dedup import drop_exact_duplicates
from tillwatch.llm.near_dedup import drop_near_duplicates
from tillwatch.llm.passage_dedup import drop_repeated_passages
from tillwatch.llm.quality import drop_low_quality
from tillwatch.llm.queries import build_packing_plan, quality_model, read_table
from tillwatch.sources.store import TableStore

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``sf_dir``. Null text is scored as empty."""
    return drop_low_quality(docs, quality_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the smallest ID. Null text counts as empty, and identical rows collapse to one."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID in each near-duplicate cluster. Rows with no words or a null ID are always kept."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove each repeated passage from all but its first document and recompute ``n_chars``. Null text stays null.

    Documents left empty by the removal are dropped.
    """
    return drop_repeated_passages(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document piece a position in a 4,096-token sequence. Null text encodes to just the end token."""
    return build_packing_plan(docs)


STAGES: list[tuple[str, Stage]] = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("minhash_near_dedup", remove_near_copies),
    ("suffix_array_dedup", remove_repeated_passages),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packing plan for the remaining text.

    Each stage's output is written as Parquet under the stage name in ``output_dir`` and read back by the next stage.
    ``output_dir`` defaults to a new directory under ``spark.checkpoint.dir``.
    """
    store = TableStore(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store.write(name, stage(spark, docs, sf_dir))
    return docs
