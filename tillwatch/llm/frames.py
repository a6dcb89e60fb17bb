"""DataFrame helpers shared by the text operators: projection, materialisation and skew-aware joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, struct, when, xxhash64

from tillwatch.session import get_shuffle_partitions
from tillwatch.sources.scratch import new_scratch_path

_HOT_KEYS_PER_PARTITION = 4
_MIN_HOT_KEY_ROWS = 100


def get_id_and_text_columns(id_column: str, text_column: str) -> tuple[Column, Column]:
    """Return the standard ``doc_id`` (long) and ``text`` (string) columns. Null text becomes an empty string."""
    text = coalesce(col(text_column).cast("string"), lit(""))
    return col(id_column).cast("long").alias("doc_id"), text.alias("text")


def with_row_struct(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select ``doc_id`` and ``text``, nesting all input columns in a ``row`` struct to avoid name collisions."""
    return docs.select(
        *get_id_and_text_columns(id_column, text_column), struct("*").alias("row")
    )


def save(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` as Parquet in shared storage, which survives executor loss and allows column pruning."""
    spark = rows.sparkSession
    scratch_path = new_scratch_path(spark)
    rows.write.parquet(scratch_path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(scratch_path)


def skew_aware_left_join(
    rows: DataFrame, lookup: DataFrame, key: str, count_column: str, salt_column: str
) -> DataFrame:
    """Left-join ``rows`` to a materialised ``lookup`` that is unique on ``key``, handling skewed join keys.

    The lookup's ``count_column`` holds the row count for each key. Hot keys, those exceeding a quarter of the
    average partition's rows, are resolved by a broadcast join, so the broadcast holds at most four rows per
    shuffle partition. Rows with hot keys are salted by ``salt_column``. All other keys use a regular join.
    """
    total_rows = lookup.agg(F.sum(count_column)).first()[0] or 0
    max_hot_keys = _HOT_KEYS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    is_hot = col(count_column) > max(total_rows / max_hot_keys, _MIN_HOT_KEY_ROWS)
    value_columns = [name for name in lookup.columns if name != key]
    hot_df = lookup.where(is_hot).select(key, struct(*value_columns).alias("_hot"))
    # Cold keys use salt 0. Spark would constant-fold a literal here and partition by the join key alone.
    cold_df = lookup.select(
        key, is_hot.cast("long").alias("_route"), struct(*value_columns).alias("_cold")
    )
    salt = when(col("_hot").isNull(), 0).otherwise(xxhash64(salt_column))
    joined_df = (
        rows.join(broadcast(hot_df), key, "left")
        .withColumn("_route", salt)
        .join(cold_df, [key, "_route"], "left")
    )
    return joined_df.select(
        *rows.columns,
        *(coalesce("_hot", "_cold")[name].alias(name) for name in value_columns),
    )
