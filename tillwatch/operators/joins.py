"""Join helpers that handle large lookup tables and skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tillwatch.session import get_shuffle_partitions
from tillwatch.sources.scratch import materialize

HOT_KEY_SAMPLE_FRACTION = 0.01


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the rows' estimated size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def left_join_lookup(
    facts: DataFrame, lookup: DataFrame, key: str, spread_by: Sequence[str]
) -> DataFrame:
    """Left-join ``lookup`` to ``facts``, using a broadcast join if it is small enough and a salted join otherwise."""
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), key, "left")
    return salted_left_join(facts, lookup, key, spread_by, hot_keys(facts, key))


def salted_left_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: Sequence[str],
    hot_keys_df: DataFrame,
) -> DataFrame:
    """Left-join with a shuffle, splitting each of the :func:`hot_keys` into its required number of salt buckets.

    The salt is a hash of ``spread_by``, so partitioning is deterministic across task retries.
    Only the lookup rows of hot keys are replicated. Identical rows share one salt, so any skew they cause is
    left to Spark's adaptive skew join.
    """
    facts, lookup = (
        df.join(broadcast(hot_keys_df), key, "left") for df in (facts, lookup)
    )
    num_salts = coalesce("_parts", lit(1))
    salted_facts = facts.withColumn(
        "_salt", pmod(xxhash64(*spread_by), num_salts)
    ).drop("_parts")
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    ).drop("_parts")
    return salted_facts.join(replicated_lookup, [key, "_salt"], "left").drop("_salt")


def hot_keys(facts: DataFrame, key: str) -> DataFrame:
    """Return the keys larger than an average shuffle partition, with their salt bucket count in ``_parts``.

    There are fewer such keys than partitions, so the result is always safe to broadcast. Counts are
    estimated from a sample of the key column; sampling error affects partition balance, never the join result.
    """
    num_partitions = get_shuffle_partitions(facts.sparkSession)
    counts = (
        facts.select(key).sample(HOT_KEY_SAMPLE_FRACTION, seed=0).groupBy(key).count()
    )
    share = col("count") / counts.agg(F.sum("count")).scalar()
    return materialize(
        counts.select(key, ceil(share * num_partitions).alias("_parts")).where(
            col("_parts") > 1
        )
    )


def attach_group_value(
    rows: DataFrame, group_values: DataFrame, column: str, keys: Sequence[str]
) -> DataFrame:
    """Add the group-level ``column`` to every row. Without keys, ``group_values`` must be a single row."""
    if keys:
        return rows.join(group_values.select(*keys, column), list(keys))
    return rows.withColumn(column, group_values.select(column).scalar())
