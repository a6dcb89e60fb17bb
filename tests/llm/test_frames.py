from __future__ import annotations

from random import Random

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, spark_partition_id, when

from tests.helpers import collect_tuples, values
from tillwatch.llm.batches import slice_batches, rebatch_by_key
from tillwatch.llm.components import connected_components
from tillwatch.llm.frames import skew_aware_left_join, save


def test_skew_aware_join_spreads_hot_key_across_partitions(spark):
    session = spark.newSession()
    for name, value in {
        "autoBroadcastJoinThreshold": -1,
        "adaptive.enabled": False,
        "shuffle.partitions": 30,
    }.items():
        session.conf.set(f"spark.sql.{name}", value)
    skewed_df = session.range(90_000).withColumn(
        "key", when(col("id") % 3 == 0, 0).otherwise(col("id") % 5000)
    )
    lookup_df = save(
        skewed_df.where("key < 4000")
        .groupBy("key")
        .agg(count("*").alias("uses"), F.max("key").alias("same"))
    )
    joined_df = skew_aware_left_join(skewed_df, lookup_df, "key", "uses", "id")
    mismatch_count = count_if(
        ~col("same").eqNullSafe(when(col("key") < 4000, col("key")))
    )
    _, partition_sizes, mismatches = zip(
        *collect_tuples(
            joined_df.groupBy(spark_partition_id()).agg(count("*"), mismatch_count)
        )
    )
    assert (
        sum(partition_sizes) == 90_000
        and max(partition_sizes) < 90_000 / 20
        and not any(mismatches)
    )


@given(
    st.lists(st.tuples(st.integers(0, 6), st.text(max_size=9)), min_size=1),
    st.integers(1, 30),
)
def test_rebatching_preserves_rows_without_splitting_keys(rows, slice_size):
    keys, texts = zip(*sorted(rows))
    batch = pa.record_batch({"key": list(keys), "text": list(texts)})
    rebatched = list(rebatch_by_key(slice_batches([batch], "text", slice_size), "key"))
    assert pa.concat_batches(rebatched) == batch
    assert sum(
        len(set(output_batch["key"].to_pylist())) for output_batch in rebatched
    ) == len(set(keys))


def test_connected_components_handles_chains_and_stars_across_tasks(spark):
    chain = Random(0).sample(range(100, 160), 60)
    edges = [
        *zip(chain, chain[1:]),
        *[(900, leaf) for leaf in range(500, 560)],
        (7, 7),
        (8, 9),
        (9, 8),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), links_per_task=40
    )
    expected = (
        dict.fromkeys(range(101, 160), 100)
        | dict.fromkeys([*range(501, 560), 900], 500)
        | {9: 8}
    )
    assert sorted(collect_tuples(components_df)) == sorted(expected.items())
    assert values(connected_components(components_df.limit(0)), "node") == []
