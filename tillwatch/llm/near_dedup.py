"""Near-duplicate detection with fast similarity sketches, LSH banding and exact verification.

1. Sketch every text. Link documents whose shingle sets have the same 128-bit digest and keep one representative.
2. Bucket sets whose sketches match in a band. Each set is compared with at most two hubs per bucket, which
   connects a duplicate cluster of any size in linear time.
3. Buckets that still span several components may contain more edges. Use shared shingle counts to prune members
   that cannot reach the threshold with any other component, such as those that only share a common passage.
4. Compare the remaining members exhaustively, in bounded-size tiles that emit only edges that merge components.

As a result, every near-duplicate pair within a bucket is connected, and every edge between different sets is
verified against the actual words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    first,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    shiftleft,
    stack,
    struct,
    transform,
    when,
    xxhash64,
)

from tillwatch.llm.batches import (
    rows_to_batch,
    concat_ranges,
    run_start_mask,
    slice_batches,
    counts_to_offsets,
    rebatch_by_key,
)
from tillwatch.llm.components import EDGE_SCHEMA, connected_components
from tillwatch.llm.frames import (
    skew_aware_left_join,
    get_id_and_text_columns,
    save,
    with_row_struct,
)
from tillwatch.llm.shingles import (
    compute_band_keys,
    compute_exact_shingles,
    compute_hashed_shingles,
    compute_similarity_sketches,
)

# Fixed cost added to each document's shingle count, so that blocks of short texts also have a bounded row count.
_DOCUMENT_BASE_COST = 2000
_ASSIGNMENTS_PER_SALT = 1000


class SimilarityConfig(NamedTuple):
    """Jaccard similarity threshold and LSH search parameters.

    With the defaults, the probability that a pair shares no bucket is 1 in 190,000 at the threshold and 1 in
    21 million at 80% similarity. ``block_load`` limits the shingles on each side of a tile and does not affect
    results.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 32
    bins_per_band: int = 4
    block_load: int = 500_000


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest connected id) and ``kept`` for each row.

    Texts are never truncated. Null texts and texts without words match nothing. Rows with a null id also match
    nothing and are kept with a null component. Rows that share an id are treated as one document: they can match
    through any of their texts and get the same result. Other columns are ignored, and empty input returns no rows.
    """
    sketches, components = _find_duplicate_components(
        docs.select(*get_id_and_text_columns(id_column, text_column)), similarity
    )
    labeled = _with_component(sketches.select("doc_id", "n_shingles"), components)
    is_canonical = col("doc_id").eqNullSafe(col("component"))
    return labeled.select(
        "doc_id",
        "n_shingles",
        col("component").alias("component_id"),
        is_canonical.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` marks as kept, with all columns unchanged."""
    rows = with_row_struct(docs, id_column, text_column)
    _, components = _find_duplicate_components(rows.drop("row"), similarity)
    return rows.join(
        components.select(col("node").alias("doc_id")), "doc_id", "left_anti"
    ).select("row.*")


def _find_duplicate_components(
    texts: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the sketch of every row and the component of every document connected to a smaller id."""
    schema = "doc_id long, n_shingles long, digest binary, buckets array<long>"
    sketches = save(texts.mapInArrow(partial(_compute_sketches, similarity), schema))
    distinct_sets, exact_edges = _deduplicate_shingle_sets(
        sketches.where(col("doc_id").isNotNull() & (col("n_shingles") > 0))
    )
    members = _get_bucket_members(distinct_sets)
    candidates = save(texts.join(members.select("doc_id").distinct(), "doc_id"))
    components = connected_components(
        exact_edges.union(
            _verify_candidates(_star_seats(members, similarity), candidates, similarity)
        )
    )
    unresolved = _find_unresolved_members(members, components, candidates, similarity)
    if unresolved.isEmpty():
        return sketches, components
    extra_edges = _verify_candidates(
        _tile_seats(unresolved, similarity), candidates, similarity
    )
    return sketches, connected_components(components.union(extra_edges))


def _deduplicate_shingle_sets(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the lowest-id document for each distinct shingle set, and edges to it from its duplicates."""
    first_values = (first(name).alias(name) for name in ("n_shingles", "buckets"))
    distinct_sets = save(
        sketches.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("copies"), *first_values
        )
    )
    duplicate_sets = distinct_sets.where("copies > 1").select(
        "digest", "copies", col("doc_id").alias("first")
    )
    joined = skew_aware_left_join(
        sketches.select("doc_id", "digest"),
        duplicate_sets,
        "digest",
        "copies",
        "doc_id",
    )
    return distinct_sets, joined.where("doc_id != first").select("doc_id", "first")


def _get_bucket_members(distinct_sets: DataFrame) -> DataFrame:
    """Return the members of non-singleton buckets, each with its bucket's size, load and up to two ``hubs``.

    The hubs are the lowest-id member, which is often the original document, and the shortest member, which is
    often the base text that the others extend.
    """
    exploded = distinct_sets.select(
        "doc_id", "n_shingles", explode("buckets").alias("bucket")
    )
    length_sort_key = shiftleft("n_shingles", 32) + pmod("doc_id", lit(2**32))
    hubs = array_distinct(array(F.min("doc_id"), min_by("doc_id", length_sort_key)))
    bucket_stats = exploded.groupBy("bucket").agg(
        count("*").alias("size"), _load().alias("load"), hubs.alias("hubs")
    )
    return save(
        skew_aware_left_join(
            exploded, save(bucket_stats.where("size > 1")), "bucket", "size", "doc_id"
        ).where("size > 1")
    )


def _star_seats(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign documents to tiles that each compare one hub with a block of members from its buckets."""
    spokes = members.select("doc_id", "load", explode("hubs").alias("hub")).where(
        "doc_id != hub"
    )
    pairs = spokes.groupBy("doc_id", "hub").agg(
        ceil(F.max("load") / similarity.block_load).alias("blocks")
    )
    tile = xxhash64("hub", "blocks", pmod(xxhash64("doc_id"), "blocks")).alias("tile")
    stacked_pair = stack(lit(2), "hub", lit(True), "doc_id", lit(False)).alias(
        "doc_id", "probe"
    )
    assignments = (
        pairs.select("*", tile).select("tile", "blocks", stacked_pair).distinct()
    )
    return assignments.withColumn("component", col("doc_id"))


def _find_unresolved_members(
    members: DataFrame,
    components: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return the members that could still match a member of another component in the same bucket.

    Pruning uses an upper bound on Jaccard similarity. The intersection is at most the shingles the member shares
    with other components. The union is at least the member's set plus the other document's ``private`` shingles,
    which occur in no other component.
    """
    large_bucket_members = members.where("size > 2").select(
        "bucket", "doc_id", "n_shingles", lit(0).alias("private")
    )
    unresolved = _filter_multi_component_buckets(
        _with_component(large_bucket_members, components)
    )
    if unresolved.isEmpty():
        return unresolved
    unresolved = save(unresolved.select("bucket", "doc_id", "n_shingles", "component"))
    documents = candidates.join(
        unresolved.select("doc_id", "component").distinct(), "doc_id"
    )
    with_counts = unresolved.join(
        _count_shared_shingles(documents, similarity), "doc_id"
    )
    with_counts = with_counts.withColumn(
        "private", greatest(col("n_shingles") - col("shared"), lit(0))
    )

    def can_meet_threshold(min_union_size: Column) -> Column:
        return 100 * col("shared") >= similarity.percent * min_union_size

    eligible = _filter_multi_component_buckets(
        with_counts.where(can_meet_threshold(col("n_shingles")))
    )
    return _filter_multi_component_buckets(
        eligible.where(
            can_meet_threshold(col("n_shingles") + col("least_private"))
        ).select(with_counts.columns)
    )


def _filter_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Keep members of multi-component buckets, adding the loads of the bucket and its largest (``main``) component."""
    members = save(members)
    component_stats = members.groupBy("bucket", "component").agg(
        count("*").alias("size"),
        _load().alias("load"),
        F.min("private").alias("private"),
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.sum("size").alias("size"),
        F.sum("load").alias("load"),
        F.max("load").alias("main_load"),
        max_by("component", "load").alias("main"),
        F.min("private").alias("least_private"),
    )
    return skew_aware_left_join(
        members,
        save(bucket_stats.where("main_load < load")),
        "bucket",
        "size",
        "doc_id",
    ).where("size > 1")


def _count_shared_shingles(
    documents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Count the shingles of each document that also occur in another component."""
    schema = "doc_id long, component long, shingle long"
    exploded = save(
        documents.mapInArrow(partial(_explode_shingles, similarity), schema)
    )
    spans_components = (F.min("component") != F.max("component")).alias("crosses")
    shared_shingles = save(
        exploded.groupBy("shingle")
        .agg(count("*").alias("uses"), spans_components)
        .where("crosses")
    )
    joined = skew_aware_left_join(
        exploded.drop("component"), shared_shingles, "shingle", "uses", "doc_id"
    )
    return joined.where("crosses").groupBy("doc_id").agg(count("*").alias("shared"))


def _tile_seats(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign documents to tiles that compare each non-main block of a bucket with itself and every later block.

    The main component's blocks are ordered last and are never compared with each other.
    """
    n_other_blocks = ceil((col("load") - col("main_load")) / similarity.block_load)
    n_main_blocks = ceil(col("main_load") / similarity.block_load)
    doc_hash = xxhash64("doc_id")
    is_main = col("component") == col("main")
    block = col("block")

    def assign_tile(
        probe_block: Column, target_block: Column, is_probe: bool
    ) -> Column:
        return struct(
            xxhash64("bucket", probe_block, target_block).alias("tile"),
            lit(is_probe).alias("probe"),
        )

    probe_blocks = sequence(lit(0), least(block, n_other_blocks - 1))
    as_target = transform(probe_blocks, lambda other: assign_tile(other, block, False))
    as_probe = transform(
        sequence(block, n_other_blocks + n_main_blocks - 1),
        lambda other: assign_tile(block, other, True),
    )
    block_id = when(is_main, n_other_blocks + pmod(doc_hash, n_main_blocks)).otherwise(
        pmod(doc_hash, n_other_blocks)
    )
    assignments = when(is_main, as_target).otherwise(concat(as_target, as_probe))
    with_blocks = members.withColumns(
        {"block": block_id, "blocks": n_other_blocks + n_main_blocks}
    )
    return with_blocks.select("doc_id", "component", "blocks", inline(assignments))


def _verify_candidates(
    assignments: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare each tile's probes with its targets and return edges between the components of matching pairs."""
    # The hub of a huge cluster appears in many tiles. To avoid join skew, salt the key and replicate its text per salt.
    salted = save(
        assignments.withColumn(
            "lane", pmod("tile", ceil(col("blocks") / _ASSIGNMENTS_PER_SALT))
        )
    )
    replicated = candidates.join(salted.select("doc_id", "lane").distinct(), "doc_id")
    tile_texts = replicated.join(salted, ["doc_id", "lane"]).select(
        "tile", "probe", "component", "text"
    )
    return (
        tile_texts.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(partial(_compare_candidates, similarity), EDGE_SCHEMA)
    )


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", coalesce("root", "doc_id")).drop("root")


def _load() -> Column:
    return F.sum(col("n_shingles") + _DOCUMENT_BASE_COST)


def _compute_sketches(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        shingle_sets = compute_hashed_shingles(batch["text"], similarity.shingle_words)
        band_keys = compute_band_keys(
            compute_similarity_sketches(
                shingle_sets, similarity.bands * similarity.bins_per_band
            ),
            similarity.bands,
        )
        digests = pa.array(
            [xxhash.xxh3_128_digest(shingle_sets.of(row)) for row in range(len(batch))],
            pa.binary(),
        )
        buckets = pa.ListArray.from_arrays(
            np.arange(len(batch) + 1) * similarity.bands,
            band_keys.ravel().view(np.int64),
        )
        columns = {
            "doc_id": batch["doc_id"],
            "n_shingles": shingle_sets.sizes(),
            "digest": digests,
            "buckets": buckets,
        }
        yield pa.record_batch(columns)


def _explode_shingles(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        shingle_sets = compute_hashed_shingles(batch["text"], similarity.shingle_words)
        doc_keys = batch.select(["doc_id", "component"]).take(
            np.repeat(np.arange(len(batch)), shingle_sets.sizes())
        )
        yield doc_keys.append_column(
            "shingle", pa.array(shingle_sets.members.view(np.int64))
        )


def _compare_candidates(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(slice_batches(batches, "text"), "tile"):
        shingle_sets = compute_exact_shingles(batch["text"], similarity.shingle_words)
        sizes = shingle_sets.sizes()
        component_ids = batch["component"].to_numpy().copy()
        is_probe = batch["probe"].to_numpy(zero_copy_only=False)
        in_probe = np.zeros(shingle_sets.members.max(initial=0) + 1, bool)
        edges = []
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(batch["tile"].to_numpy())), len(batch)]
        ):
            rows = start + np.flatnonzero(sizes[start:end])
            targets = rows[~is_probe[rows]]
            shingles = shingle_sets.members[
                concat_ranges(shingle_sets.bounds[targets], sizes[targets])
            ]
            offsets = counts_to_offsets(sizes[targets])
            for probe in rows[is_probe[rows]]:
                if (component_ids[targets] == component_ids[probe]).all():
                    continue
                in_probe[shingle_sets.of(probe)] = True
                intersection_sizes = np.add.reduceat(
                    in_probe[shingles], offsets[:-1], dtype=np.int64
                )
                in_probe[shingle_sets.of(probe)] = False
                is_match = 100 * intersection_sizes >= similarity.percent * (
                    sizes[targets] + sizes[probe] - intersection_sizes
                )
                probe_component = int(component_ids[probe])
                if matched_components := list(
                    set(component_ids[targets[is_match]].tolist()) - {probe_component}
                ):
                    edges += [(other, probe_component) for other in matched_components]
                    component_ids[
                        rows[np.isin(component_ids[rows], matched_components)]
                    ] = probe_component
        yield rows_to_batch(edges, node=pa.int64(), root=pa.int64())
