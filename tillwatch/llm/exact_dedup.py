"""Exact deduplication using Patricia tries to compare texts byte for byte and pick a canonical row for each.

Identical texts are pre-aggregated within each input batch, so a heavily duplicated text is shuffled only once per
batch. Rows are then repartitioned by length and content hash, and each partition builds one trie. A trie that
exceeds its memory budget spills subtrees to shared storage, where they are repartitioned across as many tries as
needed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from typing import Literal

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, length, lit, sha2, struct, xxhash64

from tillwatch.llm.batches import rows_to_batch, iter_rows, slice_batches
from tillwatch.llm.frames import (
    skew_aware_left_join,
    get_id_and_text_columns,
    save,
    with_row_struct,
)
from tillwatch.llm.trie import Entry, DedupTrie

KeepStrategy = Literal["smallest", "largest"]

TRIE_BYTES = 128 << 20

_ENTRY_SCHEMA = "text binary, owner long, copies long"


def group_identical_texts(
    docs: DataFrame,
    keep: KeepStrategy = "smallest",
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    trie_bytes: int = TRIE_BYTES,
) -> DataFrame:
    """Return one row per distinct text with ``text_sha256``, the canonical ``keep_id`` and row count ``group_size``.

    Null text is treated as empty. ``keep_id`` is null only if every row in the group has a null ID.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    # Tries keep the smallest ID, so reverse the ordering with bitwise NOT to keep the largest.
    id_sort_key = col if keep == "smallest" else bitwise_not
    texts_df = docs.select(*get_id_and_text_columns(id_column, text_column))
    entries_df = texts_df.select(
        col("text").cast("binary"), id_sort_key("doc_id").alias("owner")
    )
    pending_df = entries_df.mapInArrow(_preaggregate_texts, _ENTRY_SCHEMA).repartition(
        length("text"), xxhash64("text")
    )
    deduped_dfs: list[DataFrame] = []
    while True:
        result_df = save(
            pending_df.mapInArrow(
                partial(_deduplicate_with_trie, trie_bytes),
                f"{_ENTRY_SCHEMA}, text_sha256 string",
            )
        )
        deduped_dfs.append(result_df.where(col("text_sha256").isNotNull()))
        spilled_df = result_df.where(col("text_sha256").isNull()).drop("text_sha256")
        spilled_count, spilled_bytes = spilled_df.agg(
            F.count("*"), F.sum(length("text"))
        ).first()
        if not spilled_count:
            break
        num_partitions = 2 * (
            1 + DedupTrie.size_of(spilled_count, spilled_bytes) // trie_bytes
        )
        pending_df = spilled_df.repartition(
            num_partitions, length("text"), xxhash64(lit(len(deduped_dfs)), "text")
        )
    return reduce(DataFrame.union, deduped_dfs).select(
        "text_sha256",
        id_sort_key("owner").alias("keep_id"),
        col("copies").alias("group_size"),
    )


def find_exact_duplicates(
    docs: DataFrame,
    keep: KeepStrategy = "smallest",
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    trie_bytes: int = TRIE_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    Texts of any length are compared in full without normalisation, and null is treated as empty. Repeated rows
    all count towards ``group_size`` and get the same ``kept`` flag. A row with a null ID is kept only if all its
    duplicates also have null IDs. Other columns are ignored, and empty input returns no rows.
    """
    groups_df = group_identical_texts(
        docs, keep, id_column=id_column, text_column=text_column, trie_bytes=trie_bytes
    )
    doc_id, text = get_id_and_text_columns(id_column, text_column)
    digests_df = docs.select(doc_id, sha2(text, 256).alias("text_sha256"))
    joined_df = skew_aware_left_join(
        digests_df, groups_df, "text_sha256", "group_size", "doc_id"
    )
    is_canonical = col("doc_id").eqNullSafe(col("keep_id"))
    return joined_df.select(
        "doc_id", "keep_id", "group_size", is_canonical.alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame,
    keep: KeepStrategy = "smallest",
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the canonical row for each distinct text, with all columns unchanged.

    Nulls are handled as in :func:`find_exact_duplicates`. If rows share both ID and text, only one is kept.
    """
    groups_df = group_identical_texts(
        docs, keep, id_column=id_column, text_column=text_column
    )
    canonical_keys_df = groups_df.select(
        struct("text_sha256", col("keep_id").alias("doc_id")).alias("claim")
    )
    join_key = struct(sha2("text", 256).alias("text_sha256"), "doc_id").alias("claim")
    row_number = F.row_number().over(Window.partitionBy("claim").orderBy("claim"))
    ranked_df = (
        with_row_struct(docs, id_column, text_column)
        .select(join_key, "row")
        .withColumn("repeat", row_number)
    )
    return (
        ranked_df.where(col("repeat") == 1)
        .join(canonical_keys_df, "claim")
        .select("row.*")
    )


def _preaggregate_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        grouped = (
            pa.table(batch)
            .group_by("text", use_threads=False)
            .aggregate([("owner", "min"), ([], "count_all")])
        )
        entries = {
            "text": grouped["text"],
            "owner": grouped["owner_min"],
            "copies": grouped["count_all"],
        }
        yield from pa.table(entries).to_batches()


def _deduplicate_with_trie(
    trie_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Deduplicate a partition, emitting digests for resolved texts and the full text for spilled entries."""
    trie = DedupTrie()
    for batch in slice_batches(batches, "text"):
        spilled: list[Entry] = []
        for entry in iter_rows([batch]):
            if not trie.insert(*entry):
                spilled.append(entry)
            while trie.size > trie_bytes and (subtree := trie.spill()):
                spilled += subtree
        yield _build_result_batch([(*entry, None) for entry in spilled])
    yield _build_result_batch(
        [
            (None, keep_id, count, hashlib.sha256(text).hexdigest())
            for text, keep_id, count in trie.entries()
        ]
    )


def _build_result_batch(rows: list[tuple]) -> pa.RecordBatch:
    return rows_to_batch(
        rows,
        text=pa.binary(),
        owner=pa.int64(),
        copies=pa.int64(),
        text_sha256=pa.string(),
    )
