"""Cross-document passage deduplication using sparse suffix arrays.

A word is removed if and only if it is part of a sequence of ``min_words`` words that also occurs in a document with
a smaller id. Words are split on ASCII whitespace and compared without normalisation.

1. Sample the suffixes at minimiser positions, about one in eighteen. Every repeated passage contains at least one.
2. Filter out suffixes whose seed (a hash of their first words) occurs in only one document, before shuffling text.
3. Partition the remaining suffixes by seed, sort them, and extend their matches to the left and right.
4. Salt seeds that have too many suffixes for one task, splitting them into parts. The windows that remain in each
   part are then matched across parts by 128-bit digests, first by band and only then individually.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    inline,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from tillwatch.llm.batches import (
    rows_to_batch,
    flatten_bytes,
    run_start_mask,
    slice_batches,
    counts_to_offsets,
    rebatch_by_key,
)
from tillwatch.llm.frames import skew_aware_left_join, get_id_and_text_columns, save
from tillwatch.llm.sparse_suffixes import group_equal_windows, find_minimiser_anchors
from tillwatch.llm.words import ASCII_WHITESPACE, EncodedWords, split_words
from tillwatch.operators.reshape import union_all

_CONTEXT_SCHEMA = "doc_id long, edition int, seed long, parts long, lead int, context string, starts array<int>"
_MATCH_SCHEMA = """
    doc_id long, edition int, starts array<int>, offset long, digest binary, words long,
    windows array<struct<offset: long, digest: binary>>
"""
_REMOVAL_SCHEMA = "struct<text: string, removed_words: long, spans: array<struct<start: long, end: long>>>"
_WINDOWS_PER_BAND = 7


class PassageDedupConfig(NamedTuple):
    """``min_words`` is the minimum passage length to remove. The other two settings only affect performance."""

    min_words: int = 50
    seed_words: int = 16
    suffixes_per_part: int = 500


def find_repeated_passages(
    docs: DataFrame,
    passages: PassageDedupConfig = PassageDedupConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, remaining ``text``, ``removed_words``, and removed ``spans`` in code points.

    Texts are processed in full regardless of length. A span includes its trailing whitespace, or its leading
    whitespace at the end of a text. Null texts become empty strings. Rows with a null id are excluded from matching
    and left unchanged. Rows that share an id are deduplicated separately and never against each other, so repeats
    within one document are kept. Other columns are ignored, and empty input returns no rows.
    """
    deduped_df = _with_removed_passages(
        docs.select(*get_id_and_text_columns(id_column, text_column)), passages
    )
    return deduped_df.select(
        "doc_id",
        coalesce("cut.text", "text").alias("text"),
        coalesce("cut.removed_words", lit(0)).alias("removed_words"),
        coalesce("cut.spans", array()).alias("spans"),
    )


def drop_repeated_passages(
    docs: DataFrame,
    passages: PassageDedupConfig = PassageDedupConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove the passages found by :func:`find_repeated_passages`, keeping all columns and dropping emptied rows."""
    doc_id, _ = get_id_and_text_columns(id_column, text_column)
    other_columns = struct("*").dropFields(text_column).alias("others")
    deduped_df = _with_removed_passages(
        docs.select(
            doc_id, col(text_column).cast("string").alias("text"), other_columns
        ),
        passages,
    )
    text = coalesce("cut.text", "text")
    columns = [
        (text if name == text_column else col("others")[name]).alias(name)
        for name in docs.columns
    ]
    return deduped_df.where(~col("cut.text").eqNullSafe("")).select(columns)


def _with_removed_passages(df: DataFrame, passages: PassageDedupConfig) -> DataFrame:
    """Add the ``cut`` struct to a DataFrame with ``doc_id`` and ``text``. It is null where nothing is removed."""
    if not 1 <= passages.seed_words <= passages.min_words:
        raise ValueError("seed_words must lie between 1 and min_words.")
    # The edition hash distinguishes different texts that share a doc_id.
    df = df.withColumn("edition", F.hash("text"))
    texts = df.select("doc_id", "edition", "text").dropna()
    contexts_df = texts.join(_find_shared_seeds(texts, passages), "doc_id").mapInArrow(
        partial(_extract_contexts, passages), _CONTEXT_SCHEMA
    )
    salted_df = contexts_df.withColumn(
        "part", xxhash64("seed", pmod(xxhash64("doc_id"), "parts"))
    ).drop("seed")
    matches_df = save(
        salted_df.repartition("part")
        .sortWithinPartitions("part")
        .mapInArrow(partial(_match_contexts, passages), _MATCH_SCHEMA)
    )

    bands_df = _filter_duplicate_digests(matches_df.where(col("digest").isNotNull()))
    windows_df = save(
        bands_df.select("doc_id", "edition", "starts", "words", inline("windows"))
    )
    cross_part_matches_df = _filter_duplicate_digests(windows_df).where(
        "doc_id > first"
    )
    repeats_df = union_all(
        matches_df.where(col("digest").isNull()), cross_part_matches_df
    )

    runs = collect_set(struct("starts", "offset", "words")).alias("runs")
    joined_df = df.join(
        repeats_df.groupBy("doc_id", "edition").agg(runs), ["doc_id", "edition"], "left"
    )
    # Marked nondeterministic only so that a filter on the result does not make Spark evaluate the UDF twice.
    remove_spans_udf = arrow_udf(
        _remove_spans_batch, _REMOVAL_SCHEMA
    ).asNondeterministic()
    return joined_df.withColumn(
        "cut", remove_spans_udf(when(col("runs").isNotNull(), col("text")), "runs")
    )


def _filter_duplicate_digests(df: DataFrame) -> DataFrame:
    """Filter a materialised DataFrame to duplicate digests, adding each digest's smallest doc_id as ``first``."""
    digest_counts_df = df.groupBy("digest").agg(
        F.min("doc_id").alias("first"), count("*").alias("uses")
    )
    return skew_aware_left_join(
        df, save(digest_counts_df.where("uses > 1")), "digest", "uses", "doc_id"
    ).where("uses > 1")


def _find_shared_seeds(texts: DataFrame, passages: PassageDedupConfig) -> DataFrame:
    """Return the ``seeds`` each document shares with another, with each seed's salt bucket count (``parts``)."""
    seeds_df = save(
        texts.drop("edition").mapInArrow(
            partial(_extract_seeds, passages), "doc_id long, seed long"
        )
    )
    seed_counts_df = save(
        seeds_df.groupBy("seed").agg(count("*").alias("uses")).where("uses > 1")
    )
    seed = struct("seed", ceil(col("uses") / passages.suffixes_per_part).alias("parts"))
    shared_seeds_df = skew_aware_left_join(
        seeds_df, seed_counts_df, "seed", "uses", "doc_id"
    ).where("uses > 1")
    return shared_seeds_df.groupBy("doc_id").agg(collect_set(seed).alias("seeds"))


def _extract_seeds(
    passages: PassageDedupConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        anchors = find_minimiser_anchors(
            split_words(batch["text"]), passages.min_words, passages.seed_words
        )
        seed_table = pa.table(
            {"doc_id": batch["doc_id"].take(anchors.row), "seed": anchors.seed}
        )
        yield from seed_table.group_by(["doc_id", "seed"], use_threads=False).aggregate(
            []
        ).to_batches()


def _extract_contexts(
    passages: PassageDedupConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the space-terminated words around each shared seed, with one row per distinct context in a text."""
    for batch in slice_batches(batches, "text"):
        words = split_words(batch["text"])
        anchors = find_minimiser_anchors(words, passages.min_words, passages.seed_words)
        shared_seeds = batch["seeds"].flatten()
        part_counts = (
            shared_seeds.field("parts")
            .take(pc.index_in(anchors.seed, shared_seeds.field("seed")))
            .fill_null(0)
            .to_numpy()
        )
        text_bytes = words.spelled_as(
            pc.binary_join_element_wise(words.distinct, "", " ")
        )[0].tobytes()
        byte_offsets = _compute_word_byte_offsets(words)
        relative_starts = anchors.start - words.bounds[anchors.row]
        anchor_columns = [
            anchors.row,
            anchors.seed,
            part_counts,
            anchors.lead,
            byte_offsets[anchors.start],
            byte_offsets[anchors.end],
            relative_starts,
        ]
        starts_by_context = defaultdict(list)
        for row, seed, num_parts, lead, byte_start, byte_end, word_start in np.stack(
            anchor_columns
        )[:, part_counts > 0].T.tolist():
            starts_by_context[
                row, seed, num_parts, lead, text_bytes[byte_start:byte_end]
            ].append(word_start)
        int64, int32 = pa.int64(), pa.int32()
        rows = [(*context, starts) for context, starts in starts_by_context.items()]
        context_batch = rows_to_batch(
            rows,
            row=int64,
            seed=int64,
            parts=int64,
            lead=int32,
            context=pa.string(),
            starts=pa.list_(int32),
        )
        yield _concat_columns(
            batch.select(["doc_id", "edition"]).take(context_batch["row"]),
            context_batch.drop_columns("row"),
        )


def _match_contexts(
    passages: PassageDedupConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each context's duplicate word range, followed by bands of the unmatched windows of salted seeds."""
    window_size = passages.min_words
    for batch in rebatch_by_key(slice_batches(batches, "context"), "part"):
        contexts = split_words(batch["context"])
        doc_ids = batch["doc_id"].to_numpy()
        is_salted = batch["parts"].to_numpy() > 1
        match_starts = contexts.counts()
        match_ends = np.zeros(len(batch), np.int64)
        unmatched_windows = []
        for rows, offsets, group_ids in group_equal_windows(
            contexts, batch["lead"].to_numpy(), window_size
        ):
            min_doc_ids = np.full(len(rows), doc_ids.max())
            np.minimum.at(min_doc_ids, group_ids, doc_ids[rows])
            is_duplicate = doc_ids[rows] > min_doc_ids[group_ids]
            # Every window of a context contains its seed, so the duplicate windows form one contiguous range.
            np.minimum.at(
                match_starts, rows[is_duplicate], offsets[is_duplicate].astype(np.int64)
            )
            np.maximum.at(
                match_ends,
                rows[is_duplicate],
                offsets[is_duplicate].astype(np.int64) + window_size,
            )
            unmatched_windows.append(
                np.stack([rows, offsets])[:, ~is_duplicate & is_salted[rows]]
            )

        rows = np.flatnonzero(match_ends)
        yield _build_match_batch(
            batch,
            rows,
            offset=match_starts[rows],
            words=match_ends[rows] - match_starts[rows],
        )
        if (windows := np.concatenate(unmatched_windows, axis=1)).size:
            yield _build_window_bands(
                batch, contexts, *windows[:, np.lexsort(windows[::-1])], window_size
            )


def _build_window_bands(
    batch: pa.RecordBatch,
    contexts: EncodedWords,
    rows: np.ndarray,
    offsets: np.ndarray,
    window_size: int,
) -> pa.RecordBatch:
    """Group adjacent ``windows`` into bands keyed by the digest of their overlap, which is usually unique.

    Bands are aligned to the anchor, so identical windows fall into bands with identical digests.
    """
    text_bytes = memoryview(flatten_bytes(batch["context"])[0])
    byte_offsets = _compute_word_byte_offsets(contexts)

    def compute_digests(starts: np.ndarray, num_words: int) -> pa.Array:
        byte_ranges = zip(
            byte_offsets[starts].tolist(), byte_offsets[starts + num_words].tolist()
        )
        return pa.array(
            [
                xxhash.xxh3_128_digest(text_bytes[start:end])
                for start, end in byte_ranges
            ],
            pa.binary(),
        )

    band_width = min(_WINDOWS_PER_BAND, window_size)
    starts = contexts.bounds[rows] + offsets
    overlap_starts = starts + (batch["lead"].to_numpy()[rows] - offsets) % band_width
    band_starts = np.flatnonzero(run_start_mask(overlap_starts))
    window_structs = pa.StructArray.from_arrays(
        [offsets, compute_digests(starts, window_size)], ["offset", "digest"]
    )
    windows = pa.ListArray.from_arrays(
        np.append(band_starts, len(rows)), window_structs
    )
    band_digests = compute_digests(
        overlap_starts[band_starts], window_size - band_width + 1
    )
    return _build_match_batch(
        batch,
        rows[band_starts],
        words=np.full(len(band_starts), window_size),
        digest=band_digests,
        windows=windows,
    )


def _build_match_batch(
    contexts: pa.RecordBatch, rows: np.ndarray, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    """Build a ``_MATCH_SCHEMA`` batch for the selected contexts, filling omitted columns with nulls."""
    window_fields = {"offset": pa.int64(), "digest": pa.binary()}
    column_types = window_fields | {
        "words": pa.int64(),
        "windows": pa.list_(pa.struct(window_fields)),
    }
    match_batch = pa.record_batch(
        {
            name: columns.get(name, pa.nulls(len(rows), dtype))
            for name, dtype in column_types.items()
        }
    )
    return _concat_columns(
        contexts.select(["doc_id", "edition", "starts"]).take(rows), match_batch
    )


def _concat_columns(left: pa.RecordBatch, right: pa.RecordBatch) -> pa.RecordBatch:
    return pa.record_batch(
        left.columns + right.columns, left.column_names + right.column_names
    )


def _compute_word_byte_offsets(words: EncodedWords) -> np.ndarray:
    """Return the byte offset of each word, assuming one space after every word."""
    return counts_to_offsets(words.lengths() + 1)


def _remove_spans_batch(texts: pa.Array, runs: pa.Array) -> pa.Array:
    span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
    context_starts, offsets, word_counts = runs.flatten().flatten()
    occurrence_counts = pc.list_value_length(context_starts).to_numpy()
    run_starts = context_starts.flatten().to_numpy() + np.repeat(
        offsets.to_numpy(), occurrence_counts
    )
    word_ranges = np.stack(
        [run_starts, run_starts + np.repeat(word_counts.to_numpy(), occurrence_counts)]
    )
    row_offsets = counts_to_offsets(occurrence_counts)[
        counts_to_offsets(pc.list_value_length(runs).fill_null(0).to_numpy())
    ]
    results = [
        _remove_spans(text.as_py(), text_runs) if text_runs.size else None
        for text, text_runs in zip(texts, np.hsplit(word_ranges, row_offsets[1:-1]))
    ]
    return pa.array(
        results,
        pa.struct(
            {
                "text": pa.string(),
                "removed_words": pa.int64(),
                "spans": pa.list_(span_type),
            }
        ),
    )


def _remove_spans(
    text: str, runs: np.ndarray
) -> tuple[str, int, list[tuple[int, int]]]:
    """Remove the words in each half-open range ``[runs[0, i], runs[1, i])``. Ranges may overlap."""
    is_word_char = ~np.isin(
        np.frombuffer(text.encode("utf-32-le"), np.uint32),
        list(ASCII_WHITESPACE),
        kind="sort",
    )
    word_starts, word_ends = _find_true_runs(is_word_char)
    start_counts, end_counts = (
        np.bincount(endpoints, minlength=len(word_starts) + 1) for endpoints in runs
    )
    run_starts, run_ends = _find_true_runs(np.cumsum(start_counts - end_counts) > 0)
    span_bounds = (
        np.stack(
            [word_starts[run_starts], np.append(word_starts, len(text))[run_ends]],
            axis=1,
        )
        .ravel()
        .tolist()
    )
    if span_bounds[-1] == len(text):
        span_bounds[-2] = int(word_ends[run_starts[-1] - 1]) if run_starts[-1] else 0
    remaining_text = "".join(
        text[start:end]
        for start, end in zip([0, *span_bounds[1::2]], [*span_bounds[0::2], len(text)])
    )
    return (
        remaining_text,
        int((run_ends - run_starts).sum()),
        list(zip(span_bounds[0::2], span_bounds[1::2])),
    )


def _find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    transitions = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return transitions[0::2], transitions[1::2]
