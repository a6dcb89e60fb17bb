"""Pack documents into training sequences using hierarchical best-fit bin packing.

Groups of bounded size are packed independently with best-fit decreasing. Nearly full bins are final. Underfilled
bins become the items of the next level, where the residual bins of many groups are packed together in the same
way. This repeats until a single group remains.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from tillwatch.llm.batches import to_binary_array, concat_ranges
from tillwatch.llm.frames import get_id_and_text_columns, save
from tillwatch.llm.tokens import TextEncoder

MAX_SEQUENCE_LENGTH = 4096
ITEMS_PER_GROUP = 50_000
FILL_RATIO_THRESHOLD = 0.995

# Stop early if a level cuts the residual bin count by less than this fraction, e.g. when all pieces exceed half a bin.
_MIN_GAIN = 0.01
_BIN_NUMBER_BITS = 32
_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def tokenize_and_split(
    docs: DataFrame,
    encoder: TextEncoder,
    capacity: int = MAX_SEQUENCE_LENGTH,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize full texts, splitting only those over ``capacity`` tokens into full-length pieces and a remainder.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (token ids as unsigned 32-bit integers). A null
    or empty text produces one piece containing only the EOS token. Rows are split independently, even if their ids
    are null or duplicated. Other columns are ignored.
    """
    texts = docs.select(*get_id_and_text_columns(id_column, text_column))
    return texts.mapInArrow(
        partial(_tokenize_and_split_batches, encoder, capacity), _PIECE_SCHEMA
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    *,
    items_per_group: int = ITEMS_PER_GROUP,
    fill_ratio_threshold: float = FILL_RATIO_THRESHOLD,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence, leaving no gaps.

    The input must have ``doc_id``, ``piece`` and ``length``. Every row is assigned exactly once, including duplicate
    rows and null ids; ties in length are broken by id. Other columns are passed through, but existing
    ``sequence_id`` and ``offset`` columns are replaced. Empty input returns no rows. Raises ``ValueError`` if a
    length is null, negative or greater than ``capacity``.
    """
    row_struct = struct("*").alias("row")
    input_df = pieces.drop("sequence_id", "offset")
    items = save(
        input_df.select(
            struct("doc_id", "piece").alias("item"),
            col("length").cast("long"),
            row_struct,
        )
    )
    item_count, valid_count = items.agg(
        count("*"), count_if(col("length").between(0, capacity))
    ).first()
    if valid_count < item_count:
        raise ValueError(
            f"{item_count - valid_count} pieces have no length between 0 and {capacity}."
        )

    packed = level = _pack_groups(items, item_count, capacity, items_per_group)
    levels: list[DataFrame] = []
    while item_count > items_per_group:
        underfilled = level.where(col("fill") < fill_ratio_threshold * capacity)
        residual_bins = save(
            underfilled.select(
                col("bin").alias("item"), col("fill").alias("length")
            ).distinct()
        )
        prev_count = item_count
        item_count = residual_bins.count()
        if not item_count or (levels and item_count > (1 - _MIN_GAIN) * prev_count):
            break
        level = _pack_groups(
            residual_bins, item_count, capacity, items_per_group, merging=True
        )
        levels.append(level)

    if levels:
        moves = levels.pop()
        while levels:
            moves = _apply_bin_moves(levels.pop(), moves)
        packed = _apply_bin_moves(packed, moves)
    return packed.select("row.*", col("bin").alias("sequence_id"), "offset")


def build_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into training rows with ``sequence_id``, ``ids``, ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    columns = {
        "ids": token_ids,
        "doc_ids": col("pieces.doc_id"),
        "offsets": col("pieces.offset"),
    }
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .withColumns(columns)
        .drop("pieces")
    )


def pack_best_fit(lengths: Iterable[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in order, to the fullest bin it fits in and return the bin ids and offsets."""
    bins_by_free_space: defaultdict[int, list[int]] = defaultdict(list)
    free_space_mask = (
        0  # Bit r is set while some bin has exactly r tokens of free space.
    )
    n_bins, bins, offsets = 0, [], []
    for length in lengths:
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        bins.append(bin_id)
        offsets.append(capacity - free_space)
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << (free_space - length)
    return bins, offsets


def _tokenize_and_split_batches(
    encoder: TextEncoder, capacity: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for doc_ids, token_ids, doc_offsets in encoder.encode(batches):
        piece_counts = -(-np.diff(doc_offsets) // capacity)
        row_idx = np.repeat(np.arange(len(piece_counts)), piece_counts)
        piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        piece_offsets = np.append(
            doc_offsets[row_idx] + piece_idx * capacity, len(token_ids)
        )
        columns = [
            doc_ids.take(row_idx),
            piece_idx.astype(np.int32),
            piece_idx * capacity,
            np.diff(piece_offsets),
            to_binary_array(token_ids, piece_offsets),
        ]
        yield pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])


def _pack_groups(
    items: DataFrame,
    item_count: int,
    capacity: int,
    items_per_group: int,
    merging: bool = False,
) -> DataFrame:
    """Hash-partition items into groups and pack each one, adding ``bin``, ``offset`` and the bin's total ``fill``.

    With ``merging``, the items are themselves bins, and a merged bin keeps the id of its first item.
    """

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("item", "ascending")])
        lengths = group["length"].to_numpy()
        bins, offsets = (
            np.array(values, np.int64)
            for values in pack_best_fit(lengths.tolist(), capacity)
        )
        fills = np.bincount(bins, lengths).astype(np.int64)[bins]
        if merging:
            bin_ids = group["item"].to_numpy()[np.unique(bins, return_index=True)[1]][
                bins
            ]
        else:
            bin_ids = group["group"].to_numpy() << _BIN_NUMBER_BITS | bins
        return pa.table(
            [*group.columns, bin_ids, offsets, fills],
            [*group.column_names, "bin", "offset", "fill"],
        )

    n_groups = max(1, -(-item_count // items_per_group))
    # The row index in the saved files distinguishes duplicate rows and is stable across task retries.
    with_groups = items.withColumn(
        "group", pmod(xxhash64("item", "_metadata.row_index"), lit(n_groups))
    )
    schema = StructType(
        [
            *with_groups.schema,
            *(StructField(name, LongType()) for name in ("bin", "offset", "fill")),
        ]
    )
    return save(
        with_groups.groupBy("group").applyInArrow(pack_group, schema).drop("group")
    )


def _apply_bin_moves(packed: DataFrame, moves: DataFrame) -> DataFrame:
    """Update the bin and offset of rows in ``packed`` whose bins were merged into other bins."""
    bin_mapping = moves.select(
        col("item").alias("bin"), col("bin").alias("into"), col("offset").alias("shift")
    )
    updated_columns = {
        "bin": coalesce("into", "bin"),
        "offset": col("offset") + coalesce("shift", lit(0)),
    }
    return (
        packed.join(bin_mapping, "bin", "left")
        .withColumns(updated_columns)
        .drop("into", "shift")
    )
