"""SentencePiece encoding and decoding of full texts, producing the same ids as the SentencePiece library.

Texts are split into words at boundaries that no piece can span, and only distinct words are segmented by
:mod:`tillwatch.llm.piece_lattice`. To avoid shuffling one row per word occurrence, texts are hash-partitioned into
blocks of bounded size. Each block sends its distinct words to the buckets of its section, receives their ids in the
same order, and assembles the ids of its texts. The number of blocks per section is capped, so frequent words cannot
cause bucket skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit, octet_length, pmod, xxhash64
from sentencepiece import SentencePieceProcessor

from tillwatch.llm.batches import (
    rows_to_batch,
    to_binary_array,
    flatten_bytes,
    release_memory,
    slice_batches,
    counts_to_offsets,
)
from tillwatch.llm.frames import get_id_and_text_columns
from tillwatch.llm.piece_lattice import MAX_WORD_LENGTH, segment_words
from tillwatch.llm.piece_model import PRESERVE_WHITESPACE_SPEC, SPACE_MARK, PieceModel
from tillwatch.llm.words import EncodedWords, split_at_byte_pairs
from tillwatch.session import get_shuffle_partitions

BLOCK_BYTES = 8 << 20

_BLOCKS_PER_SECTION = 256
_BUCKETS_PER_BLOCK = 3
_TASKS_PER_PARTITION = 8
# This byte never occurs in valid UTF-8.
_SEPARATOR = b"\xff"


def encode_pieces(
    docs: DataFrame,
    model: PieceModel,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    with_decoded: bool = False,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id`` and the piece ``ids`` of its full text, without BOS or EOS tokens.

    Null and empty texts produce no ids. Rows are encoded independently, including duplicates and rows with null
    ids. Other columns are ignored, and empty input returns no rows. Spans of more than ``MAX_WORD_LENGTH``
    characters without a safe split point are too long for the lattice fold and fall back to the SentencePiece
    library, which produces the same ids.

    ``with_decoded`` adds the output of :func:`decode_pieces` as ``decoded``, avoiding a second Python round trip.
    """
    serialized = model.serialized
    split_table = model.safe_cuts()
    unknown_id = model.unknown_id
    decode = _make_decoder(model) if with_decoded else None
    texts_df = docs.select(*get_id_and_text_columns(id_column, text_column))
    num_blocks = (
        1
        + (texts_df.agg(F.sum(octet_length("text") + 1)).first()[0] or 0) // block_bytes
    )
    num_buckets = _BUCKETS_PER_BLOCK * min(num_blocks, _BLOCKS_PER_SECTION)
    # Use an explicit partition count: buckets are small but expensive to process, so they must not be coalesced.
    num_tasks = min(
        _BUCKETS_PER_BLOCK * num_blocks,
        _TASKS_PER_PARTITION * get_shuffle_partitions(docs.sparkSession),
    )

    def encode_block(rows: pa.Table, responses: pa.Table) -> pa.Table:
        ids = _assemble_piece_ids(
            _extract_block_words(split_table, rows)[0], unknown_id, responses
        )
        return pa.table(
            {"doc_id": rows["doc_id"], "ids": ids}
            | ({"decoded": decode(ids)} if decode else {})
        )

    normalised_df = texts_df.mapInArrow(
        partial(_normalise_texts, serialized), "doc_id long, text binary"
    )
    block_id = pmod(xxhash64("doc_id", "text"), lit(num_blocks))
    blocks = (
        normalised_df.withColumn("block", block_id)
        .repartition("block")
        .groupBy("block")
    )
    requests_df = blocks.applyInArrow(
        lambda rows: _build_word_requests(split_table, num_buckets, rows),
        "bucket long, block long, words binary",
    )
    requests_by_bucket = requests_df.repartition(num_tasks, "bucket").groupBy("bucket")
    words_df = requests_by_bucket.applyInArrow(
        _get_distinct_words, "word string, bucket long"
    ).repartition(num_tasks, "bucket")
    responses_df = requests_by_bucket.cogroup(
        segment_words(words_df, model).groupBy("bucket")
    ).applyInArrow(
        lambda requests, segmented: _build_word_responses(
            serialized, requests, segmented
        ),
        "bucket long, block long, counts binary, ids binary",
    )
    schema = "doc_id long, ids array<int>" + ", decoded string" * with_decoded
    return blocks.cogroup(responses_df.groupBy("block")).applyInArrow(
        encode_block, schema
    )


def decode_pieces(ids: Column, model: PieceModel) -> Column:
    """Decode an array of piece ids to text, returning null for a null array.

    Decoding reverses encoding, except for the model's normalisation. Control ids and null elements are skipped,
    invalid UTF-8 bytes become U+FFFD, and an id outside the vocabulary raises an error.
    """
    return arrow_udf(_make_decoder(model), "string")(ids)


def _make_decoder(model: PieceModel) -> Callable[[pa.Array], pa.Array]:
    processor = SentencePieceProcessor(model_proto=model.serialized)
    surface_forms = [
        processor.decode([piece_id]).encode()
        for piece_id in range(processor.get_piece_size())
    ]
    for byte, piece_id in enumerate(model.byte_ids or []):
        surface_forms[piece_id] = bytes([byte])
    # Decoding a single piece strips the model's dummy prefix space, so these forms are only valid for the first id.
    prefix_lengths = np.zeros(len(surface_forms), np.int64)
    for piece, piece_id in model.ids.items():
        prefix_lengths[piece_id], surface_forms[piece_id] = (
            len(piece.encode()) - len(surface_forms[piece_id]),
            piece.encode(),
        )
    piece_bytes = pa.array([*surface_forms, b""], pa.large_binary())
    is_empty = pc.binary_length(piece_bytes).to_numpy() == 0

    def decode_row(ids: pa.Array) -> str:
        piece_ids = ids.fill_null(len(piece_bytes) - 1).to_numpy()
        piece_ids = piece_ids[~is_empty[piece_ids]]
        text_bytes = flatten_bytes(piece_bytes.take(piece_ids))[0]
        return (
            text_bytes[prefix_lengths[piece_ids[:1]].sum() :]
            .tobytes()
            .decode(errors="replace")
        )

    def decode(rows: pa.Array) -> pa.Array:
        return pa.array(
            [decode_row(row.values) if row.is_valid else None for row in rows],
            pa.string(),
        )

    return decode


def _normalise_texts(
    serialized: bytes, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Apply the model's normalisation and compress the texts for their only shuffle."""
    processor = SentencePieceProcessor(model_proto=serialized)
    compressor = zstandard.ZstdCompressor()
    for batch in slice_batches(batches, "text"):
        texts = (
            processor.normalize(text).replace(SPACE_MARK, " ")
            for text in batch["text"].to_pylist()
        )
        compressed = pa.array(
            [compressor.compress(text.encode()) for text in texts], pa.binary()
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "text": compressed})


def _extract_block_words(
    split_table: np.ndarray, rows: pa.Table
) -> tuple[EncodedWords, np.ndarray]:
    """Return a block's words and their hashes. Distinct words are sorted by hash to be independent of row order."""
    release_memory()
    texts = list(map(zstandard.ZstdDecompressor().decompress, rows["text"].to_pylist()))
    words = split_at_byte_pairs(
        np.frombuffer(b"".join(texts), np.uint8),
        counts_to_offsets([len(text) for text in texts]),
        split_table,
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.distinct.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    order = np.argsort(hashes)
    codes = np.argsort(order).astype(np.int32)[words.codes]
    return EncodedWords(words.distinct.take(order), codes, words.bounds), hashes[order]


def _build_word_requests(
    split_table: np.ndarray, num_buckets: int, rows: pa.Table
) -> pa.Table:
    block_id = rows["block"][0].as_py()
    words, hashes = _extract_block_words(split_table, rows)
    offsets = np.searchsorted(
        (hashes >> 32) * num_buckets >> 32, np.arange(num_buckets + 1)
    )
    distinct_words = words.distinct.to_numpy(zero_copy_only=False)
    requests = [
        (
            bucket_id,
            block_id,
            zstandard.compress(_SEPARATOR.join(distinct_words[start:end])),
        )
        for bucket_id, (start, end) in enumerate(
            pairwise(offsets), block_id // _BLOCKS_PER_SECTION * num_buckets
        )
        if start < end
    ]
    return pa.table(
        rows_to_batch(requests, bucket=pa.int64(), block=pa.int64(), words=pa.binary())
    )


def _decode_word_requests(requests: pa.Table) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the concatenated, dictionary-encoded words of all requests and the offsets of each request."""
    word_lists = [
        zstandard.decompress(compressed).split(_SEPARATOR)
        for compressed in requests["words"].to_pylist()
    ]
    words = pa.array(
        list(chain.from_iterable(word_lists)), pa.binary()
    ).dictionary_encode()
    return words, counts_to_offsets([len(word_list) for word_list in word_lists])


def _get_distinct_words(requests: pa.Table) -> pa.Table:
    words = _decode_word_requests(requests)[0].dictionary.cast(pa.string())
    words = words.filter(pc.less_equal(pc.utf8_length(words), MAX_WORD_LENGTH))
    return pa.table(
        {"word": words, "bucket": pa.repeat(requests["bucket"][0], len(words))}
    )


def _build_word_responses(
    serialized: bytes, requests: pa.Table, segmented: pa.Table
) -> pa.Table:
    requested_words, offsets = _decode_word_requests(requests)
    words = requested_words.dictionary.cast(pa.string())
    long_words = words.filter(pc.greater(pc.utf8_length(words), MAX_WORD_LENGTH))
    lookup_words = pa.concat_arrays([*segmented["word"].chunks, long_words])
    lookup_ids = pa.concat_arrays(
        [
            *segmented["ids"].cast(pa.list_(pa.int32())).chunks,
            _segment_long_words(serialized, long_words),
        ]
    )
    requested_ids = lookup_ids.take(
        pc.index_in(words, lookup_words).take(requested_words.indices)
    )
    parts = [requested_ids[start:end] for start, end in pairwise(offsets)]
    counts, values = (
        [_compress_ints(extract(part)) for part in parts]
        for extract in (pc.list_value_length, pc.list_flatten)
    )
    return pa.table(
        {
            "bucket": requests["bucket"],
            "block": requests["block"],
            "counts": counts,
            "ids": values,
        }
    )


def _segment_long_words(serialized: bytes, words: pa.Array) -> pa.Array:
    ids = []
    if len(words):
        processor = SentencePieceProcessor(
            model_proto=serialized + PRESERVE_WHITESPACE_SPEC
        )
        ids = processor.encode(words.to_pylist(), num_threads=1)
    return pa.array(ids, pa.list_(pa.int32()))


def _assemble_piece_ids(
    words: EncodedWords, unknown_id: int, responses: pa.Table
) -> pa.ListArray:
    counts, values = (
        _decompress_ints(column)
        for column in responses.sort_by("bucket").select(["counts", "ids"]).columns
    )
    data, byte_offsets = words.spelled_as(
        to_binary_array(values, counts_to_offsets(counts))
    )
    ids = data.view(np.int32)
    offsets = byte_offsets // values.itemsize
    # Collapse consecutive unknown ids within a text into one.
    unknown_positions = np.flatnonzero(ids == unknown_id)
    duplicate_positions = np.setdiff1d(
        unknown_positions[1:][np.diff(unknown_positions) == 1], offsets
    )
    return pa.ListArray.from_arrays(
        offsets - np.searchsorted(duplicate_positions, offsets),
        np.delete(ids, duplicate_positions),
    )


def _compress_ints(values: pa.Array) -> bytes:
    """Transpose 32-bit integers into byte planes and compress them."""
    return zstandard.compress(
        values.to_numpy().view(np.uint8).reshape(-1, 4).T.tobytes()
    )


def _decompress_ints(compressed: pa.ChunkedArray) -> np.ndarray:
    planes = [
        np.frombuffer(zstandard.decompress(part), np.uint8).reshape(4, -1)
        for part in compressed.to_pylist()
    ]
    return np.frombuffer(
        np.hstack([np.empty((4, 0), np.uint8), *planes]).T.tobytes(), np.int32
    )
