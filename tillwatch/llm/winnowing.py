"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003), using only Spark SQL functions.

A rolling hash is computed for each n-gram of ``k`` words. Each sliding window of ``window`` hashes contributes its
minimum hash and that hash's position, taking the rightmost on ties. Two texts that share ``window + k - 1``
consecutive words are guaranteed to share a selected hash. Matches shorter than ``k`` words are not detected.

A fingerprint is an array of packed hashes in text order. A packed hash (``mark``) is a single integer that encodes
a hash and its position.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_min,
    array_union,
    bitwise_not,
    coalesce,
    concat,
    element_at,
    flatten,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tillwatch.llm.frames import get_id_and_text_columns

NGRAM_SIZE = 5
WINDOW_SIZE = 4

# Thai, Lao, Chinese and Japanese are written without spaces, so each of their characters counts as a word.
_UNSPACED_SCRIPT_RANGES = r"\u0E00-\u0EFF\u2E80-\u9FFF"
WORD_PATTERN = rf"[^\s{_UNSPACED_SCRIPT_RANGES}]{{1,32}}|[{_UNSPACED_SCRIPT_RANGES}]"

# The largest prime below 2**36, and a base small enough that no product overflows 63 bits.
MODULUS = 2**36 - 5
BASE = 1_000_003
WORD_HASH_RANGE = 2**26

_POSITION_BITS = 27
_MAX_POSITION = 2**_POSITION_BITS - 1
# Appending to an array copies it, so the rolling hash is computed in chunks of this many positions.
_ROLL_LENGTH = 16


def fingerprint(text: Column, k: int = NGRAM_SIZE, window: int = WINDOW_SIZE) -> Column:
    """Compute the fingerprint of a text of up to 134 million words, normalizing case and whitespace.

    Returns an empty array if the text is null or has no words. Fewer than ``k`` words are hashed as a single
    n-gram, and fewer than ``window`` n-grams form a single window.
    """
    if k < 1 or window < 1:
        raise ValueError("k and window must be at least 1.")
    words = regexp_extract_all(lower(coalesce(text, lit(""))), lit(WORD_PATTERN), 0)
    word_hashes = transform(
        words, lambda word: xxhash64(word).bitwiseAND(WORD_HASH_RANGE - 1)
    )

    def winnow(word_hashes: Column) -> Column:
        selected_hashes = _evaluate_once(
            transform(_rolling_hashes(word_hashes, k), _pack_hash_position),
            lambda packed_hashes: _window_minima(packed_hashes, window),
        )
        return when(size(word_hashes) > 0, selected_hashes).otherwise(word_hashes)

    return _evaluate_once(word_hashes, winnow)


def hash_of(mark: Column) -> Column:
    """Extract the n-gram hash from a packed hash."""
    return shiftright(mark, _POSITION_BITS)


def decode_position(mark: Column) -> Column:
    """Extract the n-gram's zero-based word offset from a packed hash."""
    return bitwise_not(mark).bitwiseAND(_MAX_POSITION)


def format_fingerprint(packed_hashes: Column) -> Column:
    """Format a fingerprint as a string of space-separated hexadecimal values."""
    return array_join(transform(packed_hashes, lambda mark: F.hex(mark)), " ")


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' distinct hashes, or 1 if both are empty."""

    def compute_similarity(hash_sets: Column) -> Column:
        total_size = size(hash_sets[0]) + size(hash_sets[1])
        union_size = size(array_union(hash_sets[0], hash_sets[1]))
        return coalesce(try_divide(total_size, union_size) - 1, lit(1.0))

    return _evaluate_once(
        transform(
            array(left, right),
            lambda packed_hashes: array_distinct(transform(packed_hashes, hash_of)),
        ),
        compute_similarity,
    )


def fingerprint_documents(
    docs: DataFrame,
    k: int = NGRAM_SIZE,
    window: int = WINDOW_SIZE,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id`` and its ``fingerprint`` as an array of (``hash``, ``position``) structs.

    Rows are processed independently, so null IDs and duplicate rows are preserved. Null and empty texts produce
    an empty array. Other columns are ignored, and empty input produces no rows.
    """
    doc_id, text = get_id_and_text_columns(id_column, text_column)

    def unpack(mark: Column) -> Column:
        return struct(
            hash_of(mark).alias("hash"), decode_position(mark).alias("position")
        )

    return docs.select(
        doc_id, transform(fingerprint(text, k, window), unpack).alias("fingerprint")
    )


def _evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``expr`` once and pass it to ``func``. Inlining it in a lambda would re-evaluate it per element."""
    return transform(array(expr), lambda value: func(value))[0]


def _rolling_hashes(word_hashes: Column, k: int) -> Column:
    """Compute the Karp-Rabin hash of each n-gram incrementally from the previous hash."""
    last_ngram_index = greatest(size(word_hashes) - k, lit(0))
    removal_factor = MODULUS - pow(BASE, k, MODULUS)

    def append_next_hash(hashes: Column, position: Column) -> Column:
        next_hash = (
            element_at(hashes, -1) * BASE
            + word_hashes[position + (k - 1)]
            + word_hashes[position - 1] * removal_factor
        ) % MODULUS
        return concat(hashes, array(next_hash))

    def hash_chunk(start: Column) -> Column:
        zero = lit(0).cast("long")
        initial_hash = aggregate(
            F.slice(word_hashes, start + 1, k),
            zero,
            lambda acc, x: (acc * BASE + x) % MODULUS,
        )
        remaining_positions = F.slice(
            sequence(start, least(start + (_ROLL_LENGTH - 1), last_ngram_index)),
            2,
            _ROLL_LENGTH,
        )
        return aggregate(remaining_positions, array(initial_hash), append_next_hash)

    return flatten(
        transform(sequence(lit(0), last_ngram_index, lit(_ROLL_LENGTH)), hash_chunk)
    )


def _pack_hash_position(gram_hash: Column, position: Column) -> Column:
    """Pack a hash and position into one integer, inverting the position so the rightmost tie sorts first."""
    return shiftleft(gram_hash, _POSITION_BITS) + (_MAX_POSITION - position)


def _window_minima(packed_hashes: Column, window: int) -> Column:
    starts = sequence(lit(1), greatest(size(packed_hashes) - (window - 1), lit(1)))
    return array_distinct(
        transform(
            starts, lambda start: array_min(F.slice(packed_hashes, start, window))
        )
    )
