"""Document-level statistics for separating prose from low-quality text in any space-delimited language."""

from __future__ import annotations

import string

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.types import DoubleType, StructField, StructType

from tillwatch.llm.batches import flatten_bytes, run_start_mask, slice_batches
from tillwatch.llm.words import EncodedWords, encode_words, split_words

STATISTICS = (
    "words",
    "word_length",
    "letter_share",
    "capital_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "short_word_share",
    "long_word_share",
    "letterless_word_share",
    "distinct_word_share",
    "top_word_share",
    "distinct_pair_share",
    "words_per_line",
    "distinct_line_share",
)

_PUNCTUATION = ".,;:?!'\"()-"
# UTF-8 lead bytes for each character class. All non-ASCII characters count as letters.
_CHAR_CLASS_BYTES = {
    "letter": string.ascii_letters.encode() + bytes(range(0xC0, 0x100)),
    "capital": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "punctuation": _PUNCTUATION.encode(),
    "symbol": "".join(sorted(set(string.punctuation) - set(_PUNCTUATION))).encode(),
}
_UTF8_LEAD_BYTES = bytes(range(0x80)) + bytes(range(0xC0, 0x100))
_SHORT_WORD, _LONG_WORD = 3, 20


def compute_text_statistics(text: Column) -> Column:
    """Return a struct of all ``STATISTICS``. Every field is 0 if the text is null or has no words."""
    schema = StructType([StructField(name, DoubleType()) for name in STATISTICS])
    return arrow_udf(_compute_statistics_struct, schema)(coalesce(text, lit("")))


def _compute_statistics_struct(texts: pa.Array) -> pa.Array:
    batch_stats = [
        _compute_statistics(batch["text"])
        for batch in slice_batches([pa.record_batch({"text": texts})], "text")
    ]
    columns = [
        np.concatenate([np.empty(0), *(stats[name] for stats in batch_stats)])
        for name in STATISTICS
    ]
    return pa.StructArray.from_arrays(columns, STATISTICS)


def _compute_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts)
    lines = encode_words(pc.split_pattern(texts, "\n"))
    row_indices, word_codes, frequencies = _count_codes_per_row(
        words.codes, words.bounds
    )

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return np.bincount(
            row_indices, word_values[word_codes] * frequencies, len(texts)
        )

    def count_distinct(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return np.bincount(
            _count_codes_per_row(codes, offsets)[0], minlength=len(texts)
        )

    word_lengths = _count_characters(words, _UTF8_LEAD_BYTES)
    class_counts = {
        char_class: _count_characters(words, lead_bytes)
        for char_class, lead_bytes in _CHAR_CLASS_BYTES.items()
    }
    n_words, n_chars, n_lines = (
        np.maximum(count, 1)
        for count in (words.counts(), sum_per_text(word_lengths), lines.counts())
    )
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, row_indices, frequencies)
    return {
        "words": words.counts(),
        "word_length": sum_per_text(word_lengths) / n_words,
        **{
            f"{char_class}_share": sum_per_text(count) / n_chars
            for char_class, count in class_counts.items()
        },
        "short_word_share": sum_per_text(
            (word_lengths <= _SHORT_WORD) & (class_counts["letter"] > 0)
        )
        / n_words,
        "long_word_share": sum_per_text(word_lengths >= _LONG_WORD) / n_words,
        "letterless_word_share": sum_per_text(class_counts["letter"] == 0) / n_words,
        "distinct_word_share": np.bincount(row_indices, minlength=len(texts)) / n_words,
        "top_word_share": top_word_counts / n_words,
        "distinct_pair_share": count_distinct(_encode_bigrams(words), words.bounds)
        / n_words,
        "words_per_line": words.counts() / n_lines,
        "distinct_line_share": count_distinct(lines.codes, lines.bounds)
        * (words.counts() > 0)
        / n_lines,
    }


def _count_codes_per_row(
    codes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, code and occurrence count of each distinct (row, code) pair."""
    keys = np.sort(
        np.repeat(np.arange(len(offsets) - 1) << 32, np.diff(offsets)) | codes
    )
    run_starts = np.flatnonzero(run_start_mask(keys))
    return (
        keys[run_starts] >> 32,
        keys[run_starts] & 0xFFFFFFFF,
        np.diff(run_starts, append=len(keys)),
    )


def _encode_bigrams(words: EncodedWords) -> np.ndarray:
    """Return a code for each word paired with the previous word in the same text, if any."""
    previous_codes = np.append(0, words.codes + 1).astype(np.int64)
    previous_codes[words.bounds] = 0
    return pd.factorize(previous_codes[:-1] * len(words.distinct) + words.codes)[0]


def _count_characters(words: EncodedWords, lead_bytes: bytes) -> np.ndarray:
    """Count the characters in each distinct word whose first UTF-8 byte is in ``lead_bytes``."""
    byte_mask = np.zeros(256, np.int32)
    byte_mask[list(lead_bytes)] = 1
    data, offsets = flatten_bytes(words.distinct)
    return np.diff(np.append(0, np.cumsum(byte_mask[data]))[offsets])
