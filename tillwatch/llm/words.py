"""Tokenize batches of text into dictionary-encoded words, and hash word sequences."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillwatch.llm.batches import to_binary_array, flatten_bytes, counts_to_offsets

ASCII_WHITESPACE = b" \t\n\v\f\r"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


class EncodedWords(NamedTuple):
    """Dictionary-encoded words. Text ``i`` consists of ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def lengths(self) -> np.ndarray:
        """Return the length of each word in bytes."""
        return pc.binary_length(self.distinct).to_numpy()[self.codes]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Unlike dictionary codes, hashes are stable across batches."""
        vocabulary = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )[self.codes]

    def spelled_as(self, replacements: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Decode using ``replacements`` as the dictionary, returning the concatenated bytes and text offsets."""
        data, word_offsets = flatten_bytes(replacements.take(self.codes))
        return data, word_offsets[self.bounds]


def encode_words(word_lists: pa.ListArray) -> EncodedWords:
    """Dictionary-encode the words in each list, dropping empty strings."""
    words = word_lists.flatten()
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    offsets = counts_to_offsets(pc.list_value_length(word_lists).to_numpy())
    encoded = words.dictionary_encode()
    cumulative_empty_counts = np.searchsorted(np.flatnonzero(~is_non_empty), offsets)
    return EncodedWords(
        encoded.dictionary,
        encoded.indices.to_numpy()[is_non_empty],
        offsets - cumulative_empty_counts,
    )


def split_words(texts: pa.Array) -> EncodedWords:
    """Split each text on ASCII whitespace. The input must not contain nulls."""
    return encode_words(pc.ascii_split_whitespace(texts))


def split_at_byte_pairs(
    data: np.ndarray, offsets: np.ndarray, split_table: np.ndarray
) -> EncodedWords:
    """Split texts between adjacent bytes ``a`` and ``b`` where ``split_table[a, b]`` is true, keeping all bytes."""
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1 : len(data)] = split_table.ravel()[
        data[:-1].astype(np.uint16) << 8 | data[1:]
    ]
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    encoded = to_binary_array(data, word_offsets).dictionary_encode()
    return EncodedWords(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(word_offsets, offsets),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(_MIX_MULTIPLIERS[0])
    values = (values ^ (values >> np.uint64(27))) * np.uint64(_MIX_MULTIPLIERS[1])
    return values ^ (values >> np.uint64(31))


def hash_columns(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Combine equal-length hash columns into one hash per row. The result depends on column order."""
    columns = iter(columns)
    combined = next(columns).copy()
    for column in columns:
        combined *= np.uint64(GOLDEN_GAMMA)
        combined += column
    return mix64(combined)
