"""Word shingle sets and fast similarity sketches for batches of texts."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tillwatch.llm.batches import concat_ranges, run_start_mask, counts_to_offsets
from tillwatch.llm.words import GOLDEN_GAMMA, hash_columns, mix64, split_words

_VALUE_BITS = 48


class ShingleSets(NamedTuple):
    """Flattened shingle sets. Set ``i`` is ``members[bounds[i]:bounds[i + 1]]``, in ascending order."""

    members: np.ndarray
    bounds: np.ndarray

    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def of(self, row: int) -> np.ndarray:
        return self.members[self.bounds[row] : self.bounds[row + 1]]


def compute_hashed_shingles(texts: pa.Array, shingle_size: int) -> ShingleSets:
    """Return each text's distinct shingles of ``shingle_size`` words as 64-bit hashes, after ASCII lowercasing.

    A text with fewer words produces one shingle, and a text with no words produces none.
    """
    words = split_words(pc.ascii_lower(texts))
    return _build_shingle_sets(words.hashes(), words.bounds, shingle_size, hash_columns)


def compute_exact_shingles(texts: pa.Array, shingle_size: int) -> ShingleSets:
    """Return each text's distinct shingles as collision-free integer codes, comparable only within this batch."""
    words = split_words(pc.ascii_lower(texts))

    def factorize_shingles(columns: list[np.ndarray]) -> np.ndarray:
        return reduce(
            lambda acc, codes: pd.factorize(acc * (len(words.distinct) + 1) + codes)[0],
            columns,
        )

    return _build_shingle_sets(
        words.codes.astype(np.int64) + 1, words.bounds, shingle_size, factorize_shingles
    )


def compute_similarity_sketches(shingle_sets: ShingleSets, num_bins: int) -> np.ndarray:
    """Compute a sketch of ``num_bins`` values for each set of hashes (Dahlgaard, Knudsen and Thorup, 2017).

    The probability that two sketches match in a bin equals the Jaccard similarity of their sets, and the fraction
    of matching bins satisfies Chernoff bounds. Each pass hashes every member to a bin and to a value greater than
    any from earlier passes, and each bin keeps its minimum. A set is finished once all its bins are filled, which
    takes one pass for a long text. From pass ``num_bins`` onwards, all members are assigned to each bin in turn, so
    no bin stays empty.
    """
    empty_sentinel = np.iinfo(np.uint64).max
    sketches = np.full((len(shingle_sets.bounds) - 1, num_bins), empty_sentinel)
    rows = np.flatnonzero(shingle_sets.sizes())
    members = shingle_sets.members
    sizes = shingle_sets.sizes()[rows]
    for pass_index in range(2 * num_bins):
        if not len(rows):
            break
        hashes = mix64(members + np.uint64((pass_index + 1) * GOLDEN_GAMMA % 2**64))
        hashed_bins = ((hashes >> _VALUE_BITS) * num_bins >> (64 - _VALUE_BITS)).view(
            np.int64
        )
        target_bins = hashed_bins if pass_index < num_bins else pass_index - num_bins
        values = hashes & np.uint64(2**_VALUE_BITS - 1) | np.uint64(
            pass_index << _VALUE_BITS
        )
        np.minimum.at(
            sketches.ravel(), np.repeat(rows * num_bins, sizes) + target_bins, values
        )
        unfilled = sketches[rows].max(axis=1) == empty_sentinel
        rows = rows[unfilled]
        members = members[np.repeat(unfilled, sizes)]
        sizes = sizes[unfilled]
    return sketches


def compute_band_keys(sketches: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each sketch into ``num_bands`` equal LSH bands and return one hash per band."""
    bands = sketches.reshape(len(sketches), num_bands, -1)
    band_indices = np.broadcast_to(
        np.arange(num_bands, dtype=np.uint64), bands.shape[:2]
    )
    return hash_columns([band_indices, *mix64(bands).transpose(2, 0, 1)])


def _build_shingle_sets(
    words: np.ndarray,
    offsets: np.ndarray,
    shingle_size: int,
    combine: Callable[[list[np.ndarray]], np.ndarray],
) -> ShingleSets:
    """Build each text's sorted, deduplicated shingles. Short non-empty texts are zero-padded to one shingle."""
    counts = np.diff(offsets)
    padding = np.where(counts > 0, np.maximum(shingle_size - counts, 0), 0)
    padded = np.insert(words, np.repeat(offsets[1:], padding), 0)
    ngrams = combine(
        [
            padded[shift : len(padded) - shingle_size + 1 + shift]
            for shift in range(shingle_size)
        ]
    )
    shingle_counts = np.maximum(counts + padding - shingle_size + 1, 0)
    shingles = ngrams[
        concat_ranges(counts_to_offsets(counts + padding)[:-1], shingle_counts)
    ]
    offsets = counts_to_offsets(shingle_counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = run_start_mask(shingles)
    is_first[offsets[:-1][shingle_counts > 0]] = True
    return ShingleSets(shingles[is_first], counts_to_offsets(is_first)[offsets])
