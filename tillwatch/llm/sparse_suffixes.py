"""Word-level sparse suffix arrays: suffix sampling, sorting and match extension."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd

from tillwatch.llm.batches import concat_ranges, run_start_mask
from tillwatch.llm.words import EncodedWords, hash_columns

_POSITION_MASK = np.uint64(2**32 - 1)


class Anchors(NamedTuple):
    """The sampled suffixes of a batch. Word positions are relative to the start of the batch.

    An anchor's context is the word range ``[start, end)``, which covers all windows that selected it. Its suffix
    starts ``lead`` words into the context, and ``seed`` is the hash of the suffix's leading words.
    """

    row: np.ndarray
    seed: np.ndarray
    start: np.ndarray
    end: np.ndarray
    lead: np.ndarray


def find_minimiser_anchors(
    words: EncodedWords, window_words: int, seed_words: int
) -> Anchors:
    """Find each window's minimiser: the n-gram of ``seed_words`` words with the smallest hash, leftmost on ties.

    Selection depends only on the window's words, so identical windows select the same relative position.
    """
    window_starts = concat_ranges(
        words.bounds[:-1], np.maximum(words.counts() - window_words + 1, 0)
    )
    if not len(window_starts):
        return Anchors(*[window_starts] * len(Anchors._fields))
    hashes = words.hashes()
    seeds = hash_columns(
        hashes[shift : len(hashes) - seed_words + 1 + shift]
        for shift in range(seed_words)
    )
    min_keys = seeds & ~_POSITION_MASK | np.arange(len(seeds), dtype=np.uint64)
    covered = 1
    seeds_per_window = window_words - seed_words + 1
    while step := min(covered, seeds_per_window - covered):
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        covered = covered + step
    minimiser_positions = (min_keys[window_starts] & _POSITION_MASK).view(np.int64)
    run_starts = np.flatnonzero(run_start_mask(minimiser_positions))
    position = minimiser_positions[run_starts]
    start = window_starts[run_starts]
    end = start + np.diff(run_starts, append=len(window_starts)) - 1 + window_words
    row = np.searchsorted(words.bounds, position, side="right") - 1
    return Anchors(row, seeds[position].view(np.int64), start, end, position - start)


def group_equal_windows(
    contexts: EncodedWords, anchor_offsets: np.ndarray, window_words: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the row indices, offsets and group ids of all windows in ``contexts``. Equal windows share a group id.

    Each yield holds the windows that start the same distance before their anchor, and group ids are only comparable
    within it. Two windows are equal if the match at the anchor extends left by that distance and right to the end
    of the window.
    """
    anchor_column = int(anchor_offsets.max()) + 1
    width = anchor_column + window_words
    aligned = np.zeros((len(anchor_offsets), width), np.uint32)
    aligned.ravel()[
        concat_ranges(
            np.arange(len(anchor_offsets)) * width + anchor_column - anchor_offsets,
            contexts.counts(),
        )
    ] = (
        contexts.codes + 1
    )
    right = _SortedRows.of(aligned[:, anchor_column:])
    left = _SortedRows.of(aligned[:, anchor_column - 1 :: -1])
    last_offsets = contexts.counts() - window_words
    for left_length in range(anchor_column):
        rows = np.flatnonzero(
            (anchor_offsets >= left_length)
            & (anchor_offsets - left_length <= last_offsets)
        )
        group_keys = (
            right.runs(window_words - left_length)[rows] * len(anchor_offsets)
            + left.runs(left_length)[rows]
        )
        yield rows, anchor_offsets[rows] - left_length, pd.factorize(group_keys)[0]


class _SortedRows(NamedTuple):
    """The sort ``rank`` of each row of words, and the longest common prefix (LCP) array of the sorted rows."""

    rank: np.ndarray
    common: np.ndarray

    @staticmethod
    def of(rows: np.ndarray) -> _SortedRows:
        rows = np.ascontiguousarray(rows)
        order = np.argsort(rows.view(f"S{rows.shape[1] * rows.itemsize}").ravel())
        mismatches = np.diff(rows[order], axis=0) != 0
        lcp = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), rows.shape[1])
        return _SortedRows(np.argsort(order), np.append(0, lcp))

    def runs(self, prefix_length: int) -> np.ndarray:
        """Return a group id for each row, shared by rows whose first ``prefix_length`` words match."""
        return np.cumsum(np.append(False, self.common[1:] < prefix_length))[self.rank]
