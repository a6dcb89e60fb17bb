from __future__ import annotations

import zlib
from collections import Counter
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, ids_to_bytes, sample_rows
from tillwatch.llm import queries
from tillwatch.llm.packing import (
    pack_best_fit,
    build_sequences,
    tokenize_and_split,
    pack_pieces,
)


def validate_and_count_sequences(packed_df, capacity):
    """Assert that each sequence is contiguous from offset 0 and within capacity, and return the sequence count."""
    sequence_lengths = Counter()
    for sequence_id, offset, length in sorted(
        collect_tuples(packed_df, "sequence_id", "offset", "length")
    ):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths)


def make_pieces_df(spark, lengths):
    rows = [
        (doc_id, 0, length, "stale", "extra") for doc_id, length in enumerate(lengths)
    ]
    return spark.createDataFrame(
        rows, "doc_id long, piece int, length long, offset string, bin string"
    )


def expected_pieces(rows, token_ids, payload_fn):
    return [
        (
            doc_id,
            start // 4096,
            start,
            len(ids[start : start + 4096]),
            payload_fn(ids_to_bytes(ids[start : start + 4096])),
        )
        for doc_id, ids in ((doc_id, token_ids(text)) for doc_id, text in rows)
        for start in range(0, len(ids), 4096)
    ]


@given(st.lists(st.integers(1, 20)))
def test_best_fit_selects_fullest_bin_with_capacity(lengths):
    bin_loads = Counter()
    for length, bin_id, offset in zip(lengths, *pack_best_fit(lengths, 20)):
        assert (
            offset
            == bin_loads[bin_id]
            == max([0, *(load for load in bin_loads.values() if load + length <= 20)])
        )
        bin_loads[bin_id] += length


def test_merges_underfilled_bins_hierarchically_across_groups(spark):
    rng = Random(0)
    lengths = [rng.randint(1, 9) for _ in range(600)]
    packed_df = pack_pieces(make_pieces_df(spark, lengths), 1000, items_per_group=8)
    assert sorted(collect_tuples(packed_df, "doc_id", "length", "bin")) == [
        (*item, "extra") for item in enumerate(lengths)
    ]
    assert validate_and_count_sequences(packed_df, 1000) <= sum(lengths) // 1000 + 2


def test_packing_terminates_when_no_bins_can_merge(spark):
    assert (
        validate_and_count_sequences(
            pack_pieces(make_pieces_df(spark, [60] * 100), 100, items_per_group=10), 100
        )
        == 100
    )


def test_rejects_oversized_and_null_length_pieces(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(make_pieces_df(spark, [101, None, 5]), 100)


def test_packing_preserves_tokens_for_edge_cases(odd_docs, encoder, token_ids):
    packed_df = pack_pieces(tokenize_and_split(odd_docs, encoder))
    assert_same_rows(
        packed_df.drop("sequence_id", "offset"),
        expected_pieces(EDGE_CASE_ROWS, token_ids, bytes),
    )
    sequences = dict(collect_tuples(build_sequences(packed_df), "sequence_id", "ids"))
    assert len(sequences) == validate_and_count_sequences(packed_df, 4096)
    for sequence_id, offset, ids in collect_tuples(
        packed_df, "sequence_id", "offset", "ids"
    ):
        assert sequences[sequence_id][4 * offset :].startswith(ids)


def test_empty_input_returns_no_rows(no_docs):
    assert queries.build_packing_plan(no_docs).isEmpty()


def test_sample_corpus_packs_within_one_percent_of_lower_bound(
    spark, medium_shop, token_ids
):
    packed_df = queries.packed_documents(spark, medium_shop)
    expected = expected_pieces(sample_rows(medium_shop), token_ids, zlib.crc32)
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected)
    assert (
        validate_and_count_sequences(packed_df, 4096)
        <= 1.01 * sum(piece[3] for piece in expected) / 4096
    )
