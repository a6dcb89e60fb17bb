from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_words,
    sample_rows,
    join_words,
)
from tillwatch.llm import near_dedup, queries
from tillwatch.llm.batches import counts_to_offsets
from tillwatch.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tillwatch.llm.shingles import (
    ShingleSets,
    compute_exact_shingles,
    compute_hashed_shingles,
    compute_similarity_sketches,
)


def get_shingles(text):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_near_duplicates(rows):
    doc_shingles = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    clusters = {doc_id: {doc_id} for doc_id, _ in rows}
    for (left_id, left), (right_id, right) in combinations(
        [row for row in doc_shingles if row[0] is not None and row[1]], 2
    ):
        if 100 * len(left & right) >= 75 * len(left | right):
            merged = clusters[left_id] | clusters[right_id]
            clusters |= dict.fromkeys(merged, merged)
    return [
        (doc_id, len(shingles), min(clusters[doc_id]), doc_id == min(clusters[doc_id]))
        for doc_id, shingles in doc_shingles
    ]


@settings(deadline=None)
@given(st.lists(st.text("aAÄb \n\x0b\x1c", max_size=40), min_size=2, max_size=5))
def test_shingle_sets_match_sets_of_word_tuples(texts):
    expected = [get_shingles(text) for text in texts]
    for shingle_sets in (
        compute_hashed_shingles(pa.array(texts), 5),
        compute_exact_shingles(pa.array(texts), 5),
    ):
        assert shingle_sets.sizes().tolist() == [len(shingles) for shingles in expected]
        assert len(np.intersect1d(shingle_sets.of(0), shingle_sets.of(1))) == len(
            expected[0] & expected[1]
        )


@pytest.mark.parametrize("size", [4, 40, 2000])
def test_sketches_fill_all_bins_and_estimate_jaccard_similarity(size):
    shingle_hashes = np.random.default_rng(size).integers(
        0, 2**64, (200, size), np.uint64
    )
    full_sketches, subset_sketches = (
        compute_similarity_sketches(
            ShingleSets(hashes.ravel(), counts_to_offsets([hashes.shape[1]] * 200)), 128
        )
        for hashes in (shingle_hashes, shingle_hashes[:, : size * 3 // 4])
    )
    similarity = (full_sketches == subset_sketches).mean(axis=1)
    assert full_sketches.max() < 2**64 - 1
    assert (
        similarity.mean() == pytest.approx(0.75, abs=0.01)
        and similarity.std() < 1.15 * (0.75 * 0.25 / 128) ** 0.5
    )


def test_edge_cases_match_brute_force(odd_docs):
    expected = brute_force_near_duplicates(EDGE_CASE_ROWS)
    assert_same_rows(find_near_duplicates(odd_docs), expected)
    deduped_df = drop_near_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        [row for row, result in zip(EDGE_CASE_ROWS, expected) if result[3]],
    )


def test_tiled_comparison_finds_pairs_missed_by_star_comparison(spark, monkeypatch):
    rng = Random(0)
    shared_prefix = generate_words(10, 120)
    sliding_window_words = generate_words(11, 400)
    suffixes = [generate_words(20 + i, 30) for i in range(12)]
    texts = [
        join_words(
            shared_prefix,
            rng.choice(suffixes),
            generate_words(50 + i, rng.randrange(14)),
        )
        for i in range(60)
    ]
    texts += [
        join_words(sliding_window_words[start : start + 74])
        for start in range(0, 200, 10)
    ]
    texts += [join_words(generate_words(12, count)) for count in (79, 104)] + [
        join_words(generate_words(13, count)) for count in (78, 104)
    ]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    original_star_seats = near_dedup._star_seats
    monkeypatch.setattr(
        near_dedup,
        "_star_seats",
        lambda members, config: original_star_seats(members.where("size = 2"), config),
    )
    assert_same_rows(
        find_near_duplicates(
            documents(spark, rows), SimilarityConfig(block_load=20_000)
        ),
        brute_force_near_duplicates(rows),
    )


def test_shared_passage_alone_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    rows = [
        (
            doc_id,
            join_words(generate_words(10, 84), [f"own{doc_id}-{i}" for i in range(20)]),
        )
        for doc_id in range(300)
    ]
    monkeypatch.setattr(
        near_dedup,
        "_tile_seats",
        lambda *_: pytest.fail("Nothing should be left to compare."),
    )
    assert find_near_duplicates(documents(spark, rows)).where("kept").count() == 300


def test_empty_input_returns_no_rows(no_docs):
    assert find_near_duplicates(no_docs).isEmpty()


def test_sample_corpus_matches_brute_force(spark, small_shop):
    assert_same_rows(
        queries.near_duplicates(spark, small_shop),
        brute_force_near_duplicates(sample_rows(small_shop)),
    )
