from __future__ import annotations

import hashlib
from collections import Counter

import duckdb
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.helpers import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tillwatch.llm import queries
from tillwatch.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tillwatch.llm.trie import DedupTrie


def brute_force_exact_duplicates(rows, choose):
    expected = []
    for doc_id, text in rows:
        matching_ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        canonical_id = choose(
            [other_id for other_id in matching_ids if other_id is not None],
            default=None,
        )
        expected.append(
            (
                doc_id,
                canonical_id,
                len(matching_ids),
                doc_id == canonical_id,
                hashlib.sha256((text or "").encode()).hexdigest(),
            )
        )
    return expected


@given(st.lists(st.tuples(st.text("ab", max_size=6), st.integers(), st.booleans())))
def test_trie_never_splits_key_between_memory_and_spill(operations):
    trie, spilled = DedupTrie(), []
    for text, doc_id, should_spill in operations:
        if not trie.insert(text.encode(), doc_id, 1):
            spilled.append((text.encode(), doc_id, 1))
        spilled += trie.spill() if should_spill else []
    in_memory = list(trie.entries())
    assert bool(in_memory) == bool(operations) and not {
        key for key, *_ in in_memory
    } & {key for key, *_ in spilled}
    assert trie.size == DedupTrie.size_of(
        len(in_memory), sum(len(key) for key, *_ in in_memory)
    )
    key_counts = Counter(
        key.decode() for key, _, count in in_memory + spilled for _ in range(count)
    )
    assert key_counts == Counter(text for text, *_ in operations)
    assert all(
        canonical_id
        == min(doc_id for text, doc_id, _ in operations if text.encode() == key)
        for key, canonical_id, _ in in_memory
    )


@pytest.mark.parametrize(("keep", "choose"), [("smallest", min), ("largest", max)])
def test_edge_cases_match_brute_force(odd_docs, keep, choose):
    assert_same_rows(
        find_exact_duplicates(odd_docs, keep),
        brute_force_exact_duplicates(EDGE_CASE_ROWS, choose),
    )


def test_trie_spill_preserves_canonical_ids(spark):
    rows = [
        (doc_id, f"text {doc_id % 150}" if doc_id % 3 else "common")
        for doc_id in range(600)
    ]
    assert_same_rows(
        find_exact_duplicates(documents(spark, rows), trie_bytes=8_000),
        brute_force_exact_duplicates(rows, min),
    )


def test_dedup_keeps_one_unchanged_row_per_text(odd_docs):
    deduped_df = drop_exact_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    row_results = zip(EDGE_CASE_ROWS, brute_force_exact_duplicates(EDGE_CASE_ROWS, min))
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        list({row for row, result in row_results if result[3]}),
    )


def test_empty_input_returns_no_rows(no_docs):
    assert (
        find_exact_duplicates(no_docs).isEmpty()
        and drop_exact_duplicates(no_docs).isEmpty()
    )


def test_query_matches_reference_sql(spark, medium_shop):
    with duckdb.connect() as connection:
        connection.sql(
            f"CREATE VIEW documents AS FROM read_parquet('{medium_shop}/documents.parquet')"
        )
        expected = connection.sql(queries.EXACT_DUPLICATES_SQL).fetchall()
    assert_same_rows(queries.exact_duplicates(spark, medium_shop), expected)
