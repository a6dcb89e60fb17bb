from __future__ import annotations

from random import Random

import pytest

from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_words,
    sample_rows,
    join_words,
    split_on_whitespace,
)
from tillwatch.llm import queries
from tillwatch.llm.passage_dedup import (
    PassageDedupConfig,
    drop_repeated_passages,
    find_repeated_passages,
)


def brute_force_passage_dedup(rows, ngram_size=50):
    def get_ngrams(words):
        return [
            " ".join(words[start : start + ngram_size])
            for start in range(len(words) - ngram_size + 1)
        ]

    min_id_by_ngram = {}
    for doc_id, text in rows:
        for ngram in (
            get_ngrams(split_on_whitespace(text)) if doc_id is not None else []
        ):
            min_id_by_ngram[ngram] = min(min_id_by_ngram.get(ngram, doc_id), doc_id)
    expected = []
    for doc_id, text in rows:
        words = split_on_whitespace(text)
        duplicate_starts = [
            start
            for start, ngram in enumerate(get_ngrams(words))
            if doc_id is not None and min_id_by_ngram[ngram] < doc_id
        ]
        removed_positions = {
            pos
            for start in duplicate_starts
            for pos in range(start, start + ngram_size)
        }
        expected.append(
            (
                doc_id,
                [
                    word
                    for pos, word in enumerate(words)
                    if pos not in removed_positions
                ],
                len(removed_positions),
            )
        )
    return expected


def collect_dedup_results(result_df):
    return [
        (doc_id, split_on_whitespace(text), removed_count)
        for doc_id, text, removed_count, _ in collect_tuples(result_df)
    ]


def test_removes_only_passages_of_at_least_50_words(spark):
    passage = generate_words(5, 50)
    rows = [
        (1, join_words(["first"], passage)),
        (2, "Before\n" + "\t".join(passage) + "  after"),
        (3, join_words(passage[:49], ["other"])),
        (4, join_words(["last"], passage) + "\n"),
    ]
    assert sorted(collect_tuples(find_repeated_passages(documents(spark, rows)))) == [
        (*rows[0], 0, []),
        (2, "Before\nafter", 50, [{"start": 7, "end": len(rows[1][1]) - 5}]),
        (*rows[2], 0, []),
        (4, "last", 50, [{"start": 4, "end": len(rows[3][1])}]),
    ]


@pytest.mark.parametrize(
    "passages",
    [
        PassageDedupConfig(9, 3),
        PassageDedupConfig(9, 3, 4),
        PassageDedupConfig(9, 1, 4),
        PassageDedupConfig(9, 9, 4),
    ],
)
def test_dense_overlapping_repeats_match_brute_force_regardless_of_partitioning(
    spark, passages
):
    rng = Random(3)
    rows = [
        (doc_id, " ".join(rng.choices("aab", k=rng.randrange(40))))
        for doc_id in range(120)
    ]
    rows += [(200, "a b " * 300), (201, "b a " * 300)]
    rows += [
        (doc_id, join_words(rng.choices("pqrs", k=6), "cde", rng.choices("pqrs", k=6)))
        for doc_id in range(300, 600)
    ]
    assert_same_rows(
        collect_dedup_results(find_repeated_passages(documents(spark, rows), passages)),
        brute_force_passage_dedup(rows, 9),
    )


def test_edge_cases_match_brute_force(odd_docs):
    assert_same_rows(
        collect_dedup_results(find_repeated_passages(odd_docs)),
        brute_force_passage_dedup(EDGE_CASE_ROWS),
    )


def test_dedup_preserves_columns_and_drops_fully_duplicated_documents(spark):
    passage = join_words(generate_words(5, 60))
    docs = documents(
        spark,
        [
            (1, passage),
            (2, passage),
            (3, f"{passage} own"),
            (4, None),
            (5, ""),
            (None, passage),
        ],
    )
    deduped_df = drop_repeated_passages(docs)
    assert deduped_df.columns == docs.columns
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        [(1, passage), (3, "own"), (4, None), (5, ""), (None, passage)],
    )


def test_empty_input_returns_no_rows(no_docs):
    assert find_repeated_passages(no_docs).isEmpty()


def test_sample_corpus_matches_brute_force(spark, medium_shop):
    assert_same_rows(
        collect_dedup_results(queries.repeated_passages(spark, medium_shop)),
        brute_force_passage_dedup(sample_rows(medium_shop)),
    )
