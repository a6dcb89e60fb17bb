from __future__ import annotations

import re
from functools import reduce
from random import Random

import pytest
import xxhash
from pyspark.sql.functions import col

from tests.helpers import assert_same_rows, values
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_words, join_words
from tillwatch.llm.winnowing import (
    BASE,
    MODULUS,
    WORD_PATTERN,
    WORD_HASH_RANGE,
    fingerprint,
    fingerprint_documents,
    jaccard_similarity,
)

SPARK_HASH_SEED = 42


def brute_force_fingerprints(text, k, window):
    words = re.findall(WORD_PATTERN, (text or "").lower(), re.ASCII)
    word_hashes = [
        xxhash.xxh64_intdigest(word.encode(), SPARK_HASH_SEED) % WORD_HASH_RANGE
        for word in words
    ]
    kgrams = [
        word_hashes[start : start + k]
        for start in range(max(len(words) - k + 1, bool(words)))
    ]
    kgram_hashes = [
        reduce(lambda acc, word_hash: (acc * BASE + word_hash) % MODULUS, kgram)
        for kgram in kgrams
    ]
    windows = [
        range(len(kgrams))[start : start + window]
        for start in range(max(len(kgrams) - window + 1, bool(words)))
    ]
    selected_positions = {
        min(reversed(positions), key=kgram_hashes.__getitem__) for positions in windows
    }
    return [
        {"hash": kgram_hashes[position], "position": position}
        for position in sorted(selected_positions)
    ]


def compute_similarities(spark, pairs):
    pairs_df = spark.createDataFrame(pairs, "a string, b string")
    return values(
        pairs_df.select(
            jaccard_similarity(fingerprint(col("a")), fingerprint(col("b"))).alias(
                "share"
            )
        ),
        "share",
    )


@pytest.mark.parametrize(("k", "window"), [(5, 4), (1, 1), (2, 9)])
def test_edge_case_rows_and_ties_match_brute_force(spark, k, window):
    rng = Random(0)
    rows = (
        EDGE_CASE_ROWS
        + [(size, " ".join(rng.choices("aab", k=size))) for size in range(60)]
        + [(0, "tie " * 40)]
    )
    expected = [
        (doc_id, brute_force_fingerprints(text, k, window)) for doc_id, text in rows
    ]
    assert_same_rows(fingerprint_documents(documents(spark, rows), k, window), expected)


def test_detects_all_eight_word_overlaps_and_no_four_word_overlaps(spark):
    def make_overlapping_pairs(word_count):
        overlaps = [generate_words(seed, word_count) for seed in range(100)]
        return [
            (
                join_words(["x"] * 9, overlap, ["x"] * 7),
                join_words(["y"] * 6, overlap, ["y"] * 8),
            )
            for overlap in overlaps
        ]

    assert (
        min(compute_similarities(spark, make_overlapping_pairs(8))) > 0
        and max(compute_similarities(spark, make_overlapping_pairs(4))) == 0
    )


def test_jaccard_similarity_reflects_text_overlap(spark):
    words = generate_words(1, 2000)
    pairs = [
        (
            join_words(words),
            join_words(words[:overlap_size], generate_words(2, 2000 - overlap_size)),
        )
        for overlap_size in (2000, 1500, 0)
    ]
    assert compute_similarities(
        spark, [*pairs, (None, ""), (None, "a")]
    ) == pytest.approx([1, 0.6, 0, 1, 0], abs=0.03)


def test_plan_has_no_python_udfs_and_empty_input_returns_no_rows(
    no_docs, odd_docs, capsys
):
    fingerprint_documents(odd_docs).explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)
    assert fingerprint_documents(no_docs).isEmpty()
