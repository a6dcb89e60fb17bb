from __future__ import annotations

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, struct

from tests.helpers import assert_same_rows, collect_tuples, values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_words,
    sample_rows,
    join_words,
    split_on_whitespace,
)
from tillwatch.llm import queries
from tillwatch.llm.quality import drop_low_quality, score_quality, train_quality_model
from tillwatch.llm.rule_ensemble import (
    Condition,
    RuleEnsemble,
    fit_rules,
    fit_lasso_logistic,
)
from tillwatch.llm.text_statistics import compute_text_statistics

MIN_WORDS_MODEL = RuleEnsemble(-1.0, {(Condition("words", True, 10.0),): 3.0})


def test_text_statistics_for_known_null_and_blank_text(spark):
    df = spark.createDataFrame(
        [("Go on, 42\nGo on, 42\n$$ über",), (None,), (" \n ",)], "text string"
    )
    known_stats, *blank_stats = values(
        df.select(compute_text_statistics(col("text")).alias("found")), "found"
    )
    char_counts = {
        "letter": 12,
        "capital": 2,
        "digit": 4,
        "punctuation": 2,
        "symbol": 2,
    }
    word_counts = {
        "short_word": 4,
        "long_word": 0,
        "letterless_word": 3,
        "distinct_word": 5,
        "top_word": 2,
    }
    assert known_stats == pytest.approx(
        {
            "words": 8,
            "word_length": 2.5,
            "words_per_line": 8 / 3,
            "distinct_line_share": 2 / 3,
        }
        | {f"{name}_share": count / 20 for name, count in char_counts.items()}
        | {
            f"{name}_share": count / 8
            for name, count in (word_counts | {"distinct_pair": 6}).items()
        }
    )
    assert {value for stats in blank_stats for value in stats.values()} == {0}


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    features = rng.random((2000, 12)) < 0.4
    labels = (
        rng.random(2000) < 1 / (1 + np.exp(1 - 3 * features[:, 0] + 2 * features[:, 1]))
    ).astype(float)
    intercept, weights = fit_lasso_logistic(features, labels, 0.02)
    gradient = (
        (labels - 1 / (1 + np.exp(-intercept - features @ weights))) @ features / 2000
    )
    assert (
        np.flatnonzero(weights).tolist() == [0, 1]
        and np.abs(gradient[2:]).max() <= 0.02
    )
    assert gradient[:2] == pytest.approx([0.02, -0.02], abs=1e-4)


def test_compiled_rules_recover_conjunction_on_held_out_rows(spark):
    features = np.random.default_rng(1).random((4, 3000))
    labels = ((features[0] > 0.3) & (features[1] <= 0.6)).astype(float)
    model = fit_rules(dict(zip("abcd", features[:, :2000])), labels[:2000])
    held_out_df = spark.createDataFrame(features[:, 2000:].T.tolist(), list("abcd"))
    scores = np.array(
        values(held_out_df.select(model.score(struct(*"abcd")).alias("score")), "score")
    )
    assert ((scores >= 0.5) == labels[2000:]).mean() > 0.98 and len(model.weights) < 60
    assert " if a > 0.3" in str(model) or " if a > 0.29" in str(model)


def test_training_ignores_invalid_and_duplicate_labels(spark):
    rows = [
        (
            doc_id,
            (
                join_words(generate_words(doc_id, 30))
                if doc_id % 2
                else "spam " * (doc_id + 5)
            ),
        )
        for doc_id in range(40)
    ]
    clean_labels = [(doc_id, doc_id % 2) for doc_id in range(36)]
    dirty_labels = [
        *clean_labels,
        *clean_labels[:9],
        (36, None),
        (37, 7),
        (38, 0),
        (38, 1),
        (None, 0),
        (999, 1),
    ]
    clean_model, dirty_model = (
        train_quality_model(
            documents(spark, doc_rows),
            spark.createDataFrame(labels, "doc_id long, quality int"),
        )
        for doc_rows, labels in ((rows, clean_labels), (rows + rows[:5], dirty_labels))
    )
    assert clean_model == dirty_model and clean_model.weights


def test_edge_case_rows_are_scored_and_filtered_by_text_only(odd_docs):
    scored_df = score_quality(odd_docs, MIN_WORDS_MODEL).select("doc_id", "predicted")
    assert_same_rows(
        scored_df,
        [
            (doc_id, int(len(split_on_whitespace(text)) > 10))
            for doc_id, text in EDGE_CASE_ROWS
        ],
    )
    filtered_df = drop_low_quality(odd_docs, MIN_WORDS_MODEL)
    assert filtered_df.columns == odd_docs.columns
    assert_same_rows(
        filtered_df.select("doc_id", "text"),
        [row for row in EDGE_CASE_ROWS if len(split_on_whitespace(row[1])) > 10],
    )


def test_model_trained_on_empty_input_accepts_all_documents(spark, no_docs, odd_docs):
    model = train_quality_model(
        no_docs, spark.createDataFrame([], "doc_id long, quality int")
    )
    assert set(
        collect_tuples(score_quality(odd_docs, model), "score", "predicted")
    ) == {(0.5, 1)}
    assert score_quality(no_docs, MIN_WORDS_MODEL).isEmpty()


def test_held_out_sample_documents_have_high_recall_per_class(spark, medium_shop):
    scored = collect_tuples(queries.quality_scores(spark, medium_shop))
    labels = dict(sample_rows(medium_shop, "labels", ["doc_id", "quality"]))
    assert len(scored) == len(sample_rows(medium_shop))
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, held_out, *_ in scored
    )
    for label in (0, 1):
        correct = [
            predicted == label
            for doc_id, held_out, _, predicted in scored
            if held_out and labels.get(doc_id) == label
        ]
        assert np.mean(correct) > 0.9
