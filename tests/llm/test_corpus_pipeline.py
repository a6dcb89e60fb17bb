from __future__ import annotations

import pytest

import corpus_pipeline
from tests.helpers import collect_tuples, values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sample_rows,
    join_words,
    split_on_whitespace,
)
from tillwatch.llm.frames import save


def test_each_stage_removes_its_injected_defect(spark, medium_shop, token_ids):
    high_quality_ids = {
        doc_id
        for doc_id, quality in sample_rows(medium_shop, "labels", ["doc_id", "quality"])
        if quality
    }
    texts = [
        text
        for doc_id, text in sample_rows(medium_shop)
        if doc_id in high_quality_ids and len(split_on_whitespace(text)) > 300
    ]
    first, second = texts[:2]
    # Inject synthetic low-quality text, an exact duplicate, a near duplicate and a repeated passage.
    injected_texts = [
        "The " * 400,
        first,
        f"{first} Ende.",
        f"{second} {join_words(split_on_whitespace(first)[100:160])}",
    ]
    docs = documents(spark, enumerate([first, *injected_texts]))
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = save(stage(spark, docs, medium_shop))
        ids_by_stage.append(sorted(values(docs, "doc_id")))
    assert ids_by_stage == [[0, 2, 3, 4], [0, 3, 4], [0, 4], [0, 4]]
    assert sorted(collect_tuples(docs, "doc_id", "text", "n_chars")) == [
        (0, first, len(first)),
        (4, second, len(second)),
    ]
    packed_df = corpus_pipeline.pack(spark, docs, medium_shop)
    assert sum(values(packed_df, "length")) == len(token_ids(first)) + len(
        token_ids(second)
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_each_stage_handles_edge_cases_and_empty_input(spark, small_shop, stage, rows):
    docs = documents(spark, rows)
    result_df = save(stage(spark, docs, small_shop))
    assert set(values(result_df, "doc_id")) <= {doc_id for doc_id, _ in rows}
    assert (
        stage is corpus_pipeline.pack
        or result_df.drop("n_chars").columns == docs.columns
    )


def test_full_pipeline_packs_most_sample_documents(spark, small_shop):
    packed_ids = set(values(corpus_pipeline.run(spark, small_shop), "doc_id"))
    assert 0.6 < len(packed_ids) / len(sample_rows(small_shop)) < 0.95
