from __future__ import annotations

import zlib
from itertools import accumulate, chain

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ids_to_bytes,
    documents,
    generate_words,
    sample_rows,
    join_words,
)
from tillwatch.llm import queries
from tillwatch.llm.storage import AtomicFileWriter, open_file
from tillwatch.llm.token_files import (
    TokenShardReader,
    read_token_files,
    write_token_files,
)
from tillwatch.llm.tokens import TextEncoder, get_vocabulary_path

EDGE_CASE_FRAGMENTS = [
    *" \n\t\x0b\x1c\x85.,!?'sSJaZ7Σİ茶",
    "\N{COMBINING CARON}",
    "'re",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    " The",
]


def encode_texts(encoder, texts):
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    return [
        ids[start:end].tolist()
        for _, ids, offsets in encoder.encode([batch])
        for start, end in zip(offsets, offsets[1:])
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
        max_size=4,
    )
)
@example(["a J\N{COMBINING CARON} ΟΔΟΣa.b aΣ.b a.Σ a:Σ"])
def test_cached_word_encoding_matches_full_text_encoding(encoder, token_ids, texts):
    assert encode_texts(encoder, texts) == [token_ids(text) for text in texts]


def test_whitespace_preserving_tokenizer_encodes_full_text(spark):
    path = get_vocabulary_path("byte_bpe_50k.json")
    text = "Two  spaces,\n\n and. More"
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert encode_texts(TextEncoder(spark, path, 2**31), [text, ""]) == [
        [*expected, 2**31],
        [2**31],
    ]


def test_edge_case_rows_round_trip_in_doc_id_order(
    spark, odd_docs, encoder, token_ids, tmp_path
):
    manifest_df = write_token_files(
        odd_docs, str(tmp_path), encoder, chunk_ids=1000, shards=4
    )
    rows = sorted(
        EDGE_CASE_ROWS, key=lambda row: (row[0] is not None, row[0] or 0, row[1] or "")
    )
    id_lists = [token_ids(text) for _, text in rows]
    offsets = accumulate(map(len, id_lists), initial=0)
    expected = [
        (doc_id, offset, len(ids), ids_to_bytes(ids))
        for (doc_id, _), offset, ids in zip(rows, offsets, id_lists)
    ]
    assert manifest_df.count() > 1
    assert_same_rows(read_token_files(spark, str(tmp_path)), expected)
    assert sum(path.stat().st_size for path in tmp_path.glob("*.bin")) < 2 * sum(
        map(len, id_lists)
    )


def test_chunk_index_supports_arbitrary_range_reads(
    spark, encoder, token_ids, tmp_path
):
    rows = [(doc_id, join_words(generate_words(doc_id, 40))) for doc_id in range(5)]
    manifest_df = write_token_files(
        documents(spark, rows), str(tmp_path), encoder, chunk_ids=64, shards=1
    )
    ids = list(chain.from_iterable(token_ids(text) for _, text in rows))
    with open_file(str(tmp_path), manifest_df.first().file) as file:
        for start, end in [
            (0, 0),
            (0, 64),
            (63, 65),
            (64, 128),
            (100, 390),
            (0, len(ids)),
        ]:
            assert TokenShardReader(file).read(start, end).tolist() == ids[start:end]


def test_failed_write_leaves_no_file_and_retries_are_idempotent(tmp_path):
    with pytest.raises(OSError), AtomicFileWriter(
        str(tmp_path), "part", ".bin"
    ) as writer:
        writer.append(b"half")
        raise OSError("lost")
    for _ in range(2):
        with AtomicFileWriter(tmp_path.as_uri(), "part", ".bin") as writer:
            writer.append(b"whole")
    assert [(path.name, path.read_bytes()) for path in tmp_path.iterdir()] == [
        (writer.name, b"whole")
    ]


def test_empty_input_writes_empty_corpus(spark, no_docs, encoder, tmp_path):
    write_token_files(no_docs, str(tmp_path), encoder)
    assert collect_tuples(read_token_files(spark, str(tmp_path))) == []


def test_sample_corpus_round_trips_with_matching_checksums(
    spark, small_shop, token_ids
):
    ids_by_doc = {doc_id: token_ids(text) for doc_id, text in sample_rows(small_shop)}
    offsets = accumulate(map(len, ids_by_doc.values()), initial=0)
    expected = [
        (doc_id, offset, len(ids), zlib.crc32(ids_to_bytes(ids)))
        for (doc_id, ids), offset in zip(ids_by_doc.items(), offsets)
    ]
    assert_same_rows(queries.token_file_contents(spark, small_shop), expected)
