from __future__ import annotations

import struct
from itertools import product
from random import Random

import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from tests.helpers import assert_same_rows, values
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sample_rows
from tillwatch.llm import queries
from tillwatch.llm.piece_model import SPACE_MARK, PieceModel
from tillwatch.llm.sentence_pieces import decode_pieces, encode_pieces
from tillwatch.llm.tokens import get_vocabulary_path


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(get_vocabulary_path(queries.PIECE_VOCABULARY))


def encode_with_sentencepiece(model, rows):
    processor = SentencePieceProcessor(model_proto=model.serialized)
    return [
        (doc_id, ids := processor.encode(text or ""), processor.decode(ids))
        for doc_id, text in rows
    ]


def write_unigram_model(path, pieces):
    """Write a minimal SentencePiece protobuf from (text, score, type) tuples and return its path."""

    def encode_length_delimited(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    messages = [
        encode_length_delimited(1, text.encode())
        + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        for text, score, piece_type in pieces
    ]
    path.write_bytes(
        b"".join(encode_length_delimited(1, message) for message in messages)
    )
    return str(path)


def test_edge_case_rows_and_concatenated_pieces_match_sentencepiece(spark, model):
    rng, pieces = Random(0), list(model.ids)
    texts = ["".join(rng.choices(pieces, k=12)) for _ in range(300)]
    texts += [char * count + "a" for char in " -e0" for count in range(1, 70, 3)] + [
        f"a{SPACE_MARK}b <s> <0x41>"
    ]
    rows = EDGE_CASE_ROWS + list(enumerate(texts, 100))
    encoded_df = encode_pieces(
        documents(spark, rows), model, with_decoded=True, block_bytes=300_000
    )
    assert_same_rows(encoded_df, encode_with_sentencepiece(model, rows))


def test_unigram_model_matches_sentencepiece(spark, tmp_path):
    rng = Random(1)
    piece_texts = [
        "".join(letters)
        for size in (1, 2, 3)
        for letters in product("abc", repeat=size)
    ]
    piece_texts += [SPACE_MARK + word_prefix for word_prefix in ("", "a", "bc")]
    pieces = [
        ("<unk>", 0, 2),
        *[(piece, -rng.randrange(1, 2**16) / 2**12, 1) for piece in piece_texts],
    ]
    unigram = PieceModel.load(write_unigram_model(tmp_path / "unigram.model", pieces))
    rows = [
        (doc_id, "".join(rng.choices("aabbcc xy", k=rng.randrange(30))))
        for doc_id in range(200)
    ]
    assert_same_rows(
        encode_pieces(documents(spark, rows), unigram, with_decoded=True),
        encode_with_sentencepiece(unigram, rows),
    )


def test_load_rejects_model_with_user_defined_pieces(tmp_path):
    with pytest.raises(ValueError, match="no plain"):
        PieceModel.load(
            write_unigram_model(
                tmp_path / "own.model", [("<unk>", 0, 2), ("a", -1, 1), ("<tag>", 0, 4)]
            )
        )


def test_decode_skips_control_ids_and_replaces_invalid_utf8(spark, model):
    id_lists = [
        [1, model.ids[" the"], None, model.ids[" a"], 2],
        [model.byte_ids[0xC3]],
        [],
        None,
    ]
    ids_df = spark.createDataFrame([(ids,) for ids in id_lists], "ids array<int>")
    decoded_df = ids_df.select(decode_pieces(col("ids"), model).alias("text"))
    assert values(decoded_df, "text") == [
        "the a",
        "\N{REPLACEMENT CHARACTER}",
        "",
        None,
    ]


def test_empty_input_returns_no_rows(no_docs, model):
    assert encode_pieces(no_docs, model).isEmpty()


def test_sample_corpus_matches_sentencepiece_and_round_trips(spark, small_shop, model):
    rows = sample_rows(small_shop)
    expected = [
        (doc_id, ids, text, len(ids))
        for (doc_id, ids, _), (_, text) in zip(
            encode_with_sentencepiece(model, rows), rows
        )
    ]
    assert_same_rows(queries.sentence_pieces(spark, small_shop), expected)
