"""Queries that run the text operators with production settings on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2, size

from tillwatch.llm import (
    exact_dedup,
    html_text,
    near_dedup,
    packing,
    passage_dedup,
    quality,
    token_files,
    warc,
)
from tillwatch.llm.piece_model import PieceModel
from tillwatch.llm.rule_ensemble import RuleEnsemble
from tillwatch.llm.sentence_pieces import encode_pieces
from tillwatch.llm.tokens import TextEncoder, get_vocabulary_path
from tillwatch.sources import files
from tillwatch.sources.scratch import new_scratch_path

WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
END_ID = 1

# DuckDB SQL equivalent of the exact_duplicates query.
EXACT_DUPLICATES_SQL = """
SELECT
    doc_id,
    max(doc_id) OVER same_text AS keep_id,
    count(*) OVER same_text AS group_size,
    doc_id = max(doc_id) OVER same_text AS kept,
    sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same_text AS (PARTITION BY coalesce(text, ''))
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(files.join(data_dir, f"{name}.parquet"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the passages of 50 or more words that also occur in an earlier document."""
    return passage_dedup.find_repeated_passages(
        read_table(spark, data_dir, "documents")
    )


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and their decoded text."""
    model = PieceModel.load(get_vocabulary_path(PIECE_VOCABULARY))
    encoded_df = encode_pieces(
        read_table(spark, data_dir, "documents"), model, with_decoded=True
    )
    return encoded_df.withColumn("n_pieces", size("ids").cast("long"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it was held out for model evaluation."""
    scores_df = quality.score_quality(
        read_table(spark, data_dir, "documents"), quality_model(spark, data_dir)
    )
    return scores_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def quality_model(spark: SparkSession, data_dir: str) -> RuleEnsemble:
    """Train the quality classifier on the labelled documents outside the holdout set."""
    labels_df = read_table(spark, data_dir, "labels").where(~_is_held_out())
    return quality.train_quality_model(
        read_table(spark, data_dir, "documents"), labels_df
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, linking documents that share 75% of their five-word shingles."""
    return near_dedup.find_near_duplicates(read_table(spark, data_dir, "documents"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the largest id in each group as kept."""
    return exact_dedup.find_exact_duplicates(
        read_table(spark, data_dir, "documents"), keep="largest"
    )


def token_file_contents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read back each document's offset, length and checksum."""
    output_path = output_dir or new_scratch_path(spark)
    token_files.write_token_files(
        read_table(spark, data_dir, "documents"),
        output_path,
        _create_word_encoder(spark),
    )
    tokens_df = token_files.read_token_files(spark, output_path)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC, then look up each URL in the index and return metadata for the fetched records."""
    output_path = output_dir or new_scratch_path(spark)
    pages_df = read_table(spark, data_dir, "pages")
    warc.write_warc(pages_df, output_path)
    return warc.fetch_pages(pages_df, output_path).select(
        "page_id",
        length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document, or each chunk of a long document, in packed 4,096-token sequences."""
    return build_packing_plan(read_table(spark, data_dir, "documents"))


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Split ``docs`` into token chunks and pack them into sequences, replacing the token ids with a checksum."""
    chunks_df = packing.tokenize_and_split(
        docs, _create_word_encoder(docs.sparkSession)
    )
    return packing.pack_pieces(
        chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    return html_text.extract_main_text(read_table(spark, data_dir, "pages"))


def _is_held_out() -> Column:
    """Return a predicate that deterministically assigns a third of all ids to the holdout set."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def _create_word_encoder(spark: SparkSession) -> TextEncoder:
    return TextEncoder(spark, get_vocabulary_path(WORD_VOCABULARY), END_ID)
