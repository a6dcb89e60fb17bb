"""Binary storage for token ids, transposed into byte planes and compressed with Zstandard.

A corpus is a folder of shards ordered by document id, plus a Parquet ``manifest`` that lists them.
All numbers in a shard are little-endian. Each shard contains:

1. Chunks with a fixed number of ids; only the last may be shorter. A chunk consists of four compressed byte planes:
   the lowest byte of every id, then the second, and so on. Planes unused by the vocabulary compress to a few bytes.
2. The chunk index: the 64-bit offset of every plane, followed by the end offset of the last plane.
3. Document metadata, as an Arrow stream of ``doc_id`` and ``n_tokens``.
4. A trailer: the offsets of the index and the document metadata, the number of ids per chunk, and the magic bytes.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillwatch.llm.batches import (
    rows_to_batch,
    to_binary_array,
    iter_rows,
    run_start_mask,
    counts_to_offsets,
)
from tillwatch.llm.frames import get_id_and_text_columns
from tillwatch.llm.storage import AtomicFileWriter, open_file
from tillwatch.llm.tokens import ID_TYPE, TextEncoder
from tillwatch.session import get_shuffle_partitions
from tillwatch.sources import files

TOKENS_PER_CHUNK = 1 << 16

_MAGIC_BYTES = b"TOKPLN01"
_TRAILER_FORMAT = "<QQQ8s"
_SHARD_SCHEMA = "shard int, file string, n_documents long, n_tokens long"
_TOKENS_PER_READ = 1 << 21


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoder: TextEncoder,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    chunk_ids: int = TOKENS_PER_CHUNK,
    shards: int | None = None,
) -> DataFrame:
    """Tokenize each full text, write the token ids in ascending document id order, and return the manifest.

    A null or empty text produces only the end-of-text id. Null ids sort first, and rows with duplicate ids are all
    written, ordered by text. Other columns are ignored, and empty input produces a corpus with no shards. At most
    ``shards`` shards are written, by default one per shuffle partition. Fails if the folder already has a manifest.
    """
    spark = docs.sparkSession
    texts_df = docs.select(*get_id_and_text_columns(id_column, text_column))
    partitioned_df = texts_df.repartitionByRange(
        shards or get_shuffle_partitions(spark), "doc_id"
    )
    sorted_df = partitioned_df.sortWithinPartitions("doc_id", "text")
    shards_df = sorted_df.mapInArrow(
        partial(_write_shard, files.qualify_path(spark, folder), encoder, chunk_ids),
        _SHARD_SCHEMA,
    )
    # An unpartitioned window is safe here because there is only one row per shard.
    start_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    shards_df.withColumn("start", start_offset).write.parquet(
        files.join(folder, "manifest")
    )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per ``shard`` with its ``file``, ``n_documents``, ``n_tokens`` and global token offset ``start``."""
    return spark.read.schema(f"{_SHARD_SCHEMA}, start long").parquet(
        files.join(folder, "manifest")
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (packed unsigned 32-bit integers)."""
    shards_df = (
        read_manifest(spark, folder)
        .select("file", "start")
        .repartition(get_shuffle_partitions(spark))
    )
    read_partition = partial(_read_shards, files.qualify_path(spark, folder))
    return shards_df.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenShardReader:
    """Reads arbitrary ranges of token ids from a shard, decompressing only the chunks needed."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        trailer_offset = file.size() - struct.calcsize(_TRAILER_FORMAT)
        index_offset, documents_offset, self._chunk_ids, magic = struct.unpack(
            _TRAILER_FORMAT, self._bytes(trailer_offset, file.size())
        )
        if magic != _MAGIC_BYTES:
            raise ValueError("This is no complete token shard.")
        self._plane_offsets = np.frombuffer(
            self._bytes(index_offset, documents_offset), "<u8"
        ).tolist()
        self._decompressor = zstandard.ZstdDecompressor()
        self.documents: pa.Table = pa.ipc.open_stream(
            self._bytes(documents_offset, trailer_offset)
        ).read_all()

    def read(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in ``[start, end)``, relative to the start of the shard."""
        first_chunk, offset = divmod(start, self._chunk_ids)
        chunks = [
            self._chunk(chunk_index)
            for chunk_index in range(first_chunk, -(-end // self._chunk_ids))
        ]
        return np.concatenate([np.empty(0, ID_TYPE), *chunks])[
            offset : offset + end - start
        ]

    def _chunk(self, chunk_index: int) -> np.ndarray:
        offsets = self._plane_offsets[
            chunk_index * ID_TYPE.itemsize : (chunk_index + 1) * ID_TYPE.itemsize + 1
        ]
        compressed = self._bytes(offsets[0], offsets[-1])
        planes = (
            self._decompressor.decompress(
                compressed[start - offsets[0] : end - offsets[0]]
            )
            for start, end in pairwise(offsets)
        )
        return (
            np.stack([np.frombuffer(plane, np.uint8) for plane in planes], axis=1)
            .view(ID_TYPE)
            .ravel()
        )

    def _bytes(self, start: int, end: int) -> bytes:
        return self._file.read_at(end - start, start)


def _write_shard(
    folder: str, encoder: TextEncoder, chunk_ids: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoded_batches = encoder.encode(batches)
    if (first_batch := next(encoded_batches, None)) is None:
        return
    shard_id = TaskContext.get().partitionId()
    metadata_batches: list[pa.RecordBatch] = []
    plane_offsets: list[int] = []
    buffer = np.empty(0, ID_TYPE)
    with AtomicFileWriter(folder, f"tokens-{shard_id:06d}", ".bin") as file:
        for doc_ids, ids, offsets in chain([first_batch], encoded_batches):
            # Copy the doc ids, since a view would keep the whole batch of texts in memory.
            metadata_batches.append(
                pa.record_batch(
                    {
                        "doc_id": pa.concat_arrays([doc_ids]),
                        "n_tokens": np.diff(offsets),
                    }
                )
            )
            buffer = np.concatenate([buffer, ids])
            flush_count = len(buffer) - len(buffer) % chunk_ids
            plane_offsets += _append_chunks(file, buffer[:flush_count], chunk_ids)
            buffer = buffer[flush_count:]
        plane_offsets += _append_chunks(file, buffer, chunk_ids)
        metadata = pa.concat_batches(metadata_batches)
        index_offset, _ = file.append(
            np.array([*plane_offsets, file.size], "<u8").tobytes()
        )
        documents_offset, _ = file.append(
            metadata.schema.serialize().to_pybytes() + metadata.serialize().to_pybytes()
        )
        file.append(
            struct.pack(
                _TRAILER_FORMAT, index_offset, documents_offset, chunk_ids, _MAGIC_BYTES
            )
        )
    manifest_row = (
        shard_id,
        file.name,
        len(metadata),
        metadata["n_tokens"].sum().as_py(),
    )
    yield rows_to_batch(
        [manifest_row],
        shard=pa.int32(),
        file=pa.string(),
        n_documents=pa.int64(),
        n_tokens=pa.int64(),
    )


def _append_chunks(
    file: AtomicFileWriter, ids: np.ndarray, chunk_ids: int
) -> list[int]:
    """Write ``ids`` as compressed chunks and return the offsets of their byte planes."""
    compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
    offsets = []
    for start in range(0, len(ids), chunk_ids):
        planes = (
            ids[start : start + chunk_ids]
            .view(np.uint8)
            .reshape(-1, ID_TYPE.itemsize)
            .T
        )
        offsets += [
            file.append(compressor.compress(plane.tobytes()))[0] for plane in planes
        ]
    return offsets


def _read_shards(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for file_name, shard_start in iter_rows(batches):
        with open_file(folder, file_name) as file:
            reader = TokenShardReader(file)
            doc_ids = reader.documents["doc_id"].combine_chunks()
            doc_offsets = counts_to_offsets(reader.documents["n_tokens"].to_numpy())
            for start, end in pairwise(
                [
                    *np.flatnonzero(
                        run_start_mask(doc_offsets[:-1] // _TOKENS_PER_READ)
                    ),
                    len(doc_ids),
                ]
            ):
                offsets = doc_offsets[start : end + 1]
                ids = to_binary_array(
                    reader.read(int(offsets[0]), int(offsets[-1])), offsets - offsets[0]
                )
                columns = [
                    doc_ids[start:end],
                    shard_start + offsets[:-1],
                    np.diff(offsets),
                    ids,
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])
