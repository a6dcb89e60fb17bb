"""A two-level index mapping URLs to archived records.

Captures are sorted by SURT key (reversed host), which co-locates a site and its subdomains, and then by page ID,
so a single URL can span multiple shards. Each shard stores its captures as CDXJ lines in gzipped blocks and has a
sparse index (its directory) with one entry per block. A lookup binary-searches the directory, range-reads a block
and binary-searches that block. The ``manifest`` has one row per shard and is used for shard pruning.
"""

from __future__ import annotations

import gzip
import json
import math
import sys
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from datetime import datetime
from functools import lru_cache, partial
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    concat,
    lit,
    lower,
    regexp_extract,
    reverse,
    split,
)

from tillwatch.llm.batches import rows_to_batch, iter_rows
from tillwatch.llm.storage import AtomicFileWriter, open_file
from tillwatch.session import get_shuffle_partitions
from tillwatch.sources import files

BLOCK_LINES = 1000
SHARD_LINES = 500_000
# Caps the size of the broadcast manifest. Beyond this limit, shards grow larger instead.
MAX_SHARDS = 50_000
CAPTURE_SCHEMA = "key string, page_id long, digest string, original_key string, offset long, length long, file string"

_MANIFEST_SCHEMA = "shard int, entry string"
# Groups: host without "www.", non-default port, and path and query without the fragment.
_URL_PATTERN = (
    r"(?is)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?"
    r"([^/?#]*?)(?::(?:80|443)|(:\d+))?(?=[/?#]|$)/?([^#]*)"
)

# The index sort key: (SURT key, page ID).
SortKey = tuple[str, float]


class Capture(NamedTuple):
    """The location of an archived record. Revisit records also store the key of the original capture."""

    key: str
    page_id: int | None
    digest: str
    original_key: str | None
    offset: int
    length: int
    file: str

    def position(self) -> SortKey:
        return _make_sort_key(self.key, self.page_id)

    @staticmethod
    def batch(captures: list[Capture]) -> pa.RecordBatch:
        int64, utf8 = pa.int64(), pa.string()
        return rows_to_batch(
            captures,
            **dict(zip(Capture._fields, (utf8, int64, utf8, utf8, int64, int64, utf8))),
        )


class _IndexSpan(NamedTuple):
    """The byte range of a block or shard directory that covers sort keys ``first`` through ``last``."""

    first: SortKey
    last: SortKey
    offset: int
    length: int
    file: str


def to_surt_key(url: Column) -> Column:
    """Convert a URL to a SURT key: ``https://www.Shop.example.com/a?b#c`` becomes ``com,example,shop)/a?b``."""
    host, port, path_and_query = (
        regexp_extract(url, _URL_PATTERN, group) for group in (1, 2, 3)
    )
    return concat(
        array_join(reverse(split(lower(host), r"\.")), ","),
        port,
        lit(")/"),
        path_and_query,
    )


def write_index(
    captures: DataFrame,
    folder: str,
    timestamp: datetime,
    block_lines: int = BLOCK_LINES,
    shard_lines: int = SHARD_LINES,
) -> None:
    """Write materialised ``captures`` as sorted shards with a manifest.

    Targets about ``shard_lines`` lines per shard, with at least one shard per core.
    """
    spark = captures.sparkSession
    num_shards = min(
        max(
            spark.sparkContext.defaultParallelism,
            math.ceil(captures.count() / shard_lines),
        ),
        MAX_SHARDS,
    )
    sorted_df = captures.repartitionByRange(
        num_shards, *Capture._fields
    ).sortWithinPartitions(*Capture._fields)
    write_shard = partial(
        _write_shard,
        files.qualify_path(spark, folder),
        f"{timestamp:%Y%m%d%H%M%S}",
        block_lines,
    )
    sorted_df.mapInArrow(write_shard, _MANIFEST_SCHEMA).write.parquet(
        files.join(folder, "manifest")
    )


class CaptureIndex(NamedTuple):
    """A handle to a stored index. Only the manifest, with one entry per shard, is broadcast to executors."""

    folder: str
    manifest: Broadcast

    def shards(self) -> list[_IndexSpan]:
        """Return the span of each shard's directory, in shard order."""
        return [_parse_span(entry) for entry in self.manifest.value]


def open_index(spark: SparkSession, folder: str) -> CaptureIndex:
    """Open the index in ``folder`` and broadcast its manifest."""
    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(
        files.join(folder, "manifest")
    )
    entries = [row.entry for row in sorted(manifest_df.collect())]
    return CaptureIndex(
        files.qualify_path(spark, folder), spark.sparkContext.broadcast(entries)
    )


def route_keys_to_shards(
    keys: DataFrame, index: CaptureIndex, by_prefix: bool
) -> DataFrame:
    """Pair each ``key`` with every candidate ``shard``, sorted so that a task reads each block only once."""

    def find_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards = index.shards()
        for batch in batches:
            lookup_keys = batch["key"].to_pylist()
            routes = [
                (shard, key)
                for key in lookup_keys
                for shard in _find_overlapping_spans(
                    shards, *_get_key_bounds(key, by_prefix)
                )
            ]
            yield rows_to_batch(routes, shard=pa.int32(), key=pa.string())

    routed_df = keys.mapInArrow(find_shards, "shard int, key string")
    # Set the partition count explicitly so AQE does not coalesce these small but I/O-heavy partitions into one task.
    return routed_df.repartition(
        get_shuffle_partitions(keys.sparkSession), "shard"
    ).sortWithinPartitions("shard", "key")


class IndexReader:
    """Executor-side index reader with LRU caches for shard directories and blocks."""

    def __init__(self, index: CaptureIndex) -> None:
        self._folder = index.folder
        self._shards = index.shards()
        self._directory = lru_cache(maxsize=8)(self._read_directory)
        self._block = lru_cache(maxsize=16)(self._read_block)

    def find(self, shard: int, key: str, by_prefix: bool = False) -> Iterator[Capture]:
        """Return the captures in ``shard`` that match ``key`` exactly, or as a prefix if ``by_prefix`` is set."""
        return self._between(shard, *_get_key_bounds(key, by_prefix))

    def find_page(self, key: str, page_id: int | None) -> Iterator[Capture]:
        """Yield the captures that match ``key`` and ``page_id`` across all shards."""
        sort_key = _make_sort_key(key, page_id)
        for shard in _find_overlapping_spans(self._shards, sort_key, sort_key):
            yield from self._between(shard, sort_key, sort_key)

    def _between(self, shard: int, low: SortKey, high: SortKey) -> Iterator[Capture]:
        directory = self._directory(shard)
        for block_index in _find_overlapping_spans(directory, low, high):
            sort_keys, captures = self._block(directory[block_index])
            yield from captures[
                bisect_left(sort_keys, low) : bisect_right(sort_keys, high)
            ]

    def _read_directory(self, shard: int) -> list[_IndexSpan]:
        return [_parse_span(line) for line in self._lines(self._shards[shard])]

    def _read_block(self, block: _IndexSpan) -> tuple[list[SortKey], list[Capture]]:
        lines = (line.split(" ", 2) for line in self._lines(block))
        captures = [Capture(key, **json.loads(fields)) for key, _, fields in lines]
        return [capture.position() for capture in captures], captures

    def _lines(self, span: _IndexSpan) -> list[str]:
        with open_file(self._folder, span.file) as file:
            return (
                gzip.decompress(file.read_at(span.length, span.offset))
                .decode()
                .split("\n")[:-1]
            )


def _make_sort_key(key: str, page_id: int | None) -> SortKey:
    return key, -math.inf if page_id is None else page_id


def _get_key_bounds(key: str, by_prefix: bool) -> tuple[SortKey, SortKey]:
    return (key, -math.inf), (key + chr(sys.maxunicode) if by_prefix else key, math.inf)


def _find_overlapping_spans(
    spans: Sequence[_IndexSpan], low: SortKey, high: SortKey
) -> range:
    start = bisect_left(spans, low, key=lambda span: span.last)
    return range(start, bisect_right(spans, high, start, key=lambda span: span.first))


def _parse_span(entry: str) -> _IndexSpan:
    first, last, *location = json.loads(entry)
    return _IndexSpan(tuple(first), tuple(last), *location)


def _write_shard(
    folder: str, timestamp: str, block_lines: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    captures = map(Capture._make, iter_rows(batches))
    if not (block := list(islice(captures, block_lines))):
        return
    shard = TaskContext.get().partitionId()
    blocks = []
    with AtomicFileWriter(folder, f"captures-{shard:06d}", ".cdxj.gz") as cdxj_writer:
        while block:
            byte_range = cdxj_writer.append(
                _gzip_lines(_format_cdxj_line(capture, timestamp) for capture in block)
            )
            blocks.append((block[0].position(), block[-1].position(), *byte_range))
            block = list(islice(captures, block_lines))
    spans = [_IndexSpan(*block, cdxj_writer.name) for block in blocks]
    with AtomicFileWriter(
        folder, f"directory-{shard:06d}", ".jsonl.gz"
    ) as directory_writer:
        byte_range = directory_writer.append(_gzip_lines(map(json.dumps, spans)))
    entry = json.dumps(
        _IndexSpan(spans[0].first, spans[-1].last, *byte_range, directory_writer.name)
    )
    yield rows_to_batch([(shard, entry)], shard=pa.int32(), entry=pa.string())


def _format_cdxj_line(capture: Capture, timestamp: str) -> str:
    fields = capture._asdict()
    return f"{fields.pop('key')} {timestamp} {json.dumps(fields)}"


def _gzip_lines(lines: Iterable[str]) -> bytes:
    return gzip.compress(
        "".join(f"{line}\n" for line in lines).encode(), compresslevel=6, mtime=0
    )
