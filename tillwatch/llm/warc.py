"""Write WARC 1.1 archives with payload deduplication, and look up archived pages by URL.

An archive is a directory containing gzipped files in ``warc/``, with one gzip member per record, and the
two-level index from :mod:`tillwatch.llm.capture_index` in ``index/``.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import lru_cache, partial
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, replace, sha2, struct, when

from tillwatch.llm.batches import SLICE_BYTES, rows_to_batch, iter_rows, slice_batches
from tillwatch.llm.capture_index import (
    CAPTURE_SCHEMA,
    Capture,
    CaptureIndex,
    IndexReader,
    open_index,
    route_keys_to_shards,
    to_surt_key,
    write_index,
)
from tillwatch.llm.frames import skew_aware_left_join, save
from tillwatch.llm.storage import AtomicFileWriter, open_file
from tillwatch.sources import files

MIN_REVISIT_BYTES = 100
TARGET_FILE_BYTES = 1 << 30
PLACEHOLDER_URL = "about:blank"

# WARC 1.1 profile for revisit records with an identical payload digest.
_REVISIT_PROFILE_URI = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BLANK_LINE = b"\r\n\r\n"
_RECORDS_PER_FILE = 200_000
_PAGE_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload binary"
)


class _Page(NamedTuple):
    """A page to write. For a revisit, ``original`` holds the ID, URL and SURT key of the referenced page."""

    page_id: int | None
    url: str
    key: str
    payload: bytes
    digest: str
    original: dict | None


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    file_bytes: int = TARGET_FILE_BYTES,
    **index_options: int,
) -> DataFrame:
    """Write one WARC record per row, build the index, and return the captures with their record locations.

    Identical payloads of at least ``min_revisit_bytes`` bytes are deduplicated: the page with the lowest ID (then
    URL) becomes a ``response`` record and the others become ``revisit`` records that refer to it. Exact duplicates
    of that row are also responses, and null IDs sort last. Null HTML becomes an empty payload, a null URL becomes
    ``about:blank``, and whitespace in URLs is percent-encoded. Other columns are ignored, and empty input produces
    an archive with no records. Raises ``FileExistsError`` if ``folder`` already contains an index.
    """
    if files.exists(pages.sparkSession, files.join(folder, "index")):
        raise FileExistsError(f"{folder} already holds an archive.")
    payload = coalesce(col(html_column).cast("binary"), lit(b""))
    normalized_pages = pages.select(
        col(id_column).cast("long").alias("page_id"),
        to_target_uri(col(url_column)).alias("url"),
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
    )
    sort_key = struct(col("page_id").isNull().alias("unnumbered"), "page_id", "url")
    by_digest = normalized_pages.where(
        F.length("payload") >= min_revisit_bytes
    ).groupBy("digest")
    duplicate_digests = save(
        by_digest.agg(F.min(sort_key).alias("first"), count("*").alias("copies")).where(
            "copies > 1"
        )
    )
    original = struct(
        "first.page_id", "first.url", to_surt_key(col("first.url")).alias("key")
    )
    pages_to_write = skew_aware_left_join(
        normalized_pages, duplicate_digests, "digest", "copies", "page_id"
    ).withColumns(
        {
            "key": to_surt_key(col("url")),
            "original": when(col("first") != sort_key, original),
        }
    )
    capture_time = (captured_at or datetime.now(UTC)).astimezone(UTC)
    write_partition = partial(
        _write_files,
        _get_records_uri(pages.sparkSession, folder),
        capture_time,
        file_bytes,
    )
    captures = save(
        pages_to_write.select(*_Page._fields).mapInArrow(
            write_partition, CAPTURE_SCHEMA
        )
    )
    write_index(captures, files.join(folder, "index"), capture_time, **index_options)
    return captures


def fetch_pages(
    urls: DataFrame, folder: str, *, url_column: str = "url", by_prefix: bool = False
) -> DataFrame:
    """Fetch all captures of the given URLs through the index, using one range read per record.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to`` and the full ``payload``. A revisit's payload is
    read from the referenced record. URLs are matched by :func:`to_surt_key` and deduplicated, and unmatched URLs
    produce no rows. With ``by_prefix``, each URL is treated as a prefix and a capture is returned once per
    matching prefix. A record that fails digest verification raises an error.
    """
    keys = urls.select(
        to_surt_key(to_target_uri(col(url_column))).alias("key")
    ).distinct()
    return _fetch_by_keys(keys, folder, by_prefix)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read all page records in an archive, with the same schema as :func:`fetch_pages`."""
    return _fetch_by_keys(
        spark.range(1).select(lit("").alias("key")), folder, by_prefix=True
    )


def to_target_uri(url: Column) -> Column:
    """Make a URL safe for a WARC header by percent-encoding whitespace and replacing null with a placeholder."""
    uri = coalesce(url.cast("string"), lit(PLACEHOLDER_URL))
    for character in " \t\r\n":
        uri = replace(uri, lit(character), lit(f"%{ord(character):02X}"))
    return uri


def parse_record(gzip_member: bytes) -> tuple[dict[str, str], bytes]:
    """Parse one gzipped record into its WARC headers and HTTP body."""
    header_bytes, _, content = gzip.decompress(gzip_member).partition(_BLANK_LINE)
    version, *lines = header_bytes.decode().split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError("This is no WARC record.")
    headers = {
        name: value.strip(" ")
        for name, _, value in (line.partition(":") for line in lines)
    }
    return headers, content[: int(headers["Content-Length"])].partition(_BLANK_LINE)[2]


def _fetch_by_keys(keys: DataFrame, folder: str, by_prefix: bool) -> DataFrame:
    index = open_index(keys.sparkSession, files.join(folder, "index"))
    fetch_partition = partial(
        _fetch_pages, _get_records_uri(keys.sparkSession, folder), index, by_prefix
    )
    return route_keys_to_shards(keys, index, by_prefix).mapInArrow(
        fetch_partition, _PAGE_SCHEMA
    )


def _get_records_uri(spark: SparkSession, folder: str) -> str:
    return files.qualify_path(spark, files.join(folder, "warc"))


def _write_files(
    folder: str, moment: datetime, file_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    warc_date = f"{moment:%Y-%m-%dT%H:%M:%SZ}"
    pages = map(_Page._make, iter_rows(slice_batches(batches, "payload")))
    for file_index, first_page in enumerate(pages):
        stem = f"pages-{TaskContext.get().partitionId():06d}-{file_index:04d}"
        index_entries = []
        with AtomicFileWriter(folder, stem, ".warc.gz") as writer:
            writer.append(_build_warcinfo_record(stem, warc_date))
            for page in chain([first_page], pages):
                original_key = page.original and page.original["key"]
                offset, length = writer.append(_build_page_record(page, warc_date))
                index_entries.append(
                    (page.key, page.page_id, page.digest, original_key, offset, length)
                )
                if writer.size >= file_bytes or len(index_entries) == _RECORDS_PER_FILE:
                    break
        yield Capture.batch([Capture(*entry, writer.name) for entry in index_entries])


def _build_warcinfo_record(stem: str, warc_date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(warc_date, stem),
        "WARC-Date": warc_date,
    }
    fields = b"software: tillwatch\r\nformat: WARC File Format 1.1\r\n"
    return _record(headers | {"Content-Type": "application/warc-fields"}, fields)


def _build_page_record(page: _Page, warc_date: str) -> bytes:
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(page.payload)}"
    headers = {
        "WARC-Type": "revisit" if page.original else "response",
        "WARC-Record-ID": _make_record_id(
            warc_date, page.page_id, page.url, page.digest
        ),
        "WARC-Date": warc_date,
        "WARC-Target-URI": page.url,
        "WARC-Payload-Digest": f"sha256:{page.digest}",
        "WARC-Page-ID": page.page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if original := page.original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE_URI,
            "WARC-Refers-To": _make_record_id(
                warc_date, original["page_id"], original["url"], page.digest
            ),
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": warc_date,
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    return _record(
        headers,
        http_headers.encode() + _BLANK_LINE + (b"" if original else page.payload),
    )


def _record(headers: dict[str, object], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    header_bytes = "\r\n".join(
        ["WARC/1.1", *lines, f"Content-Length: {len(block)}"]
    ).encode()
    return gzip.compress(
        header_bytes + _BLANK_LINE + block + _BLANK_LINE, compresslevel=1, mtime=0
    )


def _make_record_id(*parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts)).urn}>"


def _fetch_pages(
    folder: str, index: CaptureIndex, by_prefix: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    reader = IndexReader(index)
    open_cached = lru_cache(maxsize=64)(partial(open_file, folder))

    def read_record(capture: Capture) -> tuple[dict[str, str], bytes]:
        headers, payload = parse_record(
            open_cached(capture.file).read_at(capture.length, capture.offset)
        )
        if (
            headers["WARC-Type"] == "response"
            and hashlib.sha256(payload).hexdigest() != capture.digest
        ):
            raise ValueError(
                f"The record at {capture.offset} in {capture.file} does not match its digest."
            )
        return headers, payload

    @lru_cache(maxsize=16)
    def read_original_payload(key: str, page_id: int | None, digest: str) -> bytes:
        for capture in reader.find_page(key, page_id):
            if capture.digest == digest and capture.original_key is None:
                return read_record(capture)[1]
        raise ValueError(f"The archive lacks the response with digest {digest}.")

    rows, batch_bytes = [], 0
    for shard, key in iter_rows(batches):
        for capture in reader.find(shard, key, by_prefix):
            headers, payload = read_record(capture)
            page_id, refers_to = (
                _parse_optional_int(headers.get(name))
                for name in ("WARC-Page-ID", "WARC-Refers-To-Page-ID")
            )
            if headers["WARC-Type"] == "revisit":
                payload = read_original_payload(
                    capture.original_key, refers_to, capture.digest
                )
            rows.append(
                (
                    page_id,
                    headers["WARC-Target-URI"],
                    headers["WARC-Type"],
                    refers_to,
                    payload,
                )
            )
            batch_bytes += len(payload) + capture.length
            if batch_bytes >= SLICE_BYTES:
                yield _build_page_batch(rows)
                rows, batch_bytes = [], 0
    yield _build_page_batch(rows)


def _parse_optional_int(header: str | None) -> int | None:
    return None if header is None else int(header)


def _build_page_batch(rows: list[tuple]) -> pa.RecordBatch:
    long_type, string_type = pa.int64(), pa.string()
    return rows_to_batch(
        rows,
        page_id=long_type,
        url=string_type,
        record_type=string_type,
        refers_to=long_type,
        payload=pa.binary(),
    )
