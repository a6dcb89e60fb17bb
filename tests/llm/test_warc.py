from __future__ import annotations

import gzip
import hashlib
import re

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from tests.helpers import assert_same_rows, collect_tuples, values
from tests.llm.corpus import LONG_TEXT, sample_rows
from tillwatch.llm import queries
from tillwatch.llm.capture_index import IndexReader, open_index, to_surt_key
from tillwatch.llm.warc import fetch_pages, parse_record, read_warc, write_warc

# Synthetic pages, including one whose payload mimics WARC record framing.
PAGES = [
    (9, "https://b.example.org/late", "é" * 50),
    (3, "https://a.example.org/early", "é" * 50),
    (None, "https://a.example.org/no id", "é" * 50),
    (4, "https://a.example.org/small", "x" * 99),
    (5, "https://a.example.org/small", "x" * 99),
    (6, None, None),
    (7, "", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    (8, "http://example.com/a\r\nWARC-Type: revisit", LONG_TEXT),
    (8, "http://example.com/a\r\nWARC-Type: revisit", LONG_TEXT),
    *[
        (
            page_id,
            "https://busy.example.net/",
            "same " * 30 if page_id % 2 else str(page_id),
        )
        for page_id in range(100, 160)
    ],
]


def build_expected_records(pages):
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        original_id = min(
            other_id
            for other_id, _, other_html in pages
            if other_html == html and other_id is not None
        )
        is_revisit = len(payload) >= 100 and page_id != original_id
        expected.append(
            (
                page_id,
                "revisit" if is_revisit else "response",
                original_id if is_revisit else None,
                payload,
            )
        )
    return expected


def make_pages_df(spark, rows):
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return pages_df.withColumns(
        dict.fromkeys(["payload", "digest", "key", "first"], lit("extra"))
    )


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("web archive")
    captures_df = write_warc(
        make_pages_df(spark, PAGES), str(archive_dir), file_bytes=4000, block_lines=3
    )
    return archive_dir, captures_df.collect()


def test_surt_key_reverses_host_and_canonicalizes_url(spark):
    expected_keys = {
        "HTTPS://user@WWW.Shop.Example.com:443/A?b=1#c": "com,example,shop)/A?b=1",
        "http://example.com:8080": "com,example:8080)/",
        "example.com?x": "com,example)/?x",
        "": ")/",
    }
    urls_df = spark.createDataFrame([(url,) for url in expected_keys], "url string")
    assert values(urls_df.select(to_surt_key(col("url")).alias("key")), "key") == list(
        expected_keys.values()
    )


def test_edge_case_pages_round_trip_via_url_lookup_and_full_scan(spark, archive):
    archive_dir = str(archive[0])
    for records_df in (
        fetch_pages(make_pages_df(spark, PAGES), archive_dir),
        read_warc(spark, archive_dir),
    ):
        assert_same_rows(records_df.drop("url"), build_expected_records(PAGES))


def test_fetch_pages_returns_only_requested_urls(spark, archive):
    urls_df = spark.createDataFrame(
        [("http://www.b.example.org/late#top",), ("https://a.example.org/",)],
        "url string",
    )
    assert collect_tuples(fetch_pages(urls_df, str(archive[0]))) == [
        (9, PAGES[0][1], "revisit", 3, PAGES[0][2].encode())
    ]
    assert set(
        values(fetch_pages(urls_df, str(archive[0]), by_prefix=True), "page_id")
    ) == {9, 3, None, 4, 5}


def test_index_lookup_reads_one_directory_and_one_block(spark, archive):
    reader = IndexReader(open_index(spark, str(archive[0] / "index")))
    assert [
        capture.page_id for capture in reader.find_page("net,example,busy)/", 131)
    ] == [131]
    assert (
        reader._directory.cache_info().misses,
        reader._block.cache_info().misses,
    ) == (1, 1)


def test_framing_follows_warc_spec_and_revisits_reference_original_response(archive):
    archive_dir, captures = archive
    for path in (archive_dir / "warc").iterdir():
        remaining = gzip.decompress(path.read_bytes())
        assert remaining.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo")
        while remaining:
            header_match = re.match(
                rb"WARC/1\.1\r\n(?:[\w-]+: .*\r\n)+?Content-Length: (\d+)\r\n\r\n",
                remaining,
            )
            end = header_match.end() + int(header_match[1])
            assert remaining[end : end + 4] == b"\r\n\r\n"
            remaining = remaining[end + 4 :]
    records_by_id = {
        row.page_id: (archive_dir / "warc" / row.file).read_bytes()[row.offset :][
            : row.length
        ]
        for row in captures
    }
    (revisit_headers, body), (response_headers, _) = parse_record(
        records_by_id[9]
    ), parse_record(records_by_id[3])
    assert (
        revisit_headers["WARC-Refers-To"] == response_headers["WARC-Record-ID"]
        and body == b""
    )


def test_overwriting_archive_or_reading_corrupt_record_raises(spark, tmp_path):
    pages_df = make_pages_df(spark, PAGES[:1])
    write_warc(pages_df, str(tmp_path))
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(tmp_path))
    (path,) = (tmp_path / "warc").iterdir()
    path.write_bytes(path.read_bytes()[:-30] + bytes(30))
    with pytest.raises(PySparkException):
        read_warc(spark, str(tmp_path)).collect()


def test_empty_input_writes_empty_archive(spark, tmp_path):
    write_warc(make_pages_df(spark, []), str(tmp_path))
    assert collect_tuples(read_warc(spark, str(tmp_path))) == []


def test_sample_pages_round_trip_with_matching_digests(spark, medium_shop):
    records = build_expected_records(
        sample_rows(medium_shop, "pages", ["page_id", "url", "html"])
    )
    expected = [
        (page_id, len(body), hashlib.sha256(body).hexdigest(), warc_type, original_id)
        for page_id, warc_type, original_id, body in records
    ]
    assert_same_rows(queries.archived_pages(spark, medium_shop), expected)
