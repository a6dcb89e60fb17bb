from __future__ import annotations

import csv
import json
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from tests.helpers import (
    assert_same_rows,
    noon_on_day,
    make_source_df,
    collect_tuples,
    values,
    write_source_tables,
)
from tillwatch.cli import main
from tillwatch.plans import stages
from tillwatch.plans.file_loads import SalesFileLoader
from tillwatch.plans.shop import Shop
from tillwatch.queries import cleaning
from tillwatch.sources import schemas
from tillwatch.sources.csv_text import SALES_HEADER
from tillwatch.sources.raw import SourceError, read_source
from tillwatch.sources.scratch import get_checkpoint_dir
from tillwatch.sources.sql_tables import register_sql_tables
from tillwatch.sources.store import MANIFEST, MissingTableError, TableStore
from tillwatch.sources.versioned import BatchLog, SnapshotTable, TieredTable


def make_failing_df(spark):
    return spark.range(3).select(
        when(col("id") < 0, col("id")).otherwise(raise_error("lost")).alias("id")
    )


def test_csv_columns_are_matched_by_header_and_cast_to_schema(spark, tmp_path):
    (tmp_path / "return_lines.csv").write_text(
        "RefundAmount,StockCode,InvoiceDate,ReturnReason,till.no\n"
        '2.5,NA,12/1/2024 8:26,"too ""big"",\nsent back",4\n'
        "free, b ,2024-12-02,#N/A,\n"
    )
    df = Shop(spark, tmp_path).raw(schemas.RETURN_LINES)
    assert df.dtypes == [*schemas.RETURN_LINES.columns.items(), ("till.no", "string")]
    assert collect_tuples(df) == [
        (
            None,
            datetime(2024, 12, 1, 8, 26),
            None,
            'too "big",\nsent back',
            2.5,
            None,
            None,
            "4",
        ),
        (None, datetime(2024, 12, 2), " b ", None, None, None, None, None),
    ]


def test_source_supports_custom_location_and_column_alias(spark, tmp_path):
    csv_path = tmp_path / "traffic.csv"
    csv_path.write_text(
        "Date,Sessions,UniqueVisitors,Channel,Device\n2024-03-01,12.0,,PAID,\n"
    )
    clean_df = Shop(
        spark, "nowhere", locations={"web_sessions": str(csv_path)}
    ).sessions_clean
    assert collect_tuples(clean_df) == [
        (date(2024, 3, 1), 12.0, None, "PAID", None, "Paid Search", "Unknown")
    ]


def test_directory_of_spreadsheet_exports_requires_matching_headers(spark, tmp_path):
    source_dir = tmp_path / "alert_requests.csv"
    source_dir.mkdir()
    for name in ("a.csv", "b.csv"):
        (source_dir / name).write_bytes(
            "Date,KPI,Severity\r\n2024-03-01,Profit,High\r\n".encode("utf-8-sig")
        )
    assert (
        collect_tuples(Shop(spark, tmp_path).alert_requests)
        == [(date(2024, 3, 1), "Profit", "High")] * 2
    )
    (source_dir / "c.csv").write_text("Date,Severity,KPI\n2024-03-01,High,Profit\n")
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        Shop(spark, tmp_path).alert_requests.collect()


def test_unclosed_quote_corrupts_only_its_line_and_large_file_is_split(spark, tmp_path):
    valid_line = '1,A,"Lamp, ""big""",2,2024-01-01 12:00:00,3.5,7,Vestria\n'
    # Include a synthetic line that is truncated inside a quoted field.
    (tmp_path / "invoice_lines.csv").write_text(
        f'{SALES_HEADER}\n2,B,"Cut off\n{valid_line * 1000}'
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    shop = Shop(session, tmp_path)
    store = TableStore(session, tmp_path / "out")
    saved_df = stages.save_from_sources(shop, store, "sales_clean")["sales_clean"]
    assert (
        collect_tuples(saved_df, "description", "line_revenue")
        == [('LAMP, "BIG"', 7)] * 1000
    )
    assert collect_tuples(store.read("broken_lines/invoice_lines")) == [
        ("invoice_lines.csv", '2,B,"Cut off')
    ]
    assert len(shop.raw(schemas.INVOICE_LINES).inputFiles()) > 3


@pytest.mark.parametrize(
    "broken", ['1,A,2024-01-01,"open\n', '1,A,2024-01-01,"open\n' * 2, "1,A\n"]
)
def test_multiline_csv_source_rejects_malformed_records(spark, tmp_path, broken):
    header = "RefundAmount,StockCode,InvoiceDate,ReturnReason\n"
    (tmp_path / "return_lines.csv").write_text(
        header + broken + "2,B,2024-01-02,Late\n" * 5
    )
    with pytest.raises((SourceError, Py4JJavaError)):
        Shop(spark, tmp_path).raw(schemas.RETURN_LINES)


def test_sales_files_are_loaded_exactly_once_and_line_counts_reconcile(
    spark, store, tmp_path, monkeypatch
):
    landing_dir = tmp_path / "in box"
    loader = SalesFileLoader(store)
    (landing_dir / "till+2 ü").mkdir(parents=True)
    format_sale = "1,a,Lamp,2,2024-01-0{} 12:00:00,{},7,Vestria\n".format
    (landing_dir / "day.csv").write_text(
        f'{SALES_HEADER}\n\n2,B,"Cut off\n{format_sale(1, 3) * 2}{format_sale(2, "NA")}{format_sale(3, 1)}'
    )
    loader.load(str(landing_dir))
    (landing_dir / "till+2 ü" / "day.csv").write_text(format_sale(4, 5))
    with monkeypatch.context() as patch, pytest.raises(PySparkException):
        patch.setattr(
            "tillwatch.plans.file_loads._account", lambda _: make_failing_df(spark)
        )
        loader.load(str(landing_dir))
    assert loader.sales().count() == 3
    for _ in range(2):
        assert main(["load", str(landing_dir), "--output", store.root]) == 0
    assert sorted(collect_tuples(loader.account())) == [
        ("day.csv", 7, 2, 1, 1, 3, 14, date(2024, 1, 1), date(2024, 1, 3)),
        ("till+2 ü/day.csv", 1, 0, 0, 0, 1, 10, date(2024, 1, 4), date(2024, 1, 4)),
    ]
    assert values(loader.sales(), "stock_code") == ["A"] * 4
    assert collect_tuples(loader.quarantine()) == [("day.csv", '2,B,"Cut off')]


def test_source_error_names_missing_source_or_columns(spark, tmp_path):
    (tmp_path / "stock_counts.csv").write_text("SnapshotDate,StockCode,OnHandQty\n")
    make_source_df(spark, schemas.INVOICE_LINES, [{}]).drop("unit_price").write.parquet(
        f"{tmp_path}/invoice_lines.parquet"
    )
    shop = Shop(spark, tmp_path)
    for source, expected_message in [
        (schemas.STOCK_COUNTS, "columns: warehouse"),
        (schemas.INVOICE_LINES, "columns: unit_price"),
        (schemas.WEB_SESSIONS, "web_sessions.parquet"),
    ]:
        with pytest.raises(SourceError, match=expected_message):
            shop.raw(source)


def test_stored_types_are_cast_to_declared_schema(spark, tmp_path):
    mistyped_columns = {"quantity": lit(3).cast("int"), "customer_id": lit(17850.0)}
    make_source_df(spark, schemas.INVOICE_LINES, [{}]).withColumns(
        mistyped_columns
    ).write.parquet(f"{tmp_path}/lines")
    df = read_source(spark, f"{tmp_path}/lines", schemas.INVOICE_LINES)
    assert dict(df.dtypes) == schemas.INVOICE_LINES.columns


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_table_round_trips_unchanged(spark, store, file_format):
    # Synthetic strings covering CSV quoting, escaping, whitespace, encoding and null edge cases.
    texts = [
        'a, "b"',
        "line\nbreak",
        "both\r\nends",
        "lone\rreturn",
        " padded ",
        "back\\",
        "£ – 茶",
        "#x",
        "",
        None,
    ]
    rows = [
        (
            text,
            0.1 + 0.2,
            2**62 + 1,
            date(2024, 9, 29),
            datetime(2024, 9, 29, 2, 30),
            True,
        )
        for text in texts
    ]
    rows.append((None,) * 6)
    schema = "text string, amount double, count bigint, day date, time timestamp_ntz, flag boolean"
    for _ in range(2):
        store.write("table", spark.createDataFrame(rows, schema), file_format)
    assert_same_rows(store.read("table"), rows)


def test_csv_output_has_header_iso_dates_and_empty_nulls(spark, store):
    df = spark.createDataFrame(
        [(date(2024, 3, 1), None)], "day date, amount double"
    ).coalesce(1)
    for input_df, expected in [(df, [["2024-03-01", ""]]), (df.limit(0), [])]:
        store.write("export", input_df, "csv")
        (part_file,) = Path(store.path("export")).glob("*.csv")
        assert list(csv.reader(part_file.read_text().splitlines())) == [
            ["day", "amount"],
            *expected,
        ]


def test_partitioned_write_preserves_columns_and_overwrites_all_partitions(
    spark, store
):
    def write_partitioned(rows):
        return store.write(
            "table",
            spark.createDataFrame(rows, "month string, id int"),
            partition_by=["month"],
        )

    write_partitioned([("01", 1), ("02", 2)])
    assert_same_rows(write_partitioned([("02", 3), (None, 4)]), [("02", 3), (None, 4)])


def test_partially_written_table_is_treated_as_missing(spark, store):
    store.write("replaced", spark.range(3))
    with pytest.raises(PySparkException):
        store.write("replaced", make_failing_df(spark))
    spark.range(3).write.parquet(store.path("cut_off"))
    Path(store.path("cut_off"), MANIFEST).write_text('{"format": "par')
    for name in ("replaced", "cut_off", "never_written"):
        with pytest.raises(MissingTableError, match=name):
            store.read(name)


def test_preexisting_directory_is_never_overwritten(spark, tmp_path):
    notes_path = tmp_path / "reports" / "summary" / "notes.txt"
    notes_path.parent.mkdir(parents=True)
    notes_path.write_text("keep")
    for _ in range(2):
        TableStore(spark, tmp_path).write("daily_kpis", spark.range(1))
        with pytest.raises(FileExistsError, match="reports"):
            TableStore(spark, tmp_path).write("reports/summary", spark.range(1))
    assert notes_path.read_text() == "keep"


def test_snapshot_table_commits_are_atomic_and_idempotent(spark, store):
    table = SnapshotTable(store, "counter")
    table.commit(spark.range(1), 0)
    for version in (1, 2, 2, 3, 1, 4):
        table.commit(table.read().select((col("id") + 1).alias("id")), version)
    with pytest.raises(PySparkException):
        table.commit(make_failing_df(spark), 5)
    assert (table.version(), values(table.read(), "id")) == (4, [4])
    assert len(list(Path(store.path("counter")).iterdir())) <= SnapshotTable.SLOTS


def test_tiered_table_compacts_and_tolerates_failed_and_replayed_batches(spark, store):
    table = TieredTable(store, "numbers")
    for batch_id in [*range(20), 19, 3]:
        table.append(
            spark.range(batch_id, batch_id + 1, numPartitions=1),
            batch_id,
            lambda df: df.coalesce(1),
        )
        assert len(table.read().inputFiles()) <= 4
    with pytest.raises(PySparkException):
        table.append(spark.range(100), 20, lambda _: make_failing_df(spark))
    assert table.version() == 19 and sorted(values(table.read(), "id")) == list(
        range(20)
    )
    assert len(list(Path(store.path("numbers")).iterdir())) <= 6


def test_batch_log_stores_each_committed_batch_once(spark, store):
    log = BatchLog(store, "log")
    for batch_id in (0, 10, 10):
        log.append(spark.range(batch_id, batch_id + 1), batch_id)
    with pytest.raises(PySparkException):
        log.append(make_failing_df(spark), 11)
    assert log.batches() == [0, 10]
    assert_same_rows(log.read(), [(0,), (10,)])


@pytest.mark.parametrize(
    ("file_format", "partition_by"),
    [("parquet", []), ("parquet", ["month"]), ("csv", [])],
)
def test_republishing_replaces_views_and_external_tables(
    spark, store, file_format, partition_by
):
    for row_count in (5, 2):
        df = spark.range(row_count).withColumn("month", lit("2024-01"))
        store.write("published", df, file_format, partition_by)
        register_sql_tables(store, ["published"], database="default")
        assert_same_rows(spark.table("published"), df)
        assert_same_rows(spark.table("default.published"), df)


def test_managed_table_is_never_replaced(spark, store):
    spark.range(7).write.saveAsTable("default.precious")
    store.write("precious", spark.range(1))
    with pytest.raises(ValueError, match="not an external table"):
        register_sql_tables(store, ["precious"], database="default")
    assert spark.table("default.precious").count() == 7


def test_cluster_requires_explicit_checkpoint_dir():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_checkpoint_dir(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_cluster_session({}))


def test_malformed_csv_records_are_quarantined_with_raw_text(
    spark, store, awkward_shop
):
    records_df = cleaning.ingest_sales_csv(spark, awkward_shop, store.root)
    quarantine_df = store.read("outlet_sales_quarantine")
    assert ("outlet.csv", "4,A,Too few,1") in collect_tuples(
        quarantine_df, "file_name", "raw_line"
    )
    assert (
        quarantine_df.count(),
        store.read("outlet_sales").count(),
        records_df.count(),
    ) == (6, 6, 12)


def test_invalid_rows_are_quarantined_for_each_failed_check(spark, store, tmp_path):
    reloaded_line = {"loaded_at": noon_on_day(5)}
    lines = [
        {},
        {},
        reloaded_line,
        reloaded_line,
        {"unit_price": None, "stock_code": None},
        {"country": "vestria"},
    ]
    cleaning.validate_sources(
        spark, write_source_tables(tmp_path / "raw", invoice_lines=lines), store.root
    )
    quarantine = collect_tuples(store.read("quarantine/source_table=invoice_lines"))
    assert sorted(
        (check, json.loads(record)["loaded_at"][:10], count)
        for check, record, count in quarantine
    ) == [
        ("junk_line", "2024-01-01", 1),
        ("no_code", "2024-01-01", 1),
        ("repeat", "2024-01-01", 1),
        ("repeat", "2024-01-06", 2),
    ]


def test_dropped_row_count_is_recorded_in_table_properties(spark, store, tmp_path):
    cleaning.clean_sales(
        spark,
        write_source_tables(
            tmp_path / "raw", invoice_lines=[{}, {}, {"unit_price": -1.0}]
        ),
        store.root,
    )
    assert store.properties("sales_clean") == {"rows_read": 3, "rows_dropped": 1}
