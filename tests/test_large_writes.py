"""Test that large sales writes use no disk space beyond the output table."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import broadcast, col, lit, timestamp_add

from tests.helpers import (
    assert_same_rows,
    noon_on_day,
    make_source_df,
    run_sql,
    write_source_tables,
)
from tillwatch.plans import stages
from tillwatch.plans.shop import Shop
from tillwatch.queries import all_queries
from tillwatch.queries.sql import statement
from tillwatch.sources import schemas
from tillwatch.sources.store import TableStore

MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"

JOBS_THAT_SAVE_SALES = [
    "clean_sales",
    "clean_stage",
    "full_refresh",
    "results_report",
    "resume_refresh",
    "root_causes",
    "kpi_stage",
    "dashboard_export",
]


@pytest.fixture(scope="module")
def mixed_shop(spark, tmp_path_factory):
    """Write nine invoice line files, each containing 30,000 rows per month for nine months."""
    data_dir = tmp_path_factory.mktemp("mixed")
    empty_tables_dir = tmp_path_factory.mktemp("others")
    template_df = make_source_df(spark, schemas.INVOICE_LINES, [{}])
    invoice_ts = timestamp_add(
        "MONTH",
        (col("id") % 9).cast("int"),
        lit(str(noon_on_day(14))).cast("timestamp_ntz"),
    )
    lines_df = spark.range(9 * 9 * 30_000, numPartitions=9).crossJoin(
        broadcast(template_df)
    )
    lines_df.withColumn("invoice_date", invoice_ts).drop("id").write.parquet(
        str(data_dir / "invoice_lines.parquet")
    )
    write_source_tables(empty_tables_dir)
    for source_path in empty_tables_dir.iterdir():
        if not (data_dir / source_path.name).exists():
            (data_dir / source_path.name).write_bytes(source_path.read_bytes())
    return str(data_dir)


@pytest.mark.parametrize("name", JOBS_THAT_SAVE_SALES)
def test_sales_write_skips_shuffle_when_output_files_are_large_enough(
    spark, mixed_shop, monkeypatch, capsys, name
):
    def explain_sales_and_abort(store, table_name, df, *args, **kwargs):
        if table_name == "sales_clean":
            df.explain()
            raise RuntimeError("Stopped before writing.")

    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "128m")
    monkeypatch.setattr(TableStore, "write", explain_sales_and_abort)
    with pytest.raises(RuntimeError, match="Stopped before writing"):
        all_queries()[name](session, mixed_shop)
    plan = capsys.readouterr().out
    assert "FileScan" in plan and "Exchange" not in plan


@pytest.mark.parametrize(
    ("lines_per_file", "lines_per_task", "tasks"), [(160, 10_000, 2), (25_000, 2100, 3)]
)
def test_unsorted_sales_are_coalesced_into_few_files_without_shuffle(
    spark, store, tmp_path, monkeypatch, capsys, lines_per_file, lines_per_task, tasks
):
    def explain_and_write(table_name, df, **kwargs):
        df.explain()
        return TableStore.write(store, table_name, df, **kwargs)

    lines_df = make_source_df(
        spark,
        schemas.INVOICE_LINES,
        [{"invoice_date": noon_on_day(i % 600)} for i in range(6000)],
    )
    lines_df.repartition(16).write.parquet(
        str(tmp_path / "raw" / "invoice_lines.parquet")
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "128m")
    shop = Shop(session, tmp_path / "raw")
    monkeypatch.setattr(stages, "_LINES_PER_FILE", lines_per_file)
    monkeypatch.setattr(stages, "_LINES_PER_MERGED_TASK", lines_per_task, raising=False)
    monkeypatch.setattr(store, "write", explain_and_write)
    saved_df = stages.save_clean_sales(shop, store)
    plan = capsys.readouterr().out
    assert "FileScan" in plan and "Exchange" not in plan
    assert len(saved_df.inputFiles()) == 20 * tasks
    assert_same_rows(saved_df, shop.sales_clean)


@pytest.mark.parametrize(("chosen", "used"), [(None, "32"), ("0", "0")])
def test_partitioned_write_uses_concurrent_writers_unless_overridden(
    spark, store, monkeypatch, chosen, used
):
    session = spark.newSession()
    observed_max_writers = []
    original_save = DataFrameWriter.save

    def spy_save(*args, **kwargs):
        observed_max_writers.append(session.conf.get(MAX_WRITERS_CONF))
        original_save(*args, **kwargs)

    if chosen:
        session.conf.set(MAX_WRITERS_CONF, chosen)
    monkeypatch.setattr(DataFrameWriter, "save", spy_save)
    df = session.range(400, numPartitions=1).withColumn("month", col("id") % 40)
    assert (
        sorted(store.write("table", df, partition_by=["month"]).collect())
        == df.collect()
    )
    assert (
        observed_max_writers == [used]
        and session.conf.get(MAX_WRITERS_CONF, None) == chosen
    )


@pytest.mark.parametrize(("chosen", "used"), [(None, "ZSTD"), ("snappy", "SNAPPY")])
def test_partitioned_write_uses_zstd_unless_overridden(spark, store, chosen, used):
    session = spark.newSession()
    if chosen:
        session.conf.set("spark.sql.parquet.compression.codec", chosen)
    df = session.range(400).withColumn("month", col("id") % 2)
    assert_same_rows(store.write("table", df, partition_by=["month"]), df)
    footers = map(pq.read_metadata, Path(store.path("table")).glob("*/*.parquet"))
    assert {footer.row_group(0).column(0).compression for footer in footers} == {used}


def test_quality_report_avoids_expand_for_distinct_counts(spark, awkward_shop, capsys):
    report_df = all_queries()["dq_sales"](spark, awkward_shop)
    report_df.explain("formatted")
    plan = capsys.readouterr().out
    assert "invoice_no" in plan and "Expand" not in plan
    assert_same_rows(report_df, run_sql(awkward_shop, statement("dq_sales"))[1])
