"""Tests that streaming tables stay correct when a query is interrupted and replays its last micro-batch."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tests.helpers import make_arrow_table, assert_same_rows, day, run_sql, values
from tillwatch.cli import main
from tillwatch.plans.shop import Shop
from tillwatch.queries import live
from tillwatch.queries.sql import statement
from tillwatch.sources import schemas
from tillwatch.sources.store import TableStore
from tillwatch.sources.versioned import SnapshotTable
from tillwatch.streaming import sales, stock
from tillwatch.streaming.feeds import (
    SMALL_STATE_PARTITIONS,
    replay_as_stream,
    read_file_stream,
    with_small_state_partitions,
)


def write_landing_file(landing_dir, source, name, rows):
    source_dir = Path(landing_dir, source.name)
    source_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(source, rows), source_dir / f"{name}.parquet")
    return source_dir


def delete_last_commit(store, table_name):
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = Path(store.path(f"{table_name}_checkpoint"), "commits")
    last_batch_id = max(
        commits_dir.glob("[0-9]*"), key=lambda path: int(path.name.split(".")[0])
    ).name.split(".")[0]
    for path in commits_dir.iterdir():
        if path.name.strip(".").split(".")[0] == last_batch_id:
            path.unlink()


def test_late_stock_counts_retract_alert_in_running_stream(spark, store, tmp_path):
    history = [{"snapshot_date": day(offset)} for offset in range(9)] + [
        {"snapshot_date": day(9), "on_hand_qty": "-1"}
    ]
    source_dir = write_landing_file(tmp_path, schemas.STOCK_COUNTS, "history", history)
    counts_stream = read_file_stream(spark, source_dir, schemas.STOCK_COUNTS)
    query = stock.start_warehouse_alerts(counts_stream, store, every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert values(
            SnapshotTable(store, stock.WAREHOUSE_ALERTS).read(), "alert_date"
        ) == [day(9)]
        late_rows = [
            {"snapshot_date": day(offset), "on_hand_qty": None} for offset in (1, 3, 5)
        ] * 9
        write_landing_file(tmp_path, schemas.STOCK_COUNTS, "_arriving", late_rows)
        (source_dir / "_arriving.parquet").rename(source_dir / "late.parquet")
        query.processAllAvailable()
        assert SnapshotTable(store, stock.WAREHOUSE_ALERTS).read().isEmpty()
    finally:
        query.stop()


@pytest.mark.parametrize("files", [1, 6])
def test_history_is_replayed_in_micro_batches_and_dropped_rows_are_counted(
    spark, store, tmp_path, files
):
    for file_id in range(files):
        source_dir = write_landing_file(
            tmp_path,
            schemas.INVOICE_LINES,
            file_id,
            [{}, {}, {"unit_price": None}] * (6 // files),
        )
    query = sales.start_clean_sales(
        replay_as_stream(spark, str(source_dir), schemas.INVOICE_LINES), store
    )
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [6, 6, 6]
    assert (str(source_dir) in query.lastProgress.sources[0].description) == (files > 1)
    assert sales.read_cleaning_totals(store) == {"rows_read": 18, "rows_dropped": 6}


def test_cleaning_totals_survive_progress_eviction_restart_and_batch_replay(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.numRecentProgressUpdates", 2)
    store = TableStore(session, tmp_path / "store")
    for file_ids in (range(5), range(5, 7)):
        for file_id in file_ids:
            source_dir = write_landing_file(
                tmp_path, schemas.INVOICE_LINES, file_id, [{}, {"unit_price": None}]
            )
        sales.start_clean_sales(
            read_file_stream(session, source_dir, schemas.INVOICE_LINES, 1), store
        ).awaitTermination()
        assert sales.read_cleaning_totals(store) == {
            "rows_read": 2 * file_ids.stop,
            "rows_dropped": file_ids.stop,
        }
        delete_last_commit(store, sales.CLEAN_SALES)


def test_single_row_batch_does_not_rewrite_stock_table(spark, store, tmp_path):
    def count_rows_written():
        return sum(
            pq.read_metadata(path).num_rows
            for path in Path(store.path(stock.CURRENT_STOCK)).rglob("*.parquet")
        )

    updated_row = {"stock_code": "7", "snapshot_date": day(1), "on_hand_qty": "-2"}
    for name, rows in [
        ("all", [{"stock_code": str(i)} for i in range(500)]),
        ("one", [updated_row]),
    ]:
        source_dir = write_landing_file(tmp_path, schemas.STOCK_COUNTS, name, rows)
        stock.start_current_stock(
            read_file_stream(spark, source_dir, schemas.STOCK_COUNTS), store
        ).awaitTermination()
    assert count_rows_written() == 501
    assert (
        sorted(values(stock.read_current_stock(store), "on_hand_qty"))
        == [-2] + [5] * 499
    )


def test_refund_rates_are_correct_without_catalog_broadcast(
    spark, awkward_shop, no_broadcast
):
    expected = run_sql(awkward_shop, statement("stream_refund_rate"))[1]
    assert_same_rows(live.stream_refund_rate(spark, awkward_shop), expected)


def test_small_state_uses_few_partitions_without_modifying_shared_session(
    spark, awkward_shop, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 24)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    counts_stream = replay_as_stream(
        session,
        Shop(session, awkward_shop).path(schemas.STOCK_COUNTS),
        schemas.STOCK_COUNTS,
    )
    isolated_session = with_small_state_partitions(counts_stream).sparkSession
    assert isolated_session.conf.get("spark.sql.autoBroadcastJoinThreshold") == "-1"
    assert session.conf.get("spark.sql.shuffle.partitions") == "24"
    query = stock.start_warehouse_alerts(counts_stream, TableStore(session, tmp_path))
    query.awaitTermination()
    assert (
        query.lastProgress.stateOperators[0].numShufflePartitions
        == SMALL_STATE_PARTITIONS
    )
