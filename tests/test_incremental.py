from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, minute

from tests.helpers import (
    assert_same_rows,
    day,
    noon_on_day,
    collect_tuples,
    write_source_tables,
)
from tillwatch.cli import main
from tillwatch.operators import kpis
from tillwatch.operators.costing import CostedSales
from tillwatch.plans.incremental import (
    AlertTable,
    DailyKpiTable,
    IncrementalSalesTotals,
)
from tillwatch.plans.shop import Shop
from tillwatch.sources.versioned import SnapshotTable, TieredTable


@pytest.fixture
def shop(spark, awkward_shop):
    return Shop(spark, awkward_shop)


@pytest.fixture
def table(store, shop):
    return DailyKpiTable(store, shop.catalog, shop.sessions_clean)


def get_delivery_data(shop, *delivery_ids):
    """Return the deliveries' sales and returns, split by minute so most dates, invoices and customers span several."""
    in_deliveries = (coalesce(minute("invoice_date"), lit(0)) % 3 + 1).isin(
        *delivery_ids
    )
    return shop.sales_clean.where(in_deliveries), shop.returns_clean.where(
        in_deliveries
    )


def recompute_daily_kpis(shop, *delivery_ids):
    sales_df, returns_df = get_delivery_data(shop, *delivery_ids)
    return kpis.daily_kpis(
        CostedSales(sales_df, shop.catalog), returns_df, shop.sessions_clean
    )


def test_incremental_table_matches_full_recompute_after_each_delivery(shop, table):
    for delivery_id in (1, 2, 3):
        table.apply(delivery_id, *get_delivery_data(shop, delivery_id))
        assert_same_rows(
            table.read().drop("last_delivery"),
            recompute_daily_kpis(shop, *range(1, delivery_id + 1)),
        )
    final_rows = collect_tuples(table.read())
    table.apply(2, *get_delivery_data(shop, 2))
    table.apply(4, *get_delivery_data(shop, 4))
    assert collect_tuples(table.read()) == final_rows


def test_rejects_out_of_order_delivery(shop, table):
    with pytest.raises(ValueError, match="the next one is 1"):
        table.apply(2, *get_delivery_data(shop, 2))


@pytest.mark.parametrize("stopped_at", ["totals", "daily_kpis"])
def test_delivery_retry_after_failed_commit_is_idempotent(
    shop, table, monkeypatch, stopped_at
):
    original_commit = SnapshotTable.commit

    def commit_or_fail(snapshot, df, version):
        if snapshot.name.endswith(stopped_at):
            raise OSError("stopped")
        original_commit(snapshot, df, version)

    table.apply(1, *get_delivery_data(shop, 1))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(SnapshotTable, "commit", commit_or_fail)
        table.apply(2, *get_delivery_data(shop, 2))
    assert table.read().agg(F.max("last_delivery")).first()[0] == 1
    table.apply(2, *get_delivery_data(shop, 2))
    assert_same_rows(
        table.read().drop("last_delivery"), recompute_daily_kpis(shop, 1, 2)
    )


def test_refund_is_deferred_until_its_date_has_sales(spark, store, table, tmp_path):
    deliveries = [
        {"return_lines": [{"invoice_date": noon_on_day(3)}]},
        {"invoice_lines": [{"invoice_date": noon_on_day(3)}]},
    ]
    expected = [[], [(day(3), 10, 2)]]
    for delivery_id, (source_tables, expected_rows) in enumerate(
        zip(deliveries, expected), 1
    ):
        input_dir = write_source_tables(tmp_path / str(delivery_id), **source_tables)
        assert (
            main(
                [
                    "deliver",
                    str(delivery_id),
                    "--input",
                    input_dir,
                    "--output",
                    store.root,
                ]
            )
            == 0
        )
        assert (
            collect_tuples(table.read(), "kpi_date", "refund_amount", "last_delivery")
            == expected_rows
        )


def test_merge_marks_alerts_as_raised_kept_or_withdrawn(spark, store):
    schema = "alert_date date, kpi string, kpi_value double, severity string"
    initial_alerts = [
        (day(1), "Profit", 1.0, "Medium"),
        (day(2), "Profit", 2.0, "Medium"),
    ]
    updated_alerts = [
        (day(2), "Profit", 5.0, "High"),
        (day(3), "Profit", 3.0, "Medium"),
    ]
    alert_table = AlertTable(store, "alerts")
    alert_table.merge(spark.createDataFrame(initial_alerts, schema))
    assert_same_rows(
        alert_table.merge(spark.createDataFrame(updated_alerts, schema)).drop("kpi"),
        [
            (day(1), "withdrawn", 1.0, None, "Medium", None),
            (day(2), "kept", 2.0, 5.0, "Medium", "High"),
            (day(3), "raised", None, 3.0, None, "Medium"),
        ],
    )
    rerun_df = alert_table.merge(spark.createDataFrame(updated_alerts, schema))
    assert set(collect_tuples(rerun_df, "revision")) == {("kept",)}
    assert_same_rows(alert_table.read(), updated_alerts)


def test_late_deliveries_are_deduplicated_against_compacted_state(store, shop):
    sales_totals = IncrementalSalesTotals(
        store, "ledger", store.write("catalog", shop.catalog)
    )
    line_df = store.write(
        "line", shop.sales_clean.where(col("sale_date").isNotNull()).limit(1)
    )
    for delivery_id in range(1, 9):
        sales_totals.add(
            delivery_id,
            line_df.withColumn(
                "invoice_no", explode(lit([str(delivery_id), str(delivery_id + 1)]))
            ),
        )
    scanned_dirs = {
        Path(file_path).parent
        for file_path in TieredTable(store, "ledger/first_seen").read().inputFiles()
    }
    assert len(scanned_dirs) <= 3 and collect_tuples(
        sales_totals.sales_days(), "orders"
    ) == [(9,)]
