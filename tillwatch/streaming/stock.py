"""Streaming jobs that maintain live tables from inventory counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillwatch.operators import cleaning, drift, kpis, stock
from tillwatch.plans.settings import Settings
from tillwatch.sources.store import TableStore
from tillwatch.sources.versioned import SnapshotTable, TieredTable
from tillwatch.streaming.feeds import start, with_small_state_partitions

WAREHOUSE_ALERTS = "live/warehouse_alerts"
CURRENT_STOCK = "live/current_stock"


def start_warehouse_alerts(
    inventory_df: DataFrame,
    store: TableStore,
    settings: Settings = Settings(),
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the table of active warehouse alerts.

    A late record affects its own date and subsequent rolling windows, so each batch rescores all daily rates.
    This creates, updates and retracts alerts in one step.
    """
    table = SnapshotTable(store, WAREHOUSE_ALERTS)

    def recompute_alerts(rates_df: DataFrame, _batch_id: int) -> None:
        table.replace(drift.warehouse_alerts(rates_df, settings.inventory))

    daily_kpis_df = kpis.inventory_daily_kpis(
        cleaning.clean_inventory(inventory_df, settings.warehouses), ["warehouse_clean"]
    )
    writer = (
        with_small_state_partitions(daily_kpis_df)
        .writeStream.outputMode("complete")
        .foreachBatch(recompute_alerts)
    )
    return start(writer, store, WAREHOUSE_ALERTS, every)


def start_current_stock(
    inventory_df: DataFrame,
    store: TableStore,
    settings: Settings = Settings(),
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each batch into a table of the latest inventory count per product and warehouse.

    Each batch appends only its own latest records. Superseded records are dropped during compaction or on read.
    """
    table = TieredTable(store, CURRENT_STOCK)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(stock.current_stock(batch_df), batch_id, stock.current_stock)

    writer = cleaning.clean_inventory(
        inventory_df, settings.warehouses
    ).writeStream.foreachBatch(upsert_batch)
    return start(writer, store, CURRENT_STOCK, every)


def read_current_stock(store: TableStore) -> DataFrame:
    """Read the output of :func:`start_current_stock`, deduplicated to the latest row per product and warehouse."""
    return stock.current_stock(TieredTable(store, CURRENT_STOCK).read())
