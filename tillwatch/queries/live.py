"""Streaming queries that replay historical data in micro-batches and return the sink table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.plans.shop import Shop
from tillwatch.sources import schemas
from tillwatch.sources.store import TableStore
from tillwatch.sources.versioned import BatchLog, SnapshotTable
from tillwatch.streaming import notices, sales, stock
from tillwatch.streaming.feeds import replay_as_stream


def _replay_source(shop: Shop, source: schemas.Source) -> DataFrame:
    return replay_as_stream(
        shop.spark,
        shop.path(source),
        source,
        line_breaks=source.name in shop.settings.csv_line_breaks,
    )


def stream_clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the invoice line stream and append the results to a table."""
    invoice_stream = _replay_source(Shop(spark, data_dir), schemas.INVOICE_LINES)
    store = TableStore(spark)
    sales.start_clean_sales(invoice_stream, store).awaitTermination()
    return BatchLog(store, sales.CLEAN_SALES).read()


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update daily revenue, orders and profit from the invoice line stream and flag profit drift."""
    shop = Shop(spark, data_dir)
    store = TableStore(spark)
    invoice_stream = _replay_source(shop, schemas.INVOICE_LINES)
    sales.start_daily_sales(
        invoice_stream, shop.catalog, store, shop.settings
    ).awaitTermination()
    return SnapshotTable(store, sales.DAILY_SALES).read()


def stream_refund_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the refund rate per country and day from the sales and refund streams."""
    shop = Shop(spark, data_dir)
    store = TableStore(spark)
    invoice_stream = _replay_source(shop, schemas.INVOICE_LINES)
    refund_stream = _replay_source(shop, schemas.RETURN_LINES)
    sales.start_refund_rates(
        invoice_stream, refund_stream, shop.catalog, store, shop.settings
    ).awaitTermination()
    return SnapshotTable(store, sales.REFUND_RATES).read()


def stream_warehouse_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the active warehouse alerts from the stock count stream."""
    shop = Shop(spark, data_dir)
    store = TableStore(spark)
    stock.start_warehouse_alerts(
        _replay_source(shop, schemas.STOCK_COUNTS), store, shop.settings
    ).awaitTermination()
    return SnapshotTable(store, stock.WAREHOUSE_ALERTS).read()


def stream_current_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest count per product and warehouse from the stock count stream."""
    shop = Shop(spark, data_dir)
    store = TableStore(spark)
    stock.start_current_stock(
        _replay_source(shop, schemas.STOCK_COUNTS), store, shop.settings
    ).awaitTermination()
    return stock.read_current_stock(store)


def stream_high_alert_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one notification per date and KPI for High severity alerts, including the most likely cause."""
    shop = Shop(spark, data_dir)
    store = TableStore(spark)
    request_stream = _replay_source(shop, schemas.ALERT_REQUESTS)
    evidence_dfs = (shop.costed, shop.returns_clean, shop.daily_conversion)
    notices.start_high_alert_notifications(
        request_stream, *evidence_dfs, store
    ).awaitTermination()
    return BatchLog(store, notices.OUTBOX).read()
