"""Diagnostic queries that test a suspected root cause against the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import breakdowns, pricing, refunds, stock
from tillwatch.plans.shop import Shop


def supplier_price_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each supplier's week-over-week revenue change into price, volume and product mix effects."""
    return pricing.supplier_price_mix(Shop(spark, data_dir).costed)


def sku_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates on which each SKU's typical selling price changed."""
    return pricing.sku_price_changes(Shop(spark, data_dir).sales_clean)


def conversion_by_traffic_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly conversion by top channel and device."""
    shop = Shop(spark, data_dir)
    return breakdowns.conversion_by_traffic_mix(shop.sales_clean, shop.sessions_clean)


def refund_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile returned sales lines with paid refunds by credit note and SKU."""
    shop = Shop(spark, data_dir)
    return refunds.refund_reconciliation(shop.sales_clean, shop.returns_clean)


def refund_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each month's refund amount is in the top SKUs."""
    return refunds.refund_concentration(Shop(spark, data_dir).returns_clean)


def stock_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock history by SKU and warehouse, with recounts deduplicated and missing quantities forward-filled."""
    return stock.stock_gap_fill(Shop(spark, data_dir).inventory_clean)


def negative_stock_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find SKUs with negative stock across consecutive counts, as candidates for a physical recount."""
    return stock.negative_stock_runs(Shop(spark, data_dir).inventory_clean)


def stock_movement_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each SKU's stock change between counts with its sales and returns."""
    shop = Shop(spark, data_dir)
    return stock.stock_movement_reconciliation(shop.inventory_clean, shop.sales_clean)
