"""Queries for KPI tables, segment breakdowns and approximate aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import breakdowns, kpis, sketches
from tillwatch.operators.sampling import sample_sales
from tillwatch.plans.shop import Shop
from tillwatch.sources.store import TableStore

ENRICHED_COLUMNS = (
    "invoice_no",
    "stock_code",
    "quantity",
    "unit_price",
    "invoice_date",
    "customer_id",
    "country",
    "is_return",
    "sale_date",
    "year_week",
    "year_month",
    "line_revenue",
    "line_revenue_abs",
    "supplier_clean",
    "category_clean",
    "cost_price",
    "line_cost",
    "line_profit",
)


def enrich_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned sales lines enriched with supplier, category, cost and profit."""
    return Shop(spark, data_dir).enriched.select(*ENRICHED_COLUMNS)


def sales_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible uniform sample of 50,000 enriched sales lines."""
    return sample_sales(Shop(spark, data_dir).costed)


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, cost, orders, units, returns and customers by trading day."""
    return kpis.daily_sales(Shop(spark, data_dir).costed)


def daily_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum refund amounts by day, including days with no sales."""
    return kpis.daily_refunds(Shop(spark, data_dir).returns_clean)


def daily_kpis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily profit, margin, conversion rate and refund rate with their rolling baselines."""
    return TableStore(spark, output_dir).write(
        "daily_kpis", Shop(spark, data_dir).daily_kpis
    )


def supplier_weekly_kpis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write weekly revenue, units, mean price and orders per supplier."""
    return TableStore(spark, output_dir).write(
        "supplier_weekly_kpis", Shop(spark, data_dir).supplier_weekly_kpis
    )


def inventory_daily_kpis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the number of negative and missing stock counts per snapshot date."""
    return TableStore(spark, output_dir).write(
        "inventory_daily_kpis", Shop(spark, data_dir).inventory_daily_kpis
    )


def country_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily profit and refund KPIs with rolling baselines per country."""
    return Shop(spark, data_dir).country_daily_kpis


def monthly_segment_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue, profit, margin, orders and customers by country, supplier and category, with totals."""
    return breakdowns.monthly_segment_kpis(Shop(spark, data_dir).costed)


def guest_checkout_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekly KPIs for guest checkouts and known customers."""
    return breakdowns.guest_checkout_kpis(Shop(spark, data_dir).sales_clean)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct order, customer and product counts by country and month, with totals."""
    return sketches.approx_distinct_counts(Shop(spark, data_dir).sales_clean)


def approx_order_volume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily sketches and use them to estimate each day's recent and baseline order and customer counts."""
    daily_sketches = sketches.daily_order_sketches(Shop(spark, data_dir).sales_clean)
    return sketches.approx_order_volume(
        TableStore(spark, output_dir).write("daily_order_sketches", daily_sketches)
    )


def approx_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price quartiles by day and category."""
    return sketches.approx_price_quartiles(Shop(spark, data_dir).enriched)
