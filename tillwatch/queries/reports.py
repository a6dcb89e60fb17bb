"""Summaries, chart data, previews and the standard SQL reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import alerts, causes, drift, kpis, quality, reports
from tillwatch.plans import sql_reports, stages
from tillwatch.plans.shop import COUNTRY_KEYS, Shop
from tillwatch.sources.scratch import materialize
from tillwatch.sources.sql_tables import register_sql_tables
from tillwatch.sources.store import TableStore


def _get_requested_root_causes(shop: Shop) -> DataFrame:
    return causes.root_causes(
        shop.alert_requests, shop.costed, shop.returns_clean, shop.daily_conversion
    )


def _detect_drift_alerts(shop: Shop, daily_df: DataFrame) -> DataFrame:
    settings = shop.settings
    inventory_df = shop.inventory_daily_kpis
    return alerts.drift_alerts(
        daily_df,
        inventory_df,
        settings.daily_rules,
        settings.inventory,
        settings.forest,
    )


def _query_daily_kpis(spark: SparkSession, data_dir: str, statement: str) -> DataFrame:
    store = TableStore(spark)
    register_sql_tables(
        store, stages.save_from_sources(Shop(spark, data_dir), store, "daily_kpis")
    )
    return spark.sql(statement)


def sql_profit_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the SQL report of daily profit, margin, gross revenue and refunds."""
    return _query_daily_kpis(spark, data_dir, sql_reports.PROFIT_TREND_SQL)


def sql_conversion_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the SQL report comparing the daily conversion rate with its rolling average."""
    return _query_daily_kpis(spark, data_dir, sql_reports.CONVERSION_CHECK_SQL)


def sql_refund_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the SQL report of days with a refund rate two standard deviations above its rolling average."""
    return _query_daily_kpis(spark, data_dir, sql_reports.REFUND_SPIKES_SQL)


def sql_top_return_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the SQL report of the top 20 products by returned value across all sales lines."""
    Shop(spark, data_dir).enriched.createOrReplaceTempView(sql_reports.ENRICHED_VIEW)
    return spark.sql(sql_reports.TOP_RETURN_SKUS_SQL)


def kpi_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each numeric daily KPI."""
    return reports.describe_kpis(Shop(spark, data_dir).daily_kpis)


def describe_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each inventory KPI."""
    return reports.describe_kpis(Shop(spark, data_dir).inventory_daily_kpis)


def latest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 60 daily KPI rows per country as an extract for country teams."""
    return reports.get_latest_rows(
        Shop(spark, data_dir).country_daily_kpis, 60, COUNTRY_KEYS
    )


def earliest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first 15 alerts per country."""
    return reports.get_first_rows(
        Shop(spark, data_dir).country_alerts, alerts.report_order(), 15, COUNTRY_KEYS
    )


def order_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each country's alerts in report order."""
    return alerts.number_alerts(Shop(spark, data_dir).country_alerts, COUNTRY_KEYS)


def latest_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest daily and inventory KPI rows in long format."""
    shop = Shop(spark, data_dir)
    return reports.latest_kpis(shop.daily_kpis, shop.inventory_daily_kpis)


def profit_drift_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily profit with its moving average and markers for profit drops."""
    shop = Shop(spark, data_dir)
    daily_df = materialize(kpis.daily_profit(shop.costed))
    return reports.profit_drift_series(
        daily_df, drift.zscore_alerts(daily_df, [shop.settings.profit])
    )


def conversion_refund_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily conversion and refund rates with markers for conversion alerts."""
    shop = Shop(spark, data_dir)
    daily_df = materialize(
        shop.daily_kpis.select(
            "kpi_date", "refund_rate_pct", *causes.CONVERSION_EVIDENCE_COLUMNS
        )
    )
    return reports.conversion_refund_series(
        daily_df, drift.zscore_alerts(daily_df, [shop.settings.conversion])
    )


def return_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count refund records by return reason, sorted by descending count."""
    counts_df = quality.return_reason_counts(Shop(spark, data_dir).returns_clean)
    return counts_df.orderBy(counts_df["return_count"].desc(), "return_reason_clean")


def alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count detected alerts by KPI and severity, with subtotals and a grand total."""
    shop = Shop(spark, data_dir)
    return reports.alert_summary(
        _detect_drift_alerts(shop, materialize(shop.daily_kpis))
    )


def shop_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the shop-wide alerts that fired on each date and group adjacent alert days into incidents."""
    shop = Shop(spark, data_dir)
    daily_df = materialize(shop.daily_kpis)
    return alerts.shop_incidents(_detect_drift_alerts(shop, daily_df), daily_df)


def top_cause_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how often each cause ranks first across the requested alerts, with its mean probability."""
    return reports.top_cause_frequency(
        _get_requested_root_causes(Shop(spark, data_dir))
    )


def first_causes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write CSV previews of the first 20 requested alerts and the first 25 causes, and return the causes."""
    shop = Shop(spark, data_dir)
    previews = {
        "previews/first_alerts": reports.preview_alerts(
            alerts.dedupe_alerts(shop.alert_requests)
        ),
        "previews/first_causes": reports.first_causes(_get_requested_root_causes(shop)),
    }
    return TableStore(spark, output_dir).write_all(previews, "csv")[
        "previews/first_causes"
    ]
