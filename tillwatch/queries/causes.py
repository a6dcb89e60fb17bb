"""Root cause analysis queries for alerts: evidence, ranked causes and segment attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch.operators import (
    alerts,
    anomalies,
    attribution,
    causes,
    drift,
    evidence,
    kpis,
    segment_search,
)
from tillwatch.operators.cleaning import with_country
from tillwatch.plans.shop import COUNTRY_KEYS, Shop
from tillwatch.queries import detection
from tillwatch.sources.scratch import materialize


def _requested_alert_dates(shop: Shop, rule: drift.DriftRule) -> DataFrame:
    return (
        shop.alert_requests.where(col("kpi") == rule.kpi)
        .select("alert_date")
        .distinct()
    )


def _country_alert_dates(shop: Shop, rule: drift.DriftRule) -> DataFrame:
    return materialize(
        shop.country_alerts.where(col("kpi") == rule.kpi).select(
            "country", "alert_date"
        )
    )


def dedupe_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the requested alerts by date and KPI, and number them in report order."""
    return alerts.number_alerts(
        alerts.dedupe_alerts(Shop(spark, data_dir).alert_requests)
    )


def refund_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare recent refunds with the preceding two weeks for each requested profit alert."""
    shop = Shop(spark, data_dir)
    return evidence.refund_lift(
        _requested_alert_dates(shop, drift.PROFIT_RULE), shop.returns_clean
    )


def order_volume_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether order volume fell relative to the preceding two weeks for each requested profit alert."""
    shop = Shop(spark, data_dir)
    return evidence.order_volume_change(
        _requested_alert_dates(shop, drift.PROFIT_RULE), shop.sales_clean
    )


def alert_return_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five SKUs by returned value in the lookback window of each requested profit alert."""
    shop = Shop(spark, data_dir)
    return evidence.top_return_skus(
        _requested_alert_dates(shop, drift.PROFIT_RULE), shop.costed
    )


def alert_return_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three return reasons and the most refunded SKU for each requested refund alert."""
    shop = Shop(spark, data_dir)
    alert_dates = _requested_alert_dates(shop, drift.REFUND_RULE)
    reasons = evidence.top_return_reasons(alert_dates, shop.returns_clean)
    return reasons.join(
        evidence.top_refund_sku(alert_dates, shop.returns_clean), "alert_date"
    )


def explain_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the root causes of the requested profit alerts."""
    shop = Shop(spark, data_dir)
    return causes.explain_profit(shop.alert_requests, shop.costed, shop.returns_clean)


def explain_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the root causes of the requested conversion alerts, including each day's rate, baseline and weekday."""
    shop = Shop(spark, data_dir)
    return causes.explain_conversion(shop.alert_requests, shop.daily_conversion)


def explain_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the root causes of the requested refund alerts."""
    shop = Shop(spark, data_dir)
    return causes.explain_refunds(shop.alert_requests, shop.returns_clean)


def explain_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the root causes of the detected inventory alerts."""
    return causes.explain_inventory(detection.inventory_alerts(spark, data_dir))


def inventory_change_by_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare invalid stock counts with the baseline per warehouse for each detected inventory alert."""
    alert_dates = materialize(
        detection.inventory_alerts(spark, data_dir).select("alert_date")
    )
    return attribution.inventory_change_by_warehouse(
        alert_dates, Shop(spark, data_dir).inventory_clean
    )


def explain_multi_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the root cause for each day flagged by the isolation forest."""
    return causes.explain_multi_kpi(detection.multi_kpi_alerts(spark, data_dir))


def multi_kpi_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each KPI's contribution to the anomaly score on days flagged by the isolation forest."""
    shop = Shop(spark, data_dir)
    return anomalies.multi_kpi_contributions(shop.daily_kpis, shop.settings.forest)


def country_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each country's alerts on adjacent days into incidents, listing the KPIs that alerted together."""
    return alerts.alert_incidents(Shop(spark, data_dir).country_alerts, COUNTRY_KEYS)


def top_return_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country's five most returned SKUs for each country-level profit alert."""
    shop = Shop(spark, data_dir)
    sales = shop.costed.transform(with_country)
    return evidence.top_return_skus(
        _country_alert_dates(shop, drift.PROFIT_RULE), sales, COUNTRY_KEYS
    )


def top_return_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country's three most frequent return reasons for each country-level refund alert."""
    shop = Shop(spark, data_dir)
    alert_dates = _country_alert_dates(shop, drift.REFUND_RULE)
    return evidence.top_return_reasons(
        alert_dates, with_country(shop.returns_clean), COUNTRY_KEYS
    )


def top_refund_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country's top SKU by refund amount for each country-level refund alert."""
    shop = Shop(spark, data_dir)
    return evidence.top_refund_sku(
        _country_alert_dates(shop, drift.REFUND_RULE),
        with_country(shop.returns_clean),
        COUNTRY_KEYS,
    )


def country_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the root causes of each country's profit and refund alerts using only that country's records."""
    shop = Shop(spark, data_dir)
    sales = shop.costed.transform(with_country)
    returns = with_country(shop.returns_clean)
    return causes.root_causes(shop.country_alerts, sales, returns, keys=COUNTRY_KEYS)


def profit_drops_after_refund_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each country's profit drops to refund spikes in the preceding week to find likely refund-driven drops."""
    return alerts.profit_drops_after_refund_spikes(
        Shop(spark, data_dir).country_alerts, COUNTRY_KEYS
    )


def profit_change_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the profit change by country, supplier and category for each requested profit alert."""
    shop = Shop(spark, data_dir)
    return attribution.profit_change_by_segment(
        _requested_alert_dates(shop, drift.PROFIT_RULE), shop.costed
    )


def profit_drill_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drill down to the country, supplier, category and SKU with the largest change for each detected profit alert."""
    shop = Shop(spark, data_dir)
    detected_alerts = drift.zscore_alerts(
        kpis.daily_profit(shop.costed), [shop.settings.profit]
    )
    return attribution.profit_drill_down(detected_alerts, shop.costed)


def cause_segment_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a small set of segment combinations that explains most of each detected profit or refund alert."""
    shop = Shop(spark, data_dir)
    daily = materialize(
        kpis.daily_trade_kpis(shop.costed, shop.returns_clean, counts=())
    )
    detected_alerts = drift.zscore_alerts(
        daily, [shop.settings.profit, shop.settings.refunds]
    )
    contributions = segment_search.kpi_contributions(shop.costed, shop.returns_clean)
    return segment_search.cause_segment_search(
        detected_alerts, contributions, daily, shop.settings.search
    )
