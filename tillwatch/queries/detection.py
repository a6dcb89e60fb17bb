"""Drift, level shift and anomaly detection queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch.operators import anomalies, drift, kpis, seasonality, shifts
from tillwatch.operators.anomalies import DayDetector
from tillwatch.plans.shop import COUNTRY_KEYS, Shop
from tillwatch.sources.scratch import materialize
from tillwatch.sources.store import TableStore

SCORING_START_DATE = date(2025, 1, 1)


def kpi_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily rolling z-scores for the four monitored KPIs, including days without drift."""
    shop = Shop(spark, data_dir)
    inventory_zscores = drift.kpi_zscores(
        shop.inventory_daily_kpis, [shop.settings.inventory]
    )
    return drift.kpi_zscores(shop.daily_kpis, shop.settings.daily_rules).unionByName(
        inventory_zscores
    )


def profit_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drops and spikes in daily profit relative to its rolling baseline."""
    shop = Shop(spark, data_dir)
    return drift.zscore_alerts(kpis.daily_profit(shop.costed), [shop.settings.profit])


def conversion_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drops and spikes in the daily conversion rate relative to its rolling baseline."""
    shop = Shop(spark, data_dir)
    return drift.zscore_alerts(shop.daily_conversion, [shop.settings.conversion])


def refund_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in the daily refund rate. Unusually low rates do not trigger alerts."""
    shop = Shop(spark, data_dir)
    daily = kpis.daily_trade_kpis(shop.costed, shop.returns_clean, counts=())
    return drift.zscore_alerts(daily, [shop.settings.refunds])


def inventory_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect dates with an unusually high or low rate of negative or missing stock counts."""
    shop = Shop(spark, data_dir)
    return drift.zscore_alerts(shop.inventory_daily_kpis, [shop.settings.inventory])


def country_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect per-country profit and refund drift, which shop-wide totals can mask."""
    return Shop(spark, data_dir).country_alerts


def supplier_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drift in each supplier's weekly revenue, units or average price."""
    return drift.supplier_alerts(Shop(spark, data_dir).supplier_weekly_kpis)


def sku_demand_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes and drops in daily units sold per SKU."""
    return drift.sku_demand_alerts(Shop(spark, data_dir).sales_clean)


def warehouse_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect dates with unusually inconsistent stock counts for each warehouse."""
    shop = Shop(spark, data_dir)
    warehouse_kpis = kpis.inventory_daily_kpis(
        shop.inventory_clean, ["warehouse_clean"]
    )
    return drift.warehouse_alerts(warehouse_kpis, shop.settings.inventory)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the profit alerts that each window size and threshold would raise across all countries."""
    sweep = drift.threshold_sweep(
        Shop(spark, data_dir).country_profit, "profit", "country"
    )
    return sweep.withColumnRenamed("series_alerted", "countries_alerted")


def cusum_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect small, sustained shifts in each country's daily profit using CUSUM."""
    return shifts.cusum_alerts(
        Shop(spark, data_dir).country_profit, "profit", COUNTRY_KEYS
    )


def profit_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each country's profit series at its change points into segments with a stable level."""
    return shifts.detect_change_points(
        Shop(spark, data_dir).country_profit, "profit", COUNTRY_KEYS
    )


def sigma_clipped_sku_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline daily demand per SKU, removing outliers by sigma clipping."""
    demand = drift.daily_demand(Shop(spark, data_dir).sales_clean)
    baselines = shifts.clipped_baselines(demand, "units_sold", ["stock_code"])
    return baselines.withColumnsRenamed({"mean": "mean_units", "std": "std_units"})


def weekday_profit_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a trend and day-of-week seasonality model to each country's profit, and flag residual outliers."""
    return seasonality.fit_weekday_model(
        Shop(spark, data_dir).country_profit, "profit", COUNTRY_KEYS
    )


def seasonal_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast day-ahead revenue, profit and refunds with prediction intervals for each country and supplier."""
    shop = Shop(spark, data_dir)
    series = seasonality.segment_series(shop.costed, shop.returns_clean)
    return seasonality.segment_forecasts(series, shop.holidays, shop.settings.forecast)


def seasonal_forecast_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when a country's or supplier's revenue, profit or refunds fall outside the prediction interval."""
    return seasonality.forecast_alerts(
        seasonal_forecasts(spark, data_dir), "metric_value"
    )


def multi_kpi_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each day with an isolation forest, using profit, conversion, refund rate and revenue as features."""
    shop = Shop(spark, data_dir)
    return anomalies.multi_kpi_anomalies(shop.daily_kpis, shop.settings.forest)


def multi_kpi_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for the days flagged by the isolation forest."""
    shop = Shop(spark, data_dir)
    return anomalies.multi_kpi_alerts(shop.daily_kpis, shop.settings.forest)


def country_multi_kpi_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score daily KPIs with a separate isolation forest for each country."""
    shop = Shop(spark, data_dir)
    return anomalies.series_anomalies(
        shop.country_daily_kpis, COUNTRY_KEYS, shop.settings.forest
    )


def invoice_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each invoice with an isolation forest to find bulk orders and large credit notes."""
    shop = Shop(spark, data_dir)
    return anomalies.invoice_anomalies(shop.costed, shop.settings.forest)


def score_new_days(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_new_day: date = SCORING_START_DATE,
) -> DataFrame:
    """Train the multi-KPI detector on the days before ``first_new_day``, save it, and score the remaining days."""
    shop = Shop(spark, data_dir)
    store = TableStore(spark, output_dir)
    daily = materialize(shop.daily_kpis.select("kpi_date", *anomalies.DAILY_FEATURES))
    is_new = col("kpi_date") >= first_new_day
    DayDetector.train(daily.where(~is_new), shop.settings.forest).save(
        store, "models/day_detector"
    )
    return DayDetector.load(store, "models/day_detector").score(daily.where(is_new))
