"""Individual refresh steps that return inputs alongside outputs, for tracing a metric back to its source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillwatch.functions.aggregates import stable_sum
from tillwatch.functions.dates import year_month
from tillwatch.operators import (
    causes,
    cleaning,
    kpis,
    labels,
    lookback,
    quality,
    series,
)
from tillwatch.operators.costing import sales_measures
from tillwatch.plans.shop import Shop
from tillwatch.sources import schemas


def _read_raw_columns(
    spark: SparkSession, data_dir: str, source: schemas.Source, *columns: str
) -> DataFrame:
    return Shop(spark, data_dir).raw(source).select(*columns)


def _with_raw_copies(rows: DataFrame, *columns: str) -> DataFrame:
    return rows.withColumns({f"raw_{column}": col(column) for column in columns})


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim the four invoice line text columns and uppercase stock codes and descriptions."""
    lines_df = _read_raw_columns(
        spark,
        data_dir,
        schemas.INVOICE_LINES,
        "invoice_no",
        "stock_code",
        "description",
        "country",
    )
    trimmed_df = cleaning.normalize_text(
        _with_raw_copies(lines_df, "stock_code"), "invoice_no", "country"
    )
    return cleaning.normalize_product_text(trimmed_df)


def drop_junk_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw invoice lines with invalid rows removed."""
    return cleaning.drop_invalid_lines(Shop(spark, data_dir).raw(schemas.INVOICE_LINES))


def flag_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag invoice lines as returns based on invoice number and quantity."""
    lines_df = _read_raw_columns(
        spark, data_dir, schemas.INVOICE_LINES, "invoice_no", "quantity"
    )
    return cleaning.flag_returns(cleaning.normalize_text(lines_df, "invoice_no"))


def line_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quantity, unit price and derived amounts for each valid invoice line."""
    lines_df = _read_raw_columns(
        spark, data_dir, schemas.INVOICE_LINES, "quantity", "unit_price"
    )
    return cleaning.line_amounts(cleaning.drop_invalid_lines(lines_df))


def date_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the reporting day, week and month from each invoice line's timestamp."""
    return cleaning.date_features(
        _read_raw_columns(spark, data_dir, schemas.INVOICE_LINES, "invoice_date")
    )


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and numeric customer ID for each invoice line."""
    ids_df = _with_raw_copies(
        _read_raw_columns(spark, data_dir, schemas.INVOICE_LINES, "customer_id"),
        "customer_id",
    )
    return cleaning.coerce_numeric(ids_df, ["customer_id"], whole=True)


def flag_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw and numeric on-hand quantities with flags for negative and missing values."""
    stock_df = _with_raw_copies(
        _read_raw_columns(spark, data_dir, schemas.STOCK_COUNTS, "on_hand_qty"),
        "on_hand_qty",
    )
    return cleaning.flag_stock(cleaning.coerce_numeric(stock_df, ["on_hand_qty"]))


def map_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw warehouse label with its canonical name and row count."""
    shop = Shop(spark, data_dir)
    label_counts_df = (
        shop.raw(schemas.STOCK_COUNTS)
        .groupBy("warehouse")
        .agg(count("*").alias("row_count"))
    )
    return labels.map_labels(
        label_counts_df, "warehouse", "warehouse_clean", shop.settings.warehouses
    )


def title_case_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title-case each raw category label to show which variants need no explicit mapping."""
    categories_df = _read_raw_columns(
        spark, data_dir, schemas.PRODUCT_CATALOG, "category"
    )
    label_counts_df = categories_df.groupBy("category").agg(
        count("*").alias("row_count")
    )
    return labels.title_case_labels(label_counts_df, "category", "category_title")


def repair_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog row's cost after repairing negative and missing values."""
    products_df = Shop(spark, data_dir).raw(schemas.PRODUCT_CATALOG)
    return cleaning.repair_cost(products_df).select("stock_code", "cost_price")


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog row's lead time, imputing missing values with the median."""
    products_df = _read_raw_columns(
        spark, data_dir, schemas.PRODUCT_CATALOG, "stock_code", "lead_time_days"
    )
    return cleaning.impute_median(products_df, "lead_time_days")


def line_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the daily profit KPI with the sum of line profits, which credits returned goods."""
    grouped_by_day = kpis.group_by_day(Shop(spark, data_dir).enriched, "sale_date")
    profit = stable_sum("line_revenue") - stable_sum("line_cost")
    return grouped_by_day.agg(
        profit.alias("profit"), stable_sum("line_profit").alias("line_profit")
    )


def attach_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join daily refunds to the gross revenue for each sales day."""
    shop = Shop(spark, data_dir)
    daily_df = shop.costed.daily((), "gross_revenue")
    return kpis.attach_refunds(daily_df, kpis.daily_refunds(shop.returns_clean))


def attach_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join recorded, forward-filled or estimated sessions to the order count for each sales day."""
    shop = Shop(spark, data_dir)
    daily_df = kpis.group_by_day(shop.sales_clean, "sale_date").agg(
        *sales_measures("orders")
    )
    return kpis.attach_sessions(
        daily_df, shop.sessions_clean, shop.settings.sessions_per_order
    )


def kpi_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute profit, margin, conversion rate and refund rate from monthly totals."""
    sum_columns = (
        "gross_revenue",
        "net_revenue",
        "total_cost",
        "refund_amount",
        "sessions",
    )
    grouped_by_month = Shop(spark, data_dir).daily_kpis.groupBy(
        year_month("kpi_date").alias("year_month")
    )
    totals_df = grouped_by_month.agg(
        F.sum("orders").alias("orders"),
        *[stable_sum(name).alias(name) for name in sum_columns],
    )
    return kpis.add_kpi_ratios(totals_df)


def rolling_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily refund amounts with their trailing mean and standard deviation."""
    return series.rolling_baselines(
        kpis.daily_refunds(Shop(spark, data_dir).returns_clean), ["refund_amount"]
    )


def rolling_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling z-score of daily gross revenue, which no alert rule monitors."""
    daily_df = Shop(spark, data_dir).costed.daily((), "gross_revenue")
    return series.rolling_zscore(daily_df, "gross_revenue")


def lookback_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each requested alert date to the daily refunds in its recent and baseline periods."""
    shop = Shop(spark, data_dir)
    dates_df = shop.alert_requests.select("alert_date").distinct()
    return lookback.lookback_join(
        dates_df,
        kpis.daily_refunds(shop.returns_clean),
        lookback.RECENT_AND_BASELINE_PERIOD,
    )


def lookup_alert_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested alert with that day's conversion metrics and a trading day flag."""
    shop = Shop(spark, data_dir)
    return lookback.lookup_alert_day(
        shop.alert_requests, shop.daily_conversion, causes.CONVERSION_EVIDENCE_COLUMNS
    )


def normalize_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate cause scores and probabilities for requested profit alerts, before the top-four filter."""
    shop = Shop(spark, data_dir)
    requests_df = causes.distinct_alerts(shop.alert_requests)
    candidates_df = causes.profit_candidates(
        requests_df, shop.costed, shop.returns_clean
    )
    return causes.normalize_scores(candidates_df).select(
        "alert_date", "cause", "score", "probability"
    )


def dq_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales section of the data quality report."""
    return quality.dq_sales(Shop(spark, data_dir).sales_clean)


def dq_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inventory section of the data quality report."""
    return quality.dq_inventory(Shop(spark, data_dir).inventory_clean)


def dq_supplier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the supplier section of the data quality report."""
    return quality.dq_supplier_counts(Shop(spark, data_dir).catalog)
