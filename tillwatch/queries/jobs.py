"""Jobs for the full refresh, its individual stages and incremental table updates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tillwatch.operators import quality
from tillwatch.operators.costing import with_invoice_line_counts
from tillwatch.operators.reshape import unpivot_metrics, stack_tables
from tillwatch.operators.sampling import sample_sales
from tillwatch.plans import stages
from tillwatch.plans.incremental import (
    AlertTable,
    DailyKpiTable,
    filter_by_load_time,
    loaded_on_time,
)
from tillwatch.plans.refresh import RefreshRunner
from tillwatch.plans.shop import COUNTRY_KEYS, Shop, country_alerts, country_daily_kpis
from tillwatch.sources.exports import export_dashboard, compute_control_totals
from tillwatch.sources.sql_tables import register_sql_tables
from tillwatch.sources.store import TableStore

BATCH_START_DATES = ("2024-07-01", "2025-02-01")

_ROOT_CAUSE_INPUT_TABLES = ("sales_clean", "products_clean", "returns_clean")


def full_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run every stage, from the raw sources to the dashboard exports, and return the ranked root causes."""
    store = TableStore(spark, output_dir)
    RefreshRunner(Shop(spark, data_dir), store).run()
    return store.read(stages.CAUSES_TABLE)


def results_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run every stage, and return the saved report of detected alerts and their ranked root causes."""
    store = TableStore(spark, output_dir)
    RefreshRunner(Shop(spark, data_dir), store).run()
    return store.read(stages.REPORT_TABLE)


def resume_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the stages that have not completed in ``output_dir``, and report which tables were reused."""
    return RefreshRunner(Shop(spark, data_dir), TableStore(spark, output_dir)).resume()


def clean_stage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and save the five sources, and return a profile of dropped rows and remaining nulls per column."""
    shop = Shop(spark, data_dir)
    store = TableStore(spark, output_dir)
    RefreshRunner(shop, store).run(["clean"])
    profiles = {}
    for name, source in stages.CLEAN_TABLES.items():
        passthrough_cols = set(shop.raw(source).columns) - source.columns.keys()
        profiles[name] = quality.cleaning_profile(
            shop.raw(source), store.read(name).drop(*passthrough_cols)
        )
    return stack_tables(profiles, "table_name")


def kpi_stage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the cleaned tables, build the three KPI tables from them, and return all metrics in long format."""
    shop = Shop(spark, data_dir)
    store = TableStore(spark, output_dir)
    stages.save_from_sources(shop, store, *stages.CLEAN_TABLES)
    stages.build_kpis(store, shop.settings)

    def unpivot_kpis(df: DataFrame) -> DataFrame:
        if "kpi_date" in df.columns:
            df = df.withColumns(
                {
                    "period_label": col("kpi_date").cast("string"),
                    "supplier_clean": lit(""),
                }
            )
        return unpivot_metrics(
            df.withColumnRenamed("year_week", "period_label"),
            ["period_label", "supplier_clean"],
        )

    return stack_tables(
        {name: unpivot_kpis(store.read(name)) for name in stages.KPI_TABLES},
        "table_name",
    )


def drift_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the daily and inventory KPIs, run all five detectors on them, and return the saved alerts."""
    shop = Shop(spark, data_dir)
    store = TableStore(spark, output_dir)
    stages.save_from_sources(shop, store, "daily_kpis", "inventory_daily_kpis")
    return stages.detect(store, shop.settings)


def root_causes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the input tables for root cause analysis, and rank up to four causes for each staff-submitted alert."""
    shop = Shop(spark, data_dir)
    store = TableStore(spark, output_dir)
    stages.save_from_sources(shop, store, *_ROOT_CAUSE_INPUT_TABLES, "daily_kpis")
    return stages.explain(store, shop.settings, shop.alert_requests)


def eda_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the data for the overview charts, and return summary statistics for profit, conversion and refunds."""
    shop = Shop(spark, data_dir)
    store = TableStore(spark, output_dir)
    stages.save_from_sources(shop, store, "daily_kpis", "returns_clean")
    return stages.save_kpi_overview(store, shop.settings)


def dashboard_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the five CSV exports for BI tools, read them back, and return their row counts and control totals."""
    shop = Shop(spark, data_dir)
    store = TableStore(spark, output_dir)
    saved = stages.save_from_sources(
        shop, store, *_ROOT_CAUSE_INPUT_TABLES, *stages.KPI_TABLES
    )
    export_dashboard(store, {name: saved[name] for name in stages.KPI_TABLES})
    stages.detect(store, shop.settings)
    stages.explain(store, shop.settings)
    return compute_control_totals(store)


def publish_sql_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create or replace the daily KPI and sales sample SQL tables, and return their row counts and column names."""
    shop = Shop(spark, data_dir)
    store = TableStore(spark, output_dir)
    # Both tables derive from ``shop.costed``, so compute the invoice line counts once and reuse them.
    shop.costed = with_invoice_line_counts(shop.costed)
    store.write_all(
        {"daily_kpis": shop.daily_kpis, "sales_sample": sample_sales(shop.costed)}
    )
    register_sql_tables(store, stages.SQL_TABLES)

    def describe_table(df: DataFrame) -> DataFrame:
        return df.agg(
            count("*").alias("row_count"),
            lit(",".join(df.columns)).alias("column_names"),
        )

    return stack_tables(
        {name: describe_table(spark.table(name)) for name in stages.SQL_TABLES},
        "table_name",
    )


def upsert_daily_kpis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delivery_starts: Sequence[str] = BATCH_START_DATES,
) -> DataFrame:
    """Upsert historical data into the daily KPI table in batches, recomputing days with late-arriving rows.

    Batches are split by load time, with a new batch starting at each value in ``delivery_starts``.
    """
    shop = Shop(spark, data_dir)
    table = DailyKpiTable(
        TableStore(spark, output_dir), shop.catalog, shop.sessions_clean, shop.settings
    )
    for batch_id, (start, end) in enumerate(
        zip([None, *delivery_starts], [*delivery_starts, None]), 1
    ):
        table.apply(
            batch_id,
            *[
                filter_by_load_time(df, start, end)
                for df in (shop.sales_clean, shop.returns_clean)
            ],
        )
    return table.read()


def merge_alert_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save country alerts from on-time rows, merge in alerts recomputed from all rows, and return the changes."""
    shop = Shop(spark, data_dir)
    alert_table = AlertTable(
        TableStore(spark, output_dir), "country_alerts", COUNTRY_KEYS
    )
    on_time_kpis = country_daily_kpis(
        shop.costed.transform(loaded_on_time), loaded_on_time(shop.returns_clean)
    )
    alert_table.merge(country_alerts(on_time_kpis, shop.settings))
    return alert_table.merge(shop.country_alerts)
