"""The five stages of a refresh. Each reads the saved outputs of upstream stages and overwrites its own."""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import (
    avg,
    count,
    count_distinct,
    desc,
    spark_partition_id,
    trunc,
)

from tillwatch.operators import alerts, causes, cleaning, drift, kpis, quality, reports
from tillwatch.operators.costing import CostedSales, with_invoice_line_counts
from tillwatch.operators.sampling import sample_sales
from tillwatch.plans.settings import Settings
from tillwatch.plans.shop import Shop
from tillwatch.session import run_concurrently
from tillwatch.sources import schemas
from tillwatch.sources.exports import export_dashboard
from tillwatch.sources.sql_tables import register_sql_tables
from tillwatch.sources.store import TableStore

log = logging.getLogger(__name__)

Tables = Mapping[str, DataFrame]

# Maps each cleaned table to its raw source.
CLEAN_TABLES = {
    "sales_clean": schemas.INVOICE_LINES,
    "products_clean": schemas.PRODUCT_CATALOG,
    "inventory_clean": schemas.STOCK_COUNTS,
    "sessions_clean": schemas.WEB_SESSIONS,
    "returns_clean": schemas.RETURN_LINES,
}
KPI_TABLES = ("daily_kpis", "supplier_weekly_kpis", "inventory_daily_kpis")
SQL_TABLES = ("daily_kpis", "sales_sample")
ALERTS_TABLE = "drift_alerts"
CAUSES_TABLE = "root_cause_explanations"
OVERVIEW_TABLE = "reports/kpi_overview"
QUALITY_TABLE = "reports/data_quality"
REPORT_TABLE = "reports/results"
ALERTS_PREVIEW = "previews/detected_alerts"
CAUSES_PREVIEW = "previews/detected_causes"

_MAX_LOGGED_ALERTS = 15
_MAX_LOGGED_CAUSES = 12
# Late-arriving rows make each task write to a few month partitions, even when the input is in date order.
_FILES_PER_TASK = 4
# Coalesce partitions that would write smaller files, but cap the rows per task to avoid long-running tasks.
_LINES_PER_FILE = 25_000
_LINES_PER_MERGED_TASK = 1_000_000


def save_from_sources(
    shop: Shop, store: TableStore, *names: str
) -> dict[str, DataFrame]:
    """Build cleaned or KPI tables directly from the raw sources, save them and return the saved tables.

    All sources are opened before any write, so a missing source or column leaves existing tables unchanged.
    Malformed lines from CSV sources are saved in ``broken_lines/``.
    """
    tables = dict(zip(names, shop.tables(*names)))
    store.write_all(
        {f"broken_lines/{source}": lines for source, lines in shop.broken_lines.items()}
    )

    def save_table(name: str) -> DataFrame:
        return (
            save_clean_sales(shop, store)
            if name == "sales_clean"
            else store.write(name, tables[name])
        )

    return dict(
        zip(
            names,
            run_concurrently(
                store.spark, *[partial(save_table, name) for name in names]
            ),
        )
    )


def save_clean_sales(shop: Shop, store: TableStore) -> DataFrame:
    """Save cleaned sales partitioned by month. Log the read and dropped row counts and store them as metadata."""
    observation = Observation()
    lines = shop.raw(schemas.INVOICE_LINES)
    sales = cleaning.clean_sales(_coalesce_small_partitions(lines), observation)
    saved = store.write("sales_clean", sales, partition_by=["year_month"])
    store.annotate("sales_clean", observation.get)
    log_cleaning_counts(observation.get)
    return saved


def log_cleaning_counts(counts: Mapping[str, int]) -> None:
    """Log the ``rows_read`` and ``rows_dropped`` of a cleaning run."""
    log.info("Dropped %(rows_dropped)d of %(rows_read)d invoice lines as junk.", counts)


def clean(shop: Shop, store: TableStore) -> None:
    """Save the five cleaned tables and the data quality report."""
    saved = save_from_sources(shop, store, *CLEAN_TABLES)
    report = quality.data_quality_report(
        saved["sales_clean"],
        saved["products_clean"],
        saved["inventory_clean"],
        saved["returns_clean"],
    )
    store.write(QUALITY_TABLE, report)


def build_kpis(store: TableStore, settings: Settings = Settings()) -> None:
    """Save and export the three KPI tables, save their summaries, and register the tables for ad-hoc SQL."""
    costed_sales = _read_costed_sales(store, settings)
    returns = store.read("returns_clean")
    sessions = store.read("sessions_clean")
    sales_with_counts = with_invoice_line_counts(costed_sales)
    saved = store.write_all(
        {
            "daily_kpis": kpis.daily_kpis(
                sales_with_counts, returns, sessions, settings.sessions_per_order
            ),
            "supplier_weekly_kpis": kpis.supplier_weekly_kpis(costed_sales).orderBy(
                "year_week", "supplier_clean"
            ),
            "inventory_daily_kpis": kpis.inventory_daily_kpis(
                store.read("inventory_clean")
            ).orderBy("kpi_date"),
            "sales_sample": sample_sales(
                sales_with_counts, hot_codes=costed_sales.hot_codes
            ),
        }
    )
    summaries = {
        "reports/latest_kpis": reports.latest_kpis(
            saved["daily_kpis"], saved["inventory_daily_kpis"]
        ),
        "reports/kpi_summary_stats": reports.describe_kpis(saved["daily_kpis"]),
    }
    _publish(store, {name: saved[name] for name in KPI_TABLES}, summaries)
    register_sql_tables(store, SQL_TABLES)


def detect(store: TableStore, settings: Settings = Settings()) -> DataFrame:
    """Run all five detectors over the saved KPI tables; save, export and return the alerts."""
    daily = store.read("daily_kpis")
    inventory = store.read("inventory_daily_kpis")
    detected_alerts = alerts.drift_alerts(
        daily, inventory, settings.daily_rules, settings.inventory, settings.forest
    )
    saved = store.write(ALERTS_TABLE, detected_alerts)
    _publish(
        store,
        {ALERTS_TABLE: saved},
        {"reports/alert_summary": reports.alert_summary(saved)},
    )
    _log_preview("The first alerts", reports.preview_alerts(saved, _MAX_LOGGED_ALERTS))
    return saved


def explain(
    store: TableStore,
    settings: Settings = Settings(),
    requests: DataFrame | None = None,
) -> DataFrame:
    """Rank, save, export and return the root causes of the detected alerts, or of ``requests`` if provided.

    For detected alerts, also save a combined report of alerts and causes, and a CSV preview of each.
    """
    alerts_df = store.read(ALERTS_TABLE) if requests is None else requests
    evidence = (
        _read_costed_sales(store, settings),
        store.read("returns_clean"),
        store.read("daily_kpis"),
    )
    ranked_causes = causes.root_causes(alerts_df, *evidence)
    saved = store.write(
        CAUSES_TABLE, ranked_causes.orderBy(*alerts.report_order(), "cause_rank")
    )
    summaries = {"reports/top_causes": reports.top_cause_frequency(saved)}
    previews = {}
    if requests is None:
        summaries[REPORT_TABLE] = reports.results_report(alerts_df, saved)
        previews = {
            ALERTS_PREVIEW: reports.preview_alerts(alerts_df),
            CAUSES_PREVIEW: reports.first_causes(saved),
        }
    _publish(store, {CAUSES_TABLE: saved}, summaries, previews)
    _log_preview("The first causes", reports.first_causes(saved, _MAX_LOGGED_CAUSES))
    return saved


def save_kpi_overview(store: TableStore, settings: Settings = Settings()) -> DataFrame:
    """Save the data for the three overview charts; save and return summary statistics for the headline KPIs."""
    daily = store.read("daily_kpis")
    alert_markers = drift.zscore_alerts(daily, [settings.profit, settings.conversion])
    reason_counts = quality.return_reason_counts(store.read("returns_clean"))
    saved = store.write_all(
        {
            "charts/profit_trend": reports.profit_drift_series(daily, alert_markers),
            "charts/conversion_and_refunds": reports.conversion_refund_series(
                daily, alert_markers
            ),
            "charts/return_reasons": reason_counts.orderBy(
                desc("return_count"), "return_reason_clean"
            ),
            OVERVIEW_TABLE: reports.describe_kpis(
                daily, reports.HEADLINE_KPIS, digits=2
            ),
        }
    )
    return saved[OVERVIEW_TABLE]


def read_enriched_sales(
    store: TableStore, settings: Settings = Settings()
) -> DataFrame:
    """Join the saved cleaned sales to the saved catalog. Recomputing the join is cheaper than materializing it."""
    return kpis.enrich_sales(
        store.read("sales_clean"), store.read("products_clean"), settings.cost_ratio
    )


def _read_costed_sales(store: TableStore, settings: Settings) -> CostedSales:
    return CostedSales(
        store.read("sales_clean"), store.read("products_clean"), settings.cost_ratio
    )


def _coalesce_small_partitions(lines: DataFrame) -> DataFrame:
    """Coalesce input partitions if a write partitioned by month would produce too many small files.

    Repartitioning by month would also reduce the file count, but the shuffle uses several times the table's disk space.
    """
    if len(lines.inputFiles()) == 1:
        return lines
    task_months = lines.select(
        spark_partition_id().alias("task"),
        trunc("invoice_date", "month").alias("month"),
    )
    file_row_counts = task_months.groupBy(*task_months.columns).count()
    file_stats = file_row_counts.agg(
        count("*"), avg("count"), *map(count_distinct, task_months.columns)
    )
    num_files, avg_lines_per_file, num_tasks, num_months = file_stats.first()
    if (
        num_files <= _FILES_PER_TASK * (num_tasks + num_months)
        or avg_lines_per_file >= _LINES_PER_FILE
    ):
        return lines
    lines_per_task = min(num_months * _LINES_PER_FILE, _LINES_PER_MERGED_TASK)
    return lines.coalesce(math.ceil(num_files * avg_lines_per_file / lines_per_task))


def _log_preview(title: str, preview_df: DataFrame) -> None:
    if log.isEnabledFor(logging.INFO):
        log.info(
            "%s:\n%s", title, preview_df.toArrow().to_pandas().to_string(index=False)
        )


def _publish(
    store: TableStore,
    exports: Tables,
    summaries: Tables,
    previews: Tables | None = None,
) -> None:
    run_concurrently(
        store.spark,
        partial(export_dashboard, store, exports),
        partial(store.write_all, summaries),
        partial(store.write_all, previews or {}, "csv"),
    )
