"""Streaming jobs that maintain live tables from invoice lines and refunds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import bool_or, coalesce, col, lit
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.aggregates import stable_sum
from tillwatch.operators import cleaning, drift, kpis
from tillwatch.operators.reshape import union_all
from tillwatch.operators.series import rolling_baselines
from tillwatch.plans.incremental import IncrementalSalesTotals
from tillwatch.plans.settings import Settings
from tillwatch.plans.stages import log_cleaning_counts
from tillwatch.sources.store import TableStore
from tillwatch.sources.versioned import BatchLog, SnapshotTable
from tillwatch.streaming.feeds import start

CLEAN_SALES = "live/sales_clean"
DAILY_SALES = "live/daily_sales"
REFUND_RATES = "live/refund_rates"


def start_clean_sales(
    sales_df: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Append cleaned sales to a batch log, storing and logging cumulative read and dropped row counts per batch."""
    table = BatchLog(store, CLEAN_SALES)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        observation = Observation()
        table.append(cleaning.clean_sales(batch_df, observation), batch_id)
        previous_totals = table.properties(batch_id - 1) if batch_id else {}
        totals = {
            name: count + previous_totals.get(name, 0)
            for name, count in observation.get.items()
        }
        table.annotate(batch_id, totals)
        log_cleaning_counts(totals)

    return start(
        sales_df.writeStream.foreachBatch(append_batch), store, CLEAN_SALES, every
    )


def read_cleaning_totals(store: TableStore) -> dict[str, int]:
    """Return cumulative ``rows_read`` and ``rows_dropped`` for :func:`start_clean_sales`, across restarts."""
    table = BatchLog(store, CLEAN_SALES)
    recorded_totals = filter(None, map(table.properties, reversed(table.batches())))
    return next(recorded_totals, {"rows_read": 0, "rows_dropped": 0})


def start_daily_sales(
    sales_df: DataFrame,
    products_df: DataFrame,
    store: TableStore,
    settings: Settings = Settings(),
    every: str | None = None,
) -> StreamingQuery:
    """Maintain daily sales and profit, setting ``drift_direction`` on days with profit drift.

    Drift flags are recomputed after each batch, so later data can clear a flag. Costs are snapshotted from
    the product catalog at startup, so catalog changes take effect on the next restart.
    """
    costs_df = store.write(
        f"{DAILY_SALES}_costs", products_df.select("stock_code", "cost_price")
    )
    sales_totals = IncrementalSalesTotals(
        store, f"{DAILY_SALES}_ledger", costs_df, settings
    )
    table = SnapshotTable(store, DAILY_SALES)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        sales_totals.add(batch_id + 1, batch_df)
        daily_kpis_df = kpis.with_profit(
            sales_totals.sales_days().select("kpi_date", *kpis.DAILY_SALES_MEASURES)
        )
        drift_flags_df = drift.zscore_alerts(
            rolling_baselines(daily_kpis_df, ["profit"]), [settings.profit]
        ).select(
            col("alert_date").alias("kpi_date"),
            col("direction").alias("drift_direction"),
        )
        table.commit(daily_kpis_df.join(drift_flags_df, "kpi_date", "left"), batch_id)

    return start(
        cleaning.clean_sales(sales_df).writeStream.foreachBatch(process_batch),
        store,
        DAILY_SALES,
        every,
    )


def start_refund_rates(
    sales_df: DataFrame,
    returns_df: DataFrame,
    products_df: DataFrame,
    store: TableStore,
    settings: Settings = Settings(),
    every: str | None = None,
) -> StreamingQuery:
    """Maintain refund rates per country and day from the sales and returns streams.

    Both streams update one table of running totals instead of using a stream-stream join, so an early refund is
    retained until the first sale for its day arrives. The catalog only affects revenue through duplicate stock
    codes, so only those codes are joined, after aggregating each batch by country, day and stock code.
    """
    duplicate_codes_df = store.write(
        f"{REFUND_RATES}_codes",
        products_df.groupBy("stock_code").count().where(col("count") > 1),
    )
    totals_table = SnapshotTable(store, f"{REFUND_RATES}_totals")
    rates_table = SnapshotTable(store, REFUND_RATES)
    sum_exprs = [
        stable_sum(name).alias(name) for name in ("gross_revenue", "refund_amount")
    ]
    agg_exprs = [bool_or("has_sales").alias("has_sales"), *sum_exprs]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_totals_df = (
            kpis.group_by_day(batch_df, "day", ["country", "stock_code"])
            .agg(*agg_exprs)
            .join(duplicate_codes_df, "stock_code", "left")
        )
        updates_df = batch_totals_df.withColumn(
            "gross_revenue", col("gross_revenue") * coalesce("count", lit(1))
        )
        combined_df = (
            updates_df
            if totals_table.version() is None
            else union_all(updates_df, totals_table.read())
        )
        totals_table.commit(
            combined_df.groupBy("country", "kpi_date").agg(*agg_exprs), batch_id
        )
        rates_table.commit(
            kpis.with_refund_rate(
                totals_table.read().where("has_sales").drop("has_sales")
            ),
            batch_id,
        )

    revenue_df = cleaning.clean_sales(sales_df).select(
        "country",
        "stock_code",
        col("sale_date").alias("day"),
        lit(True).alias("has_sales"),
        col("line_revenue_abs").alias("gross_revenue"),
    )
    refunds_df = cleaning.clean_returns(returns_df, settings.return_reasons).select(
        "country", "stock_code", col("return_date").alias("day"), "refund_amount"
    )
    writer = cleaning.with_country(
        union_all(revenue_df, refunds_df)
    ).writeStream.foreachBatch(process_batch)
    return start(writer, store, REFUND_RATES, every)
