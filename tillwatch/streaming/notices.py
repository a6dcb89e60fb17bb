"""Streaming job that writes stakeholder notifications for alerts to an outbox table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tillwatch.operators.causes import CONVERSION_EVIDENCE_COLUMNS, root_causes
from tillwatch.operators.costing import CostedSales
from tillwatch.sources.scratch import materialize
from tillwatch.sources.store import TableStore
from tillwatch.sources.versioned import BatchLog
from tillwatch.streaming.feeds import start, with_small_state_partitions

OUTBOX = "live/notices"


def start_high_alert_notifications(
    alerts_df: DataFrame,
    costed_sales: CostedSales,
    returns_df: DataFrame,
    daily_kpis_df: DataFrame,
    store: TableStore,
    every: str | None = None,
) -> StreamingQuery:
    """Append a notification with the most likely root cause for the first High-severity alert per date and KPI."""
    outbox = BatchLog(store, OUTBOX)
    conversion_df = materialize(
        daily_kpis_df.select("kpi_date", *CONVERSION_EVIDENCE_COLUMNS)
    )

    def write_notifications(batch_df: DataFrame, batch_id: int) -> None:
        # Write and re-read the batch to enable adaptive query execution, which is disabled for stateful streams.
        pending_df = store.write(f"{OUTBOX}_pending", batch_df)
        if batch_id > 0 and pending_df.isEmpty():
            return
        top_causes_df = root_causes(
            pending_df, costed_sales, returns_df, conversion_df
        ).where(col("cause_rank") == 1)
        outbox.append(
            top_causes_df.select("alert_date", "kpi", "cause", "probability"), batch_id
        )

    high_alerts_df = alerts_df.where(col("severity") == "High").dropDuplicates(
        ["alert_date", "kpi"]
    )
    return start(
        with_small_state_partitions(high_alerts_df).writeStream.foreachBatch(
            write_notifications
        ),
        store,
        OUTBOX,
        every,
    )
