"""Incremental updates of persisted KPIs and alerts, without rereading historical sales lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, datediff, lit, unix_date

from tillwatch.functions.aggregates import stable_sum, whole_sum
from tillwatch.functions.dates import is_in_epoch_days
from tillwatch.operators import kpis
from tillwatch.operators.alerts import diff_alerts
from tillwatch.operators.costing import DISTINCT_COUNTS, CostedSales
from tillwatch.operators.reshape import union_all
from tillwatch.plans.settings import Settings
from tillwatch.sources.scratch import materialize
from tillwatch.sources.store import TableStore
from tillwatch.sources.versioned import BatchLog, SnapshotTable, TieredTable

_MONEY_MEASURES = ("gross_revenue", "net_revenue", "total_cost")
_COUNT_MEASURES = ("line_count", "units_sold", "return_units", "return_rows")


class IncrementalSalesTotals:
    """Daily sales and refund totals, aggregated batch by batch with no cutoff for late-arriving rows.

    Sums are additive, but distinct counts are not. A first-seen log therefore records the invoices and
    customers that are new for a date in each batch, and only those are counted. A batch is checked against the
    log only for the dates that it contains. The log is compacted into a few folders, each sorted by date.
    """

    def __init__(
        self,
        store: TableStore,
        name: str,
        products: DataFrame,
        settings: Settings = Settings(),
    ) -> None:
        self._totals = SnapshotTable(store, f"{name}/totals")
        self._first_seen = TieredTable(store, f"{name}/first_seen")
        self._products = products
        self._settings = settings

    def deliveries(self) -> int:
        """Return the number of committed batches."""
        return self._totals.version() or 0

    def sales_days(self) -> DataFrame:
        """Return the totals for each date with a sales line; ``last_delivery`` is the last batch to update them."""
        return self._totals.read().where(col("line_count") > 0)

    def add(
        self, batch_id: int, sales: DataFrame, returns: DataFrame | None = None
    ) -> None:
        """Add a batch of cleaned rows. Batch IDs are sequential from 1, and a replayed batch is ignored."""
        last_batch_id = self.deliveries()
        if not 1 <= batch_id <= last_batch_id + 1:
            raise ValueError(
                f"Delivery {batch_id} is out of turn: the next one is {last_batch_id + 1}."
            )
        if batch_id <= last_batch_id:
            return
        sales = sales.where(col("sale_date").isNotNull())
        daily_sums = CostedSales(
            sales, self._products, self._settings.cost_ratio
        ).daily((), *_MONEY_MEASURES, *_COUNT_MEASURES)
        self._first_seen.append(self._unseen(sales, batch_id), batch_id, _sort_by_date)
        first_seen = self._first_seen.read().where(col("delivery") == batch_id)
        deltas = union_all(
            daily_sums.withColumn("refund_amount", lit(0.0)),
            first_seen.withColumns(
                {
                    name: (col("measure") == name).cast("bigint")
                    for name in DISTINCT_COUNTS
                }
            ),
            *([] if returns is None else [kpis.daily_refunds(returns)]),
        ).withColumn("last_delivery", lit(batch_id))
        rows = union_all(deltas, self._totals.read()) if last_batch_id else deltas
        totals = rows.groupBy("kpi_date").agg(
            *[
                stable_sum(name).alias(name)
                for name in (*_MONEY_MEASURES, "refund_amount")
            ],
            *[
                whole_sum(name).alias(name)
                for name in (*_COUNT_MEASURES, *DISTINCT_COUNTS)
            ],
            F.max("last_delivery").alias("last_delivery"),
        )
        self._totals.commit(totals, batch_id)

    def _unseen(self, sales: DataFrame, batch_id: int) -> DataFrame:
        """Return each date's invoices and customers that no earlier batch contained for that date."""
        string_columns = [
            col(column).cast("string").alias(name)
            for name, column in DISTINCT_COUNTS.items()
        ]
        orders = sales.select(
            col("sale_date").alias("kpi_date"), *string_columns
        ).distinct()
        values = (
            orders.unpivot("kpi_date", list(DISTINCT_COUNTS), "measure", "value")
            .dropna()
            .distinct()
        )
        if batch_id > 1 and (
            epoch_days := sales.agg(collect_set(unix_date("sale_date"))).first()[0]
        ):
            seen = self._first_seen.read().where(
                is_in_epoch_days("kpi_date", epoch_days)
            )
            values = values.join(seen, values.columns, "left_anti")
        return values.withColumn("delivery", lit(batch_id))


def _sort_by_date(first_seen: DataFrame) -> DataFrame:
    """Sort by date so that Parquet data skipping can prune the dates that a later batch does not contain."""
    return first_seen.orderBy("kpi_date", "measure", "value")


class DailyKpiTable:
    """An incrementally maintained daily KPI table that matches a full rebuild after every batch."""

    def __init__(
        self,
        store: TableStore,
        products: DataFrame,
        sessions: DataFrame,
        settings: Settings = Settings(),
    ) -> None:
        self._ledger = IncrementalSalesTotals(
            store, "delivered/ledger", products, settings
        )
        self._table = SnapshotTable(store, "delivered/daily_kpis")
        self._sessions = sessions
        self._settings = settings

    def apply(self, batch_id: int, sales: DataFrame, returns: DataFrame) -> None:
        """Upsert the batch's dates and recompute the rows that follow them.

        Baselines and imputed sessions are recomputed from the totals table, which has only one row per day.
        """
        self._ledger.add(batch_id, sales, returns)
        totals = self._ledger.sales_days().select(
            "kpi_date", *kpis.DAILY_SALES_MEASURES, "refund_amount", "last_delivery"
        )
        daily_kpis = kpis.kpis_from_totals(
            totals, self._sessions, self._settings.sessions_per_order
        )
        columns = daily_kpis.drop("last_delivery").columns
        self._table.commit(
            daily_kpis.select(*columns, "last_delivery"), self._ledger.deliveries()
        )

    def read(self) -> DataFrame:
        """Return the persisted daily KPIs; ``last_delivery`` is the last batch that had a row for each date."""
        return self._table.read()


class AlertTable:
    """A persisted alerts table that is updated by each detection run, with a change log per run."""

    def __init__(self, store: TableStore, name: str, keys: Sequence[str] = ()) -> None:
        self._alerts = SnapshotTable(store, f"{name}/current")
        self._revisions = BatchLog(store, f"{name}/revisions")
        self._keys = keys

    def merge(self, detected: DataFrame) -> DataFrame:
        """Upsert the detected alerts, delete those no longer detected, and return the persisted change log.

        The log is written first, so a failed run is safe to retry.
        """
        version = self._alerts.version() or 0
        detected = materialize(detected)
        existing = self._alerts.read() if version else detected.limit(0)
        revisions = self._revisions.append(
            diff_alerts(existing, detected, self._keys), version + 1
        )
        self._alerts.commit(detected, version + 1)
        return revisions

    def read(self) -> DataFrame:
        """Return the current alerts."""
        return self._alerts.read()


def loaded_on_time(rows: DataFrame, grace_days: int = 1) -> DataFrame:
    """Return the sales lines or refunds loaded at most ``grace_days`` after their invoice date."""
    delay_days = datediff(
        col("loaded_at").cast("date"), col("invoice_date").cast("date")
    )
    return rows.where(delay_days <= grace_days)


def filter_by_load_time(
    rows: DataFrame, start: str | None, end: str | None
) -> DataFrame:
    """Return the rows loaded from ``start`` (inclusive) to ``end`` (exclusive). None leaves that side unbounded."""
    if start:
        rows = rows.where(col("loaded_at") >= lit(start).cast("timestamp_ntz"))
    if end:
        rows = rows.where(col("loaded_at") < lit(end).cast("timestamp_ntz"))
    return rows
