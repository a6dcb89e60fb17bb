"""Flat CSV exports for BI tools."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from tillwatch.functions.aggregates import stable_sum
from tillwatch.sources.store import TableStore


@dataclass(frozen=True)
class Export:
    """An export's name and the column summed as a control total to verify completeness."""

    name: str
    control_column: str

    @property
    def folder(self) -> str:
        """The export directory, relative to the store root."""
        return f"exports/{self.name}"


# Dashboard export definitions, keyed by source table name.
DASHBOARD_EXPORTS = {
    "daily_kpis": Export("daily_kpis_for_dashboard", "profit"),
    "inventory_daily_kpis": Export("inventory_kpis_for_dashboard", "total_on_hand"),
    "supplier_weekly_kpis": Export("supplier_kpis_for_dashboard", "revenue"),
    "drift_alerts": Export("drift_alerts_for_dashboard", "z_score"),
    "root_cause_explanations": Export("root_cause_for_dashboard", "probability"),
}


def export_dashboard(store: TableStore, tables: Mapping[str, DataFrame]) -> None:
    """Write each table as UTF-8 CSV with a header, overwriting its previous export."""
    store.write_all(
        {DASHBOARD_EXPORTS[table_name].folder: df for table_name, df in tables.items()},
        "csv",
    )


def compute_control_totals(store: TableStore) -> DataFrame:
    """Read back each export and return its row count and control total."""
    summary_dfs = [
        store.read(export.folder).agg(
            lit(export.name).alias("export_name"),
            count("*").alias("row_count"),
            stable_sum(export.control_column).alias("control_total"),
        )
        for export in DASHBOARD_EXPORTS.values()
    ]
    return reduce(DataFrame.unionByName, summary_dfs)
