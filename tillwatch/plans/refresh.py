"""The refresh pipeline, which builds KPIs, alerts, ranked causes and dashboard files from the raw sources."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from tillwatch.operators.reshape import stack_tables
from tillwatch.plans import stages
from tillwatch.plans.shop import Shop
from tillwatch.sources import files
from tillwatch.sources.store import TableStore

log = logging.getLogger(__name__)

# The stages in execution order, with the tables that each outputs for downstream stages and analysts.
STAGE_TABLES = {
    "clean": tuple(stages.CLEAN_TABLES),
    "kpis": stages.KPI_TABLES,
    "detect": (stages.ALERTS_TABLE,),
    "explain": (stages.CAUSES_TABLE,),
    "summary": (),
}
STAGES = tuple(STAGE_TABLES)

_PROGRESS_FILE = "_stage_writes.json"


class StageFailed(RuntimeError):
    """Raised when a stage fails. Downstream stages are not run."""

    def __init__(self, stage: str, cause: Exception) -> None:
        super().__init__(f"Stage '{stage}' failed: {cause}")
        self.stage = stage


class RefreshRunner:
    """Runs stages against one output folder, and records there which are complete and up to date."""

    def __init__(self, shop: Shop, store: TableStore) -> None:
        self.store = store
        self._actions = {
            "clean": lambda: stages.clean(shop, store),
            "kpis": lambda: stages.build_kpis(store, shop.settings),
            "detect": lambda: stages.detect(store, shop.settings),
            "explain": lambda: stages.explain(store, shop.settings),
            "summary": lambda: stages.save_kpi_overview(store, shop.settings),
        }

    def run(self, stage_names: Sequence[str] = STAGES) -> None:
        """Run the named stages in order, stopping at the first failure.

        Starting a stage invalidates it and all downstream stages. Their tables may still exist from an
        earlier refresh, but are stale relative to the upstream tables.
        """
        for name in sorted(stage_names, key=STAGES.index):
            completed_upstream = {
                stage: ids
                for stage, ids in self._recorded().items()
                if stage in STAGES[: STAGES.index(name)]
            }
            if len(completed_upstream) < STAGES.index(name):
                log.warning(
                    "Not all stages before '%s' have finished, so its inputs may be out of date.",
                    name,
                )
            self._record(completed_upstream)
            log.info("Running stage '%s'.", name)
            try:
                self._actions[name]()
            except Exception as error:
                raise StageFailed(name, error) from error
            self._record(completed_upstream | {name: self._write_ids(name)})

    def unfinished(self) -> tuple[str, ...]:
        """Return the first stage that is incomplete or has missing or overwritten tables, and all downstream stages."""
        progress = self._recorded()
        for index, name in enumerate(STAGES):
            if progress.get(name) != self._write_ids(name):
                return STAGES[index:]
        return ()

    def resume(self) -> DataFrame:
        """Run only the unfinished stages, and return each table's stage, row count and whether it was reused."""
        pending = self.unfinished()
        self.run(pending)
        table_stats = {
            table: self.store.read(table).agg(
                lit(stage).alias("stage"),
                lit(stage not in pending).alias("reused"),
                count("*").alias("row_count"),
            )
            for stage, tables in STAGE_TABLES.items()
            for table in tables
        }
        return stack_tables(table_stats, "table_name")

    def _write_ids(self, stage: str) -> list[str | None]:
        return [self.store.write_id(table) for table in STAGE_TABLES[stage]]

    def _recorded(self) -> dict[str, list[str | None]]:
        """Return the completed stages, each mapped to the write IDs that its tables had on completion."""
        return files.read_json(self.store.spark, self.store.path(_PROGRESS_FILE)) or {}

    def _record(self, progress: dict[str, list[str | None]]) -> None:
        files.write_json(self.store.spark, self.store.path(_PROGRESS_FILE), progress)
