"""Versioned tables that stay consistent when a batch fails or is replayed."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from itertools import count
from typing import Any

from pyspark.sql import DataFrame

from tillwatch.sources import files
from tillwatch.sources.scratch import materialize
from tillwatch.sources.store import MANIFEST, MissingTableError, TableStore


class SnapshotTable:
    """A table stored as full snapshots, so the next version can be computed from the current one.

    Snapshots rotate through three directories, and reads use the latest committed one. A failed write leaves
    the table unchanged, and the next write does not affect readers of the previous version.
    """

    SLOTS = 3

    def __init__(self, store: TableStore, name: str) -> None:
        self.store = store
        self.name = name

    def version(self) -> int | None:
        """Return the current version number, or None before the first commit."""
        return max(self._slots(), default=None)

    def read(self) -> DataFrame:
        """Read the latest committed snapshot."""
        slots = self._slots()
        if not slots:
            raise MissingTableError(
                f"Table {self.name} in {self.store.root} has no complete version yet."
            )
        return self.store.read(self._folder(slots[max(slots)]))

    def commit(self, rows: DataFrame, version: int) -> None:
        """Commit ``rows`` as a new snapshot, unless the table is already at ``version`` or later."""
        slots = self._slots()
        if slots and version <= max(slots):
            return
        next_slot = (slots[max(slots)] + 1) % self.SLOTS if slots else 0
        self.store.write(self._folder(next_slot), rows, properties={"version": version})

    def replace(self, rows: DataFrame) -> None:
        """Commit ``rows`` as the next version. Use for results that do not depend on the current snapshot."""
        self.commit(rows, (self.version() or 0) + 1)

    def _slots(self) -> dict[int, int]:
        """Map each committed version to its slot."""
        committed_slots = [
            slot for slot in range(self.SLOTS) if self.store.has(self._folder(slot))
        ]
        return {
            self.store.properties(self._folder(slot))["version"]: slot
            for slot in committed_slots
        }

    def _folder(self, slot: int) -> str:
        return f"{self.name}/slot-{slot}"


class TieredTable:
    """A table that uses size-tiered compaction to limit directory count without full rewrites for small batches.

    Data is stored as a list of runs, each more than twice the size of the next. A batch is merged with the newest
    runs until that invariant holds, so there are at most log2(rows) runs and each row is rewritten about that many
    times. Each run's manifest lists the runs that were active when it was written. A new run goes to a directory
    that neither of the last two versions references, so a failed write leaves the table unchanged.
    """

    def __init__(self, store: TableStore, name: str) -> None:
        self.store = store
        self.name = name

    def version(self) -> int | None:
        """Return the version of the last appended batch, or None before the first append."""
        return self._state()["version"]

    def read(self) -> DataFrame:
        """Read the union of all active runs."""
        run_dirs = [self._folder(slot) for slot, _ in self._state()["runs"]]
        if not run_dirs:
            raise MissingTableError(
                f"Table {self.name} in {self.store.root} has no complete batch yet."
            )
        return self.store.read(*run_dirs)

    def append(
        self, rows: DataFrame, version: int, compact: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Append ``rows`` and apply ``compact`` to the new run, unless already at ``version`` or later."""
        state = self._state()
        if state["runs"] and version <= state["version"]:
            return
        rows = materialize(rows)
        runs = list(state["runs"])
        row_count = rows.count()
        while runs and runs[-1][1] <= 2 * row_count:
            slot, run_row_count = runs.pop()
            rows = rows.unionByName(self.store.read(self._folder(slot)))
            row_count = row_count + run_row_count
        active_slots = [slot for slot, _ in state["runs"]]
        free_slot = next(
            slot for slot in count() if slot not in active_slots + state["previous"]
        )
        properties = {
            "version": version,
            "runs": [*runs, (free_slot, row_count)],
            "previous": active_slots,
        }
        self.store.write(self._folder(free_slot), compact(rows), properties=properties)

    def _state(self) -> dict[str, Any]:
        dir_names = files.list_dir(self.store.spark, self.store.path(self.name))
        committed_dirs = [
            run_dir
            for name in dir_names
            if self.store.has(run_dir := f"{self.name}/{name}")
        ]
        empty_state = {"version": None, "runs": [], "previous": []}
        return max(
            map(self.store.properties, committed_dirs),
            key=lambda state: state["version"],
            default=empty_state,
        )

    def _folder(self, slot: int) -> str:
        return f"{self.name}/run-{slot}"


class BatchLog:
    """An append-only table with one directory per batch, which makes batch writes idempotent."""

    def __init__(self, store: TableStore, name: str) -> None:
        self.store = store
        self.name = name

    def append(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write one batch and return a DataFrame backed by the written files."""
        return self.store.write(self._folder(batch_id), rows)

    def annotate(self, batch_id: int, properties: Mapping[str, Any]) -> None:
        """Add properties to a committed batch."""
        self.store.annotate(self._folder(batch_id), properties)

    def properties(self, batch_id: int) -> dict[str, Any]:
        """Return the properties stored with a batch."""
        return self.store.properties(self._folder(batch_id))

    def batches(self) -> list[int]:
        """Return the IDs of all committed batches in ascending order."""
        pattern = files.join(self.store.path(self._folder("*")), MANIFEST)
        batch_dirs = [
            path.split("/")[-2] for path in files.glob(self.store.spark, pattern)
        ]
        return sorted(int(batch_dir.removeprefix("batch=")) for batch_dir in batch_dirs)

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        batch_dirs = [
            self._folder(batch_id)
            for batch_id in (self.batches() if batch_ids is None else batch_ids)
        ]
        if not batch_dirs:
            raise MissingTableError(
                f"Table {self.name} in {self.store.root} has no complete batch yet."
            )
        return self.store.read(*batch_dirs)

    def _folder(self, batch_id: int | str) -> str:
        return f"{self.name}/batch={batch_id}"
