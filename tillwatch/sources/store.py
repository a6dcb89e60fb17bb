"""Directory-backed table storage for passing results between the stages of a refresh."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from functools import partial
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwatch.session import run_concurrently, temporary_defaults
from tillwatch.sources import files
from tillwatch.sources.scratch import new_scratch_path

MANIFEST = "_table.json"
_UNMANAGED_MARKER = "_not_ours.json"

_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "encoding": "UTF-8",
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
_WRITE_OPTIONS = {
    "csv": {
        **_CSV_DIALECT,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
}
# A sentinel nullValue that never occurs lets Spark distinguish an empty field (null) from a quoted empty string.
_READ_OPTIONS = {"csv": {**_CSV_DIALECT, "multiLine": "true", "nullValue": chr(0xFFFF)}}
# One open writer per output partition avoids a sort and spill. Above this limit, a task sorts its remaining rows.
_PARTITIONED_WRITE_CONFIG = {"spark.sql.maxConcurrentOutputFileWriters": "32"}
# Partitioned tables are the largest, and zstd compresses better than Spark's default codec, Snappy.
_PARTITIONED_CODEC = "zstd"


class MissingTableError(LookupError):
    """Raised when a table does not exist or was only partially written."""


class TableStore:
    """Named tables under one root folder; a new folder in ``spark.checkpoint.dir`` if none is given.

    A table's manifest records its format and schema. It is written after the data and goes away when the
    table is overwritten, so a table that has one is complete.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, file_format: str = "parquet"
    ) -> None:
        self.spark = spark
        self.file_format = file_format
        self.root = str(root) if root else new_scratch_path(spark)
        self._foreign: list[str] | None = None
        self._lock = Lock()

    def path(self, name: str) -> str:
        """Return the table's directory path."""
        return files.join(self.root, name)

    def claim(self, name: str) -> str:
        """Return the table's write path, rejecting entries that existed in the root before its first use."""
        with self._lock:
            if self._foreign is None:
                self._foreign = files.read_json(
                    self.spark, self.path(_UNMANAGED_MARKER)
                )
            if self._foreign is None:
                self._foreign = files.list_dir(self.spark, self.root)
                files.write_json(
                    self.spark, self.path(_UNMANAGED_MARKER), self._foreign
                )
        top_level_dir = name.split("/")[0]
        if top_level_dir in self._foreign:
            raise FileExistsError(
                f"{self.path(top_level_dir)} was not made by tillwatch; choose another output folder."
            )
        return self.path(name)

    def write(
        self,
        name: str,
        rows: DataFrame,
        file_format: str | None = None,
        partition_by: Sequence[str] = (),
        properties: Mapping[str, Any] | None = None,
    ) -> DataFrame:
        """Create or overwrite the table with ``rows`` and return a DataFrame backed by the written files."""
        file_format = file_format or self.file_format
        with temporary_defaults(
            rows.sparkSession, _PARTITIONED_WRITE_CONFIG if partition_by else {}
        ):
            rows.write.save(
                self.claim(name),
                format=file_format,
                mode="overwrite",
                partitionBy=list(partition_by) or None,
                partitionOverwriteMode="static",
                **_get_write_options(rows.sparkSession, file_format, partition_by),
            )
        manifest = {
            "write_id": uuid.uuid4().hex,
            "format": file_format,
            "schema": rows.schema.jsonValue(),
            "properties": properties or {},
        }
        self._write_manifest(name, manifest)
        return self._load([name], manifest)

    def write_all(
        self, tables: Mapping[str, DataFrame], file_format: str | None = None
    ) -> dict[str, DataFrame]:
        """Write multiple tables concurrently and return the written tables by name."""
        writes = [
            partial(self.write, name, df, file_format) for name, df in tables.items()
        ]
        return dict(zip(tables, run_concurrently(self.spark, *writes)))

    def read(self, name: str, *other_names: str) -> DataFrame:
        """Read a table with its stored schema, unioned with any same-schema tables in ``other_names``."""
        return self._load([name, *other_names], self._finished_manifest(name))

    def has(self, name: str) -> bool:
        """Return whether the table exists and is fully written."""
        return self._manifest(name) is not None

    def write_id(self, name: str) -> str | None:
        """Return the unique ID of the table's latest write, or None if the table is missing or incomplete."""
        return (self._manifest(name) or {}).get("write_id")

    def properties(self, name: str) -> dict[str, Any]:
        """Return the properties stored in the table's manifest."""
        return self._finished_manifest(name)["properties"]

    def reader_options(self, name: str) -> tuple[str, dict[str, str]]:
        """Return the table's file format and reader options."""
        file_format = self._finished_manifest(name)["format"]
        return file_format, _READ_OPTIONS.get(file_format, {})

    def annotate(self, name: str, properties: Mapping[str, Any]) -> None:
        """Update the table's manifest with properties that are only known after the write."""
        manifest = self._finished_manifest(name)
        manifest["properties"] |= properties
        self._write_manifest(name, manifest)

    def _write_manifest(self, name: str, manifest: Mapping[str, Any]) -> None:
        files.write_json(self.spark, files.join(self.path(name), MANIFEST), manifest)

    def _load(self, names: Sequence[str], manifest: Mapping[str, Any]) -> DataFrame:
        schema = StructType.fromJson(manifest["schema"]).toNullable()
        file_format = manifest["format"]
        paths = [self.path(name) for name in names]
        df = self.spark.read.load(
            paths, file_format, schema, **_READ_OPTIONS.get(file_format, {})
        )
        # Restore the column order, since Spark moves partition columns to the end.
        return df if df.columns == schema.names else df.to(schema)

    def _manifest(self, name: str) -> dict[str, Any] | None:
        return files.read_json(self.spark, files.join(self.path(name), MANIFEST))

    def _finished_manifest(self, name: str) -> dict[str, Any]:
        manifest = self._manifest(name)
        if manifest is None:
            raise MissingTableError(
                f"Table {name} is missing from {self.root} or was only partly written."
            )
        return manifest


def _get_write_options(
    spark: SparkSession, file_format: str, partition_by: Sequence[str]
) -> dict[str, str]:
    if file_format == "parquet" and partition_by:
        return {
            "compression": spark.conf.get(
                "spark.sql.parquet.compression.codec", _PARTITIONED_CODEC
            )
        }
    return _WRITE_OPTIONS.get(file_format, {})
