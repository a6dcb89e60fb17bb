"""Incremental ingestion of CSV sales files into a clean table, loading each file once and auditing every line."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    regexp_replace,
    replace,
    url_decode,
    when,
)

from tillwatch.functions.aggregates import stable_sum
from tillwatch.operators import cleaning
from tillwatch.sources import files
from tillwatch.sources.csv_text import SALES_FIELDS, is_sales_record, parse_sales_lines
from tillwatch.sources.store import TableStore
from tillwatch.sources.versioned import BatchLog

_LOAD_STATUSES = ("skipped", "rejected", "dropped", "loaded")


class SalesFileLoader:
    """Appends unprocessed files to a clean sales table.

    A file is identified by its path relative to the input folder, and must be complete when it appears there.
    Each run writes its audit log last and is committed only once that log exists, so a failed run is safe to retry.
    """

    def __init__(self, store: TableStore, name: str = "loaded") -> None:
        self._spark = store.spark
        self._sales = BatchLog(store, f"{name}/sales_clean")
        self._quarantine = BatchLog(store, f"{name}/quarantine")
        self._account = BatchLog(store, f"{name}/files")

    def load(self, folder: str) -> None:
        """Load all new files under ``folder`` recursively. A malformed line does not affect other lines."""
        committed_batches = self._account.batches()
        file_name = self._name_below(folder)
        read_folder = partial(self._spark.read.load, folder, recursiveFileLookup=True)
        new_files = read_folder("binaryFile").select("_metadata.file_path", file_name)
        if committed_batches:
            new_files = new_files.join(self.account(), "file_name", "left_anti")
        # The driver already holds the file listing, so collecting these paths needs memory of the same order.
        paths = [row.file_path for row in new_files.collect()]
        if committed_batches and not paths:
            return
        text = read_folder("text").where(col("_metadata.file_path").isin(paths))
        lines = text.select(file_name, col("value").alias("raw_line"))
        classified = TableStore(self._spark).write(
            "lines", _with_load_status(parse_sales_lines(lines))
        )
        loaded = classified.where("fate = 'loaded'").select(*SALES_FIELDS, "file_name")
        cleaned = cleaning.clean_sales(
            loaded.withColumn("customer_id", col("customer_id").cast("string"))
        )
        rejected = classified.where("fate = 'rejected'").select("file_name", "raw_line")
        batch_id = len(committed_batches) + 1
        self._sales.append(cleaned, batch_id)
        self._quarantine.append(rejected, batch_id)
        self._account.append(_account(classified), batch_id)

    def sales(self) -> DataFrame:
        """Return the cleaned lines of all loaded files, each with its ``file_name``."""
        return self._sales.read(self._account.batches())

    def quarantine(self) -> DataFrame:
        """Return the ``file_name`` and ``raw_line`` of every rejected line."""
        return self._quarantine.read(self._account.batches())

    def account(self) -> DataFrame:
        """Return the per-file audit log: line counts by status, and the revenue and date range of loaded lines."""
        return self._account.read()

    def _name_below(self, folder: str) -> Column:
        depth = len(
            [
                part
                for part in files.qualify_path(self._spark, folder).split("/")
                if part
            ]
        )
        relative_path = regexp_replace(
            "_metadata.file_path", f"^(?:[^/]+/+){{{depth}}}", ""
        )
        # Paths are URIs, where "+" is literal. Escape it so that url_decode does not turn it into a space.
        return url_decode(replace(relative_path, lit("+"), lit("%2B"))).alias(
            "file_name"
        )


def _with_load_status(parsed: DataFrame) -> DataFrame:
    status = (
        when(~is_sales_record(), "skipped")
        .when(~col("accepted"), "rejected")
        .when(cleaning.is_invalid_line(), "dropped")
        .otherwise("loaded")
    )
    return parsed.withColumns(
        {"fate": status, "raw_line": when(~col("accepted"), col("raw_line"))}
    )


def _account(classified: DataFrame) -> DataFrame:
    def if_loaded(column: str) -> Column:
        return when(col("fate") == "loaded", col(column))

    return (
        cleaning.date_features(cleaning.line_amounts(classified))
        .groupBy("file_name")
        .agg(
            count("*").alias("lines_read"),
            *[
                count_if(col("fate") == status).alias(f"lines_{status}")
                for status in _LOAD_STATUSES
            ],
            stable_sum(if_loaded("line_revenue")).alias("net_revenue"),
            F.min(if_loaded("sale_date")).alias("first_date"),
            F.max(if_loaded("sale_date")).alias("last_date"),
        )
    )
