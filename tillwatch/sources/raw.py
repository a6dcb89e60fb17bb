"""Read raw sources from Parquet tables or CSV exports with a header."""

from __future__ import annotations

import csv
import logging
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    get,
    isnull,
    lit,
    regexp_count,
    struct,
    when,
)

from tillwatch.functions import quoted
from tillwatch.sources import files
from tillwatch.sources.csv_text import (
    MISSING_TOKENS,
    SPREADSHEET_MISSING_TOKENS,
    is_well_formed,
    split_fields,
    parse_field,
)
from tillwatch.sources.schemas import Source
from tillwatch.sources.store import TableStore

log = logging.getLogger(__name__)


class SourceError(ValueError):
    """Raised when a source is missing, lacks a required column or cannot be parsed into records."""


class CsvScan(NamedTuple):
    """CSV scan result: typed ``rows``, plus the ``file_name`` and ``raw_line`` of malformed lines in ``broken``."""

    rows: DataFrame
    broken: DataFrame


def resolve_source_path(spark: SparkSession, data_dir: str, source: Source) -> str:
    """Locate ``<name>.parquet`` in ``data_dir``, falling back to ``<name>.csv``. Either may be a directory."""
    for extension in ("parquet", "csv"):
        path = files.join(data_dir, f"{source.name}.{extension}")
        if files.exists(spark, path):
            return path
    raise SourceError(
        f"{data_dir} holds neither {source.name}.parquet nor {source.name}.csv."
    )


def is_csv(path: str) -> bool:
    """Return whether the file or directory name ends in ``.csv`` or ``.csv.gz``."""
    return path.rstrip("/").endswith((".csv", ".csv.gz"))


def read_source(
    spark: SparkSession, path: str, source: Source, multiline: bool = False
) -> DataFrame:
    """Read the source at ``path`` with its declared column types. Undeclared columns pass through."""
    return (
        scan_csv(spark, path, source, multiline).rows
        if is_csv(path)
        else scan_parquet(spark, path, source)
    )


def scan_parquet(spark: SparkSession, path: str, source: Source) -> DataFrame:
    """Read a Parquet table, casting only columns with mismatched types to preserve predicate pushdown."""
    df = spark.read.parquet(path)
    actual_types = dict(df.dtypes)
    _validate_required_columns(source, source.columns, actual_types, path)
    casts = {
        name: col(name).try_cast(sql_type)
        for name, sql_type in source.columns.items()
        if actual_types[name] != sql_type
    }
    return df.withColumns(casts) if casts else df


def scan_csv(
    spark: SparkSession, path: str, source: Source, multiline: bool = False
) -> CsvScan:
    """Parse CSV files with a header once, converting missing-value tokens and unparseable values to null.

    Header matching ignores case and non-alphanumeric characters, so ``InvoiceNo`` maps to ``invoice_no``. By
    default each line is one record, so large files can be split across tasks and malformed lines are quarantined
    without affecting other records.

    With ``multiline``, quoted fields may span lines. Each file is then read by a single task, and a malformed
    record fails the read because its boundary cannot be determined.
    """
    header, records_df = (
        _read_multiline_records if multiline else _read_single_line_records
    )(spark, path)
    header_mapping = {_normalize_header(name): name for name in source.columns}
    header_mapping |= {
        _normalize_header(alias): name for alias, name in source.csv_aliases.items()
    }
    column_names = [
        header_mapping.get(_normalize_header(raw_name), raw_name) for raw_name in header
    ]
    _validate_required_columns(
        source, source.columns.keys() - set(source.optional_in_csv), column_names, path
    )

    missing_tokens = MISSING_TOKENS + SPREADSHEET_MISSING_TOKENS
    columns = {
        name: lit(None).cast(sql_type) for name, sql_type in source.columns.items()
    }
    for index, name in enumerate(column_names):
        columns[name] = parse_field(
            get("_fields", index), source.columns.get(name, "string"), missing_tokens
        )
    store = TableStore(spark)
    typed_columns = [column.alias(name) for name, column in columns.items()]
    parsed_df = store.write(source.name, records_df.select(*typed_columns, "_broken"))
    malformed_df = parsed_df.where(col("_broken").isNotNull()).select("_broken.*")
    if malformed_count := malformed_df.count():
        log.warning(
            "Set aside %d broken lines of %s; see _broken in %s.",
            malformed_count,
            path,
            store.path(source.name),
        )
    return CsvScan(
        parsed_df.where(col("_broken").isNull()).drop("_broken"), malformed_df
    )


def _read_single_line_records(
    spark: SparkSession, path: str
) -> tuple[list[str], DataFrame]:
    """Return the header and data lines, with ``_fields`` set for valid lines and ``_broken`` for malformed ones."""
    # Use Unicode noncharacters as delimiters so the reader returns whole lines but still validates each file's header.
    reader_options = {
        "sep": chr(0xFFFF),
        "quote": chr(0xFFFE),
        "escape": chr(0xFFFE),
        "emptyValue": "",
    }
    lines_df = spark.read.csv(
        path, header=True, enforceSchema=False, mode="FAILFAST", **reader_options
    )
    if not lines_df.columns:
        return [], lines_df
    header = next(csv.reader(lines_df.columns))
    line = col("raw_line")
    raw_df = lines_df.select(
        col("_metadata.file_name"), quoted(lines_df.columns[0]).alias("raw_line")
    )
    flagged_df = raw_df.withColumn(
        "_broken", when(~is_well_formed(line, len(header)), struct("file_name", line))
    )
    return header, flagged_df.withColumn(
        "_fields", when(isnull("_broken"), split_fields(line))
    )


def _read_multiline_records(
    spark: SparkSession, path: str
) -> tuple[list[str], DataFrame]:
    # The CSV reader consumes the rest of the file after an unclosed quote, so check for balanced quotes first.
    by_file = spark.read.text(path).groupBy("_metadata.file_name")
    unbalanced = (
        by_file.agg(F.sum(regexp_count("value", lit('"'))).alias("quotes"))
        .where("quotes % 2 = 1")
        .first()
    )
    if unbalanced:
        raise SourceError(
            f"{unbalanced.file_name} of {path} has a quote that is never closed."
        )
    strict_options = {
        "mode": "FAILFAST",
        "unescapedQuoteHandling": "RAISE_ERROR",
        "enforceSchema": False,
    }
    raw_df = spark.read.csv(
        path, header=True, escape='"', multiLine=True, **strict_options
    )
    null_broken_col = (
        lit(None).cast("struct<file_name: string, raw_line: string>").alias("_broken")
    )
    return raw_df.columns, raw_df.select(
        array(*map(quoted, raw_df.columns)).alias("_fields"), null_broken_col
    )


def _normalize_header(name: str) -> str:
    return "".join(filter(str.isalnum, name)).lower()


def _validate_required_columns(
    source: Source, required: Iterable[str], present: Iterable[str], path: str
) -> None:
    missing = sorted(set(required) - set(present))
    if missing:
        raise SourceError(
            f"{source.name} at {path} lacks required columns: {', '.join(missing)}."
        )
