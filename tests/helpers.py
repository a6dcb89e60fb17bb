"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, time, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillwatch.sources import schemas
from tillwatch.sources.schemas import Source

ALL_SOURCES = (*schemas.SHOP_SOURCES, schemas.ALERT_REQUESTS, schemas.INVOICE_CSV)

FIRST_DAY = date(2024, 1, 1)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def day(number: int) -> date:
    """Return the date ``number`` days after Monday, 1 January 2024."""
    return FIRST_DAY + timedelta(days=number)


def noon_on_day(number: int) -> datetime:
    """Return noon on the date given by :func:`day`."""
    return datetime.combine(day(number), time(12))


_DEFAULT_VALUES = {
    "invoice_no": "1",
    "stock_code": "A",
    "description": "Lamp",
    "quantity": 1,
    "invoice_date": noon_on_day(0),
    "unit_price": 10.0,
    "customer_id": "7",
    "country": "Vestria",
    "loaded_at": noon_on_day(0),
    "supplier": "Northmill",
    "cost_price": 4.0,
    "unit_price_median": 10.0,
    "lead_time_days": 5.0,
    "category": "Lighting",
    "return_reason": "Damaged",
    "refund_amount": 10.0,
    "snapshot_date": day(0),
    "warehouse": "WH-North",
    "on_hand_qty": "5",
    "visit_date": day(0),
    "sessions": "100",
    "unique_visitors": "80",
    "channel": "Email",
    "device": "Mobile",
    "alert_date": day(0),
    "kpi": "Profit",
    "severity": "Medium",
    "record_id": 1,
    "file_name": "outlet.csv",
    "raw_line": "",
}


def make_arrow_table(source: Source, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with a raw source's schema, filling omitted columns with default values."""
    schema = pa.schema(
        {name: _ARROW_TYPES[sql_type] for name, sql_type in source.columns.items()}
    )
    return pa.Table.from_pylist([{**_DEFAULT_VALUES, **row} for row in rows], schema)


def make_source_df(
    spark: SparkSession, source: Source, rows: Iterable[Mapping]
) -> DataFrame:
    """Build a source DataFrame using :func:`make_arrow_table`."""
    return spark.createDataFrame(make_arrow_table(source, rows), source.schema)


def write_source_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all source tables to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for source in ALL_SOURCES:
        pq.write_table(
            make_arrow_table(source, tables.get(source.name, [])),
            folder / f"{source.name}.parquet",
        )
    return str(folder)


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the source tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for source in ALL_SOURCES:
            connection.register(
                source.name, pq.read_table(f"{data_dir}/{source.name}.parquet")
            )
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in the order Spark returns them, selecting only ``columns`` if given."""
    arrow_table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*[column.to_pylist() for column in arrow_table.columns]))


def values(df: DataFrame, column: str) -> list:
    """Collect one column's values in the order Spark returns them."""
    return [value for (value,) in collect_tuples(df, column)]


def assert_same_rows(
    actual: DataFrame | Sequence[tuple], expected: DataFrame | Sequence[tuple]
) -> None:
    """Assert that the rows match, including duplicates, ignoring order and allowing for floating-point error."""
    actual, expected = (
        sorted(
            collect_tuples(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for found, wanted in zip(actual, expected):
        assert found == wanted or (
            len(found) == len(wanted) and all(map(_values_match, found, wanted))
        ), (found, wanted)
    assert len(actual) == len(expected)


def _sort_key(row: tuple) -> tuple:
    non_float_key = [
        repr(value) if not isinstance(value, float) else "" for value in row
    ]
    return non_float_key, [round(value, 6) for value in row if isinstance(value, float)]


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-8)
    return found == wanted


def make_time_series_df(
    spark: SparkSession, column: str, **series_by_name: Sequence[float | None]
) -> DataFrame:
    """Build one daily series per keyword, keyed by ``name`` and starting on ``FIRST_DAY``, with latest rows first."""
    rows = [
        (name, day(offset), None if value is None else float(value))
        for name, series in series_by_name.items()
        for offset, value in enumerate(series)
    ]
    return spark.createDataFrame(
        rows[::-1], f"name string, kpi_date date, {column} double"
    )
