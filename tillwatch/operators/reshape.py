"""Helpers to union and unpivot DataFrames with different schemas."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import NumericType


def union_all(*tables: DataFrame) -> DataFrame:
    """Union tables by column name, filling missing columns with nulls."""
    return reduce(
        lambda acc, table: acc.unionByName(table, allowMissingColumns=True), tables
    )


def with_blank_row(table: DataFrame) -> DataFrame:
    """Append an all-null row so a report keeps its fixed rows on empty input. Column aggregates are unaffected."""
    return union_all(table, table.sparkSession.range(0, 1, numPartitions=1).select())


def stack_tables(tables: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union tables, prepending a ``label_column`` that holds each row's source table name."""
    return union_all(
        *[
            table.select(lit(name).alias(label_column), "*")
            for name, table in tables.items()
        ]
    )


def numeric_columns(table: DataFrame) -> list[str]:
    """Return the names of the table's numeric columns."""
    return [
        field.name for field in table.schema if isinstance(field.dataType, NumericType)
    ]


def unpivot_metrics(
    table: DataFrame, id_columns: Sequence[str], columns: Sequence[str] | None = None
) -> DataFrame:
    """Unpivot numeric columns into ``metric`` and ``metric_value``, keeping rows with null values."""
    columns = list(columns or numeric_columns(table))
    as_doubles = table.withColumns({name: col(name).cast("double") for name in columns})
    return as_doubles.unpivot(list(id_columns), columns, "metric", "metric_value")
