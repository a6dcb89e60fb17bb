"""Column expressions composed from Spark built-in functions, so they run entirely in the JVM."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, wraps

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def built_once(
    build: Callable[[ColumnOrName], Column],
) -> Callable[[ColumnOrName], Column]:
    """Cache the expression returned by ``build`` per column name, since constructing each node takes JVM calls."""
    cached_build = cache(build)

    @wraps(build)
    def wrapper(value: ColumnOrName) -> Column:
        return cached_build(value) if isinstance(value, str) else build(value)

    return wrapper


def quoted(name: str) -> Column:
    """Reference a column by its escaped name, since names read from files may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")
