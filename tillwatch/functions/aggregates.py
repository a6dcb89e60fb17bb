"""Order-independent sum aggregates that return 0 for empty or all-null input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint, when

from tillwatch.functions import ColumnOrName, as_column, built_once

_FIXED_POINT_SCALE = 1e6
_FLOAT_TOLERANCE = 1e-15


def whole_sum(value: ColumnOrName) -> Column:
    """Sum an integer column, ignoring nulls."""
    return coalesce(F.sum(value), lit(0))


@built_once
def stable_sum(value: ColumnOrName) -> Column:
    """Sum a double column independently of row order, ignoring nulls.

    The last digits of a plain floating-point sum vary with partitioning, which can change a rounded value,
    reorder tied products or add noise to a constant series. Each value is therefore split into an integer
    number of millionths, which doubles sum exactly up to nine billion pounds per group, and a remainder that
    is dropped only if it is within floating-point tolerance. Larger totals have normal floating-point error
    and never overflow. The overhead is one extra addition per row, much cheaper than a decimal sum.
    """
    scaled = as_column(value) * _FIXED_POINT_SCALE
    rounded = rint(scaled)
    remainder = scaled - rounded
    remainder = when(
        F.abs(remainder) > F.abs(scaled) * _FLOAT_TOLERANCE, remainder
    ).otherwise(0.0)
    return coalesce((F.sum(rounded) + F.sum(remainder)) / _FIXED_POINT_SCALE, lit(0.0))
