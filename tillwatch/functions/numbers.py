"""Numeric parsing and arithmetic that return null instead of raising in ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    isnull,
    lit,
    regexp_replace,
    rint,
    shiftrightunsigned,
    substring_index,
    try_divide,
    when,
    xxhash64,
)

from tillwatch.functions import ColumnOrName, as_column, built_once
from tillwatch.functions.text import WHITE_SPACE

# Validate the format first: Spark's cast also accepts "1d", "0x1p3" and "Infinity", and is slow on invalid input.
_DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_PADDED_DECIMAL_PATTERN = (
    rf"\A\p{{IsWhite_Space}}*+{_DECIMAL_PATTERN}\p{{IsWhite_Space}}*+\z"
)
# Fast path for the common format, which needs no trimming or range check.
_PLAIN_INTEGER_PATTERN = r"\A-?+[0-9]{1,18}+(?:\.0*+)?+\z"


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), as_column(value))


@built_once
def parse_number(text: ColumnOrName) -> Column:
    """Parse a decimal string as a finite double, ignoring surrounding whitespace. Return null if invalid."""
    text = as_column(text)
    return when(
        text.rlike(_PLAIN_INTEGER_PATTERN), _parse_integer_part(text).cast("double")
    ).when(
        text.rlike(_PADDED_DECIMAL_PATTERN),
        finite(btrim(text, lit(WHITE_SPACE)).try_cast("double")),
    )


@built_once
def parse_whole_number(text: ColumnOrName) -> Column:
    """Parse an integer-valued string (``17``, ``17.0`` or ``1.7e1``) as a bigint. Return null if invalid.

    The result is never converted through a double, so IDs above 2**53 keep full precision.
    """
    text = as_column(text)
    return when(text.rlike(_PLAIN_INTEGER_PATTERN), _parse_integer_part(text)).when(
        text.rlike(_PADDED_DECIMAL_PATTERN), _parse_integral_decimal(text)
    )


def _parse_integer_part(integer_text: Column) -> Column:
    return substring_index(integer_text, ".", 1).try_cast("bigint")


def _parse_integral_decimal(decimal_text: Column) -> Column:
    """Parse a decimal string as a bigint, returning null if rounding would change its significant digits."""
    trimmed = btrim(decimal_text, lit(WHITE_SPACE))
    in_range = F.abs(trimmed.try_cast("double")).between(1, 1e19)
    rounded = when(
        in_range, trimmed.try_cast("decimal(20,0)").try_cast("bigint")
    ).otherwise(0)
    return when(
        _significant_digits(decimal_text)
        == _significant_digits(rounded.cast("string")),
        rounded,
    )


def _significant_digits(decimal_text: Column) -> Column:
    return btrim(regexp_replace(decimal_text, "[eE].*|[^0-9]", ""), lit("0"))


def round_half_even(value: ColumnOrName, digits: Column | int) -> Column:
    """Round half to even (banker's rounding), producing the same doubles as NumPy."""
    scale = F.pow(lit(10.0), lit(digits))
    return rint(as_column(value) * scale) / scale


def percent(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return ``100 * part / whole``, or null when ``whole`` is 0."""
    return try_divide(as_column(part) * 100.0, whole)


def snap_to_zero(value: ColumnOrName, tolerance: float) -> Column:
    """Replace values within ``tolerance`` of zero with 0 to remove floating-point error."""
    return when(F.abs(value) <= tolerance, 0.0).otherwise(as_column(value))


def seeded_uniform(seed: int, *columns: ColumnOrName) -> Column:
    """Return a deterministic pseudorandom number in [0, 1) by hashing the seed and column values.

    Unlike ``rand``, the result is stable across row reordering and task retries.
    """
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / float(2**53)


def row_fingerprint(*columns: str) -> Column:
    """Return a 64-bit hash of the columns. Spark's hash functions skip nulls, so null flags are hashed too."""
    return xxhash64(*columns, *[isnull(column) for column in columns])
