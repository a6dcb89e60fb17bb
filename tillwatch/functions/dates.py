"""Date formatting and timestamp parsing, independent of the session time zone."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_format,
    date_from_unix_date,
    dayofyear,
    expr,
    get,
    lit,
    month,
    regexp_replace,
    split,
    weekday,
    when,
    year,
)

from tillwatch.functions import ColumnOrName, as_column

_ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)

# Spark constant-folds this into an array, and a suffix lookup is faster than zero-padding a number per row.
_PERIOD_SUFFIXES = " ".join(f"-{period:02d}" for period in range(54))


def year_month(day: ColumnOrName) -> Column:
    """Format a date as year and month, such as ``2025-01``."""
    return _format_period_label(day, month(day))


def year_week(day: ColumnOrName) -> Column:
    """Format a date as year and week, such as ``2025-07``, matching ``strftime('%Y-%W')``.

    Week 01 starts on the year's first Monday and earlier days are week 00. These are not ISO weeks.
    """
    week_number = ((dayofyear(day) + 6 - weekday(day)) / 7).cast("int")
    return _format_period_label(day, week_number)


def _format_period_label(day: ColumnOrName, period: Column) -> Column:
    return concat(
        year(day).cast("string"), get(split(lit(_PERIOD_SUFFIXES), " "), period)
    )


def weekday_name(day: ColumnOrName) -> Column:
    """Return the full English weekday name for a date."""
    return date_format(day, "EEEE")


def is_in_epoch_days(column: str, epoch_days: Collection[int]) -> Column:
    """Check whether a date column is in ``epoch_days``. The extra range filter enables predicate pushdown."""
    min_date, max_date = (
        date_from_unix_date(lit(bound)) for bound in (min(epoch_days), max(epoch_days))
    )
    in_list = ", ".join(map(str, sorted(epoch_days)))
    return col(column).between(min_date, max_date) & expr(
        f"unix_date({column}) IN ({in_list})"
    )


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """Parse a strict ``YYYY-MM-DD HH:MM:SS`` timestamp, returning null for other formats and invalid dates."""
    text = as_column(text)
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_timestamp(text: ColumnOrName) -> Column:
    """The time written in any ISO form, or month first as spreadsheets do (``12/1/2024 8:26``)."""
    text = as_column(text)
    iso_text = regexp_replace(
        text, r"\A\s*([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", "$3-$1-$2"
    )
    return when(text.contains("/"), iso_text).otherwise(text).try_cast("timestamp_ntz")
