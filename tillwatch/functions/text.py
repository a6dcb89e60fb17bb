"""String cleaning and display formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    concat,
    format_number,
    initcap,
    lit,
    lower,
    regexp_replace,
    split,
    substring,
    transform,
    when,
)

from tillwatch.functions import ColumnOrName, as_column, built_once

# Every character with the Unicode White_Space property. Spark's default trim removes only ASCII spaces.
WHITE_SPACE = "".join(
    chr(code_point)
    for first, last in (
        (0x0009, 0x000D),
        (0x0020, 0x0020),
        (0x0085, 0x0085),
        (0x00A0, 0x00A0),
        (0x1680, 0x1680),
        (0x2000, 0x200A),
        (0x2028, 0x2029),
        (0x202F, 0x202F),
        (0x205F, 0x205F),
        (0x3000, 0x3000),
    )
    for code_point in range(first, last + 1)
)

NULL_LABEL = "(none)"

_AFTER_UNCASED_PATTERN = r"(?<=[^\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}])"


@built_once
def strip(text: ColumnOrName) -> Column:
    """Trim leading and trailing Unicode whitespace.

    Trimming a set of characters decodes the entire string and costs more than all other cleaning combined.
    Nearly all strings start and end with a visible ASCII character, so a fast path returns those unchanged.
    """
    text = as_column(text)
    last_byte = substring(text.cast("binary"), -1, 1)
    is_trimmed = text.between("!", "~") & last_byte.between(b"!", b"~")
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITE_SPACE)))


def title_case(text: ColumnOrName) -> Column:
    """Capitalise every run of letters. Unlike with plain ``initcap``, ``smart-tv`` becomes ``Smart-Tv``."""
    return array_join(
        transform(split(text, _AFTER_UNCASED_PATTERN), lambda word: initcap(word)), ""
    )


def fold(label: ColumnOrName) -> Column:
    """Normalise a label for matching by lowercasing it and removing non-alphanumeric characters."""
    return regexp_replace(lower(label), r"[^\p{L}\p{Nd}]+", "")


def fill_null_label(label: ColumnOrName) -> Column:
    """Replace null labels with ``(none)`` so that unlabelled rows form their own segment."""
    return coalesce(label, lit(NULL_LABEL))


def format_money(amount: ColumnOrName) -> Column:
    """Format an amount as whole pounds with thousands separators, such as ``£12,480``."""
    return concat(lit("£"), format_number(amount, 0))


def format_percent(fraction: ColumnOrName, digits: int = 0) -> Column:
    """Format a fraction as a percentage: 0.281 becomes ``28%``."""
    return concat(format_number(as_column(fraction) * 100, digits), lit("%"))


def format_message(*parts: Column | str) -> Column:
    """Concatenate string literals and column values, rendering nulls as ``n/a``."""
    return concat(
        *[
            (
                lit(part)
                if isinstance(part, str)
                else coalesce(part.cast("string"), lit("n/a"))
            )
            for part in parts
        ]
    )
