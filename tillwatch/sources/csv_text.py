"""Parse CSV text into typed columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    substring,
    transform,
    when,
)

from tillwatch.functions.dates import parse_iso_timestamp, parse_timestamp
from tillwatch.functions.numbers import parse_number, parse_whole_number

# Missing-value tokens written by the shop's point-of-sale systems.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

# Additional missing-value tokens written by spreadsheets and DataFrame libraries.
SPREADSHEET_MISSING_TOKENS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

SALES_HEADER = (
    "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
)
SALES_FIELDS = {
    "invoice_no": "string",
    "stock_code": "string",
    "description": "string",
    "quantity": "bigint",
    "invoice_date": "timestamp_ntz",
    "unit_price": "double",
    "customer_id": "bigint",
    "country": "string",
}

# Matches one RFC 4180 field. Possessive quantifiers keep matching time linear in the field length.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'


def parse_field(
    text: Column,
    sql_type: str,
    missing_tokens: tuple[str, ...] = MISSING_TOKENS,
    read_time: Callable[[Column], Column] = parse_timestamp,
) -> Column:
    """Parse an unquoted field as ``sql_type``, returning null for missing-value tokens and unparseable values."""
    match sql_type:
        case "string":
            return when(~text.isin(*missing_tokens), text)
        case "double":
            return parse_number(text)
        case "bigint":
            return parse_whole_number(text)
        case "boolean":
            return text.try_cast(sql_type)
        case "timestamp_ntz" | "date":
            return read_time(text).cast(sql_type)
    raise ValueError(f"CSV fields cannot be read as {sql_type}.")


def is_well_formed(line: Column, field_count: int) -> Column:
    """Check that a single line consists of exactly ``field_count`` RFC 4180 fields.

    Spark's CSV reader silently repairs stray and unclosed quotes, so a truncated line could otherwise be
    accepted as a sale or consume subsequent lines.
    """
    return line.rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{field_count - 1}}}\z"
    )


def split_fields(line: Column) -> Column:
    """Split a well-formed line into an array of unquoted fields."""
    return transform(
        regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1),
        _unquote,
    )


def is_sales_record() -> Column:
    """Check that ``raw_line`` is neither empty nor a header."""
    return ~col("raw_line").isin("", SALES_HEADER)


def parse_sales_lines(lines_df: DataFrame) -> DataFrame:
    """Parse ``raw_line`` into the eight typed sales columns and add an ``accepted`` flag.

    A record is accepted if it has exactly eight well-formed fields. The sales columns are null for all other lines.
    """
    line = col("raw_line")
    return (
        lines_df.withColumn(
            "accepted", is_sales_record() & is_well_formed(line, len(SALES_FIELDS))
        )
        .withColumn("_fields", when(col("accepted"), split_fields(line)))
        .withColumns(
            {name: get("_fields", index) for index, name in enumerate(SALES_FIELDS)}
        )
        .withColumns(
            {
                name: parse_field(col(name), sql_type, read_time=parse_iso_timestamp)
                for name, sql_type in SALES_FIELDS.items()
            }
        )
        .drop("_fields")
    )


def _unquote(field: Column) -> Column:
    inner_text = substring(field, 2, length(field) - 2)
    return when(
        field.startswith('"'), replace(inner_text, lit('""'), lit('"'))
    ).otherwise(field)
