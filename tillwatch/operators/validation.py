"""Data quality checks on the raw sources, for rows that cleaning would drop, null out or double-count."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    count,
    explode,
    isnull,
    lit,
    split,
    struct,
    to_json,
    when,
    xxhash64,
)

from tillwatch.functions import quoted
from tillwatch.functions.aggregates import whole_sum
from tillwatch.functions.numbers import finite, parse_number, parse_whole_number
from tillwatch.operators.cleaning import is_invalid_line
from tillwatch.operators.reshape import stack_tables
from tillwatch.session import get_shuffle_partitions
from tillwatch.sources.store import TableStore

DUPLICATE_CHECK = "repeat"

# Web traffic has one row per date, so only these sources can contain duplicates.
DUPLICATE_CHECK_SOURCES = (
    "invoice_lines",
    "product_catalog",
    "return_lines",
    "stock_counts",
)


def row_checks(source: str) -> dict[str, Column]:
    """Return the source's row-level failure conditions, keyed by check name."""

    def is_unparseable(
        column: str, parse: Callable[[str], Column] = parse_number
    ) -> Column:
        return col(column).isNotNull() & parse(column).isNull()

    def null_key_checks(date_column: str) -> dict[str, Column]:
        return {"no_date": isnull(date_column), "no_code": isnull("stock_code")}

    match source:
        case "invoice_lines":
            bad_number = is_unparseable("customer_id", parse_whole_number)
            return {
                "junk_line": is_invalid_line(),
                **null_key_checks("invoice_date"),
                "bad_number": bad_number,
            }
        case "return_lines":
            return {
                **null_key_checks("invoice_date"),
                "no_amount": finite("refund_amount").isNull(),
            }
        case "stock_counts":
            return {
                **null_key_checks("snapshot_date"),
                "bad_number": is_unparseable("on_hand_qty"),
            }
        case "web_sessions":
            return {
                "bad_number": is_unparseable("sessions")
                | is_unparseable("unique_visitors")
            }
    return {}


def find_invalid_rows(source: str, raw: DataFrame) -> DataFrame:
    """Return the source's failing rows: the ``check_name``, the raw ``record`` as JSON and its number of ``copies``."""
    record = to_json(
        struct(*map(quoted, raw.columns)), {"ignoreNullFields": "false"}
    ).alias("record")
    failed_checks = concat_ws(
        ",", *[when(condition, name) for name, condition in row_checks(source).items()]
    )
    failures = (
        raw.withColumn("_failed", failed_checks)
        .where(col("_failed") != "")
        .select(
            explode(split("_failed", ",")).alias("check_name"),
            record,
            lit(1).alias("copies"),
        )
    )
    if source not in DUPLICATE_CHECK_SOURCES:
        return failures
    return failures.unionByName(
        find_duplicate_rows(raw).select(
            lit(DUPLICATE_CHECK).alias("check_name"), record, "copies"
        )
    )


def find_duplicate_rows(
    raw: DataFrame, load_time_column: str = "loaded_at"
) -> DataFrame:
    """Return rows that are identical apart from ``load_time_column``, excluding the earliest occurrence.

    Duplicates with the same load time are collapsed into one row with a ``copies`` count. A first pass
    shuffles only row hashes, so full rows are compared only where a hash occurs more than once.
    """
    content_columns = [quoted(name) for name in raw.columns if name != load_time_column]
    load_time = (
        col(load_time_column)
        if load_time_column in raw.columns
        else lit(None).cast("timestamp_ntz")
    )
    hashed = raw.select(
        xxhash64(*content_columns).alias("hash"),
        struct(*content_columns).alias("content"),
        load_time.alias(load_time_column),
    )
    duplicate_hashes = hashed.groupBy("hash").count().where(col("count") > 1)
    # Materialise the hashes so that Spark knows their actual size and can broadcast them if they are small enough.
    duplicate_hashes = TableStore(raw.sparkSession).write(
        "repeated_hashes", duplicate_hashes
    )
    # Identical rows cannot be salted, so hot keys bypass the shuffle join. There are fewer hot keys than partitions.
    candidate_count = duplicate_hashes.agg(whole_sum("count")).first()[0]
    hot_keys = broadcast(
        duplicate_hashes.where(
            col("count") * get_shuffle_partitions(raw.sparkSession) > candidate_count
        )
    )
    non_skewed_rows = hashed.join(hot_keys, "hash", "left_anti").join(
        duplicate_hashes, "hash", "left_semi"
    )
    load_counts = (
        non_skewed_rows.unionByName(hashed.join(hot_keys, "hash", "left_semi"))
        .groupBy("content", load_time_column)
        .count()
    )
    first_loads = load_counts.groupBy("content").agg(
        F.min(load_time_column).alias("first"), F.sum("count").alias("total")
    )
    return (
        load_counts.join(first_loads.where(col("total") > 1), "content")
        .withColumn(
            "copies",
            col("count") - col(load_time_column).eqNullSafe(col("first")).cast("int"),
        )
        .where(col("copies") > 0)
        .select("content.*", load_time_column, "copies")
        .select(*map(quoted, raw.columns), "copies")
    )


def validation_summary(
    sources: Mapping[str, DataFrame], quarantine: DataFrame
) -> DataFrame:
    """Count total and quarantined rows per source and check, including checks with no failures."""

    def total_rows_by_check(source: str, raw: DataFrame) -> DataFrame:
        check_names = [
            *row_checks(source),
            *([DUPLICATE_CHECK] if source in DUPLICATE_CHECK_SOURCES else []),
        ]
        totals = raw.agg(count("*").alias("total_rows"))
        return totals.select(
            explode(lit(check_names)).alias("check_name"), "total_rows"
        )

    return (
        stack_tables(
            {
                source: total_rows_by_check(source, raw)
                for source, raw in sources.items()
            },
            "source_table",
        )
        .unionByName(quarantine.drop("record"), allowMissingColumns=True)
        .groupBy("source_table", "check_name")
        .agg(
            F.max("total_rows").alias("total_rows"),
            whole_sum("copies").alias("failed_rows"),
        )
    )
