"""Data quality summaries of the cleaned tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from tillwatch.functions import quoted
from tillwatch.functions.aggregates import stable_sum
from tillwatch.functions.numbers import percent, round_half_even
from tillwatch.functions.text import fold
from tillwatch.operators.cleaning import MISSING_DESCRIPTION
from tillwatch.operators.reshape import stack_tables


def _aggregate_metrics(
    df: DataFrame,
    numeric_aggs: Mapping[str, Column],
    text_aggs: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute table-level aggregates in a single pass and return one row per metric."""

    def build_metric(
        name: str, value: Column | None = None, text: Column | None = None
    ) -> Column:
        return struct(
            lit(name).alias("metric"),
            lit(value).cast("double").alias("metric_value"),
            lit(text).cast("string").alias("metric_text"),
        )

    metrics = [build_metric(name, value=value) for name, value in numeric_aggs.items()]
    metrics += [
        build_metric(name, text=text) for name, text in (text_aggs or {}).items()
    ]
    return df.agg(array(*metrics).alias("metrics")).select(inline("metrics"))


def dq_sales(sales: DataFrame) -> DataFrame:
    """Summarize the cleaned sales: counts, date range, and rates of missing customer IDs and descriptions."""

    def percent_of_rows(condition: Column) -> Column:
        return round_half_even(percent(count_if(condition), count("*")), 1)

    def count_distinct_values(column: str) -> Column:
        # Avoid multiple count_distinct calls: Spark expands every row once per call, even across separate subqueries.
        return sales.select(column).distinct().agg(count(column)).scalar()

    min_date = F.min("sale_date").cast("string")
    max_date = F.max("sale_date").cast("string")
    return _aggregate_metrics(
        sales,
        {
            "Total Rows": count("*"),
            "Unique Invoices": count_distinct_values("invoice_no"),
            "Unique SKUs": count_distinct_values("stock_code"),
            "Returns (neg qty)": count_if("is_return"),
            "Missing CustomerID %": percent_of_rows(col("customer_id").isNull()),
            "Missing Description %": percent_of_rows(
                col("description") == MISSING_DESCRIPTION
            ),
        },
        {"Date Range": concat(min_date, lit(" → "), max_date)},
    )


def dq_inventory(inventory: DataFrame) -> DataFrame:
    """Count inventory snapshots, negative and missing quantities, and distinct raw warehouse labels."""
    return _aggregate_metrics(
        inventory,
        {
            "Snapshots": count("*"),
            "Negative Stock Rows": count_if("is_negative_stock"),
            "Missing Qty Rows": count_if("is_missing_qty"),
            "Unique Warehouses (raw)": count_distinct("warehouse"),
        },
    )


def dq_supplier_counts(products: DataFrame) -> DataFrame:
    """Count catalog rows per standardized supplier."""
    return products.groupBy("supplier_clean").agg(count("*").alias("sku_count"))


def return_reason_counts(returns: DataFrame) -> DataFrame:
    """Count refund records per standardized return reason."""
    return returns.groupBy("return_reason_clean").agg(count("*").alias("return_count"))


def data_quality_report(
    sales: DataFrame, products: DataFrame, inventory: DataFrame, returns: DataFrame
) -> DataFrame:
    """Union the four sections of the stakeholder report into one table, keyed by ``sheet`` and ``metric``."""

    def to_metrics(counts: DataFrame) -> DataFrame:
        label_col, count_col = counts.columns
        return counts.select(
            col(label_col).alias("metric"),
            col(count_col).cast("double").alias("metric_value"),
        )

    sheets = {
        "Sales_DQ": dq_sales(sales),
        "Inventory_DQ": dq_inventory(inventory),
        "Supplier_Standardisation": to_metrics(dq_supplier_counts(products)),
        "Return_Reasons": to_metrics(return_reason_counts(returns)),
    }
    return stack_tables(sheets, "sheet")


def cleaning_profile(raw_df: DataFrame, clean_df: DataFrame) -> DataFrame:
    """Profile each column of a cleaned table: rows read, written and dropped, and the remaining null count."""
    non_null_counts = create_map(
        *[
            expr
            for name in clean_df.columns
            for expr in (lit(name), count(quoted(name)))
        ]
    )
    rows_written = col("rows_written")
    return (
        clean_df.agg(count("*").alias("rows_written"), non_null_counts.alias("filled"))
        .withColumn("rows_read", raw_df.agg(count("*")).scalar())
        .select("*", explode("filled").alias("column_name", "values"))
        .select(
            "column_name",
            "rows_read",
            rows_written,
            (col("rows_read") - rows_written).alias("rows_dropped"),
            (rows_written - col("values")).alias("null_count"),
        )
    )


def catalog_match_audit(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Report ``unlisted``, ``repeated`` and ``unsold`` stock codes, and the KPI revenue overcounted by duplicates."""
    sales_df = sales.select(
        "stock_code", lit(False).alias("is_listing"), "line_revenue_abs"
    )
    catalog_df = products.select("stock_code", lit(True).alias("is_listing"))
    catalog_rows = col("catalog_rows")
    finding = (
        when(catalog_rows == 0, "unlisted")
        .when(catalog_rows > 1, "repeated")
        .when(col("sales_lines") == 0, "unsold")
    )
    return (
        sales_df.unionByName(catalog_df, allowMissingColumns=True)
        .groupBy("stock_code")
        .agg(
            count_if("is_listing").alias("catalog_rows"),
            count_if(~col("is_listing")).alias("sales_lines"),
            stable_sum("line_revenue_abs").alias("gross_revenue"),
        )
        .select(
            "stock_code",
            finding.alias("finding"),
            catalog_rows,
            "sales_lines",
            "gross_revenue",
            (col("gross_revenue") * greatest(catalog_rows - 1, lit(0))).alias(
                "excess_revenue"
            ),
        )
        .where(col("finding").isNotNull())
    )


def label_variants(tables_by_column: Mapping[str, DataFrame]) -> DataFrame:
    """Find labels that differ only in case, spacing or punctuation, and the most frequent variant in each group.

    ``tables_by_column`` maps each label column to the table that contains it. The result shows which variants
    are still missing from the mappings in :mod:`tillwatch.operators.labels`.
    """
    label_dfs = {
        name: df.select(col(name).alias("label")).dropna()
        for name, df in tables_by_column.items()
    }
    label_counts = (
        stack_tables(label_dfs, "field_name")
        .groupBy("field_name", "label")
        .agg(count("*").alias("row_count"))
        .withColumn("folded", fold("label"))
    )
    most_frequent = F.min(struct((-col("row_count")).alias("by_count"), "label"))[
        "label"
    ]
    variant_groups = (
        label_counts.groupBy("field_name", "folded")
        .agg(count("*").alias("spellings"), most_frequent.alias("main_label"))
        .where(col("spellings") > 1)
    )
    return label_counts.join(variant_groups, ["field_name", "folded"]).select(
        "field_name", "label", "folded", "row_count", "main_label"
    )
