"""Cleaning and normalization of the five raw sources.

Sales, stock counts and refunds use row-level transformations with no shuffle, so the same functions work on
batch and streaming input. Raw labels are kept alongside the cleaned ones, and unknown columns pass through.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from tillwatch.functions.dates import year_month, year_week
from tillwatch.functions.numbers import finite, parse_number, parse_whole_number
from tillwatch.functions.text import strip
from tillwatch.operators import labels
from tillwatch.operators.labels import LabelMap, map_labels, title_case_labels
from tillwatch.operators.quantiles import exact_quantile
from tillwatch.operators.series import fill_gaps

# Fraction of the selling price used to estimate a missing product cost.
COST_RATIO = 0.55

# Fill values for null stock codes and descriptions.
MISSING_CODE = "NAN"
MISSING_DESCRIPTION = "UNKNOWN"

CREDIT_NOTE_PREFIX = "C"
TRAFFIC_COUNT_COLUMNS = ("sessions", "unique_visitors")


def normalize_text(
    rows: DataFrame, *columns: str, upper: bool = False, fill: str | None = None
) -> DataFrame:
    """Trim whitespace from the columns, optionally uppercasing them and filling nulls."""

    def normalize_column(column: str) -> Column:
        text = F.upper(strip(column)) if upper else strip(column)
        return text if fill is None else coalesce(text, lit(fill))

    return rows.withColumns({column: normalize_column(column) for column in columns})


def normalize_stock_code(rows: DataFrame) -> DataFrame:
    """Normalize ``stock_code`` so it is a consistent join key across sources."""
    return normalize_text(rows, "stock_code", upper=True, fill=MISSING_CODE)


def normalize_product_text(rows: DataFrame) -> DataFrame:
    """Normalize ``stock_code`` and ``description``."""
    return normalize_text(
        normalize_stock_code(rows), "description", upper=True, fill=MISSING_DESCRIPTION
    )


def coerce_numeric(
    rows: DataFrame, columns: Sequence[str], whole: bool = False
) -> DataFrame:
    """Cast string columns to double, or to bigint if ``whole`` is set. Unparseable values become null."""
    parse = parse_whole_number if whole else parse_number
    return rows.withColumns({column: parse(column) for column in columns})


def is_invalid_line() -> Column:
    """Return a predicate for lines with a null, negative or non-finite price, or with both price and quantity zero.

    Free items and returns are legitimate transactions and count as valid.
    """
    price = col("unit_price")
    has_valid_price = price.isNotNull() & (price >= 0) & (price < float("inf"))
    return ~has_valid_price | (price.eqNullSafe(0) & col("quantity").eqNullSafe(0))


def drop_invalid_lines(
    lines: DataFrame, audit: Observation | str | None = None
) -> DataFrame:
    """Drop invalid invoice lines. ``audit`` observes ``rows_read`` and ``rows_dropped`` in the same pass."""
    if audit is not None:
        lines = lines.observe(
            audit,
            count("*").alias("rows_read"),
            count_if(is_invalid_line()).alias("rows_dropped"),
        )
    return lines.where(~is_invalid_line())


def flag_returns(lines: DataFrame) -> DataFrame:
    """Add ``is_return``, which is true if the quantity is negative or the line is on a credit note."""
    is_return = (col("quantity") < 0) | col("invoice_no").startswith(CREDIT_NOTE_PREFIX)
    return lines.withColumn("is_return", coalesce(is_return, lit(False)))


def line_amounts(lines: DataFrame) -> DataFrame:
    """Add the absolute quantity and the signed and absolute line revenue."""
    quantity = col("quantity")
    price = col("unit_price")
    return lines.withColumns(
        {
            "quantity_abs": F.abs(quantity),
            "line_revenue": quantity * price,
            "line_revenue_abs": F.abs(quantity) * price,
        }
    )


def date_features(lines: DataFrame, timestamp: str = "invoice_date") -> DataFrame:
    """Add ``sale_date`` and its ``year_week`` and ``year_month`` labels."""
    sale_date = col(timestamp).cast("date")
    return lines.withColumns(
        {
            "sale_date": sale_date,
            "year_week": year_week(sale_date),
            "year_month": year_month(sale_date),
        }
    )


def clean_sales(raw: DataFrame, audit: Observation | str | None = None) -> DataFrame:
    """Drop invalid invoice lines, normalize text, and add return flags, amounts and date features.

    Identical lines can be legitimate, so they are not deduplicated. Guest orders keep a null ``customer_id``.
    """
    return (
        drop_invalid_lines(raw, audit)
        .transform(normalize_text, "invoice_no", "country")
        .transform(normalize_product_text)
        .transform(coerce_numeric, ["customer_id"], whole=True)
        .transform(flag_returns)
        .transform(line_amounts)
        .transform(date_features)
    )


def repair_cost(products: DataFrame, cost_ratio: float = COST_RATIO) -> DataFrame:
    """Correct negative costs as sign errors, and impute missing costs from the median unit price."""
    estimated_cost = finite("unit_price_median") * cost_ratio
    return products.withColumn(
        "cost_price", coalesce(F.abs(finite("cost_price")), estimated_cost)
    )


def impute_median(rows: DataFrame, column: str) -> DataFrame:
    """Replace null and non-finite values in the column with the exact median of its finite values."""
    rows = rows.withColumn(column, finite(column))
    return rows.withColumn(
        column, coalesce(column, exact_quantile(rows, column, 0.5).scalar())
    )


def standardise_products(
    raw: DataFrame,
    supplier_map: LabelMap = labels.SUPPLIERS,
    category_map: LabelMap = labels.CATEGORIES,
    cost_ratio: float = COST_RATIO,
) -> DataFrame:
    """Apply the row-level steps of :func:`clean_products`, which are sufficient for costing sales."""
    return (
        normalize_product_text(raw)
        .transform(repair_cost, cost_ratio)
        .transform(map_labels, "supplier", "supplier_clean", supplier_map)
        .transform(map_labels, "category", "category_clean", category_map)
        .withColumns(
            {
                "supplier_clean": strip("supplier_clean"),
                "unit_price_median": finite("unit_price_median"),
            }
        )
    )


def clean_products(
    raw: DataFrame,
    supplier_map: LabelMap = labels.SUPPLIERS,
    category_map: LabelMap = labels.CATEGORIES,
    cost_ratio: float = COST_RATIO,
) -> DataFrame:
    """Normalize the catalog's suppliers and categories, repair costs and impute missing lead times."""
    return impute_median(
        standardise_products(raw, supplier_map, category_map, cost_ratio),
        "lead_time_days",
    )


def flag_stock(counts: DataFrame) -> DataFrame:
    """Add ``is_negative_stock`` and ``is_missing_qty``, which are non-null and mutually exclusive."""
    quantity = col("on_hand_qty")
    return counts.withColumns(
        {
            "is_negative_stock": coalesce(quantity < 0, lit(False)),
            "is_missing_qty": quantity.isNull(),
        }
    )


def clean_inventory(
    raw: DataFrame, warehouse_map: LabelMap = labels.WAREHOUSES
) -> DataFrame:
    """Normalize stock codes and warehouses, parse quantities and flag inconsistent stock counts."""
    return (
        normalize_stock_code(raw)
        .transform(coerce_numeric, ["on_hand_qty"])
        .transform(map_labels, "warehouse", "warehouse_clean", warehouse_map)
        .transform(flag_stock)
    )


def clean_sessions(
    raw: DataFrame, channel_map: LabelMap = labels.CHANNELS
) -> DataFrame:
    """Parse daily traffic counts, fill missing values and normalize channel and device labels."""
    return (
        coerce_numeric(raw, TRAFFIC_COUNT_COLUMNS)
        .transform(fill_gaps, TRAFFIC_COUNT_COLUMNS, order="visit_date")
        .transform(map_labels, "channel", "channel_clean", channel_map)
        .transform(title_case_labels, "device", "device_clean")
    )


def clean_returns(
    raw: DataFrame, reason_map: LabelMap = labels.RETURN_REASONS
) -> DataFrame:
    """Normalize stock codes and return reasons in refund records, and add the booking date as ``return_date``."""
    return (
        normalize_stock_code(raw)
        .transform(map_labels, "return_reason", "return_reason_clean", reason_map)
        .withColumns(
            {
                "refund_amount": finite("refund_amount"),
                "return_date": col("invoice_date").cast("date"),
            }
        )
    )


def with_country(rows: DataFrame) -> DataFrame:
    """Drop rows with a null ``country`` and trim it for use as a join key between sales and refunds."""
    return normalize_text(rows.where(col("country").isNotNull()), "country")
