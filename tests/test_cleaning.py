from __future__ import annotations

from datetime import datetime
from math import inf, nan

from pyspark.sql.functions import lit

from tests.helpers import day, make_source_df, collect_tuples, values
from tillwatch.operators import cleaning, labels
from tillwatch.sources.schemas import (
    INVOICE_LINES,
    PRODUCT_CATALOG,
    RETURN_LINES,
    STOCK_COUNTS,
    WEB_SESSIONS,
)


def test_drops_only_lines_with_invalid_price_or_zero_price_and_quantity(spark):
    invalid_rows = [(0.0, 0), (-1.0, 1), (None, 1), (nan, 1), (inf, 1)]
    valid_rows = [(0.0, 3), (0.0, None), (2.0, -1), (2.0, 0)]
    raw_df = make_source_df(
        spark,
        INVOICE_LINES,
        [
            {"unit_price": price, "quantity": quantity}
            for price, quantity in invalid_rows + valid_rows
        ],
    )
    assert (
        collect_tuples(cleaning.clean_sales(raw_df), "unit_price", "quantity")
        == valid_rows
    )


def test_returns_are_flagged_by_negative_quantity_or_uppercase_c_prefix(spark):
    lines = [(" C1", 2), ("1", -2), ("c1", 2), ("1", None), (None, 1)]
    raw_df = make_source_df(
        spark,
        INVOICE_LINES,
        [
            {"invoice_no": invoice_no, "quantity": quantity}
            for invoice_no, quantity in lines
        ],
    )
    assert values(cleaning.clean_sales(raw_df), "is_return") == [
        True,
        True,
        False,
        False,
        False,
    ]


def test_text_is_standardised_and_unknown_columns_pass_through(spark):
    lines = [
        {"stock_code": "\tstraße ", "description": None, "country": " "},
        {"stock_code": None, "country": None},
    ]
    clean_df = cleaning.clean_sales(
        make_source_df(spark, INVOICE_LINES, lines).withColumn("till", lit(4))
    )
    assert collect_tuples(clean_df, "stock_code", "description", "country", "till") == [
        ("STRASSE", "UNKNOWN", "", 4),
        ("NAN", "LAMP", None, 4),
    ]


def test_days_before_the_first_monday_are_week_zero(spark):
    raw_df = make_source_df(
        spark,
        INVOICE_LINES,
        [
            {"invoice_date": datetime(2011, 1, day_of_month, 23, 59)}
            for day_of_month in (2, 3)
        ],
    )
    assert values(cleaning.clean_sales(raw_df), "year_week") == ["2011-00", "2011-01"]


def test_supplier_lookup_runs_before_trimming_whitespace(spark):
    raw_df = make_source_df(
        spark,
        PRODUCT_CATALOG,
        [{"supplier": name} for name in ("Euro Parts", " Euro Parts ", None)],
    )
    assert values(cleaning.standardise_products(raw_df), "supplier_clean") == [
        "EuroParts GmbH",
        "Euro Parts",
        "UNKNOWN",
    ]


def test_negative_and_missing_costs_are_repaired(spark):
    products = [
        {"cost_price": -4.0},
        {"cost_price": nan},
        {"cost_price": None, "unit_price_median": nan},
    ]
    assert values(
        cleaning.repair_cost(make_source_df(spark, PRODUCT_CATALOG, products)),
        "cost_price",
    ) == [4.0, 5.5, None]


def test_missing_lead_times_are_imputed_with_interpolated_median(spark):
    def impute_lead_times(*lead_times):
        raw_df = make_source_df(
            spark, PRODUCT_CATALOG, [{"lead_time_days": value} for value in lead_times]
        )
        return values(cleaning.clean_products(raw_df), "lead_time_days")

    assert impute_lead_times(1.0, 2.0, 3.0, 4.0, None, nan) == [
        1.0,
        2.0,
        3.0,
        4.0,
        2.5,
        2.5,
    ]
    assert impute_lead_times(None, nan) == [None, None]


def test_stock_flags_are_never_null(spark):
    raw_df = make_source_df(
        spark,
        STOCK_COUNTS,
        [{"on_hand_qty": text} for text in ("0", " -2.0", "12 pcs", None)],
    )
    assert collect_tuples(
        cleaning.clean_inventory(raw_df),
        "on_hand_qty",
        "is_negative_stock",
        "is_missing_qty",
    ) == [
        (0.0, False, False),
        (-2.0, True, False),
        (None, False, True),
        (None, False, True),
    ]


def test_missing_sessions_are_forward_filled_then_backfilled(spark):
    raw_sessions = [None, "2225", "n/a", None, "0", None]
    rows = [
        {"visit_date": day(day_offset), "sessions": text, "unique_visitors": None}
        for day_offset, text in enumerate(raw_sessions)
    ]
    clean_df = cleaning.clean_sessions(
        make_source_df(spark, WEB_SESSIONS, reversed(rows))
    ).orderBy("visit_date")
    assert (
        collect_tuples(clean_df, "sessions", "unique_visitors")
        == [(2225, None)] * 4 + [(0, None)] * 2
    )


def test_return_reason_mapping_can_be_extended(spark):
    raw_df = make_source_df(
        spark,
        RETURN_LINES,
        [{"return_reason": reason} for reason in ("damaged", "DAMAGED", None)],
    )
    extended_mapping = labels.RETURN_REASONS.extended({"DAMAGED": "Damaged"})
    assert values(cleaning.clean_returns(raw_df), "return_reason_clean") == [
        "Damaged",
        "DAMAGED",
        "Unspecified",
    ]
    assert values(
        cleaning.clean_returns(raw_df, extended_mapping), "return_reason_clean"
    )[:2] == ["Damaged", "Damaged"]
