from __future__ import annotations

import math
import re
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import count_distinct

from tests.helpers import values
from tillwatch.functions.aggregates import stable_sum, whole_sum
from tillwatch.functions.dates import (
    parse_iso_timestamp,
    parse_timestamp,
    weekday_name,
    year_month,
    year_week,
)
from tillwatch.functions.numbers import (
    finite,
    parse_number,
    parse_whole_number,
    round_half_even,
    row_fingerprint,
)
from tillwatch.functions.text import (
    WHITE_SPACE,
    fold,
    format_money,
    format_percent,
    strip,
    title_case,
)

NUMBER_PATTERN = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def evaluate(spark, column_func, inputs, sql_type="string"):
    df = spark.createDataFrame([(value,) for value in inputs], f"value {sql_type}")
    return values(df.select(column_func("value").alias("result")), "result")


def test_whitespace_matches_unicode_definition():
    separators = {chr(code_point) for code_point in range(0x1C, 0x20)}
    assert (
        set(WHITE_SPACE)
        == {
            chr(code_point)
            for code_point in range(0x110000)
            if chr(code_point).isspace()
        }
        - separators
    )


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(st.text(WHITE_SPACE + "a!~é茶😀", max_size=6), min_size=60, max_size=200)
)
def test_strip_matches_python(spark, texts):
    assert evaluate(spark, strip, [*texts, None]) == [
        *(text.strip(WHITE_SPACE) for text in texts),
        None,
    ]


def test_title_case_matches_python(spark):
    labels = [
        "smart-tv",
        "2in1 laptop",
        "e-READER",
        "téléphone",
        " o'neil ",
        "a茶b",
        "ΟΔΟΣ",
        "",
        "--",
    ]
    assert evaluate(spark, title_case, labels) == [label.title() for label in labels]


def test_fold_keeps_unicode_letters_and_digits(spark):
    assert evaluate(spark, fold, ["WH_London ", "Dépôt-7", "!?"]) == [
        "whlondon",
        "dépôt7",
        "",
    ]


def test_number_parsing_matches_decimal_reference(spark):
    rng = Random(1)
    texts = [
        "".join(rng.choices("0011259..eE+- \t", k=rng.randrange(1, 7)))
        for _ in range(4000)
    ]
    texts += [
        "1,200",
        "12 pcs",
        "NaN",
        "inf",
        "1d",
        "0x1p3",
        "١٢",
        "1e999",
        "1e-999999",
        "0e999999",
        "7\n",
        "",
    ]
    texts += [
        str(2**63 - 1),
        f"{2**63}",
        f"{-(2**63)}.00",
        "9007199254740993.0",
        "1." + "0" * 40 + "1",
        "0" * 50,
    ]
    decimals = [
        Decimal(text.strip()) if NUMBER_PATTERN.fullmatch(text.strip()) else None
        for text in texts
    ]

    def to_long(number):
        in_range = number is not None and -(2**63) <= number < 2**63
        return (
            int(number) if in_range and number == number.to_integral_value() else None
        )

    def to_double(number):
        return (
            float(number)
            if number is not None and math.isfinite(float(number))
            else None
        )

    assert evaluate(spark, parse_number, texts) == [
        to_double(number) for number in decimals
    ]
    assert evaluate(spark, parse_whole_number, texts) == [
        to_long(number) for number in decimals
    ]


def test_nan_and_infinity_become_null(spark):
    assert evaluate(spark, finite, [1.5, math.nan, math.inf, -math.inf], "double") == [
        1.5,
        None,
        None,
        None,
    ]


def test_rounding_matches_numpy(spark):
    numbers = [number / 1000 for number in range(-3000, 3000, 5)]
    assert evaluate(
        spark, lambda col_name: round_half_even(col_name, 2), numbers, "double"
    ) == list(np.round(numbers, 2))


@pytest.mark.parametrize(
    ("label", "pattern"),
    [(year_week, "%Y-%W"), (year_month, "%Y-%m"), (weekday_name, "%A")],
)
def test_calendar_labels_match_strftime(spark, label, pattern):
    days = [date(2005, 1, 1) + timedelta(offset) for offset in range(29 * 366)]
    assert evaluate(spark, label, [*days, None], "date") == [
        *(day.strftime(pattern) for day in days),
        None,
    ]


def test_timestamp_parsers_accept_only_valid_values_in_supported_formats(spark):
    texts = [
        "2024-12-01 08:26:00",
        "12/1/2024 8:26",
        "2024-02-30 10:15:00",
        "2024-12-01 24:00:00",
        "not set",
    ]
    expected = datetime(2024, 12, 1, 8, 26)
    assert evaluate(spark, parse_iso_timestamp, texts) == [
        expected,
        None,
        None,
        None,
        None,
    ]
    assert evaluate(spark, parse_timestamp, texts) == [
        expected,
        expected,
        None,
        None,
        None,
    ]


def test_display_formats(spark):
    assert evaluate(spark, format_money, [12480.4], "double") == ["£12,480"]
    assert evaluate(
        spark, lambda col_name: format_percent(col_name, 1), [4.411], "double"
    ) == ["441.1%"]


def test_stable_sum_is_exact_regardless_of_partitioning(spark):
    rng = Random(2)
    pence = [rng.randrange(-(10**7), 10**7) for _ in range(3000)]
    amounts_df = spark.createDataFrame(
        [(amount / 100 * 3,) for amount in pence], "amount double"
    )
    totals = {
        amounts_df.repartition(num_partitions).agg(stable_sum("amount")).first()[0]
        for num_partitions in (1, 3, 7)
    }
    assert totals == {sum(pence) * 3 / 100}


@pytest.mark.parametrize("amounts", [[1 / 3] * 300, [1e-11, 2e-11], [1e17, 3e17]])
def test_stable_sum_preserves_precision(spark, amounts):
    assert evaluate(spark, stable_sum, amounts, "double") == [
        pytest.approx(math.fsum(amounts), rel=1e-14, abs=0)
    ]


def test_sums_return_zero_for_null_or_empty_input(spark):
    assert evaluate(spark, stable_sum, [None], "double") == [0.0]
    assert evaluate(spark, whole_sum, [], "bigint") == [0]


def test_row_fingerprint_distinguishes_null_positions(spark):
    df = spark.createDataFrame([("a", None), (None, "a")], "left string, right string")
    assert df.agg(count_distinct(row_fingerprint("left", "right"))).first()[0] == 2
