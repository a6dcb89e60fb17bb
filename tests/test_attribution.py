from __future__ import annotations

from itertools import product

import pytest
from pyspark.sql.functions import col

from tests.helpers import day, noon_on_day, collect_tuples, values, write_source_tables
from tillwatch.operators import segment_search
from tillwatch.operators.attribution import DIMENSIONS
from tillwatch.operators.segment_search import SearchSettings
from tillwatch.plans.shop import Shop
from tillwatch.queries import causes

COUNTRIES = ("Vestria", "Corvania", "Ostrelia", "Kessland")
CATALOG = [
    {
        "stock_code": f"{supplier[0]}{category[0]}{index}",
        "supplier": supplier,
        "category": category,
    }
    for supplier, category, index in product(
        ("Alder", "Birch", "Cedar"), ("Garden", "Toys", "Kitchen"), range(3)
    )
]


def make_shop_with_sales_drop(data_dir, stops_selling, **extra_tables):
    """Write uniform daily sales per country and product, omitting pairs matching `stops_selling` on the last day."""
    lines = [
        {
            "invoice_date": noon_on_day(day_offset),
            "country": country,
            "stock_code": item["stock_code"],
        }
        for day_offset, country, item in product(range(25), COUNTRIES, CATALOG)
        if day_offset < 24 or not stops_selling(country, item)
    ]
    return write_source_tables(
        data_dir, invoice_lines=lines, product_catalog=CATALOG, **extra_tables
    )


def test_search_finds_exact_segment_of_injected_sales_drop(spark, tmp_path):
    data_dir = make_shop_with_sales_drop(
        tmp_path,
        lambda country, item: country == "Corvania" and item["supplier"] == "Birch",
    )
    segments_df = causes.cause_segment_search(spark, data_dir)
    assert collect_tuples(
        segments_df, "alert_date", "kpi", *DIMENSIONS, "change", "cumulative_share"
    ) == [(day(24), "Profit", "Corvania", "Birch", None, None, -54, 1)]


def test_search_finds_overlapping_causes_without_double_counting(spark, tmp_path):
    data_dir = make_shop_with_sales_drop(
        tmp_path,
        lambda country, item: country == "Kessland" or item["category"] == "Toys",
    )
    segments_df = causes.cause_segment_search(spark, data_dir).orderBy("segment_rank")
    assert collect_tuples(segments_df, *DIMENSIONS, "change", "total_change") == [
        (None, None, "Toys", None, -216, -324),
        ("Kessland", None, None, None, -108, -324),
    ]


def test_refund_rate_spike_with_steady_refunds_is_attributed_to_lost_sales(
    spark, tmp_path
):
    steady_refunds = [
        {"invoice_date": noon_on_day(day_offset), "refund_amount": 108.0}
        for day_offset in range(25)
    ]
    data_dir = make_shop_with_sales_drop(
        tmp_path,
        lambda country, item: country == "Kessland",
        return_lines=steady_refunds,
    )
    segments_df = causes.cause_segment_search(spark, data_dir).where(
        col("kpi") == "RefundRate"
    )
    assert collect_tuples(segments_df, *DIMENSIONS, "change", "total_change") == [
        ("Kessland", None, None, None, 27, 27)
    ]


def test_search_selects_disjoint_causes_until_target_share_is_reached(spark, tmp_path):
    catalog = [
        dict.fromkeys(("stock_code", "supplier", "category"), name) for name in "ABCDEF"
    ]
    lines = [
        {
            "invoice_date": noon_on_day(day_offset),
            "country": country,
            "stock_code": code,
        }
        for day_offset, country, code in product(range(25), "ABCDEF", "ABCDEF")
        if day_offset < 24 or country != code
    ]
    data_dir = write_source_tables(
        tmp_path, invoice_lines=lines, product_catalog=catalog
    )
    segments = (
        causes.cause_segment_search(spark, data_dir).orderBy("segment_rank").collect()
    )
    assert [(row.country, row.stock_code) for row in segments] == list(
        zip("ABCDE", "ABCDE")
    )
    assert [row.cumulative_share for row in segments] == pytest.approx(
        [count / 6 for count in range(1, 6)]
    )
    assert {row.stop_reason for row in segments} == {"target_reached"}


def test_search_cell_count_stays_small_with_many_unaffected_suppliers(
    spark, tmp_path, monkeypatch
):
    catalog = [
        {"stock_code": f"P{index}", "supplier": f"S{index}"} for index in range(40)
    ]
    lines = [
        {
            "invoice_date": noon_on_day(day_offset),
            "country": country,
            "stock_code": item["stock_code"],
        }
        for day_offset, country, item in product(range(25), COUNTRIES, catalog)
        if (day_offset, country, item["supplier"]) != (24, "Ostrelia", "S7")
    ]
    cell_counts = []
    original_fn = segment_search._best_combination
    monkeypatch.setattr(
        segment_search,
        "_best_combination",
        lambda cells_df, *args: cell_counts.append(cells_df.count())
        or original_fn(cells_df, *args),
    )
    segments_df = causes.cause_segment_search(
        spark,
        write_source_tables(tmp_path, invoice_lines=lines, product_catalog=catalog),
    )
    assert collect_tuples(segments_df, *DIMENSIONS, "change", "cumulative_share") == [
        ("Ostrelia", None, None, "P7", -6, 1)
    ]
    assert cell_counts == [4]


def test_alert_without_cause_returns_row_with_stop_reason(spark, tmp_path):
    shop = Shop(
        spark,
        make_shop_with_sales_drop(
            tmp_path, lambda country, item: item["stock_code"].endswith("0")
        ),
    )
    alerts_df = spark.createDataFrame(
        [(day(day_offset), "Profit") for day_offset in (23, 24, 99)],
        "alert_date date, kpi string",
    )
    contributions_df = segment_search.kpi_contributions(shop.costed, shop.returns_clean)
    segments_df = segment_search.cause_segment_search(
        alerts_df, contributions_df, shop.daily_kpis, SearchSettings(min_share=0.5)
    )
    assert collect_tuples(
        segments_df.orderBy("alert_date"), "segment_rank", "stop_reason"
    ) == [(None, reason) for reason in ("no_shift", "too_diffuse", "no_shift")]


def test_drill_down_finds_product_with_injected_sales_drop(spark, tmp_path):
    data_dir = make_shop_with_sales_drop(
        tmp_path,
        lambda country, item: country == "Ostrelia" and item["stock_code"] == "CT1",
    )
    steps_df = causes.profit_drill_down(spark, data_dir).orderBy("step_no")
    assert collect_tuples(steps_df, "segment", "profit_change") == [
        (name, -0.75) for name in ("Ostrelia", "Cedar", "Toys", "CT1")
    ]


def test_segment_changes_match_pandas_recomputation_from_line_items(
    spark, awkward_shop
):
    shop = Shop(spark, awkward_shop)
    lines = segment_search.kpi_contributions(shop.costed, shop.returns_clean)
    lines = lines.where(col("kpi_date").isNotNull()).toPandas()
    trading_days = set(values(shop.daily_kpis, "kpi_date"))
    segments = (
        causes.cause_segment_search(spark, awkward_shop)
        .orderBy("segment_rank")
        .toPandas()
    )
    assert set(segments["kpi"]) == {"Profit", "RefundRate"}
    for (alert_date, kpi), alert_segments in segments.groupby(["alert_date", "kpi"]):
        baseline_days = [
            kpi_date
            for kpi_date in trading_days
            if 1 <= (alert_date - kpi_date).days <= 21
        ]
        refunds, revenue = lines[lines["kpi_date"].isin(baseline_days)][
            ["refund", "revenue"]
        ].sum()
        excess_refunds = (
            lines["refund"].fillna(0) - lines["revenue"].fillna(0) * refunds / revenue
        )
        amounts = lines["profit"] if kpi == "Profit" else excess_refunds
        weights = {alert_date: 1} | {
            kpi_date: -1 / len(baseline_days) for kpi_date in baseline_days
        }
        remaining = lines.assign(change=amounts * lines["kpi_date"].map(weights))
        total_change = remaining["change"].sum()
        assert list(alert_segments["segment_rank"]) == list(
            range(1, len(alert_segments) + 1)
        )
        for _, segment in alert_segments.iterrows():
            dimension_values = segment[list(DIMENSIONS)].dropna()
            in_segment = (remaining[dimension_values.index] == dimension_values).all(
                axis=1
            )
            assert segment["change"] == pytest.approx(
                remaining["change"][in_segment].sum()
            )
            remaining = remaining[~in_segment]
            assert segment["cumulative_share"] == pytest.approx(
                1 - remaining["change"].sum() / total_change
            )
        assert alert_segments["cumulative_share"].iloc[-1] > 0.5
