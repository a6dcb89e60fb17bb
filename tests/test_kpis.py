from __future__ import annotations

import pytest
from pyspark.sql.functions import col, date_add, lit, when

from tests.helpers import (
    assert_same_rows,
    day,
    noon_on_day,
    collect_tuples,
    values,
    write_source_tables,
)
from tillwatch.operators import kpis, pricing, refunds, stock
from tillwatch.operators.cleaning import with_country
from tillwatch.plans.shop import Shop


@pytest.fixture
def shop_of(spark, tmp_path):
    return lambda **tables: Shop(spark, write_source_tables(tmp_path, **tables))


def test_return_reduces_net_revenue_and_adds_cost(shop_of):
    shop = shop_of(
        invoice_lines=[{"quantity": 2}, {"quantity": -1}], product_catalog=[{}]
    )
    assert collect_tuples(
        shop.daily_kpis, "gross_revenue", "net_revenue", "total_cost", "profit"
    ) == [(30, 10, 12, -2)]
    assert values(shop.enriched, "line_profit") == [12, -6]


def test_catalog_join_fans_out_duplicate_keys_and_estimates_unmatched_costs(shop_of):
    shop = shop_of(
        invoice_lines=[{}, {"stock_code": "B"}],
        product_catalog=[{}, {"stock_code": " a", "cost_price": 6.0}],
    )
    costs_df = shop.enriched.select("stock_code", "supplier_clean", "cost_price")
    assert_same_rows(
        costs_df, [("A", "Northmill", 4.0), ("A", "Northmill", 6.0), ("B", None, 5.5)]
    )


def test_heavily_duplicated_catalog_key_scales_totals_without_row_explosion(shop_of):
    shop = shop_of(
        invoice_lines=[{"quantity": -1}] * 5000,
        product_catalog=[{}, {"cost_price": None}] * 2500,
    )
    assert (
        shop.costed.cells().count()
        == shop.costed.cells(["supplier_clean"]).count()
        == 5000
    )
    assert collect_tuples(
        shop.daily_kpis, "return_rows", "return_units", "total_cost"
    ) == [(25e6, 25e6, 25e6 * 4.75)]


def test_sessions_and_refunds_on_days_without_sales_are_not_carried_forward(shop_of):
    shop = shop_of(
        invoice_lines=[{"invoice_date": noon_on_day(offset)} for offset in (1, 2, 4)],
        web_sessions=[
            {"visit_date": day(2), "sessions": "100"},
            {"visit_date": day(3), "sessions": "900"},
        ],
        return_lines=[
            {"invoice_date": noon_on_day(2)},
            {"invoice_date": noon_on_day(3)},
        ],
    )
    assert collect_tuples(
        shop.daily_kpis, "sessions", "refund_amount", "profit_7d_avg"
    ) == [
        (40, 0, None),
        (100, 10, None),
        (100, 0, 4.5),
    ]


def test_rates_with_zero_denominator(shop_of):
    shop = shop_of(
        invoice_lines=[{"unit_price": 0.0}],
        web_sessions=[{"sessions": "0"}],
        return_lines=[{}],
    )
    assert collect_tuples(
        shop.daily_kpis, "profit_margin_pct", "conversion_rate", "refund_rate_pct"
    ) == [(None, None, 0)]


def test_kpis_grouped_by_country_match_single_country_run(spark, awkward_shop):
    shop = Shop(spark, awkward_shop)
    country_filter = col("country") == "Vestria"
    expected_df = kpis.daily_trade_kpis(
        shop.costed.where(country_filter),
        with_country(shop.returns_clean).where(country_filter),
    )
    assert_same_rows(
        shop.country_daily_kpis.where(country_filter).drop("country"), expected_df
    )


def test_product_without_prior_week_sales_counts_as_mix_not_price_effect(shop_of):
    sales = [(0, "A", 10.0), (0, "B", 10.0), (7, "A", 12.0), (14, "B", 30.0)]
    shop = shop_of(
        invoice_lines=[
            {
                "invoice_date": noon_on_day(offset),
                "stock_code": code,
                "unit_price": price,
            }
            for offset, code, price in sales
        ],
        product_catalog=[{}, {"stock_code": "B"}],
    )
    effects_df = pricing.supplier_price_mix(shop.costed).orderBy("year_week")
    assert collect_tuples(
        effects_df, "revenue_change", "price_effect", "volume_effect", "mix_effect"
    ) == [
        (-8, 2, -10, 0),
        (18, 0, 0, 18),
    ]


@pytest.mark.parametrize(
    ("amounts", "needed"), [([0.1] * 6, 3), ([0.1] * 7, 4), ([0.3, 0.1, 0.2, -5.0], 1)]
)
def test_refund_concentration_half_threshold_is_inclusive(shop_of, amounts, needed):
    shop = shop_of(
        return_lines=[
            {"stock_code": f"P{i}", "refund_amount": amount}
            for i, amount in enumerate(amounts)
        ]
    )
    concentration_df = refunds.refund_concentration(shop.returns_clean)
    assert collect_tuples(concentration_df, "top_stock_code", "skus_for_half") == [
        ("P0", needed)
    ]


def test_negative_stock_run_ends_on_null_quantity_but_not_on_date_gap(shop_of):
    quantity_by_day = {0: "-1", 8: "-4", 9: None, 10: "-2", 11: "0", 12: "-1", 13: "-1"}
    shop = shop_of(
        stock_counts=[
            {"snapshot_date": day(offset), "on_hand_qty": quantity}
            for offset, quantity in quantity_by_day.items()
        ]
    )
    runs_df = stock.negative_stock_runs(shop.inventory_clean).drop(*stock.STOCK_KEYS)
    assert_same_rows(
        runs_df, [(day(0), day(8), 2, -4.0, False), (day(12), day(13), 2, -1.0, True)]
    )


def test_price_changes_scales_partitions_with_input_size_and_preserves_results(
    spark, monkeypatch
):
    expected_partitions = 2 * spark.sparkContext.defaultParallelism
    row_id = col("id")
    sales_df = spark.range(expected_partitions * 40, numPartitions=3).select(
        when(row_id % 8 < 4, "A").otherwise("B").alias("stock_code"),
        date_add(lit(day(0)), (row_id % 2).cast("int")).alias("sale_date"),
        (row_id % 4 + 1.0).alias("unit_price"),
        lit(1).alias("quantity"),
    )
    monkeypatch.setattr(pricing, "_LINES_PER_TASK", 40, raising=False)
    changes_df = pricing.sku_price_changes(sales_df)
    assert sorted(collect_tuples(changes_df)) == [
        (code, day(1), expected_partitions * 10, 3.0, day(0), 2.0, 50.0)
        for code in "AB"
    ]
    assert changes_df.rdd.getNumPartitions() == expected_partitions
