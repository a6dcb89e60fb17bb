"""Tests for the number of scans over the sales lines and for edge-case rows in computations that share a scan."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import lit, udf

from tests.helpers import (
    assert_same_rows,
    noon_on_day,
    run_sql,
    collect_tuples,
    write_source_tables,
)
from tillwatch.operators import cleaning, kpis, sampling
from tillwatch.operators.costing import CostedSales, with_invoice_line_counts
from tillwatch.plans import stages
from tillwatch.plans.shop import Shop
from tillwatch.queries import jobs
from tillwatch.queries.sql import statement

LINE_COUNT = 600

# Synthetic edge cases: null keys and strings, signed zeros, and an invoice with multiple dates and customers.
EDGE_CASE_LINES = [
    {"invoice_no": None},
    {"invoice_no": ""},
    {"stock_code": None, "country": None},
    {"customer_id": None, "stock_code": "B"},
    {"customer_id": "8"},
    {"invoice_date": noon_on_day(40), "stock_code": "B"},
    {"invoice_date": None, "stock_code": "C"},
    {"invoice_no": None, "customer_id": None, "invoice_date": None},
    {"invoice_no": None, "customer_id": None, "invoice_date": noon_on_day(41)},
    {"invoice_no": "C2", "quantity": None},
    {"invoice_no": "C2", "quantity": -1, "unit_price": 0.0},
]
CATALOG = [{}, {"supplier": "Alder"}, {"stock_code": "B", "supplier": None}]


class ScanCounter:
    """Counts scans of the watched DataFrames, where one scan reads ``LINE_COUNT`` rows."""

    def __init__(self, spark):
        self.rows = spark.sparkContext.accumulator(0)

    def watch(self, df):
        accumulator = self.rows
        return df.where(
            udf(lambda _: accumulator.add(1) or True, "boolean")("unit_price")
        )

    def count(self):
        return self.rows.value / LINE_COUNT


@pytest.fixture
def passes(spark):
    return ScanCounter(spark)


@pytest.fixture(scope="module")
def plain_shop(tmp_path_factory):
    lines = [
        {"invoice_no": str(i // 3), "stock_code": "ABC"[i % 3]}
        for i in range(LINE_COUNT)
    ]
    return write_source_tables(
        tmp_path_factory.mktemp("plain"), invoice_lines=lines, product_catalog=CATALOG
    )


@pytest.fixture(scope="module")
def odd_shop(tmp_path_factory):
    return write_source_tables(
        tmp_path_factory.mktemp("odd"),
        invoice_lines=EDGE_CASE_LINES * 40,
        product_catalog=CATALOG,
    )


def test_sampling_scans_sales_lines_only_twice(spark, plain_shop, passes, no_broadcast):
    shop = Shop(spark, plain_shop)
    assert (
        sampling.sample_sales(
            CostedSales(passes.watch(shop.sales_clean), shop.catalog), 20
        ).count()
        == 20
    )
    assert passes.count() == 2


def test_sampling_prefilters_large_invoice_before_catalog_join(
    spark, tmp_path, monkeypatch
):
    lines = [{"quantity": i} for i in range(3000)]
    costed = Shop(spark, write_source_tables(tmp_path, invoice_lines=lines)).costed
    input_counts, original_draw = [], sampling._draw
    monkeypatch.setattr(
        sampling,
        "_draw",
        lambda df, *args: input_counts.append(df.count()) or original_draw(df, *args),
    )
    sampled_rows = Counter(collect_tuples(sampling.sample_sales(costed, 20)))
    assert input_counts[0] < 300
    monkeypatch.setattr(sampling, "_may_win", lambda *_: lit(True))
    assert (
        Counter(collect_tuples(sampling.sample_sales(costed, 20))) == sampled_rows
        and input_counts[1] == 3000
    )


@pytest.mark.parametrize("large_groups", [1, 1_000_000])
def test_prefilter_does_not_change_sample_of_edge_case_lines(
    spark, odd_shop, monkeypatch, large_groups
):
    costed = Shop(spark, odd_shop).costed
    monkeypatch.setattr(sampling, "_LARGE_GROUPS", large_groups)
    sampled_rows = Counter(collect_tuples(sampling.sample_sales(costed, 20)))
    monkeypatch.setattr(sampling, "_may_win", lambda *_: lit(True))
    assert (
        Counter(collect_tuples(sampling.sample_sales(costed, 20))) == sampled_rows
        and sampled_rows.total() == 20
    )


@pytest.mark.parametrize("data", ["odd_shop", "empty_shop"])
def test_full_sample_preserves_edge_case_and_duplicate_lines(
    request, spark, no_broadcast, data
):
    shop = Shop(spark, request.getfixturevalue(data))
    actual = collect_tuples(sampling.sample_sales(shop.costed))
    expected = collect_tuples(shop.enriched, *sampling.SAMPLE_COLUMNS)
    assert Counter(map(repr, actual)) == Counter(map(repr, expected))


def test_kpi_stage_aggregates_invoices_once(
    spark, store, plain_shop, passes, monkeypatch, no_broadcast
):
    def make_instrumented_sales(sales, *args):
        return CostedSales(passes.watch(sales), *args)

    stages.save_from_sources(Shop(spark, plain_shop), store, *stages.CLEAN_TABLES)
    monkeypatch.setattr(stages, "CostedSales", make_instrumented_sales)
    stages.build_kpis(store)
    # One scan each for invoices, daily aggregates, best sellers, supplier aggregates and sample candidates.
    assert passes.count() == 5
    assert_same_rows(
        store.read("daily_kpis"), run_sql(plain_shop, statement("daily_kpis"))[1]
    )


@pytest.mark.parametrize("data", ["odd_shop", "empty_shop"])
def test_daily_counts_from_invoice_aggregates_match_line_level_counts(
    request, spark, no_broadcast, data
):
    data_dir = request.getfixturevalue(data)
    daily_df = kpis.daily_sales(with_invoice_line_counts(Shop(spark, data_dir).costed))
    assert_same_rows(daily_df, run_sql(data_dir, statement("daily_sales"))[1])


def test_filtered_lines_do_not_reuse_unfiltered_invoice_counts(
    spark, odd_shop, no_broadcast
):
    costed = with_invoice_line_counts(Shop(spark, odd_shop).costed)
    for filtered in (
        costed.where("customer_id = 8"),
        costed.transform(lambda df: df.where("quantity < 0")),
    ):
        assert collect_tuples(
            kpis.daily_sales(filtered), "orders", "unique_customers"
        ) == [(1, 1)]


def test_publish_aggregates_invoices_once(
    spark, store, plain_shop, passes, monkeypatch, no_broadcast
):
    clean_sales = cleaning.clean_sales
    monkeypatch.setattr(
        cleaning, "clean_sales", lambda raw_df: passes.watch(clean_sales(raw_df))
    )
    jobs.publish_sql_tables(spark, plain_shop, store.root)
    # One scan each for invoices, daily aggregates and sample candidates.
    assert passes.count() == 3


def test_publish_preserves_edge_case_and_duplicate_lines(
    spark, store, odd_shop, no_broadcast
):
    jobs.publish_sql_tables(spark, odd_shop, store.root)
    assert_same_rows(
        spark.table("daily_kpis"), run_sql(odd_shop, statement("daily_kpis"))[1]
    )
    assert_same_rows(
        spark.table("sales_sample"),
        Shop(spark, odd_shop).enriched.select(*sampling.SAMPLE_COLUMNS),
    )
