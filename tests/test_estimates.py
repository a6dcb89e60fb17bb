from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, length, randn, when

from tests.helpers import run_sql, collect_tuples, values, write_source_tables
from tillwatch.operators import sampling, sketches
from tillwatch.operators.quantiles import exact_quantile
from tillwatch.operators.sampling import SAMPLE_COLUMNS, exact_sample, sample_sales
from tillwatch.plans.shop import Shop
from tillwatch.queries import kpis
from tillwatch.queries.sql import inline_dependencies


def assert_close_counts(estimated, exact, keys):
    estimated, exact = (
        {row[:keys]: row[keys:] for row in rows}
        for rows in (collect_tuples(estimated), exact)
    )
    assert estimated.keys() == exact.keys()
    for key, counts in exact.items():
        for estimate, count in zip(estimated[key], counts, strict=True):
            assert abs(estimate - count) <= (max(0.05 * count, 3) if count else 0), key


@pytest.mark.parametrize("shop", ["awkward_shop", "medium_shop"])
def test_approx_distinct_counts_within_tolerance(request, spark, shop):
    data_dir = request.getfixturevalue(shop)
    exact_sql = """-- uses: clean_sales
        SELECT coalesce(place, '(all)'), coalesce(year_month, '(all)'), count(*),
            count(DISTINCT invoice_no), count(DISTINCT customer_id), count(DISTINCT stock_code)
        FROM (SELECT *, coalesce(country, '(none)') AS place FROM clean_sales WHERE sale_date IS NOT NULL)
        GROUP BY CUBE (place, year_month)"""
    assert_close_counts(
        kpis.approx_distinct_counts(spark, data_dir),
        run_sql(data_dir, inline_dependencies(exact_sql))[1],
        keys=3,
    )


@pytest.mark.parametrize("shop", ["awkward_shop", "medium_shop"])
def test_approx_order_volume_within_tolerance(request, spark, shop):
    data_dir = request.getfixturevalue(shop)
    exact_sql = """-- uses: clean_sales
        SELECT day,
            count(DISTINCT invoice_no) FILTER (sale_date >= day - 7),
            count(DISTINCT invoice_no) FILTER (sale_date < day - 7),
            count(DISTINCT customer_id) FILTER (sale_date >= day - 7),
            count(DISTINCT customer_id) FILTER (sale_date < day - 7)
        FROM (SELECT DISTINCT sale_date AS day FROM clean_sales) JOIN clean_sales ON sale_date BETWEEN day - 21 AND day
        GROUP BY day"""
    assert_close_counts(
        kpis.approx_order_volume(spark, data_dir),
        run_sql(data_dir, inline_dependencies(exact_sql))[1],
        keys=1,
    )


def test_high_cardinality_estimate_ignores_partitioning_and_duplicates(spark):
    def get_estimate_and_size(df):
        sketch_df = df.agg(sketches.distinct_sketch("id").alias("sketch"))
        return tuple(
            sketch_df.agg(
                sketches.merged_estimate("sketch"), F.max(length("sketch"))
            ).first()
        )

    ids_df = spark.range(200_000)
    ((estimate, sketch_bytes),) = {
        get_estimate_and_size(df)
        for df in (
            ids_df.coalesce(1),
            ids_df.repartition(5),
            ids_df.union(ids_df.limit(999)),
        )
    }
    assert estimate == pytest.approx(200_000, rel=0.03) and sketch_bytes < 17_000


def test_approx_price_quartiles_are_observed_prices_within_rank_tolerance(spark):
    sales_df = spark.range(90_000).selectExpr(
        "DATE '2024-01-01' AS sale_date",
        "if(id % 3 = 0, NULL, 'Toys') AS category_clean",
        "1 AS quantity",
    )
    sales_df = sales_df.withColumn("unit_price", F.round(exp(randn(1)), 4))
    prices_by_category = (
        sales_df.fillna("(none)").toPandas().groupby("category_clean")["unit_price"]
    )
    rows = collect_tuples(sketches.approx_price_quartiles(sales_df))
    assert len(rows) == 2
    for _, category, count, *quartiles in rows:
        prices = prices_by_category.get_group(category)
        assert count == len(prices)
        for quantile, price in zip((0.25, 0.5, 0.75), quartiles):
            assert (prices == price).any() and (
                prices < price
            ).mean() - 0.01 <= quantile <= (prices <= price).mean() + 0.01


def test_price_quartiles_of_small_groups_are_exact(spark, awkward_shop):
    exact_sql = """-- uses: enrich_sales
        SELECT sale_date, coalesce(category_clean, '(none)'), count(*),
            quantile_disc(unit_price, 0.25), quantile_disc(unit_price, 0.5), quantile_disc(unit_price, 0.75)
        FROM enrich_sales WHERE quantity > 0 AND sale_date IS NOT NULL GROUP BY 1, 2"""
    actual = collect_tuples(kpis.approx_price_quartiles(spark, awkward_shop))
    assert sorted(actual) == sorted(
        run_sql(awkward_shop, inline_dependencies(exact_sql))[1]
    )


@pytest.mark.parametrize("share", [0.0, 0.5, 0.95, 1.0])
def test_exact_quantile_matches_numpy(spark, share):
    rng = np.random.default_rng(4)
    groups = {
        "wide": rng.normal(size=1001) * 1e6,
        "one bucket": 5 + rng.random(300) * 1e-9,
        "ties": rng.integers(-2, 3, size=400),
        "single": [7],
    }
    rows = [
        (name, float(value)) for name, group in groups.items() for value in group
    ] + [("wide", None)]
    actual_df = exact_quantile(
        spark.createDataFrame(rows, "name string, value double"),
        "value",
        share,
        ["name"],
    )
    expected = {name: np.quantile(group, share) for name, group in groups.items()}
    assert dict(collect_tuples(actual_df)) == pytest.approx(expected, rel=1e-13)


def test_sales_sample_has_exact_size_and_is_representative(spark, medium_shop):
    sample = collect_tuples(kpis.sales_sample(spark, medium_shop))
    population = collect_tuples(Shop(spark, medium_shop).enriched, *SAMPLE_COLUMNS)
    assert len(sample) == 50_000 < len(population)
    assert Counter(sample) <= Counter(population)
    for col_index in map(SAMPLE_COLUMNS.index, ("country", "stock_code", "is_return")):
        sample_counts, population_counts = (
            Counter(row[col_index] for row in rows) for rows in (sample, population)
        )
        assert (
            max(
                abs(sample_counts[value] / len(sample) - count / len(population))
                for value, count in population_counts.items()
            )
            < 0.015
        )


def test_exact_sample_is_unbiased_for_duplicates_and_ignores_row_order(spark):
    row_id = col("id")
    value_col = (
        when(row_id % 3 == 0, None)
        .when(row_id % 3 == 1, -(row_id % 600) - 1)
        .otherwise(row_id)
    )
    df = spark.range(300_000).select(value_col.alias("value"))
    counts, repartitioned_counts = (
        Counter(values(exact_sample(input_df, 9_000, 1), "value"))
        for input_df in (df, df.repartition(5))
    )
    assert counts == repartitioned_counts and counts.total() == 9_000
    assert counts[None] == pytest.approx(3_000, rel=0.05)
    assert sum(
        count for value, count in counts.items() if value and value < 0
    ) == pytest.approx(3_000, rel=0.05)
    assert counts != Counter(values(exact_sample(df, 9_000, 2), "value"))


def test_exact_sample_returns_all_rows_when_size_exceeds_row_count(spark):
    df = spark.createDataFrame([(1,), (1,), (None,)], "value int")
    assert Counter(values(exact_sample(df, 5, 1), "value")) == {1: 2, None: 1}


def test_catalog_rows_with_duplicate_stock_code_are_sampled_uniformly(spark, tmp_path):
    lines = [{"invoice_no": str(i), "stock_code": "AB"[i % 2]} for i in range(8000)]
    catalog = [{"supplier": supplier} for supplier in "xyz"]
    shop = Shop(
        spark,
        write_source_tables(tmp_path, invoice_lines=lines, product_catalog=catalog),
    )
    sample = collect_tuples(
        sample_sales(shop.costed, 2000), "supplier_clean", "invoice_no"
    )
    assert len(set(sample)) == len(sample) == 2000
    assert Counter(supplier for supplier, _ in sample) == pytest.approx(
        dict.fromkeys([*"xyz", None], 500), abs=70
    )


@pytest.fixture(scope="module")
def repetitive_shop(tmp_path_factory):
    """Write 24,000 lines (unique rows, small and large duplicate groups) and a catalog with two duplicated codes."""
    lines = [
        {"invoice_no": str(i // 2), "stock_code": f"P{i % 99}"} for i in range(18_000)
    ]
    lines += [{"invoice_no": f"R{i % 500}"} for i in range(3000)] + [
        {"invoice_no": None}
    ] * 3000
    catalog = [
        {"stock_code": "P1" if i < 2 else "P2", "supplier": str(i)} for i in range(30)
    ]
    return write_source_tables(
        tmp_path_factory.mktemp("repetitive"),
        invoice_lines=lines,
        product_catalog=catalog,
    )


def test_sample_sales_prefilters_candidates_before_shuffle(
    spark, repetitive_shop, monkeypatch
):
    shuffled_counts = []
    original_draw = sampling._draw
    monkeypatch.setattr(
        sampling,
        "_draw",
        lambda df, *args: shuffled_counts.append(df.count())
        or original_draw(df, *args),
    )
    assert sample_sales(Shop(spark, repetitive_shop).costed, 200).count() == 200
    assert 0 < sum(shuffled_counts) < 24_000 / 10


def test_sample_candidates_are_not_shuffled_on_payload_columns(
    spark, repetitive_shop, monkeypatch, capsys
):
    costed = Shop(spark, repetitive_shop).costed
    original_draw = sampling._draw
    monkeypatch.setattr(
        sampling, "_draw", lambda df, *args: df.explain() or original_draw(df, *args)
    )
    sample_df = sample_sales(costed, 200).drop("supplier_clean", "category_clean")
    shuffles = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "Exchange hashpartitioning" in line
    ]
    assert shuffles and not any(
        "invoice_no" in line or "customer_id" in line for line in shuffles
    )
    assert sample_df.count() == 200 and set(collect_tuples(sample_df)) <= set(
        collect_tuples(costed.lines, *sample_df.columns)
    )


@pytest.mark.parametrize("large_groups", [10, 3000, 1_000_000])
def test_candidate_prefilter_does_not_change_sample(
    spark, repetitive_shop, monkeypatch, large_groups
):
    costed = Shop(spark, repetitive_shop).costed
    monkeypatch.setattr(sampling, "_LARGE_GROUPS", large_groups)
    sample_counts = Counter(collect_tuples(sample_sales(costed, 500)))
    monkeypatch.setattr(
        sampling, "_contenders", lambda df, *_: sampling._with_fingerprint(df)
    )
    assert (
        sample_counts == Counter(collect_tuples(sample_sales(costed, 500)))
        and sample_counts.total() == 500
    )


def test_saved_daily_order_sketches_reproduce_order_volume(spark, store, awkward_shop):
    estimates = collect_tuples(
        kpis.approx_order_volume(spark, awkward_shop, store.root)
    )
    saved_df = store.read("daily_order_sketches")
    assert saved_df.count() == Shop(spark, awkward_shop).daily_kpis.count()
    assert sorted(collect_tuples(sketches.approx_order_volume(saved_df))) == sorted(
        estimates
    )
