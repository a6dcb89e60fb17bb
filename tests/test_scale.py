"""Tests for the physical plan properties that let queries scale to large, skewed inputs."""

from __future__ import annotations

import re
from collections import defaultdict
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, when

from tests.helpers import (
    assert_same_rows,
    day,
    noon_on_day,
    make_source_df,
    run_sql,
    collect_tuples,
    values,
    write_source_tables,
)
from tillwatch.operators import (
    attribution,
    causes,
    costing,
    evidence,
    joins,
    lookback,
    segment_search,
)
from tillwatch.plans import stages
from tillwatch.plans.shop import Shop
from tillwatch.queries import all_queries
from tillwatch.queries.sql import statement
from tillwatch.sources import files, schemas
from tillwatch.sources.scratch import materialize

QUERIES = all_queries()


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_nodes(plan, name_pattern):
    return len(re.findall(rf"^\(\d+\) {name_pattern}\b", plan, re.MULTILINE))


def measure_shuffle_bytes(df):
    """Execute the DataFrame and return the total shuffle bytes written."""

    def sum_shuffle_bytes(node):
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_bytes(node.plan())
        node_bytes = (
            node.metrics().apply("shuffleBytesWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_bytes + sum(
            sum_shuffle_bytes(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_shuffle_bytes(df._jdf.queryExecution().executedPlan().executedPlan())


def get_pre_aggregation_nodes(df):
    """Return plan node descriptions, keyed by node name, from each invoice line scan up to its first aggregate."""
    descriptions = defaultdict(str)

    def outputs_unaggregated_lines(node):
        child_results = [
            outputs_unaggregated_lines(node.children().apply(i))
            for i in range(node.children().size())
        ]
        reads_lines = (
            any(child_results)
            or not child_results
            and "unit_price#" in node.output().toString()
        )
        if reads_lines:
            descriptions[node.nodeName()] += node.simpleString(100)
        return reads_lines and "Aggregate" not in node.nodeName()

    outputs_unaggregated_lines(df._jdf.queryExecution().sparkPlan())
    return descriptions


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("enrich_sales", 0),
        ("catalog_match_audit", 1),
        ("refund_reconciliation", 1),
        ("approx_price_quartiles", 1),
        ("approx_distinct_counts", 2),
        ("daily_sales", 2),
        ("sku_demand_alerts", 2),
        ("stock_gap_fill", 2),
        ("negative_stock_runs", 2),
        ("cusum_alerts", 2),
        ("weekday_profit_model", 2),
        ("sku_price_changes", 3),
        ("country_alerts", 3),
        ("profit_drops_after_refund_spikes", 3),
    ],
)
def test_large_queries_limit_shuffles_and_avoid_single_partition(
    spark, small_shop, plan_of, name, shuffles
):
    plan = plan_of(QUERIES[name](spark, small_shop))
    assert count_nodes(plan, "Exchange") <= shuffles
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoop|Python|Pandas", plan
    )


def test_scan_uses_column_pruning_and_predicate_pushdown(spark, small_shop, plan_of):
    plan = plan_of(QUERIES["sku_demand_alerts"](spark, small_shop))
    assert (
        "struct<stock_code:string,quantity:bigint,invoice_date:timestamp_ntz,unit_price:double>"
        in plan
    )
    assert "GreaterThan(quantity,0)" in plan


def test_top_products_use_pre_shuffle_limit_and_equi_join(spark, small_shop, plan_of):
    plan = plan_of(QUERIES["alert_return_skus"](spark, small_shop))
    assert "row_number(), 5, Partial" in plan and "NestedLoop" not in plan


def test_alert_lookback_pushes_down_date_range_and_prunes_partitions(
    spark, store, awkward_shop, plan_of
):
    sales_df = stages.save_clean_sales(Shop(spark, awkward_shop), store)
    alerts_df = spark.createDataFrame([(day(365),)], "alert_date date")
    plan = plan_of(
        lookback.near_alerts(
            sales_df, "sale_date", alerts_df, lookback.RECENT_AND_BASELINE_PERIOD
        )
    )
    assert (
        "GreaterThanOrEqual(sale_date,2024-12-10), LessThanOrEqual(sale_date,2024-12-31)"
        in plan
    )
    assert re.search(r"PartitionFilters: .*year_month#\d+ = 2024-12", plan)


def test_counting_orders_does_not_join_catalog(
    spark, awkward_shop, plan_of, no_broadcast
):
    shop = Shop(spark, awkward_shop)
    dates_df = shop.alert_requests.select("alert_date").distinct()
    assert "product_catalog" not in plan_of(
        evidence.order_volume_change(dates_df, shop.costed.lines)
    )


@pytest.mark.parametrize(
    "joined",
    [
        lambda shop: shop.enriched,
        lambda shop: shop.costed.totals(
            ["invoice_no"], "line_count", "net_units", "profit"
        ),
    ],
    ids=["enriched", "costed"],
)
def test_catalog_sort_merge_join_matches_broadcast_join(
    request, spark, awkward_shop, plan_of, joined
):
    broadcast_rows = collect_tuples(joined(Shop(spark, awkward_shop)))
    request.getfixturevalue("no_broadcast")
    sort_merge_df = joined(Shop(spark, awkward_shop))
    assert [
        count_nodes(plan_of(sort_merge_df), node)
        for node in ("SortMergeJoin", "Coalesce")
    ] == [1, 0]
    assert_same_rows(sort_merge_df, broadcast_rows)


@pytest.mark.parametrize(
    "name",
    [
        "daily_sales",
        "profit_alerts",
        "supplier_price_mix",
        "monthly_segment_kpis",
        "alert_return_skus",
    ],
)
def test_lines_are_aggregated_before_large_catalog_join(
    spark, awkward_shop, no_broadcast, name
):
    result_df = QUERIES[name](spark, awkward_shop)
    assert "SortMergeJoin" not in get_pre_aggregation_nodes(result_df)
    assert_same_rows(result_df, run_sql(awkward_shop, statement(name))[1])


def test_supplier_kpis_scan_and_join_lines_once_with_large_catalog(
    spark, awkward_shop, plan_of, no_broadcast
):
    result_df = Shop(spark, awkward_shop).supplier_weekly_kpis
    plan = plan_of(result_df)
    assert len(re.findall("ReadSchema: .*quantity", plan)) == 1
    assert count_nodes(plan, "(?:SortMergeJoin|ShuffledHashJoin)") == 1
    assert_same_rows(
        result_df, run_sql(awkward_shop, statement("supplier_weekly_kpis"))[1]
    )


def test_supplier_aggregates_are_not_shuffled_per_order(spark, tmp_path):
    def measure_supplier_shuffle(num_prices):
        lines = [
            {"invoice_no": str(i), "unit_price": 1 + i % num_prices / 100}
            for i in range(20_000)
        ]
        lines.append({"invoice_no": None})
        data_dir = write_source_tables(
            tmp_path / str(num_prices), invoice_lines=lines, product_catalog=[{}]
        )
        expected = run_sql(data_dir, statement("supplier_weekly_kpis"))[1]
        assert_same_rows(Shop(spark, data_dir).supplier_weekly_kpis, expected)
        return measure_shuffle_bytes(Shop(spark, data_dir).supplier_weekly_kpis)

    assert (
        0
        < measure_supplier_shuffle(num_prices=20_000)
        < 1.1 * measure_supplier_shuffle(num_prices=1)
    )


def test_large_catalog_join_does_not_shuffle_derived_columns(
    spark, awkward_shop, plan_of, no_broadcast
):
    plan = plan_of(Shop(spark, awkward_shop).supplier_weekly_kpis)
    shuffles = re.findall(r"^\(\d+\) Exchange\nInput .*", plan, re.MULTILINE)
    (columns,) = [
        set(re.findall(r"(\w+)#", text))
        for text in shuffles
        if "invoice_no" in text and "_salt" in text
    ]
    assert columns == {
        "stock_code",
        "_salt",
        "year_week",
        "invoice_no",
        "quantity",
        "unit_price",
    }


def test_refresh_with_large_catalog_detects_hot_keys_once(
    spark, store, awkward_shop, request, monkeypatch
):
    expected_sample = collect_tuples(QUERIES["sales_sample"](spark, awkward_shop))
    calls = []
    original_hot_keys = joins.hot_keys
    request.getfixturevalue("no_broadcast")
    for module in (joins, costing):
        monkeypatch.setattr(
            module,
            "hot_keys",
            lambda *args: calls.append(args) or original_hot_keys(*args),
        )
    QUERIES["full_refresh"](spark, awkward_shop, store.root)
    assert len(calls) == 1
    assert_same_rows(store.read("sales_sample"), expected_sample)
    for name in ("daily_kpis", "supplier_weekly_kpis"):
        assert_same_rows(store.read(name), run_sql(awkward_shop, statement(name))[1])


def test_evidence_with_large_catalog_reads_only_alert_month_partitions(
    spark, store, awkward_shop, no_broadcast
):
    shop = Shop(spark, awkward_shop)
    costed = costing.CostedSales(stages.save_clean_sales(shop, store), shop.catalog)
    for path in Path(store.path("sales_clean")).glob("year_month=2024-0*/*.parquet"):
        path.write_bytes(
            b"Damaged for the test, so that any read of another month fails."
        )
    alerts_df = spark.createDataFrame(
        [(day(365), "Profit", "High")], schemas.ALERT_REQUESTS.schema
    )
    assert causes.explain_profit(alerts_df, costed, shop.returns_clean).count() > 0
    with pytest.raises(Py4JJavaError):
        costed.lines.count()


@pytest.mark.parametrize(
    "name", ["cause_segment_search", "profit_drill_down", "monthly_segment_kpis"]
)
def test_lines_are_aggregated_before_fan_out_by_alert_or_dimension(
    spark, awkward_shop, monkeypatch, name
):
    captured_dfs = []
    for module in (attribution, segment_search):
        monkeypatch.setattr(
            module, "materialize", lambda df: captured_dfs.append(df) or materialize(df)
        )
    captured_dfs.append(QUERIES[name](spark, awkward_shop))
    nodes = [
        node for df in captured_dfs for node in get_pre_aggregation_nodes(df).items()
    ]
    assert nodes and not [
        kind
        for kind, text in nodes
        if kind == "Generate" or "Join" in kind and "kpi_date" in text
    ]


def test_orders_and_customers_are_not_shuffled_per_segment(spark, tmp_path, plan_of):
    lines = [
        {
            "invoice_no": invoice,
            "customer_id": customer,
            "stock_code": code,
            "country": country,
        }
        for invoice, customer, code, country in [
            ("1", "7", "A", "Vestria"),
            ("1", "8", "B", None),
            ("2", "8", "A", "(none)"),
            (None, None, "C", "Kessland"),
        ]
    ]
    catalog = [{}, {"supplier": "Alder"}, {"stock_code": "B", "category": "Toys"}]
    data_dir = write_source_tables(
        tmp_path,
        invoice_lines=[*lines * 2, {"invoice_date": noon_on_day(40)}],
        product_catalog=catalog,
    )
    result_df = QUERIES["monthly_segment_kpis"](spark, data_dir)
    segment_shuffles = re.findall(r"hashpartitioning\(.*segment#.*", plan_of(result_df))
    assert segment_shuffles and not re.search(
        "invoice_no|customer_id", "".join(segment_shuffles)
    )
    assert_same_rows(result_df, run_sql(data_dir, statement("monthly_segment_kpis"))[1])


def test_unsorted_input_is_written_as_one_file_per_partition(spark, store, tmp_path):
    lines_df = make_source_df(
        spark,
        schemas.INVOICE_LINES,
        [{"invoice_date": noon_on_day(i % 600)} for i in range(6000)],
    )
    lines_df.repartition(16).write.parquet(
        str(tmp_path / "raw" / "invoice_lines.parquet")
    )
    saved_df = stages.save_clean_sales(Shop(spark, tmp_path / "raw"), store)
    assert (
        len(saved_df.inputFiles()) == 20
        and store.properties("sales_clean")["rows_read"] == saved_df.count() == 6000
    )


def test_skewed_join_key_is_salted_across_partitions(spark):
    session = spark.newSession()
    for name, value in {
        "autoBroadcastJoinThreshold": -1,
        "adaptive.enabled": False,
        "shuffle.partitions": 40,
    }.items():
        session.conf.set(f"spark.sql.{name}", value)
    facts_df = session.range(300_000).withColumn(
        "key", when(col("id") % 3 == 0, 0).otherwise(col("id") % 5000)
    )
    lookup_df = session.range(4000).select(
        col("id").alias("key"), (col("id") * 2).alias("twice")
    )
    joined_df = joins.left_join_lookup(facts_df, lookup_df, "key", spread_by=["id"])
    partition_sizes = values(
        joined_df.groupBy(spark_partition_id()).agg(
            count("*").alias("rows"), F.max("twice")
        ),
        "rows",
    )
    assert sum(partition_sizes) == 300_000 and max(partition_sizes) < 300_000 / 8
    assert joined_df.where(
        ~col("twice").eqNullSafe(when(col("key") < 4000, col("key") * 2))
    ).isEmpty()


def test_aqe_skew_join_splits_partition_of_identical_rows(spark, plan_of):
    session = spark.newSession()
    aqe_overrides = {
        "skewJoin.skewedPartitionThresholdInBytes": "1k",
        "advisoryPartitionSizeInBytes": "1k",
    }
    for name, value in aqe_overrides.items():
        session.conf.set(f"spark.sql.adaptive.{name}", value)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 400)
    facts_df = session.range(300_000).select(
        when(col("id") % 3 == 0, col("id")).otherwise(1).alias("key")
    )
    joined_df = joins.left_join_lookup(
        facts_df, session.range(9).toDF("key"), "key", spread_by=["key"]
    )
    assert len(joined_df.toArrow()) == 300_000
    assert "SortMergeJoin(skew=true)" in plan_of(joined_df)


def test_materialize_checkpoints_to_shared_directory(spark):
    def list_checkpoints():
        return set(
            files.glob(
                spark, files.join(spark.sparkContext.getCheckpointDir(), "rdd-*")
            )
        )

    materialize(spark.range(1))
    existing_checkpoints = list_checkpoints()
    materialized_df = materialize(spark.range(5))
    assert (
        len(list_checkpoints() - existing_checkpoints) == 1
        and materialized_df.count() == 5
    )
