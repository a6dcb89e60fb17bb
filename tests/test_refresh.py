from __future__ import annotations

import shutil
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tests.helpers import assert_same_rows, day, run_sql, collect_tuples, values
from tillwatch.cli import main
from tillwatch.operators import drift
from tillwatch.operators.alerts import KPI_ORDER, shop_incidents
from tillwatch.operators.sampling import SAMPLE_COLUMNS
from tillwatch.plans import stages
from tillwatch.plans.refresh import RefreshRunner, StageFailed
from tillwatch.plans.settings import SETTINGS_FILE_CONF_KEY, Settings
from tillwatch.plans.shop import Shop
from tillwatch.queries import all_queries, jobs
from tillwatch.queries.sql import statement
from tillwatch.sources.exports import DASHBOARD_EXPORTS
from tillwatch.sources.schemas import ALERT_REQUESTS, SHOP_SOURCES
from tillwatch.sources.store import TableStore


@pytest.fixture(scope="module")
def refreshed(spark, awkward_shop, tmp_path_factory):
    """Return a store with the output of a successful full refresh. Tests must treat it as read-only."""
    store = TableStore(spark, tmp_path_factory.mktemp("refreshed"))
    jobs.full_refresh(spark, awkward_shop, store.root)
    return store


@pytest.fixture
def copy(spark, refreshed, tmp_path):
    return TableStore(spark, shutil.copytree(refreshed.root, tmp_path / "copy"))


def test_alerts_include_all_detectors_in_report_order(refreshed, awkward_shop):
    alerts_df = refreshed.read(stages.ALERTS_TABLE)
    zscore_df = alerts_df.where(col("z_score").isNotNull()).drop("alert_no")
    assert_same_rows(zscore_df, run_sql(awkward_shop, statement("zscore_alerts"))[1])
    sorted_alerts = sorted(
        alerts_df.collect(),
        key=lambda a: (a.alert_date, a.severity == "High", KPI_ORDER.index(a.kpi)),
    )
    assert [row.alert_no for row in sorted_alerts] == list(
        range(1, len(sorted_alerts) + 1)
    )
    assert {row.kpi for row in sorted_alerts} == set(KPI_ORDER)


def test_report_and_previews_list_saved_alerts_and_causes_in_order(refreshed):
    alerts = sorted(
        refreshed.read(stages.ALERTS_TABLE).collect(), key=lambda alert: alert.alert_no
    )
    causes = sorted(
        refreshed.read(stages.CAUSES_TABLE).collect(),
        key=lambda cause: cause.cause_rank,
    )
    pairs = [
        a.asDict() | c.asDict()
        for a in alerts
        for c in causes
        if (a.alert_date, a.kpi) == (c.alert_date, c.kpi)
    ]
    expected = {
        stages.REPORT_TABLE: pairs,
        stages.ALERTS_PREVIEW: [alert.asDict() for alert in alerts[:20]],
        stages.CAUSES_PREVIEW: pairs[:25],
    }
    assert len(pairs) == len(causes) > 25
    for name, rows in expected.items():
        saved_df = refreshed.read(name)
        numbered_rows = [row | {"row_no": row_no} for row_no, row in enumerate(rows, 1)]
        assert_same_rows(
            saved_df,
            [
                tuple(row[column] for column in saved_df.columns)
                for row in numbered_rows
            ],
        )


def test_detect_and_explain_stages_log_previews(spark, copy, awkward_shop, caplog):
    with caplog.at_level("INFO", "tillwatch"):
        RefreshRunner(Shop(spark, awkward_shop), copy).run(["detect", "explain"])
    previews = [
        message.splitlines()
        for message in caplog.messages
        if message.startswith("The first")
    ]
    assert [len(rows) for _title, _header, *rows in previews] == [15, 12]


def test_preview_causes_saves_preview_of_requested_alerts(spark, store, small_shop):
    all_queries()["first_causes"](spark, small_shop, store.root)
    dates = sorted(
        row[0]
        for row in run_sql(
            small_shop, "SELECT DISTINCT alert_date, kpi FROM alert_requests"
        )[1]
    )
    assert collect_tuples(
        store.read("previews/first_alerts"), "row_no", "alert_date"
    ) == list(enumerate(dates[:20], 1))


def test_resume_restores_causes_overwritten_by_ad_hoc_explain(
    spark, refreshed, copy, awkward_shop
):
    shop = Shop(spark, awkward_shop)
    stages.explain(copy, requests=shop.alert_requests.limit(1))
    assert RefreshRunner(shop, copy).unfinished() == ("explain", "summary")
    jobs.resume_refresh(spark, awkward_shop, copy.root)
    assert_same_rows(
        copy.read(stages.CAUSES_TABLE), refreshed.read(stages.CAUSES_TABLE)
    )


def test_incident_ends_only_on_trading_day_without_alerts(spark):
    alert_rows = [
        (0, "MultiKPI_Anomaly", "High"),
        (0, "Profit", "Medium"),
        (2, "RefundRate", "Medium"),
    ]
    alert_rows.append((4, "Profit", "High"))
    alerts_df = spark.createDataFrame(
        [(day(offset), *rest) for offset, *rest in alert_rows], ALERT_REQUESTS.schema
    )
    daily_df = spark.createDataFrame(
        [(day(offset),) for offset in (0, 2, 3, 5)], "kpi_date date"
    )
    first_incident = (day(0), day(2), "Profit,RefundRate,MultiKPI_Anomaly")
    assert sorted(collect_tuples(shop_incidents(alerts_df, daily_df))) == [
        (day(0), 2, "Profit,MultiKPI_Anomaly", "High", *first_incident),
        (day(2), 1, "RefundRate", "Medium", *first_incident),
        (day(4), 1, "Profit", "High", day(4), day(4), "Profit"),
    ]


def test_exports_match_saved_tables(refreshed):
    for table, export in DASHBOARD_EXPORTS.items():
        assert Counter(collect_tuples(refreshed.read(export.folder))) == Counter(
            collect_tuples(refreshed.read(table))
        )


def test_export_after_refresh_does_not_duplicate_rows(
    spark, refreshed, copy, awkward_shop
):
    expected = [
        (
            export.name,
            *refreshed.read(table)
            .agg(count("*"), F.sum(export.control_column))
            .first(),
        )
        for table, export in DASHBOARD_EXPORTS.items()
    ]
    assert_same_rows(jobs.dashboard_export(spark, awkward_shop, copy.root), expected)


def test_publish_after_refresh_overwrites_both_tables(spark, copy, small_shop):
    shop = Shop(spark, small_shop)
    assert collect_tuples(jobs.publish_sql_tables(spark, small_shop, copy.root)) == [
        ("daily_kpis", shop.daily_kpis.count(), ",".join(shop.daily_kpis.columns)),
        ("sales_sample", shop.enriched.count(), ",".join(SAMPLE_COLUMNS)),
    ]


def test_refresh_reports_failed_stage_and_resumes_from_it(
    spark, refreshed, copy, awkward_shop, monkeypatch
):
    def fail_after_partial_write(store, settings):
        drift.zscore_alerts(store.read("daily_kpis"), [settings.profit]).write.parquet(
            store.path(stages.ALERTS_TABLE), mode="overwrite"
        )
        raise OSError("disk full")

    with monkeypatch.context() as patch, pytest.raises(
        StageFailed, match="'detect' failed: disk full"
    ):
        patch.setattr(stages, "detect", fail_after_partial_write)
        patch.setattr(
            stages, "explain", lambda *_: pytest.fail("ran after a failed stage")
        )
        RefreshRunner(Shop(spark, awkward_shop), copy).run(["explain", "detect"])

    original_files = copy.read("daily_kpis").inputFiles()
    report = jobs.resume_refresh(
        spark, "raw sources are not needed again", copy.root
    ).collect()
    assert {row.stage: row.reused for row in report} == {
        "clean": True,
        "kpis": True,
        "detect": False,
        "explain": False,
    }
    assert copy.read("daily_kpis").inputFiles() == original_files
    assert len(report) == 10
    for row in report:
        assert_same_rows(copy.read(row.table_name), refreshed.read(row.table_name))
        assert row.row_count == refreshed.read(row.table_name).count()


def test_rerunning_stage_marks_downstream_tables_stale(spark, copy, awkward_shop):
    runner = RefreshRunner(Shop(spark, awkward_shop), copy)
    assert runner.unfinished() == ()
    runner.run(["detect"])
    assert copy.has(stages.CAUSES_TABLE) and runner.unfinished() == (
        "explain",
        "summary",
    )


def test_refresh_with_csv_input_and_output_produces_same_causes(
    spark, store, small_shop, tmp_path
):
    csv_store = TableStore(spark, tmp_path / "raw", "csv")
    csv_store.write_all(
        {
            f"{source.name}.csv": Shop(spark, small_shop).raw(source)
            for source in SHOP_SOURCES
        }
    )
    assert (
        main(
            [
                "refresh",
                "--input",
                csv_store.root,
                "--output",
                store.root,
                "--format",
                "csv",
            ]
        )
        == 0
    )
    assert all(name.endswith(".csv") for name in store.read("daily_kpis").inputFiles())
    assert_same_rows(
        store.read(stages.CAUSES_TABLE), jobs.full_refresh(spark, small_shop)
    )


def test_invalid_source_is_rejected_before_any_table_is_overwritten(
    spark, copy, awkward_shop
):
    original_files = {
        name: set(copy.read(name).inputFiles()) for name in stages.CLEAN_TABLES
    }
    invalid_source = f"stock_counts={awkward_shop}/web_sessions.parquet"
    assert (
        main(
            [
                "refresh",
                "--input",
                awkward_shop,
                "--output",
                copy.root,
                "--source",
                invalid_source,
            ]
        )
        == 1
    )
    assert {
        name: set(copy.read(name).inputFiles()) for name in stages.CLEAN_TABLES
    } == original_files


def test_stage_with_missing_inputs_fails_with_clear_message(spark, store, caplog):
    assert main(["refresh", "--stage", "detect", "--output", store.root]) == 1
    assert "Stage 'detect' failed: Table daily_kpis is missing" in caplog.text


def test_cli_queries_saved_tables(spark, refreshed, store, awkward_shop, capsys):
    assert (
        main(
            [
                "sql",
                "top_return_skus",
                "--tables",
                refreshed.root,
                "--save",
                store.root,
                "--format",
                "csv",
            ]
        )
        == 0
    )
    assert_same_rows(
        store.read("top_return_skus"),
        run_sql(awkward_shop, statement("sql_top_return_skus"))[1],
    )
    assert (
        main(
            ["sql", "SELECT DISTINCT kpi FROM drift_alerts", "--tables", refreshed.root]
        )
        == 0
    )
    assert "MultiKPI_Anomaly" in capsys.readouterr().out


def test_cli_explains_alerts_from_file(spark, copy, tmp_path):
    requests_path = tmp_path / "requests.csv"
    requests_path.write_text(
        "Date,KPI,Severity\n2024-07-02,InventoryInconsistency,High\n"
    )
    assert main(["explain", str(requests_path), "--output", copy.root]) == 0
    assert values(
        copy.read(stages.CAUSES_TABLE).orderBy("cause_rank"), "probability"
    ) == [0.55, 0.3, 0.15]


def test_settings_file_applies_to_queries(spark, store, awkward_shop, tmp_path):
    settings_path = Path(tmp_path, "settings.toml")
    settings_path.write_text('[warehouses]\n" WH-North" = "WH-North"\n')
    command = ["query", "map_labels", "--input", awkward_shop, "--save", store.root]
    try:
        exit_code = main(["--settings", str(settings_path), *command])
    finally:
        spark.conf.unset(SETTINGS_FILE_CONF_KEY)
    labels = dict(
        collect_tuples(store.read("map_labels"), "warehouse", "warehouse_clean")
    )
    assert (exit_code, labels[" WH-North"], labels["Main"]) == (
        0,
        "WH-North",
        "WH-London",
    )


def test_settings_override_only_given_keys_and_reject_unknown_keys():
    settings = Settings.from_toml("cost_ratio = 0.6\n[profit]\nframe_rows = 28\n")
    assert (
        settings.cost_ratio,
        settings.profit.frame_rows,
        settings.profit.threshold,
    ) == (0.6, 28, 2.5)
    with pytest.raises(ValueError, match="treshold"):
        Settings.from_toml("[profit]\ntreshold = 3")


def test_cli_lists_all_queries(capsys):
    assert main(["list"]) == 0
    assert [
        line.split(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(all_queries())
