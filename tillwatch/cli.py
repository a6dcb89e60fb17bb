"""Command-line interface for ``tillwatch``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tillwatch.plans import sql_reports, stages
from tillwatch.plans.file_loads import SalesFileLoader
from tillwatch.plans.incremental import DailyKpiTable
from tillwatch.plans.refresh import STAGES, RefreshRunner, StageFailed
from tillwatch.plans.settings import SETTINGS_FILE_CONF_KEY, Settings
from tillwatch.plans.shop import Shop
from tillwatch.queries import all_queries
from tillwatch.session import build_session
from tillwatch.sources import files, schemas
from tillwatch.sources.raw import read_source
from tillwatch.sources.store import MissingTableError, TableStore
from tillwatch.streaming import notices, sales, stock
from tillwatch.streaming.feeds import read_file_stream

log = logging.getLogger("tillwatch")

FORMATS = ("parquet", "csv")
STREAMS = (
    "clean_sales",
    "daily_sales",
    "refund_rates",
    "warehouse_alerts",
    "current_stock",
    "notices",
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code: 0 on success, 1 on failure."""
    options = _build_parser().parse_args(argv)
    if options.run is _list_queries:
        _list_queries()
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    config = dict(options.conf) | (
        {SETTINGS_FILE_CONF_KEY: options.settings} if options.settings else {}
    )
    spark = build_session(options.master, config)
    try:
        options.run(spark, options)
    except (
        StageFailed,
        MissingTableError,
        OSError,
        ValueError,
        PySparkException,
    ) as error:
        log.error("%s", error, exc_info=options.traceback)
        return 1
    return 0


def _list_queries() -> None:
    for name, query in all_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _run_refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    runner = RefreshRunner(
        _load_shop(spark, options), TableStore(spark, options.output, options.format)
    )
    if options.resume:
        runner.resume().show(truncate=False)
    else:
        runner.run(options.stage or STAGES)


def _run_explain(spark: SparkSession, options: argparse.Namespace) -> None:
    requests_df = read_source(spark, options.alerts, schemas.ALERT_REQUESTS)
    stages.explain(
        TableStore(spark, options.output), Settings.of(spark), requests_df
    ).show(truncate=False)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    query = all_queries()[options.name]
    if options.output and "output_dir" not in inspect.signature(query).parameters:
        raise ValueError(
            f"{options.name} saves no tables of its own; use --save to keep its result."
        )
    paths = [options.input, options.output] if options.output else [options.input]
    _show_or_save(query(spark, *paths), options.name, options)


def _run_sql(spark: SparkSession, options: argparse.Namespace) -> None:
    sql_reports.publish_saved_tables(
        TableStore(spark, options.tables), Settings.of(spark), options.database
    )
    name = (
        options.statement if options.statement in sql_reports.REPORTS else "sql_result"
    )
    _show_or_save(
        spark.sql(sql_reports.REPORTS.get(name, options.statement)), name, options
    )


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    loader = SalesFileLoader(TableStore(spark, options.output))
    loader.load(options.folder)
    loader.account().orderBy("file_name").show(truncate=False)


def _apply_delivery(spark: SparkSession, options: argparse.Namespace) -> None:
    shop = _load_shop(spark, options)
    table = DailyKpiTable(
        TableStore(spark, options.output),
        shop.catalog,
        shop.sessions_clean,
        shop.settings,
    )
    table.apply(options.number, shop.sales_clean, shop.returns_clean)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    shop = _load_shop(spark, options)
    store = TableStore(spark, options.output)
    interval = options.every

    def read_stream(source: schemas.Source) -> DataFrame:
        return read_file_stream(
            spark,
            files.join(options.landing, source.name),
            source,
            options.files_per_batch,
        )

    match options.name:
        case "clean_sales":
            query = sales.start_clean_sales(
                read_stream(schemas.INVOICE_LINES), store, interval
            )
        case "daily_sales":
            sales_df = read_stream(schemas.INVOICE_LINES)
            query = sales.start_daily_sales(
                sales_df, shop.catalog, store, shop.settings, interval
            )
        case "refund_rates":
            sales_df = read_stream(schemas.INVOICE_LINES)
            refunds_df = read_stream(schemas.RETURN_LINES)
            query = sales.start_refund_rates(
                sales_df, refunds_df, shop.catalog, store, shop.settings, interval
            )
        case "warehouse_alerts":
            query = stock.start_warehouse_alerts(
                read_stream(schemas.STOCK_COUNTS), store, shop.settings, interval
            )
        case "current_stock":
            query = stock.start_current_stock(
                read_stream(schemas.STOCK_COUNTS), store, shop.settings, interval
            )
        case _:
            evidence = (shop.costed, shop.returns_clean, shop.daily_conversion)
            query = notices.start_high_alert_notifications(
                read_stream(schemas.ALERT_REQUESTS), *evidence, store, interval
            )
    query.awaitTermination()


def _load_shop(spark: SparkSession, options: argparse.Namespace) -> Shop:
    return Shop(spark, options.input, locations=dict(options.source))


def _show_or_save(df: DataFrame, table_name: str, options: argparse.Namespace) -> None:
    if options.save:
        TableStore(df.sparkSession, options.save).write(table_name, df, options.format)
    else:
        df.show(options.rows, truncate=False)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, _, value = text.partition("=")
    if not value:
        raise argparse.ArgumentTypeError("expected a name, '=' and a value")
    return key, value


def _parse_source_location(text: str) -> tuple[str, str]:
    name, path = _parse_key_value(text)
    valid_names = [source.name for source in schemas.SHOP_SOURCES]
    if name not in valid_names:
        raise argparse.ArgumentTypeError(
            f"the source must be one of {', '.join(valid_names)}"
        )
    return name, path


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillwatch", description="Retail KPI drift detection on Spark."
    )
    parser.add_argument(
        "--master",
        help="Spark master URL, such as local[8]; leave out under spark-submit",
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_key_value,
        metavar="NAME=VALUE",
        help="a Spark setting, which wins over those that tillwatch makes",
    )
    parser.add_argument(
        "--settings", help="TOML file with label dictionaries and detector limits"
    )
    parser.add_argument(
        "--traceback", action="store_true", help="show where a failure happened"
    )
    commands = parser.add_subparsers(required=True)

    job_args = argparse.ArgumentParser(add_help=False)
    job_args.add_argument("--input", default=".", help="folder of the raw sources")
    job_args.add_argument("--output", required=True, help="folder of the saved tables")
    job_args.add_argument(
        "--source",
        action="append",
        default=[],
        type=_parse_source_location,
        metavar="NAME=PATH",
        help="read one source from another place or file name",
    )

    result_args = argparse.ArgumentParser(add_help=False)
    result_args.add_argument(
        "--save",
        metavar="FOLDER",
        help="save the whole result instead of printing its start",
    )
    result_args.add_argument("--format", choices=FORMATS, default="parquet")
    result_args.add_argument(
        "--rows", type=int, default=20, help="how many rows to print"
    )

    refresh = commands.add_parser(
        "refresh",
        parents=[job_args],
        help="clean, build KPIs, detect, explain, summarise",
    )
    refresh.add_argument(
        "--format",
        choices=FORMATS,
        default="parquet",
        help="format of the saved tables",
    )
    stage_group = refresh.add_mutually_exclusive_group()
    stage_group.add_argument(
        "--stage",
        action="append",
        choices=STAGES,
        help="run only this stage; can be repeated",
    )
    stage_group.add_argument(
        "--resume",
        action="store_true",
        help="run only the stages that have not finished",
    )
    refresh.set_defaults(run=_run_refresh)

    explain = commands.add_parser(
        "explain", help="rank causes for a given alerts table from the saved tables"
    )
    explain.add_argument(
        "alerts", help="Parquet or CSV table with alert_date, kpi and severity"
    )
    explain.add_argument("--output", required=True, help="folder of the saved tables")
    explain.set_defaults(run=_run_explain)

    commands.add_parser("list", help="list the ready-made queries").set_defaults(
        run=_list_queries
    )

    query = commands.add_parser(
        "query", parents=[result_args], help="run a ready-made query on the raw sources"
    )
    query.add_argument("name", choices=all_queries(), metavar="NAME")
    query.add_argument("--input", default=".", help="folder of the raw sources")
    query.add_argument(
        "--output", help="folder for the tables of a query that saves some"
    )
    query.set_defaults(run=_run_query)

    sql = commands.add_parser(
        "sql", parents=[result_args], help="query the saved tables"
    )
    sql.add_argument(
        "statement", help=f"Spark SQL, or one of {', '.join(sql_reports.REPORTS)}"
    )
    sql.add_argument("--tables", required=True, help="folder of the saved tables")
    sql.add_argument(
        "--database", help="also register them as external tables of this database"
    )
    sql.set_defaults(run=_run_sql)

    load = commands.add_parser(
        "load", help="add the new CSV sales files of a folder to a clean table"
    )
    load.add_argument("folder", help="folder of the CSV files")
    load.add_argument("--output", required=True, help="folder of the saved tables")
    load.set_defaults(run=_load)

    deliver = commands.add_parser(
        "deliver",
        parents=[job_args],
        help="add new sales and refunds to the daily KPIs",
    )
    deliver.add_argument(
        "number", type=int, help="the delivery's number, counting from 1"
    )
    deliver.set_defaults(run=_apply_delivery)

    stream = commands.add_parser(
        "stream",
        parents=[job_args],
        help="keep a live table current from arriving files",
    )
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--landing",
        required=True,
        help="folder with one subfolder of Parquet files per source",
    )
    stream.add_argument(
        "--every",
        help="trigger interval, such as '5 minutes'; by default stop when caught up",
    )
    stream.add_argument("--files-per-batch", type=int)
    stream.set_defaults(run=_stream)
    return parser
