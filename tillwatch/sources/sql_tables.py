"""Register saved tables in the Spark SQL catalog."""

from __future__ import annotations

from collections.abc import Iterable

from tillwatch.sources.store import TableStore


def register_sql_tables(
    store: TableStore, table_names: Iterable[str], database: str | None = None
) -> None:
    """Register saved tables as session-scoped temporary views, replacing earlier registrations.

    If ``database`` is given, also register them as external tables in that database, visible to every session
    that shares the catalog. No data is copied in either case.
    """
    for table_name in table_names:
        store.read(table_name).createOrReplaceTempView(table_name)
        if database:
            _replace_external_table(store, table_name, f"{database}.{table_name}")


def _replace_external_table(
    store: TableStore, table_name: str, qualified_name: str
) -> None:
    catalog = store.spark.catalog
    if catalog.tableExists(qualified_name):
        # Dropping an external table preserves its data files; dropping a managed table would delete them.
        if catalog.getTable(qualified_name).tableType != "EXTERNAL":
            raise ValueError(
                f"{qualified_name} exists and is not an external table, so it is not replaced."
            )
        store.spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": qualified_name})
    file_format, options = store.reader_options(table_name)
    catalog.createTable(
        qualified_name,
        store.path(table_name),
        file_format,
        store.read(table_name).schema,
        **options,
    )
    if any(column.isPartition for column in catalog.listColumns(qualified_name)):
        catalog.recoverPartitions(qualified_name)
