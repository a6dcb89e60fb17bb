"""Source ingestion, cleaning and validation queries."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tillwatch.operators import quality, validation
from tillwatch.operators.reshape import stack_tables
from tillwatch.plans import stages
from tillwatch.plans.shop import Shop
from tillwatch.session import run_concurrently
from tillwatch.sources import schemas
from tillwatch.sources.csv_text import SALES_FIELDS, is_sales_record, parse_sales_lines
from tillwatch.sources.store import TableStore

_AUDITED_TABLES = ("sales_clean", "catalog", "inventory_clean", "returns_clean")


def ingest_sales_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the outlet's CSV into a typed table, quarantine malformed rows, and return accepted and rejected rows."""
    lines = Shop(spark, data_dir).raw(schemas.INVOICE_CSV).where(is_sales_record())
    parsed = parse_sales_lines(lines).withColumn(
        "raw_line", when(~col("accepted"), col("raw_line"))
    )
    records = TableStore(spark).write("parsed_lines", parsed)
    accepted, rejected = (
        TableStore(spark, output_dir)
        .write_all(
            {
                "outlet_sales": records.where("accepted").select(
                    "record_id", "accepted", *SALES_FIELDS
                ),
                "outlet_sales_quarantine": records.where("NOT accepted").drop(
                    *SALES_FIELDS
                ),
            }
        )
        .values()
    )
    return accepted.unionByName(
        rejected.select("record_id", "accepted"), allowMissingColumns=True
    )


def clean_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the valid invoice lines with standardised text, return flags, amounts and calendar columns."""
    return stages.save_clean_sales(Shop(spark, data_dir), TableStore(spark, output_dir))


def clean_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the catalog with standardised suppliers and categories, corrected costs and imputed lead times."""
    return TableStore(spark, output_dir).write(
        "products_clean", Shop(spark, data_dir).products_clean
    )


def clean_inventory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the stock counts with standardised warehouse names and flags for negative or missing quantities."""
    return TableStore(spark, output_dir).write(
        "inventory_clean", Shop(spark, data_dir).inventory_clean
    )


def clean_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the daily web traffic with counts cast to numbers, missing counts imputed and labels standardised."""
    return TableStore(spark, output_dir).write(
        "sessions_clean", Shop(spark, data_dir).sessions_clean
    )


def clean_returns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the refund records with standardised codes and reasons, and their booking date."""
    return TableStore(spark, output_dir).write(
        "returns_clean", Shop(spark, data_dir).returns_clean
    )


def data_quality_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the stakeholder summary of the cleaned sales, stock counts, suppliers and return reasons."""
    report = quality.data_quality_report(
        *Shop(spark, data_dir).tables(*_AUDITED_TABLES)
    )
    return TableStore(spark, output_dir).write(stages.QUALITY_TABLE, report)


def validate_sources(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine copies of the raw rows that cleaning would drop, null out or double-count, and return their counts."""
    shop = Shop(spark, data_dir)
    sources = {source.name: shop.raw(source) for source in schemas.SHOP_SOURCES}
    store = TableStore(spark, output_dir)

    def quarantine_invalid_rows(name: str) -> DataFrame:
        return store.write(
            f"quarantine/source_table={name}",
            validation.find_invalid_rows(name, sources[name]),
        )

    saved = run_concurrently(
        spark, *[partial(quarantine_invalid_rows, name) for name in sources]
    )
    quarantine_df = stack_tables(dict(zip(sources, saved)), "source_table")
    return validation.validation_summary(sources, quarantine_df)


def catalog_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report SKUs that are missing from the catalog, duplicated in it or never sold, with their revenue."""
    shop = Shop(spark, data_dir)
    return quality.catalog_match_audit(shop.sales_clean, shop.catalog)


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate labels that remain after cleaning, as candidates for the label mappings."""
    sales, catalog, inventory, returns = Shop(spark, data_dir).tables(*_AUDITED_TABLES)
    return quality.label_variants(
        {
            "country": sales,
            "supplier_clean": catalog,
            "category_clean": catalog,
            "warehouse_clean": inventory,
            "return_reason_clean": returns,
        }
    )
