"""Mappings that standardize label variants to canonical values."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from tillwatch.functions.text import title_case


@dataclass(frozen=True, eq=False)
class LabelMap:
    """Exact, case-sensitive replacements and a default label for nulls."""

    replacements: Mapping[str, str]
    missing: str

    def extended(self, extra_replacements: Mapping[str, str]) -> LabelMap:
        """Return a copy of this mapping with additional replacements."""
        return replace(self, replacements={**self.replacements, **extra_replacements})


# Known label variants in the source systems, mapped to their canonical values.
SUPPLIERS = LabelMap(
    {
        "ACME SUPPLIES": "Acme Supplies Ltd",
        "acme-supplies": "Acme Supplies Ltd",
        "Global Trade Co.": "GlobalTrade Co",
        "PACIFIC IMPORTERS LLC": "Pacific Importers",
        "Euro Parts": "EuroParts GmbH",
        "Unknown Vendor": "UNKNOWN",
    },
    missing="UNKNOWN",
)
CATEGORIES = LabelMap(
    {"home decor": "Home Decor", "LIGHTING": "Lighting", "Unknown": "Other"},
    missing="Other",
)
WAREHOUSES = LabelMap(
    {
        "WH-London ": "WH-London",
        "WH_London": "WH-London",
        "Main": "WH-London",
        "Warehouse North": "WH-North",
    },
    missing="UNKNOWN",
)
CHANNELS = LabelMap({"organic": "Organic", "PAID": "Paid Search"}, missing="Unknown")
RETURN_REASONS = LabelMap(
    {"damaged": "Damaged", "WRONG ITEM": "Wrong Item"}, missing="Unspecified"
)


def map_labels(
    rows: DataFrame, column: str, output: str, labels: LabelMap
) -> DataFrame:
    """Add ``output`` with the canonical label for ``column``. Unmapped labels pass through unchanged."""
    label = col(column)
    standardized = when(label.isNull(), labels.missing)
    for variant, canonical in labels.replacements.items():
        standardized = standardized.when(label == variant, canonical)
    return rows.withColumn(output, standardized.otherwise(label))


def title_case_labels(
    rows: DataFrame, column: str, output: str, missing: str = "Unknown"
) -> DataFrame:
    """Add ``output`` with ``column`` in title case, to standardize labels that differ only in case."""
    return rows.withColumn(output, coalesce(title_case(column), lit(missing)))
