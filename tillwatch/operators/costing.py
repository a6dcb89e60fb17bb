"""Sales aggregations that need costs, suppliers or categories from the product catalog.

Cost is linear in a product's units and revenue, so when the catalog is too large to broadcast, lines are
pre-aggregated by group and stock code before the join. This avoids skew by reducing hot keys to one row per group.
Distinct counts by supplier or category cannot be pre-aggregated, so they use one line-level join with hot keys salted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cache, cached_property, partial
from typing import Any

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
)

from tillwatch.functions.aggregates import stable_sum, whole_sum
from tillwatch.operators.cleaning import COST_RATIO, line_amounts
from tillwatch.operators.joins import fits_broadcast, hot_keys, salted_left_join
from tillwatch.sources.scratch import materialize

PRODUCT_LABELS = ("supplier_clean", "category_clean")

# Maps each distinct-count measure to the column it counts.
DISTINCT_COUNTS = {"orders": "invoice_no", "unique_customers": "customer_id"}

# An invoice that spans multiple dates or customers has one row per combination.
INVOICE_GRAIN = ("sale_date", *DISTINCT_COUNTS.values())

# Expressions for each additive measure, evaluated per cleaned sales line.
_MONEY_MEASURES = {
    "gross_revenue": lambda: col("line_revenue_abs"),
    "net_revenue": lambda: col("line_revenue"),
    "price_total": lambda: col("unit_price"),
}
_COUNT_MEASURES = {
    "line_count": lambda: lit(1),
    "units_sold": lambda: greatest("quantity", lit(0)),
    "return_units": lambda: -least("quantity", lit(0)),
    "return_rows": lambda: col("is_return").cast("int"),
}
_ADDITIVE_MEASURES = _MONEY_MEASURES | _COUNT_MEASURES

_DERIVED_MEASURES = {
    "total_cost": lambda: stable_sum("total_cost"),
    "profit": lambda: stable_sum("net_revenue") - stable_sum("total_cost"),
    "net_units": lambda: whole_sum("units_sold") - whole_sum("return_units"),
    "avg_unit_price": lambda: stable_sum("price_total") / F.sum("line_count"),
}


def sales_measures(*names: str) -> list[Column]:
    """Return the named aggregates over cleaned sales lines, defined once to keep all tables consistent.

    Gross revenue counts returns as positive, orders include credit notes, and distinct counts are exact.
    """
    return [
        _sum_measure(
            name, _ADDITIVE_MEASURES[name]() if name in _ADDITIVE_MEASURES else None
        )
        for name in names
    ]


def rollup_measures(*names: str) -> list[Column]:
    """Return the named aggregates, including cost-based ones, over rows that already have the additive measures."""
    return [
        (
            _DERIVED_MEASURES[name]().alias(name)
            if name in _DERIVED_MEASURES
            else _sum_measure(name, name)
        )
        for name in names
    ]


@dataclass
class CostedSales:
    """Cleaned sales lines and the product catalog, with the join deferred as long as possible.

    Totals match ``kpis.enrich_sales``, so a stock code that appears twice in the catalog counts twice. A ``grain``
    may include sales line columns and ``PRODUCT_LABELS``. Hot keys are detected only for joins at a finer grain
    than date and label, and the result is cached and shared with all instances derived from this one.
    """

    lines: DataFrame
    products: DataFrame
    cost_ratio: float = COST_RATIO
    hot_codes: Callable[[], DataFrame] | None = None

    def __post_init__(self) -> None:
        self.hot_codes = self.hot_codes or cache(
            partial(hot_keys, self.lines, "stock_code")
        )

    def where(self, condition: Column | str) -> CostedSales:
        """Filter the sales lines by a condition."""
        return replace(self, lines=self.lines.where(condition))

    def transform(self, step: Callable[..., DataFrame], *args: Any) -> CostedSales:
        """Apply a filtering or normalization step to the sales lines."""
        return replace(self, lines=step(self.lines, *args))

    def daily(self, keys: Sequence[str], *measures: str) -> DataFrame:
        """Aggregate the measures by ``keys`` and ``kpi_date``, excluding lines with a null date."""
        dated_sales = self.where(col("sale_date").isNotNull())
        return dated_sales.totals([*keys, "sale_date"], *measures).withColumnRenamed(
            "sale_date", "kpi_date"
        )

    def totals(self, grain: Sequence[str], *measures: str) -> DataFrame:
        """Aggregate the measures by ``grain``."""
        distinct_measures = [name for name in measures if name in DISTINCT_COUNTS]
        id_columns = [DISTINCT_COUNTS[name] for name in distinct_measures]
        distinct_columns = [*grain, *id_columns]
        if distinct_measures and not set(PRODUCT_LABELS).isdisjoint(grain):
            # Distinct counts by label need a line-level catalog join, so reuse that join for the sums.
            lines = (
                self.cells(grain)
                if self._is_small
                else self._shuffled_lines(distinct_columns)
            )
            return (
                _split_measures_and_ids(lines, grain, id_columns)
                .groupBy(*grain)
                .agg(*rollup_measures(*measures))
            )
        if self._is_small or not distinct_measures:
            return self.cells(grain).groupBy(*grain).agg(*rollup_measures(*measures))
        join_key = struct(*grain).alias("group")
        sums = self.totals(
            grain, *[name for name in measures if name not in distinct_measures]
        )
        counts = (
            self.combinations(distinct_columns)
            .groupBy(*grain)
            .agg(*sales_measures(*distinct_measures))
        )
        return (
            sums.select(join_key, "*")
            .join(counts.select(join_key, *distinct_measures), "group")
            .select(*grain, *measures)
        )

    def cells(self, grain: Sequence[str] = ()) -> DataFrame:
        """Return rows with the grain, additive measures and ``total_cost``, pre-aggregated if the catalog is large."""
        catalog = self._costs(grain)
        if self._is_small:
            joined = _with_additive_measures(self.lines).join(
                broadcast(catalog), "stock_code", "left"
            )
        else:
            aggregated = self.lines.groupBy(*_line_columns(grain)).agg(
                *sales_measures(*_ADDITIVE_MEASURES)
            )
            # Dates, countries and labels yield few groups per stock code. Invoices yield one per sale, so skew remains.
            if "invoice_no" in grain:
                joined = self.look_up(aggregated, catalog, "invoice_no")
            else:
                joined = aggregated.join(catalog, "stock_code", "left")
        return self._with_cost(joined)

    def combinations(self, columns: Sequence[str]) -> DataFrame:
        """Return the distinct combinations of the given sales line columns and product labels."""
        return self.labelled(columns).distinct()

    def labelled(self, columns: Sequence[str]) -> DataFrame:
        """Return :meth:`combinations` without the final deduplication, for callers that tolerate duplicates."""
        if set(PRODUCT_LABELS).isdisjoint(columns):
            return self.lines.select(*columns)
        line_columns = _line_columns(columns)
        lines = (
            self.lines.select(*line_columns)
            if self._is_small
            else self.lines.select(*line_columns).distinct()
        )
        return self.look_up(lines, self._listed(columns).count(), *line_columns).select(
            *columns
        )

    def look_up(self, rows: DataFrame, lookup: DataFrame, *spread_by: str) -> DataFrame:
        """Left-join a catalog lookup to sales rows, broadcasting it if small and salting hot keys otherwise."""
        if self._is_small:
            return rows.join(broadcast(lookup), "stock_code", "left")
        return salted_left_join(rows, lookup, "stock_code", spread_by, self.hot_codes())

    @cached_property
    def _is_small(self) -> bool:
        lookup_columns = [
            name
            for name in self.products.columns
            if name in ("stock_code", "cost_price", *PRODUCT_LABELS)
        ]
        return fits_broadcast(self.products.select(*lookup_columns))

    def _shuffled_lines(self, columns: Sequence[str]) -> DataFrame:
        """Shuffle-join lines to a large catalog, adding additive measures, cost and the labels in ``columns``."""
        joined = self.look_up(
            self.lines,
            self._costs(columns).hint("shuffle_hash"),
            *_line_columns(columns),
        )
        # Recompute amounts from quantity and price after the join to keep them out of the shuffle.
        return self._with_cost(_with_additive_measures(line_amounts(joined)))

    def _costs(self, grain: Sequence[str]) -> DataFrame:
        return self._listed(grain, "cost_price").agg(
            count("*").alias("listings"),
            count("cost_price").alias("known_costs"),
            stable_sum("cost_price").alias("known_cost_total"),
        )

    def _with_cost(self, joined: DataFrame) -> DataFrame:
        """Multiply the additive measures by the stock code's number of catalog listings, and add ``total_cost``."""
        listing_count = coalesce("listings", lit(1))
        known_cost = (col("units_sold") + col("return_units")) * coalesce(
            "known_cost_total", lit(0.0)
        )
        estimated_cost = (
            (listing_count - coalesce("known_costs", lit(0)))
            * col("gross_revenue")
            * self.cost_ratio
        )
        return joined.withColumns(
            {name: col(name) * listing_count for name in _ADDITIVE_MEASURES}
            | {"total_cost": known_cost + estimated_cost}
        )

    def _listed(self, grain: Sequence[str], *value_columns: str) -> GroupedData:
        """Group the catalog by stock code and requested labels, so duplicate listings do not cause join fan-out."""
        group_columns = [
            "stock_code",
            *[name for name in grain if name in PRODUCT_LABELS],
        ]
        products = self.products.select(*group_columns, *value_columns)
        # A catalog small enough to broadcast can be aggregated in one partition without a shuffle.
        return (products.coalesce(1) if self._is_small else products).groupBy(
            *group_columns
        )


@dataclass(kw_only=True)
class InvoicedSales(CostedSales):
    """Costed sales with a per-invoice ``line_count`` table, read instead of lines for sampling and distinct counts."""

    invoices: DataFrame

    def where(self, condition: Column | str) -> InvoicedSales:
        """Filter both invoices and lines by a condition on the ``INVOICE_GRAIN`` columns."""
        return replace(
            super().where(condition), invoices=self.invoices.where(condition)
        )

    def transform(self, step: Callable[..., DataFrame], *args: Any) -> CostedSales:
        """Apply a step to the sales lines and discard the invoice table, which would be stale."""
        return self._plain(self.lines).transform(step, *args)

    def labelled(self, columns: Sequence[str]) -> DataFrame:
        """Return each combination at least once, reading from the invoice table if it has all the columns."""
        return self._plain(
            self.invoices if set(columns) <= set(INVOICE_GRAIN) else self.lines
        ).labelled(columns)

    def _plain(self, rows: DataFrame) -> CostedSales:
        return CostedSales(rows, self.products, self.cost_ratio, self.hot_codes)


def with_invoice_line_counts(costed: CostedSales) -> InvoicedSales:
    """Materialize per-invoice line counts, unless they are already present."""
    if isinstance(costed, InvoicedSales):
        return costed
    invoices = materialize(
        costed.lines.groupBy(*INVOICE_GRAIN).agg(count("*").alias("line_count"))
    )
    return InvoicedSales(
        costed.lines,
        costed.products,
        costed.cost_ratio,
        costed.hot_codes,
        invoices=invoices,
    )


def _with_additive_measures(lines: DataFrame) -> DataFrame:
    return lines.withColumns(
        {name: build_expr() for name, build_expr in _ADDITIVE_MEASURES.items()}
    )


def _split_measures_and_ids(
    lines: DataFrame, grain: Sequence[str], id_columns: Sequence[str]
) -> DataFrame:
    """Explode each line into two rows, one with its additive measures and one with its IDs.

    A distinct count shuffles one row per group and ID, which is nearly one per line when grouping by label. Splitting
    lets the measures be partially aggregated per group before the shuffle, instead of being shuffled with every ID.
    """
    masked_measures = {
        name: when(col("_has_sums"), col(name))
        for name in (*_ADDITIVE_MEASURES, "total_cost")
    }
    masked_ids = {
        name: when(~col("_has_sums"), col(name))
        for name in id_columns
        if name not in grain
    }
    return lines.withColumn("_has_sums", explode(lit([True, False]))).withColumns(
        masked_measures | masked_ids
    )


def _line_columns(grain: Sequence[str]) -> list[str]:
    return [
        "stock_code",
        *[name for name in grain if name not in ("stock_code", *PRODUCT_LABELS)],
    ]


def _sum_measure(name: str, value: Column | str | None) -> Column:
    if name in DISTINCT_COUNTS:
        return count_distinct(DISTINCT_COUNTS[name]).alias(name)
    return (stable_sum if name in _MONEY_MEASURES else whole_sum)(value).alias(name)
