"""Deterministic uniform sampling with an exact sample size."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    inline,
    lit,
    row_number,
    sequence,
    struct,
)

from tillwatch.functions.aggregates import whole_sum
from tillwatch.functions.numbers import row_fingerprint, seeded_uniform
from tillwatch.operators.costing import (
    INVOICE_GRAIN,
    PRODUCT_LABELS,
    CostedSales,
    with_invoice_line_counts,
)
from tillwatch.sources.scratch import materialize

SAMPLE_ROWS = 50_000
SAMPLE_SEED = 42
SAMPLE_COLUMNS = (
    "invoice_no",
    "stock_code",
    "quantity",
    "unit_price",
    "invoice_date",
    "customer_id",
    "country",
    "is_return",
    "line_revenue",
    "sale_date",
    "supplier_clean",
    "category_clean",
)

# Maximum number of group sizes to broadcast. Smaller groups share one upper bound, which does not affect results.
_LARGE_GROUPS = 1_000_000


def sample_sales(
    costed: CostedSales,
    size: int = SAMPLE_ROWS,
    seed: int = SAMPLE_SEED,
    hot_codes: Callable[[], DataFrame] | None = None,
) -> DataFrame:
    """Return a uniform sample of enriched sales lines, small enough for ad-hoc SQL.

    Each cleaned line is a candidate once per catalog row of its stock code. A single pass prefilters the lines that
    could be selected, and later steps read only those. They are shuffled as fingerprint and stock code, and only
    sampled lines are enriched. Hot keys are also detected on the prefiltered lines unless ``hot_codes`` is provided.
    """
    columns = [name for name in SAMPLE_COLUMNS if name not in PRODUCT_LABELS]
    lines = costed.lines.select(*columns)
    products = costed.products.select("stock_code", *PRODUCT_LABELS)
    duplicate_codes = materialize(
        products.groupBy("stock_code")
        .agg(count("*").alias("_variants"))
        .where("_variants > 1")
    )
    catalog_rows, max_variants = duplicate_codes.agg(
        whole_sum("_variants"), coalesce(F.max("_variants"), lit(1))
    ).first()
    invoices = with_invoice_line_counts(costed).invoices
    (total_lines,) = invoices.agg(whole_sum("line_count")).first()
    cut = _sampling_threshold(size, total_lines)
    key = ["_fingerprint", "stock_code"]
    eligible_lines = materialize(
        _contenders(
            lines, invoices, total_lines, duplicate_codes, catalog_rows, cut, seed
        )
    )
    line_counts = (
        eligible_lines.groupBy(*key)
        .agg(count("*").alias("_copies"))
        .where(_may_win(max_variants, cut, seed))
    )
    eligible_sales = CostedSales(
        eligible_lines, costed.products, costed.cost_ratio, hot_codes
    )
    candidates = eligible_sales.look_up(
        line_counts, duplicate_codes, "_fingerprint"
    ).fillna({"_variants": 1})
    sampled_keys = materialize(
        _draw(candidates, size, cut, seed).select(*key, "_variant")
    )
    # Grouping by an amount column would normalize -0.0 to 0.0.
    amount_columns = [name for name, sql_type in lines.dtypes if sql_type == "double"]
    distinct_lines = (
        eligible_lines.join(broadcast(sampled_keys), "_fingerprint", "left_semi")
        .groupBy(
            "_fingerprint", *[name for name in columns if name not in amount_columns]
        )
        .agg(*[F.min(name).alias(name) for name in amount_columns])
    )
    sampled_lines = materialize(
        distinct_lines.join(broadcast(sampled_keys), key).select(*columns, "_variant")
    )
    variant = (
        row_number().over(Window.partitionBy("stock_code").orderBy(*PRODUCT_LABELS)) - 1
    )
    catalog_rows = products.join(
        broadcast(sampled_lines), "stock_code", "left_semi"
    ).withColumn("_variant", variant)
    return sampled_lines.join(catalog_rows, ["stock_code", "_variant"], "left").select(
        *SAMPLE_COLUMNS
    )


def exact_sample(rows: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample exactly ``size`` rows without replacement, or return all rows if there are fewer.

    The sample depends only on row values, not on ordering or partitioning, and duplicate rows are
    separate candidates. For the full input, only 8-byte fingerprints are shuffled. At most ``size`` of them
    are selected and broadcast to fetch the matching rows.
    """
    fingerprinted = _with_fingerprint(rows)
    candidates = fingerprinted.groupBy("_fingerprint").agg(
        count("*").alias("_copies"), lit(1).alias("_variants")
    )
    return _fetch_sampled_rows(
        fingerprinted,
        _draw(candidates, size, _sampling_threshold(size, rows.count()), seed),
    )


def oversample_size(size: int) -> float:
    """Return the expected candidate count needed to exceed ``size`` by a margin of ten standard deviations."""
    return size + 10 * math.sqrt(size) + 100


def _with_fingerprint(rows: DataFrame) -> DataFrame:
    return rows.withColumn("_fingerprint", row_fingerprint(*rows.columns))


def _sampling_threshold(size: int, min_population: int) -> float:
    return min(oversample_size(size) / max(min_population, 1), 1.0)


def _ticket(number: Column, sort_key_count: Column, seed: int) -> Column:
    return (
        number + seeded_uniform(seed, "_fingerprint", number.cast("bigint"))
    ) / sort_key_count


def _may_win(variant_count: Column | int, cut: float, seed: int) -> Column:
    """Check if a line with up to ``_copies`` copies and ``variant_count`` catalog rows can have a sort key <= ``cut``."""
    return _ticket(lit(0), col("_copies") * variant_count, seed) <= cut


def _contenders(
    lines: DataFrame,
    invoices: DataFrame,
    total_lines: int,
    duplicate_codes: DataFrame,
    total_variants: int,
    cut: float,
    seed: int,
) -> DataFrame:
    """Return the lines whose random sort key may be at most ``cut``, keeping duplicates and adding fingerprints.

    The more sort keys a line has, the lower its smallest one. An invoice's line count bounds the copies of each of its
    lines and is much cheaper to compute, so lines that miss the threshold even at that bound are dropped before counting.
    """
    invoice_key = row_fingerprint(*INVOICE_GRAIN).alias("_invoice")
    sizes = invoices.select(invoice_key, col("line_count").alias("_copies"))
    bounded = _with_group_size_bound(
        _with_fingerprint(lines).select("*", invoice_key),
        sizes,
        "_invoice",
        "_copies",
        total_lines,
    )
    bounded = _with_group_size_bound(
        bounded, duplicate_codes, "stock_code", "_variants", total_variants
    )
    return bounded.where(_may_win(col("_variants"), cut, seed)).select(
        *lines.columns, "_fingerprint"
    )


def _with_group_size_bound(
    rows: DataFrame, group_sizes: DataFrame, key: str, size: str, total_size: int
) -> DataFrame:
    """Add an upper bound on each row's group size as column ``size``. ``total_size`` is the sum of all group sizes."""
    default_bound = max(math.ceil(total_size / _LARGE_GROUPS), 1)
    return rows.join(
        broadcast(group_sizes.where(col(size) > default_bound)), key, "left"
    ).fillna({size: default_bound})


def _draw(candidates: DataFrame, size: int, cut: float, seed: int) -> DataFrame:
    """Return the candidate and ``_variant`` for each of the ``size`` lowest random sort keys (``_ticket``).

    Each copy of each variant has one sort key. A fingerprint's keys are stratified over [0, 1), so only those
    below ``cut`` need to be generated, regardless of the number of copies. Keys are assigned to variants
    round-robin, starting from a random variant.
    """
    sort_key_count = col("_copies") * col("_variants")
    number = col("_number")
    first_variant = floor(seeded_uniform(seed, "_fingerprint") * col("_variants"))
    return (
        candidates.withColumn(
            "_number", explode(sequence(lit(0), ceil(sort_key_count * cut) - 1))
        )
        .withColumn("_ticket", _ticket(number, sort_key_count, seed))
        .where(col("_ticket") <= cut)
        .orderBy("_ticket", "_fingerprint")
        .limit(size)
        .withColumn("_variant", (first_variant + number) % col("_variants"))
    )


def _fetch_sampled_rows(fingerprinted: DataFrame, sampled_keys: DataFrame) -> DataFrame:
    """Return the source row for each sampled fingerprint, repeated as many times as it was sampled."""
    sample_counts = sampled_keys.groupBy("_fingerprint").agg(
        count("*").cast("int").alias("_wins")
    )
    return (
        fingerprinted.join(broadcast(sample_counts), "_fingerprint")
        .groupBy("_fingerprint", "_wins")
        .agg(F.min(struct(*fingerprinted.drop("_fingerprint").columns)).alias("_row"))
        .select(inline(array_repeat("_row", col("_wins"))))
    )
