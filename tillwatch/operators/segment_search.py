"""Root cause search for alerts across all combinations of country, supplier, category and product."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    broadcast,
    coalesce,
    col,
    count_if,
    greatest,
    grouping,
    isnull,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from tillwatch.functions.aggregates import stable_sum
from tillwatch.functions.text import fill_null_label
from tillwatch.operators import drift
from tillwatch.operators.attribution import DIMENSIONS, CHANGE_TIE_TOLERANCE
from tillwatch.operators.costing import PRODUCT_LABELS, CostedSales
from tillwatch.operators.kpis import product_refunds
from tillwatch.operators.lookback import (
    ALERT_DAY,
    RECENT_AND_BASELINE_PERIOD,
    PRE_ALERT_PERIOD,
    lookback_join,
    near_alerts,
)
from tillwatch.operators.reshape import union_all
from tillwatch.session import get_shuffle_partitions
from tillwatch.sources.scratch import materialize

_ALERT_KEYS = ["alert_date", "kpi"]
_LABEL_DIMENSIONS = [name for name in DIMENSIONS if name != "stock_code"]

# The sets of dimensions that can define a segment. A product determines its supplier and category.
_DIMENSION_COMBINATIONS = [
    dims
    for size in range(1, len(DIMENSIONS) + 1)
    for dims in combinations(DIMENSIONS, size)
    if "stock_code" not in dims or set(PRODUCT_LABELS).isdisjoint(dims)
]


@dataclass(frozen=True)
class SearchSettings:
    """Stopping criteria and size penalty for the segment search.

    The search stops once ``target_share`` of the shift is explained, or when no segment adds ``min_share``. A segment's
    score is its explained share minus ``size_penalty`` times its share of baseline volume, since a large segment
    contributes to any shift without necessarily causing it.
    """

    target_share: float = 0.8
    min_share: float = 0.02
    size_penalty: float = 0.5

    def __post_init__(self) -> None:
        if not 0 < self.min_share <= self.target_share:
            raise ValueError(
                f"min_share must lie above 0 and not above target_share: {self}"
            )


def kpi_contributions(costed: CostedSales, returns: DataFrame) -> DataFrame:
    """Return daily rows at the finest segment grain, each with either ``profit`` and ``revenue``, or ``refund``."""
    sales = costed.daily(DIMENSIONS, "profit", "gross_revenue").withColumnRenamed(
        "gross_revenue", "revenue"
    )
    refunds = product_refunds(returns, costed.products).withColumnRenamed(
        "refund_amount", "refund"
    )
    return union_all(sales, refunds).withColumns(
        {name: fill_null_label(name) for name in DIMENSIONS}
    )


def cause_segment_search(
    alerts: DataFrame,
    contributions: DataFrame,
    daily: DataFrame,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Find a small set of segments that together explain most of each Profit or RefundRate alert's shift.

    A shift is a monetary amount: the alert day's profit minus its mean over the trading days of the previous three
    weeks, or the day's refunds minus those expected at that period's refund rate. A segment can therefore raise the
    refund rate through higher refunds or lower sales.

    Candidates are combinations of dimension values, with null as a wildcard. The search is a greedy set cover:
    selected segments may overlap, but each is credited only with the ``change`` that earlier ones left unexplained.
    Alerts are unique per date and KPI, so broadcast sizes are bounded by the number of dates and labels.

    Every alert appears in the output, with a null ``segment_rank`` if no segment was selected. Its ``stop_reason`` is
    ``target_reached``, ``too_diffuse`` (no remaining segment adds ``min_share``), or ``no_shift``.
    """
    alerts = materialize(alerts.select(*_ALERT_KEYS))
    cells = materialize(_compute_cell_changes(alerts, contributions, daily))
    shifts = progress = materialize(
        cells.groupBy(*_ALERT_KEYS)
        .agg(
            stable_sum("change").alias("total_change"),
            stable_sum("size").alias("total_size"),
        )
        .where(F.abs("total_change") > CHANGE_TIE_TOLERANCE)
        .withColumn("cumulative_share", lit(0.0))
    )
    cells = materialize(_merge_minor_products(cells, shifts, settings.min_share))
    cells = _merge_minor_labels(cells, shifts, settings.min_share)
    target_reached = F.round("cumulative_share", 9) >= settings.target_share
    selections: list[DataFrame] = []
    # Each selected segment explains at least min_share, so there are at most target_share / min_share iterations.
    while not (selections and progress.isEmpty()):
        cells = materialize(cells)
        best_segments = materialize(_best_combination(cells, progress, settings))
        selections.append(
            best_segments.withColumn("segment_rank", lit(len(selections) + 1))
        )
        below_target = best_segments.where(~target_reached)
        progress = below_target.select(*shifts.columns)
        cells = _exclude_selected_segments(cells, below_target)
    stop_reason = (
        when(isnull("total_change"), "no_shift")
        .when(
            bool_or(target_reached).over(Window.partitionBy(*_ALERT_KEYS)),
            "target_reached",
        )
        .otherwise("too_diffuse")
    )
    measures = ("change", "explained_share", "cumulative_share")
    return (
        alerts.join(shifts.select(*_ALERT_KEYS, "total_change"), _ALERT_KEYS, "left")
        .join(union_all(*selections).drop("total_change"), _ALERT_KEYS, "left")
        .select(
            *_ALERT_KEYS,
            "segment_rank",
            *DIMENSIONS,
            *measures,
            "total_change",
            stop_reason.alias("stop_reason"),
        )
    )


def _compute_cell_changes(
    alerts: DataFrame, contributions: DataFrame, daily: DataFrame
) -> DataFrame:
    """Compute the ``change`` from baseline and the baseline daily ``size`` per alert and cell (finest-grain segment).

    ``product_rise`` and ``product_fall`` sum the positive and negative changes over a product's cells. All of this needs
    one shuffle by product, before days fan out per alert. Rows per product are bounded by the number of days and countries.
    """
    per_alert = Window.partitionBy(*alerts.columns)
    refunds, revenue = (
        F.sum(PRE_ALERT_PERIOD.only(name)).over(per_alert)
        for name in ("refund_amount", "gross_revenue")
    )
    lookback_days = lookback_join(alerts, daily, RECENT_AND_BASELINE_PERIOD).select(
        *alerts.columns,
        "kpi_date",
        "days_before",
        count_if(PRE_ALERT_PERIOD.holds()).over(per_alert).alias("days_traded"),
        coalesce(try_divide(refunds, revenue), lit(0.0)).alias("usual_rate"),
    )
    excess_refund = coalesce("refund", -col("revenue") * col("usual_rate"))

    def daily_mean(amount: Column) -> Column:
        return coalesce(try_divide(stable_sum(amount), F.max("days_traded")), lit(0.0))

    baseline_amount = PRE_ALERT_PERIOD.only("amount")
    per_product = Window.partitionBy("stock_code", *alerts.columns)
    return (
        near_alerts(contributions, "kpi_date", alerts, RECENT_AND_BASELINE_PERIOD)
        .repartition(get_shuffle_partitions(alerts.sparkSession), "stock_code")
        .join(broadcast(lookback_days), "kpi_date")
        .withColumn(
            "amount",
            when(col("kpi") == drift.PROFIT_RULE.kpi, col("profit")).otherwise(
                excess_refund
            ),
        )
        .groupBy(*alerts.columns, *DIMENSIONS)
        .agg(
            (stable_sum(ALERT_DAY.only("amount")) - daily_mean(baseline_amount)).alias(
                "change"
            ),
            daily_mean(F.abs(baseline_amount)).alias("size"),
        )
        .withColumns(
            {
                "product_rise": F.sum(greatest("change", lit(0.0))).over(per_product),
                "product_fall": F.sum(least("change", lit(0.0))).over(per_product),
            }
        )
    )


def _merge_minor_products(
    cells: DataFrame, totals: DataFrame, min_share: float
) -> DataFrame:
    """Merge products that cannot reach ``min_share`` under a null stock code to reduce the search space.

    Regardless of selection order, a product explains at most the sum of its cell changes with the same sign as the shift.
    """
    aligned_change = when(col("total_change") > 0, col("product_rise")).otherwise(
        col("product_fall")
    )
    stock_code = when(
        _may_reach_min_share(aligned_change, min_share), col("stock_code")
    )
    return _aggregate_cells(
        cells.join(broadcast(totals), _ALERT_KEYS).withColumn("stock_code", stock_code)
    )


def _merge_minor_labels(
    cells: DataFrame, totals: DataFrame, min_share: float
) -> DataFrame:
    """Merge countries, suppliers and categories that cannot reach ``min_share`` under a null label."""
    major_labels = (
        cells.join(broadcast(totals), _ALERT_KEYS)
        .where(col("change") * col("total_change") > 0)
        .unpivot(
            [*_ALERT_KEYS, "total_change", "change"],
            _LABEL_DIMENSIONS,
            "dimension",
            "label",
        )
        .groupBy(*_ALERT_KEYS, "total_change", "dimension", "label")
        .agg(F.sum("change").alias("moved"))
        .where(_may_reach_min_share(col("moved"), min_share))
        .transform(materialize)
    )
    for name in _LABEL_DIMENSIONS:
        labels = major_labels.where(col("dimension") == name).select(
            *_ALERT_KEYS, col("label").alias(name), "label"
        )
        cells = (
            cells.join(broadcast(labels), [*_ALERT_KEYS, name], "left")
            .withColumn(name, col("label"))
            .drop("label")
        )
    return _aggregate_cells(cells)


def _may_reach_min_share(change: Column, min_share: float) -> Column:
    """Check if a change can reach ``min_share`` of its shift. The tolerance keeps float error from dropping a segment."""
    return try_divide(change, "total_change") >= min_share * (1 - 1e-6)


def _aggregate_cells(cells: DataFrame) -> DataFrame:
    sums = [stable_sum(name).alias(name) for name in ("change", "size")]
    return cells.groupBy(*_ALERT_KEYS, *DIMENSIONS).agg(*sums)


def _exclude_selected_segments(cells: DataFrame, segments: DataFrame) -> DataFrame:
    """Return the cells of each alert in ``segments`` that its selected segment does not cover."""
    selected = segments.select(*_ALERT_KEYS, struct(*DIMENSIONS).alias("picked"))
    matches = [
        isnull(f"picked.{name}") | col(f"picked.{name}").eqNullSafe(col(name))
        for name in DIMENSIONS
    ]
    return (
        cells.join(broadcast(selected), _ALERT_KEYS)
        .where(~reduce(and_, matches))
        .drop("picked")
    )


def _best_combination(
    cells: DataFrame, progress: DataFrame, settings: SearchSettings
) -> DataFrame:
    """Return each alert's top-scoring segment over the remaining cells, breaking ties by share, then fewest dimensions."""
    explained_share = col("explained_share")
    cumulative_share = col("cumulative_share")
    size_share = coalesce(try_divide("size", "total_size"), lit(0.0))
    score = (
        least(explained_share, 1 - cumulative_share)
        - size_share * settings.size_penalty
    )
    candidate = struct(
        (-F.round(score, 9)).alias("by_rating"),
        (-F.round(explained_share, 9)).alias("by_share"),
        F.size(array_compact(array(*DIMENSIONS))).alias("by_simplicity"),
        *DIMENSIONS,
        "change",
        explained_share,
    )
    return (
        cells.groupingSets(
            [[*_ALERT_KEYS, *dims] for dims in _DIMENSION_COMBINATIONS],
            *_ALERT_KEYS,
            *DIMENSIONS,
        )
        .agg(
            stable_sum("change").alias("change"),
            stable_sum("size").alias("size"),
            *[(grouping(name) == 1).alias(f"any_{name}") for name in DIMENSIONS],
        )
        .where(
            reduce(
                and_,
                [col(f"any_{name}") | col(name).isNotNull() for name in DIMENSIONS],
            )
        )
        .join(broadcast(progress), _ALERT_KEYS)
        .withColumn("explained_share", try_divide("change", "total_change"))
        .where(explained_share >= settings.min_share)
        .groupBy(*progress.columns)
        .agg(F.min(candidate).alias("best"))
        .select(
            *progress.columns,
            *[f"best.{name}" for name in (*DIMENSIONS, "change", "explained_share")],
        )
        .withColumn("cumulative_share", cumulative_share + explained_share)
    )
