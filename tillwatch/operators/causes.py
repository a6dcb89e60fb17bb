"""Root cause ranking for alerts.

Each evidence source generates candidate rows for all alerts at once. The candidates are unioned, and a single
window converts their scores to probabilities and ranks. Scores are heuristic weights, so the probabilities
indicate what to investigate first and are not calibrated.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    format_number,
    get,
    inline,
    least,
    lit,
    row_number,
    sort_array,
    struct,
    try_divide,
)

from tillwatch.functions.dates import weekday_name
from tillwatch.functions.numbers import round_half_even
from tillwatch.functions.text import format_money, format_percent, format_message
from tillwatch.operators import drift, evidence
from tillwatch.operators.alerts import dedupe_alerts
from tillwatch.operators.costing import CostedSales
from tillwatch.operators.lookback import (
    BASELINE_PERIOD,
    RECENT_PERIOD,
    REFUND_PERIOD,
    lookup_alert_day,
)
from tillwatch.operators.reshape import union_all
from tillwatch.session import run_concurrently
from tillwatch.sources.scratch import materialize

CAUSES_PER_ALERT = 4
ALERT_COLUMNS = ("alert_date", "kpi", "severity")
CAUSE_COLUMNS = ("cause_rank", "cause", "probability", "evidence", "detail")
CONVERSION_EVIDENCE_COLUMNS = ("conversion_rate", "conversion_rate_7d_avg")


@dataclass(frozen=True, eq=False)
class Cause:
    """A candidate root cause. Each field is a literal or a column expression over the alert's evidence.

    ``ordinal`` breaks ties between equal probabilities. A ``fallback`` is kept only if it is the sole candidate.
    """

    ordinal: Column | int
    cause: Column | str
    score: Column | float
    evidence: Column | str = ""
    detail: Column | str = ""
    fallback: bool = False

    def as_struct(self) -> Column:
        """Return the candidate as a struct column."""
        return struct(*[lit(value).alias(name) for name, value in vars(self).items()])


# Candidate causes for each KPI: tie-break order, label and weight, followed by default evidence and detail text.
ELEVATED_REFUNDS = Cause(1, "Elevated Refunds / Returns", 0.2)
SKU_RETURN_SPIKE = Cause(2, "Specific SKU Return Spike", 0.55)
SUPPLIER_CHANGE = Cause(
    3,
    "Supplier Price / Mix Change",
    0.35,
    "Not measured: buying prices or the balance between suppliers may have moved",
    "supplier_price_mix separates price, volume and mix for each supplier",
)
VOLUME_DECLINE = Cause(4, "Order Volume Decline", 0.45)
PRODUCT_MIX = Cause(
    5,
    "Unfavourable Product Mix",
    0.25,
    "Not measured: sales may have moved to goods that earn less",
    "profit_change_by_segment shows what each category added or lost",
)

TRAFFIC_MIX = Cause(
    1,
    "Traffic Quality / Channel Mix Shift",
    0.4,
    detail="conversion_by_traffic_mix compares the channels",
)
CHECKOUT_FRICTION = Cause(
    2,
    "Site / Checkout Friction (technical)",
    0.3,
    "Not measured: slow pages or failing payments turn buyers away",
    "Go through that day's error logs, device by device",
)
PRICING_CHANGE = Cause(
    3,
    "Pricing or Promotion Change",
    0.2,
    "Not measured: an offer may have started or run out",
    "sku_price_changes lists the products that were repriced",
)
SEASONALITY = Cause(
    4,
    "Seasonality / Day-of-Week Effect",
    0.1,
    "Buying habits differ between weekdays and around holidays",
)
INSUFFICIENT_DATA = Cause(
    5,
    "Insufficient data",
    1.0,
    "The daily KPIs have no row for this date",
    "Confirm that the shop traded and that the day was loaded",
    fallback=True,
)

RETURN_REASON_PREFIX = "Return Reason: "
SKU_REFUND_CONCENTRATION = Cause(
    4,
    "Concentrated on SKU ",
    0.35,
    detail="Hold the product against its listing and inspect recent batches",
)
NO_RETURNS = Cause(
    5,
    "Unspecified quality issue",
    0.5,
    "No refunds were booked in the days before the alert",
    "Confirm that the refund records were loaded",
    fallback=True,
)

INVENTORY_CAUSES = (
    Cause(
        1,
        "Warehouse count process failure or system sync lag",
        0.55,
        "An unusual share of counts was negative or blank",
        "inventory_change_by_warehouse narrows this down to a site",
    ),
    Cause(
        2,
        "Unrecorded returns put back into stock incorrectly",
        0.30,
        "Not measured: goods may be back on the shelf without a booking",
        "stock_movement_reconciliation shows the units that sales do not explain",
    ),
    Cause(
        3,
        "Theft / shrinkage or data entry error",
        0.15,
        "Not measured: stock that stays below zero points to loss or mistyping",
        "negative_stock_runs lists the products to recount",
    ),
)

MULTI_KPI_CAUSE = Cause(
    1,
    "Multi-dimensional anomaly – investigate Profit + Conversion + Refunds together",
    1.0,
    "Raised by the isolation forest, or for a KPI without causes of its own",
    "multi_kpi_contributions shows which KPI made the day unusual",
)

# Each unit of absolute refund lift adds this weight to the elevated refunds score, up to the cap.
LIFT_WEIGHT = 0.6
LIFT_SCORE_CAP = 0.95


def profit_candidates(
    alerts: DataFrame, costed: CostedSales, returns: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Build scored candidate causes for Profit alerts. Spikes get the same candidates as drops."""
    alerts = _filter_alerts_by_kpi(alerts, drift.PROFIT_RULE.kpi, keys)
    refund_cause = replace(
        ELEVATED_REFUNDS,
        score=least(
            F.abs("lift") * LIFT_WEIGHT + ELEVATED_REFUNDS.score, lit(LIFT_SCORE_CAP)
        ),
        evidence=format_message(
            format_money("recent_refunds"),
            f" refunded in the {RECENT_PERIOD.days} days to the alert",
        ),
        detail=format_message(
            "A lift of ",
            format_percent("lift", 1),
            f" on the {BASELINE_PERIOD.days} days before",
        ),
    )
    sku_cause = replace(
        SKU_RETURN_SPIKE,
        evidence=format_message(
            "Most returned products: ", array_join("returned.stock_code", ", ")
        ),
        detail=format_message(
            "The first accounts for ", format_money(get("returned.return_amount", 0))
        ),
    )
    volume_cause = replace(
        VOLUME_DECLINE,
        evidence=format_message(
            col("recent_orders"),
            f" orders in the {RECENT_PERIOD.days} days to the alert",
        ),
        detail=format_message(
            "The weeks before had ", format_number("baseline_orders", 1), " each"
        ),
    )

    def get_top_returned_skus() -> DataFrame:
        ranked_skus = sort_array(
            collect_list(struct("sku_rank", "stock_code", "return_amount"))
        )
        top_skus = evidence.top_return_skus(alerts, costed, keys, top=3)
        return top_skus.groupBy(*alerts.columns).agg(ranked_skus.alias("returned"))

    return _materialize_candidates(
        alerts.sparkSession,
        lambda: _build_candidates(
            evidence.refund_lift(alerts, returns, keys),
            keys,
            refund_cause,
            SUPPLIER_CHANGE,
            PRODUCT_MIX,
        ),
        lambda: _build_candidates(get_top_returned_skus(), keys, sku_cause),
        lambda: _build_candidates(
            evidence.order_volume_change(alerts, costed.lines, keys).where("declined"),
            keys,
            volume_cause,
        ),
    )


def conversion_candidates(
    alerts: DataFrame, daily_kpis: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Build the standard candidate causes for ConversionRate alerts, with the day's rate, baseline and weekday."""
    rate, baseline_rate = (
        format_number(column, 2) for column in CONVERSION_EVIDENCE_COLUMNS
    )
    standard_causes = (
        replace(
            TRAFFIC_MIX,
            evidence=format_message(
                "Orders per 100 sessions: ", rate, ", lately ", baseline_rate
            ),
        ),
        CHECKOUT_FRICTION,
        PRICING_CHANGE,
        replace(
            SEASONALITY,
            detail=format_message("The alert fell on a ", col("weekday_name")),
        ),
    )
    return (
        lookup_alert_day(
            _filter_alerts_by_kpi(alerts, drift.CONVERSION_RULE.kpi, keys),
            daily_kpis,
            CONVERSION_EVIDENCE_COLUMNS,
            keys,
        )
        .withColumn("weekday_name", weekday_name("alert_date"))
        .select("*", _explode_causes(*standard_causes, INSUFFICIENT_DATA))
        .where(col("day_found") | col("fallback"))
        .drop("day_found")
    )


def refund_candidates(
    alerts: DataFrame, returns: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Build candidate causes for RefundRate alerts: top return reasons, scored by share, and the most refunded SKU."""
    alerts = _filter_alerts_by_kpi(alerts, drift.REFUND_RULE.kpi, keys)
    reason_cause = Cause(
        col("reason_rank"),
        format_message(RETURN_REASON_PREFIX, col("return_reason_clean")),
        col("reason_share"),
        format_message("Given for ", format_percent("reason_share"), " of the refunds"),
        format_message(
            col("reason_count"), f" in the {REFUND_PERIOD.days} days to the alert"
        ),
    )
    sku_cause = replace(
        SKU_REFUND_CONCENTRATION,
        cause=format_message(SKU_REFUND_CONCENTRATION.cause, col("top_stock_code")),
        evidence=format_message(
            "Its refunds came to ", format_money("top_refund_amount")
        ),
    )
    candidates = _materialize_candidates(
        alerts.sparkSession,
        lambda: _build_candidates(
            evidence.top_return_reasons(alerts, returns, keys), keys, reason_cause
        ),
        lambda: _build_candidates(
            evidence.top_refund_sku(alerts, returns, keys), keys, sku_cause
        ),
    )
    return candidates.unionByName(_build_candidates(alerts, keys, NO_RETURNS))


def inventory_candidates(alerts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Build the standard candidate causes for InventoryInconsistency alerts."""
    return _build_candidates(
        _filter_alerts_by_kpi(alerts, drift.INVENTORY_RULE.kpi, keys),
        keys,
        *INVENTORY_CAUSES,
    )


def multi_kpi_candidates(alerts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Build a single generic candidate for each alert that has no KPI-specific causes."""
    monitored_kpis = [rule.kpi for rule in (*drift.DAILY_RULES, drift.INVENTORY_RULE)]
    return _build_candidates(
        alerts.where(~col("kpi").isin(monitored_kpis)), keys, MULTI_KPI_CAUSE
    )


def normalize_scores(candidates: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add ``probability``, each candidate's share of its alert's total score, rounded to three decimals.

    Fallbacks are dropped when the alert has other candidates.
    """
    window = (
        _alert_window(keys)
        .orderBy("ordinal")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    eligible = candidates.withColumn("_alone", count("*").over(window) == 1).where(
        "_alone OR NOT fallback"
    )
    share = coalesce(try_divide("score", F.sum("score").over(window)), lit(0.0))
    return eligible.withColumn("probability", round_half_even(share, 3)).drop(
        "_alone", "fallback"
    )


def rank_causes(
    candidates: DataFrame, keys: Sequence[str] = (), top_n: int = CAUSES_PER_ALERT
) -> DataFrame:
    """Return the ``top_n`` most probable candidates per alert, with their ``cause_rank``.

    Probabilities are normalized over all candidates, so the returned ones may sum to less than 1.
    """
    rank = row_number().over(
        _alert_window(keys).orderBy(desc("probability"), "ordinal")
    )
    ranked = (
        normalize_scores(candidates, keys)
        .withColumn("cause_rank", rank)
        .drop("ordinal", "score")
    )
    leading_columns = [*keys, *ALERT_COLUMNS, *CAUSE_COLUMNS]
    extra_columns = [name for name in ranked.columns if name not in leading_columns]
    return ranked.where(col("cause_rank") <= top_n).select(
        *leading_columns, *extra_columns
    )


def explain_profit(
    alerts: DataFrame, costed: CostedSales, returns: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Rank the causes of Profit alerts using refunds, returned products and order volume."""
    return rank_causes(
        profit_candidates(distinct_alerts(alerts, keys), costed, returns, keys), keys
    )


def explain_conversion(
    alerts: DataFrame, daily_kpis: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Rank the causes of ConversionRate alerts and include the metrics for each alert date."""
    return rank_causes(
        conversion_candidates(dedupe_alerts(alerts, keys), daily_kpis, keys), keys
    )


def explain_refunds(
    alerts: DataFrame, returns: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Rank the causes of RefundRate alerts using return reasons and the most refunded SKU."""
    return rank_causes(
        refund_candidates(distinct_alerts(alerts, keys), returns, keys), keys
    )


def explain_inventory(alerts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Rank the causes of InventoryInconsistency alerts."""
    return rank_causes(inventory_candidates(dedupe_alerts(alerts, keys), keys), keys)


def explain_multi_kpi(alerts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the generic cause for isolation forest alerts and alerts on unmonitored KPIs."""
    return rank_causes(multi_kpi_candidates(dedupe_alerts(alerts, keys), keys), keys)


def root_causes(
    alerts: DataFrame,
    costed: CostedSales,
    returns: DataFrame,
    daily_kpis: DataFrame | None = None,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return one to four ranked causes for each distinct date and KPI in ``alerts``.

    If ``keys`` are given, evidence is restricted to the alert's own series. ``daily_kpis`` supplies the
    conversion rates; if it is omitted, conversion alerts fall back to "Insufficient data".
    """
    alerts = distinct_alerts(alerts, keys)

    def build_conversion_candidates() -> DataFrame:
        if daily_kpis is None:
            return _build_candidates(
                _filter_alerts_by_kpi(alerts, drift.CONVERSION_RULE.kpi, keys),
                keys,
                INSUFFICIENT_DATA,
            )
        return materialize(
            conversion_candidates(alerts, daily_kpis, keys).drop(
                *CONVERSION_EVIDENCE_COLUMNS, "weekday_name"
            )
        )

    candidates = run_concurrently(
        alerts.sparkSession,
        partial(profit_candidates, alerts, costed, returns, keys),
        build_conversion_candidates,
        partial(refund_candidates, alerts, returns, keys),
        partial(inventory_candidates, alerts, keys),
        partial(multi_kpi_candidates, alerts, keys),
    )
    return rank_causes(union_all(*candidates), keys)


def distinct_alerts(alerts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Deduplicate alerts by keys, date and KPI, and materialize them because every evidence query reuses them."""
    return materialize(dedupe_alerts(alerts, keys).select(*keys, *ALERT_COLUMNS))


def _filter_alerts_by_kpi(
    alerts: DataFrame, kpi: str, keys: Sequence[str]
) -> DataFrame:
    return alerts.where(col("kpi") == kpi).select(*keys, *ALERT_COLUMNS)


def _materialize_candidates(
    spark: SparkSession, *builders: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize candidate sets concurrently and union them. A single plan would be replanned at every stage."""
    return union_all(
        *run_concurrently(
            spark,
            *[lambda builder=builder: materialize(builder()) for builder in builders],
        )
    )


def _alert_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys, "alert_date", "kpi")


def _explode_causes(*causes: Cause) -> Column:
    return inline(array(*[cause.as_struct() for cause in causes]))


def _build_candidates(
    alerts: DataFrame, keys: Sequence[str], *causes: Cause
) -> DataFrame:
    return alerts.select(*keys, *ALERT_COLUMNS, _explode_causes(*causes))
