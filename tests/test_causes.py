from __future__ import annotations

import pytest
from pyspark.sql.functions import coalesce, length, lit

from tests.helpers import day, noon_on_day, collect_tuples, values, write_source_tables
from tillwatch.operators import causes, evidence
from tillwatch.plans.shop import Shop

ALERT_DAY = 30


@pytest.fixture
def alerted(spark, tmp_path):
    """Return a factory that builds a Shop with one alert request and the given source rows."""

    def make_shop(kpi, **tables):
        return Shop(
            spark,
            write_source_tables(
                tmp_path,
                alert_requests=[{"alert_date": day(ALERT_DAY), "kpi": kpi}],
                **tables,
            ),
        )

    return make_shop


def row_before_alert(days_before, **fields):
    return {"invoice_date": noon_on_day(ALERT_DAY - days_before), **fields}


def test_period_bounds_are_inclusive(alerted):
    amounts = {-1: 1.0, 0: 2.0, 7: 4.0, 8: 8.0, 21: 16.0, 22: 32.0}
    shop = alerted(
        "Profit",
        return_lines=[
            row_before_alert(days, refund_amount=amount)
            for days, amount in amounts.items()
        ],
    )
    lift_df = evidence.refund_lift(shop.alert_requests, shop.returns_clean)
    assert collect_tuples(lift_df, "recent_refunds", "baseline_refunds", "lift") == [
        (6, 24, -0.75)
    ]


@pytest.mark.parametrize(("recent", "lift"), [(5.0, 1), (0.0, 0), (-5.0, 0)])
def test_refund_lift_when_baseline_sums_to_zero(alerted, recent, lift):
    zero_sum_rows = [
        row_before_alert(10 + n, refund_amount=amount)
        for n, amount in enumerate((0.1, 0.2, -0.3))
    ]
    shop = alerted(
        "Profit",
        return_lines=[row_before_alert(0, refund_amount=recent), *zero_sum_rows],
    )
    assert values(
        evidence.refund_lift(shop.alert_requests, shop.returns_clean), "lift"
    ) == [lift]


def test_multi_day_order_counts_once_per_period(alerted):
    shop = alerted(
        "Profit",
        invoice_lines=[row_before_alert(days) for days in (0, 3, 7, 8, 21, 22)],
    )
    volume_df = evidence.order_volume_change(shop.alert_requests, shop.sales_clean)
    assert collect_tuples(volume_df, "recent_orders", "baseline_orders") == [(1, 0.5)]


@pytest.mark.parametrize(("recent", "declined"), [(27, True), (28, False)])
def test_order_decline_is_flagged_only_below_80_percent_of_baseline(
    alerted, recent, declined
):
    lines = [
        row_before_alert(0 if index < recent else 10, invoice_no=str(index))
        for index in range(recent + 70)
    ]
    shop = alerted("Profit", invoice_lines=lines)
    assert values(
        evidence.order_volume_change(shop.alert_requests, shop.sales_clean), "declined"
    ) == [declined]


def test_profit_causes_are_limited_to_top_four_after_score_normalization(alerted):
    returned_lines = [
        row_before_alert(1, stock_code=code, quantity=-units)
        for code, units in zip("DBCA", (900, 5, 5, 1))
    ]
    shop = alerted(
        "Profit",
        invoice_lines=returned_lines
        + [row_before_alert(10, invoice_no=str(index)) for index in range(8)],
        return_lines=[
            row_before_alert(1, refund_amount=5000.0),
            row_before_alert(10, refund_amount=1000.0),
        ],
    )
    ranked_df = causes.explain_profit(
        shop.alert_requests, shop.costed, shop.returns_clean
    ).orderBy("cause_rank")
    assert collect_tuples(ranked_df, "cause", "probability") == [
        ("Elevated Refunds / Returns", 0.373),
        ("Specific SKU Return Spike", 0.216),
        ("Order Volume Decline", 0.176),
        ("Supplier Price / Mix Change", 0.137),
    ]
    refund_text, sku_text, volume_text, _ = (
        " ".join(texts) for texts in collect_tuples(ranked_df, "evidence", "detail")
    )
    assert "£5,000" in refund_text and "400.0%" in refund_text
    assert "D, B, C" in sku_text and "£9,000" in sku_text
    assert volume_text.startswith("1 orders")


def test_refund_reasons_are_scored_by_their_share_of_all_returns(alerted):
    reasons = ["Late"] * 4 + ["Damaged", "Changed Mind"] * 2 + ["Other", None]
    shop = alerted(
        "RefundRate",
        return_lines=[row_before_alert(3, return_reason=reason) for reason in reasons]
        + [row_before_alert(4)],
    )
    ranked_df = causes.explain_refunds(shop.alert_requests, shop.returns_clean).orderBy(
        "cause_rank"
    )
    assert collect_tuples(ranked_df, "cause", "probability") == [
        ("Return Reason: Late", 0.348),
        ("Concentrated on SKU A", 0.304),
        ("Return Reason: Changed Mind", 0.174),
        ("Return Reason: Damaged", 0.174),
    ]
    assert "40%" in ranked_df.first()["evidence"]


def test_conversion_causes_include_rates_and_weekday(alerted):
    shop = alerted("ConversionRate", invoice_lines=[row_before_alert(0)])
    ranked_rows = (
        causes.explain_conversion(shop.alert_requests, shop.daily_conversion)
        .orderBy("cause_rank")
        .collect()
    )
    assert [row.probability for row in ranked_rows] == [0.4, 0.3, 0.2, 0.1]
    assert "2.50" in ranked_rows[0].evidence and "n/a" in ranked_rows[0].evidence
    assert "Wednesday" in ranked_rows[3].detail


@pytest.mark.parametrize(
    ("kpi", "cause"),
    [
        ("ConversionRate", "Insufficient data"),
        ("RefundRate", "Unspecified quality issue"),
    ],
)
def test_alert_without_data_returns_single_fallback_with_probability_one(
    alerted, kpi, cause
):
    shop = alerted(kpi)
    ranked_df = causes.root_causes(shop.alert_requests, shop.costed, shop.returns_clean)
    assert collect_tuples(ranked_df, "cause_rank", "cause", "probability") == [
        (1, cause, 1.0)
    ]


def test_every_cause_has_non_empty_evidence_and_detail(spark, awkward_shop):
    shop = Shop(spark, awkward_shop)
    ranked_df = causes.root_causes(
        shop.alert_requests, shop.costed, shop.returns_clean, shop.daily_conversion
    )
    has_explanation = coalesce(
        (length("evidence") > 0) & (length("detail") > 0), lit(False)
    )
    assert ranked_df.where(~has_explanation).isEmpty()
