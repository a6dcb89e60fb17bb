"""Refund reconciliation against credit notes, and refund concentration by product."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    lit,
    min_by,
    row_number,
    when,
)

from tillwatch.functions.aggregates import stable_sum
from tillwatch.functions.dates import year_month
from tillwatch.functions.text import strip
from tillwatch.operators.quantiles import find_cumulative_crossing
from tillwatch.sources.scratch import materialize

RECONCILIATION_TOLERANCE = 0.005


def refund_reconciliation(
    sales: DataFrame, returns: DataFrame, tolerance: float = RECONCILIATION_TOLERANCE
) -> DataFrame:
    """Return the credited amount, refunded amount and match status per credit note and product.

    Both inputs are unioned and aggregated once, which avoids two separate aggregations and a full outer join.
    """
    credits = sales.where((col("quantity") < 0) & (col("unit_price") > 0)).select(
        "invoice_no",
        "stock_code",
        lit(True).alias("is_credit"),
        col("line_revenue_abs").alias("credited"),
    )
    refunds = returns.select(
        strip("invoice_no").alias("invoice_no"),
        "stock_code",
        lit(False).alias("is_credit"),
        "refund_amount",
    )
    difference = F.round(F.abs(col("credited_amount") - col("refunded_amount")), 9)
    status = (
        when(col("refund_rows") == 0, "not_refunded")
        .when(col("credit_lines") == 0, "no_credit_line")
        .when(difference > tolerance, "amount_differs")
        .otherwise("matched")
    )
    return (
        credits.unionByName(refunds, allowMissingColumns=True)
        .where(col("invoice_no").isNotNull())
        .groupBy("invoice_no", "stock_code")
        .agg(
            count_if("is_credit").alias("credit_lines"),
            count_if(~col("is_credit")).alias("refund_rows"),
            stable_sum("credited").alias("credited_amount"),
            stable_sum("refund_amount").alias("refunded_amount"),
        )
        .withColumn("status", status)
    )


def refund_concentration(returns: DataFrame) -> DataFrame:
    """Return each month's top-five product share of refunds and the fewest products that cover half the total.

    Only products with a positive monthly total are included. Sums use decimals, so ties and the 50% cutoff are exact.
    """
    amount = col("amount")
    product_totals = materialize(
        returns.where(col("return_date").isNotNull())
        .groupBy(year_month("return_date").alias("year_month"), "stock_code")
        .agg(stable_sum("refund_amount").cast("decimal(24,6)").alias("amount"))
        .where(amount > 0)
    )
    rank = row_number().over(
        Window.partitionBy("year_month").orderBy(amount.desc(), "stock_code")
    )
    top_products = (
        product_totals.withColumn("place", rank)
        .where(col("place") <= 5)
        .groupBy("year_month")
        .agg(
            min_by("stock_code", "place").alias("top_stock_code"),
            F.sum(amount).alias("top5_amount"),
        )
    )
    # Twice the gap between half the monthly total and the running total before the products with this amount.
    doubled_gap = col("money_total") - col("money_before") - col("money_before")
    half_crossing = find_cumulative_crossing(
        product_totals.groupBy("year_month", amount).agg(
            count("*").alias("skus"), F.sum(amount).alias("money")
        ),
        order=-amount,
        measures=["skus", "money"],
        crosses=(doubled_gap > 0) & (col("money") + col("money") >= doubled_gap),
        keys=["year_month"],
    )
    extra_skus = call_function("div", doubled_gap, amount * 2) + (
        doubled_gap % (amount * 2) > 0
    ).cast("bigint")
    total = col("money_total").cast("double")
    return half_crossing.join(top_products, "year_month").select(
        "year_month",
        col("skus_total").alias("sku_count"),
        total.alias("refund_amount"),
        "top_stock_code",
        (col("top5_amount").cast("double") / total).alias("top5_share"),
        (col("skus_before") + extra_skus).alias("skus_for_half"),
    )
