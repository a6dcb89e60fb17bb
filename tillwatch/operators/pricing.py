"""Price change analysis, used to validate supplier and pricing root causes against the data."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, spark_partition_id, struct, when

from tillwatch.functions.aggregates import stable_sum
from tillwatch.functions.numbers import percent, snap_to_zero
from tillwatch.operators.costing import CostedSales
from tillwatch.operators.kpis import aggregate_supplier_weekly
from tillwatch.operators.series import series_window

# Target number of sales lines for each task to aggregate or sort, regardless of input size.
_LINES_PER_TASK = 500_000


def supplier_price_mix(costed: CostedSales) -> DataFrame:
    """Decompose each supplier's revenue change since its previous sales week into price, volume and mix effects.

    The price effect is the price change times this week's units, summed over products sold in both weeks. The
    volume effect is the change in units at the previous mean price. The mix effect is the residual.
    """
    revenue, units = col("revenue"), col("units")
    agg_exprs = [stable_sum(revenue).alias("revenue"), F.sum(units).alias("units")]
    sku_window = series_window(["supplier_clean", "stock_code"], "year_week")
    product_weeks = aggregate_supplier_weekly(costed, ["stock_code"]).withColumns(
        {
            "last_sold": lag("year_week").over(sku_window),
            "repricing": (revenue / units - lag(revenue / units).over(sku_window))
            * units,
        }
    )
    # Within a week, only products with the latest last_sold can have been sold in the supplier's previous week.
    supplier_weeks = (
        product_weeks.groupBy("supplier_clean", "year_week", "last_sold")
        .agg(*agg_exprs, stable_sum("repricing").alias("repricing"))
        .groupBy("supplier_clean", "year_week")
        .agg(*agg_exprs, F.max(struct("last_sold", "repricing")).alias("latest"))
    )
    previous = lag(struct("year_week", revenue, units)).over(
        series_window(["supplier_clean"], "year_week")
    )
    sold_in_both_weeks = col("latest.last_sold") == col("previous.year_week")
    revenue_change = revenue - col("previous.revenue")
    price_effect = when(sold_in_both_weeks, col("latest.repricing")).otherwise(0.0)
    volume_effect = (
        (units - col("previous.units"))
        * col("previous.revenue")
        / col("previous.units")
    )
    effects = {
        "revenue_change": revenue_change,
        "price_effect": price_effect,
        "volume_effect": volume_effect,
        "mix_effect": revenue_change - price_effect - volume_effect,
    }
    return (
        supplier_weeks.withColumn("previous", previous)
        .where(col("previous").isNotNull())
        .select(
            "supplier_clean",
            "year_week",
            col("previous.year_week").alias("previous_week"),
            *[
                snap_to_zero(effect, 1e-6).alias(name)
                for name, effect in effects.items()
            ],
        )
    )


def daily_median_prices(
    sales: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Compute the exact median price and count of paid sales lines per product and day.

    By default, ``num_partitions`` scales with the line count. Lines are pre-aggregated by price and input partition
    to avoid skew: a hot product is reduced to its distinct prices, and identical lines are spread across tasks.
    """
    num_partitions = num_partitions or _estimate_num_partitions(
        _filter_paid_sales(sales)
    )
    prices = (
        _filter_paid_sales(sales)
        .select("stock_code", "sale_date", "unit_price")
        .withColumn("_source", spark_partition_id())
    )
    price_window = series_window(["stock_code", "sale_date"], "unit_price")
    running_count = F.sum("count").over(
        price_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    total_count = F.sum("count").over(
        price_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    lower_median = F.min(when(col("past_half") >= 0, col("unit_price")))
    upper_median = F.min(when(col("past_half") > 0, col("unit_price")))
    return (
        prices.repartition(num_partitions, *prices.columns)
        .groupBy(*prices.columns)
        .count()
        .repartition(num_partitions, "stock_code", "sale_date")
        .withColumn("past_half", 2 * running_count - total_count)
        .groupBy("stock_code", "sale_date")
        .agg(
            F.sum("count").alias("line_count"),
            ((lower_median + upper_median) / 2).alias("median_price"),
        )
    )


def sku_price_changes(sales: DataFrame) -> DataFrame:
    """Return the days on which a product's median price changed from its previous sales day."""
    sku_window = series_window(["stock_code"], "sale_date")
    num_partitions = _estimate_num_partitions(_filter_paid_sales(sales))
    price_change = col("median_price") - col("previous_price")
    return (
        daily_median_prices(sales, num_partitions)
        .repartition(num_partitions, "stock_code")
        .withColumns(
            {
                "previous_date": lag("sale_date").over(sku_window),
                "previous_price": lag("median_price").over(sku_window),
            }
        )
        .where(F.abs(price_change) > 1e-9)
        .withColumn("change_pct", percent(price_change, "previous_price"))
    )


def _filter_paid_sales(sales: DataFrame) -> DataFrame:
    return sales.where(
        (col("quantity") > 0) & (col("unit_price") > 0) & col("sale_date").isNotNull()
    )


def _estimate_num_partitions(lines: DataFrame) -> int:
    """Size partitions by row count. Spark uses compressed bytes, which would put millions of narrow rows in each."""
    return max(
        lines.sparkSession.sparkContext.defaultParallelism,
        math.ceil(lines.count() / _LINES_PER_TASK),
    )
