"""Approximate figures for dashboards over very large fact tables.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``), which
merge partial sketches of fixed size instead of shuffling every distinct
value; the median uses a mergeable quantile summary (``percentile_approx``)
whose rank error is bounded by ``1 / accuracy`` of the row count. Revenue
stays exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.functions import month_start
from starlens.operators import with_customers

# Relative standard deviation of the distinct-count sketches; results are
# held to within 5% of the exact count, five standard deviations away.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: the rank error is at most 1/10000 of the rows.
QUANTILE_ACCURACY = 10000

SKETCH_LOG_SIZE = 13  # 8,192 registers


def approx_customers_by_country(sales: DataFrame, customers: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct buying customers and exact revenue per country."""
    return (
        with_customers(sales, customers, columns=["country"])
        .groupBy("country")
        .agg(
            F.approx_count_distinct("customer_key", rsd).alias("approx_customers"),
            F.sum("sales_amount").alias("total_revenue"),
        )
        .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("country").asc_nulls_first())
    )


def approx_business_volume(sales: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct orders, customers and products, and the exact line count."""
    return sales.agg(
        F.approx_count_distinct("order_number", rsd).alias("approx_orders"),
        F.approx_count_distinct("customer_key", rsd).alias("approx_customers"),
        F.approx_count_distinct("product_key", rsd).alias("approx_products"),
        F.count(F.lit(1)).alias("line_count"),
    )


def approx_median_sales_amount(sales: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """A sales amount whose rank lies within 1% of the middle; no row on an empty table."""
    return (
        sales.agg(
            F.count(F.lit(1)).alias("_rows"),
            F.percentile_approx("sales_amount", 0.5, accuracy).alias("approx_median_sales_amount"),
        )
        .where(F.col("_rows") > 0)
        .select("approx_median_sales_amount")
    )


def daily_customer_sketches(sales: DataFrame) -> DataFrame:
    """One row per order date with a sketch of the customers who bought; sketches of several days can be merged."""
    counted = sales.where("customer_key IS NOT NULL AND order_date IS NOT NULL")
    return counted.groupBy(F.col("order_date").alias("day")).agg(F.hll_sketch_agg("customer_key", F.lit(SKETCH_LOG_SIZE)).alias("customers"))


def approx_customers_by_period(sketches: DataFrame) -> DataFrame:
    """Roughly how many customers bought from the start of ``first_month`` to the end of ``last_month``, for every such pair.

    Reads :func:`daily_customer_sketches`, never the order lines: at most a row
    per day, merged into months first. The typical error is about one percent.
    """
    months = sketches.groupBy(month_start("day").alias("month")).agg(F.hll_union_agg("customers").alias("customers"))
    ends = sketches.agg(month_start(F.min("day")).alias("low"), month_start(F.max("day")).alias("high"))
    first = ends.select("high", F.explode(F.expr("sequence(low, high, INTERVAL 1 MONTH)")).alias("first_month"))
    periods = first.select("first_month", F.explode(F.expr("sequence(first_month, high, INTERVAL 1 MONTH)")).alias("last_month"))
    merged = periods.join(F.broadcast(months), F.col("month").between(F.col("first_month"), F.col("last_month")), "left")
    return merged.groupBy("first_month", "last_month").agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("customers")), F.lit(0)).alias("customers"))
