"""Segmentation: cost bands, spending and frequency segments, revenue bands.

Entities are first measured (per customer or product group), then labelled
by ordered bands in which the first match wins and NULL falls to the last
label, then summarised per segment. Both steps are ordinary aggregations, so
the per-entity table never has to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.functions import int_avg, month_diff, ratio2
from starlens.functions.bands import band, threshold_band
from starlens.operators import pre_aggregate, with_customers, with_products
from starlens.plans import sqltext as q

# Product cost segments: (label, lowest cost, highest cost), inclusive; the
# first band is open below, and costs in no band (NULL included) take
# COST_SEGMENT_OTHER.
COST_SEGMENTS = [
    ("Below $100", None, 99),
    ("$100 - $500", 100, 500),
    ("$501 - $1,000", 501, 1000),
]
COST_SEGMENT_OTHER = "Above $1,000"


def product_cost_segments(products: DataFrame, bands=None, other: str = COST_SEGMENT_OTHER) -> DataFrame:
    """Products (rows with a key) per cost segment."""
    cost = F.col("cost")
    expr = None
    for label, low, high in bands or COST_SEGMENTS:
        cond = (cost <= high) if low is None else cost.between(low, high)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    segmented = products.select(expr.otherwise(other).alias("cost_segment"), "product_key")
    return (
        segmented.groupBy("cost_segment")
        .agg(F.count("product_key").alias("total_products"))
        .orderBy(F.col("total_products").desc(), "cost_segment")
    )


PRODUCT_COST_SEGMENTS_SQL = """
SELECT cost_segment, count(product_key) AS total_products FROM (
  SELECT product_key, CASE WHEN cost < 100 THEN 'Below $100'
                           WHEN cost BETWEEN 100 AND 500 THEN '$100 - $500'
                           WHEN cost BETWEEN 501 AND 1000 THEN '$501 - $1,000'
                           ELSE 'Above $1,000' END AS cost_segment
  FROM dim_products) GROUP BY cost_segment ORDER BY total_products DESC
"""

# Customer spending segments: long-standing customers who spent more than the
# threshold, long-standing customers who did not, and everyone else.
SPENDING_LABELS = ("VIP", "Regular", "New")
CUSTOMER_GROUP_KEYS = ["dim_customer_key", "first_name", "last_name"]


def spending_segment(lifespan, revenue, months: int = 12, spend: int = 5000):
    vip, regular, new = SPENDING_LABELS
    long_standing = lifespan >= months
    return (
        F.when(long_standing & (revenue > spend), vip)
        .when(long_standing & (revenue <= spend), regular)
        .otherwise(new)
    )


def customer_spending_segments(sales: DataFrame, customers: DataFrame, months: int = 12, spend: int = 5000) -> DataFrame:
    """Customers and their revenue per VIP / Regular / New segment, over all lines."""
    per_key = pre_aggregate(
        sales,
        "customer_key",
        [],
        {"revenue": F.sum("sales_amount"), "first_date": F.min("order_date"), "last_date": F.max("order_date")},
    )
    per_customer = (
        with_customers(per_key, customers, columns=["first_name", "last_name"])
        .groupBy(*CUSTOMER_GROUP_KEYS)
        .agg(
            F.sum("revenue").alias("spending"),
            month_diff(F.min("first_date"), F.max("last_date")).alias("lifespan"),
        )
    )
    segmented = per_customer.select(
        spending_segment(F.col("lifespan"), F.col("spending"), months, spend).alias("customer_segment"), "spending"
    )
    return (
        segmented.groupBy("customer_segment")
        .agg(F.count(F.lit(1)).alias("total_customers"), F.sum("spending").alias("segment_revenue"))
        .orderBy(F.col("segment_revenue").desc_nulls_last(), "customer_segment")
    )


CUSTOMER_SPENDING_SEGMENTS_SQL = f"""
SELECT customer_segment, count(*) AS total_customers, CAST(sum(spending) AS BIGINT) AS segment_revenue
FROM (SELECT CASE WHEN lifespan >= 12 AND spending > 5000 THEN 'VIP'
                  WHEN lifespan >= 12 AND spending <= 5000 THEN 'Regular'
                  ELSE 'New' END AS customer_segment, spending
      FROM (SELECT c.customer_key, c.first_name, c.last_name, CAST(sum(f.sales_amount) AS BIGINT) AS spending,
                   {q.month_diff('min(f.order_date)', 'max(f.order_date)')} AS lifespan
            FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
            GROUP BY c.customer_key, c.first_name, c.last_name))
GROUP BY customer_segment ORDER BY segment_revenue DESC NULLS LAST
"""

# Product revenue bands as (label, minimum revenue), highest first; lower or
# NULL revenue is REVENUE_BAND_OTHER.
REVENUE_BANDS = [("High Revenue", 50000), ("Medium Revenue", 10000)]
REVENUE_BAND_OTHER = "Low Revenue"


def product_revenue_segments(sales: DataFrame, products: DataFrame, high: int = 50000, medium: int = 10000) -> DataFrame:
    """Product groups (name, category) and their revenue per fixed revenue band."""
    keys = ["product_name", "category"]
    per_product = (
        with_products(sales, products, columns=keys)
        .groupBy(*keys)
        .agg(F.sum("sales_amount").alias("total_revenue"))
    )
    bands = [(REVENUE_BANDS[0][0], high), (REVENUE_BANDS[1][0], medium)]
    segmented = per_product.select(
        threshold_band(F.col("total_revenue"), bands, REVENUE_BAND_OTHER).alias("revenue_segment"), "total_revenue"
    )
    return (
        segmented.groupBy("revenue_segment")
        .agg(
            F.count(F.lit(1)).alias("total_products"),
            F.sum("total_revenue").alias("segment_revenue"),
            int_avg("total_revenue").alias("avg_product_revenue"),
        )
        .orderBy(F.col("segment_revenue").desc_nulls_last(), "revenue_segment")
    )


PRODUCT_REVENUE_SEGMENTS_SQL = f"""
SELECT revenue_segment, count(*) AS total_products, CAST(sum(total_revenue) AS BIGINT) AS segment_revenue,
       {q.int_avg('total_revenue')} AS avg_product_revenue
FROM (SELECT CASE WHEN total_revenue >= 50000 THEN 'High Revenue'
                  WHEN total_revenue >= 10000 THEN 'Medium Revenue'
                  ELSE 'Low Revenue' END AS revenue_segment, total_revenue
      FROM (SELECT p.product_name, p.category, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue
            FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key GROUP BY 1, 2))
GROUP BY revenue_segment ORDER BY segment_revenue DESC NULLS LAST
"""

# Purchase-frequency labels by minimum number of orders, highest first.
FREQUENCY_BANDS = [("Frequent Buyers", 20), ("Occasional Buyers", 10)]
FREQUENCY_OTHER = "One-Time / Low Activity"


def customer_frequency_segments(sales: DataFrame, customers: DataFrame, frequent: int = 20, occasional: int = 10) -> DataFrame:
    """Customers and their exact mean revenue per purchase-frequency segment."""
    per_order = pre_aggregate(sales, "customer_key", ["order_number"], {"order_revenue": F.sum("sales_amount")})
    per_customer = (
        with_customers(per_order, customers, columns=["first_name", "last_name"])
        .groupBy(*CUSTOMER_GROUP_KEYS)
        .agg(F.countDistinct("order_number").alias("orders"), F.sum("order_revenue").alias("revenue"))
    )
    bands = [(FREQUENCY_BANDS[0][0], frequent), (FREQUENCY_BANDS[1][0], occasional)]
    segmented = per_customer.select(
        threshold_band(F.col("orders"), bands, FREQUENCY_OTHER).alias("purchase_segment"), "revenue"
    )
    return (
        segmented.groupBy("purchase_segment")
        .agg(F.count(F.lit(1)).alias("total_customers"), ratio2(F.sum("revenue"), F.count("revenue")).alias("avg_customer_revenue"))
        .orderBy(F.col("avg_customer_revenue").desc_nulls_last(), "purchase_segment")
    )


CUSTOMER_FREQUENCY_SEGMENTS_SQL = f"""
SELECT purchase_segment, count(*) AS total_customers, {q.ratio2('sum(revenue)', 'count(revenue)')} AS avg_customer_revenue
FROM (SELECT CASE WHEN orders >= 20 THEN 'Frequent Buyers' WHEN orders >= 10 THEN 'Occasional Buyers'
                  ELSE 'One-Time / Low Activity' END AS purchase_segment, revenue
      FROM (SELECT c.customer_key, c.first_name, c.last_name, count(DISTINCT f.order_number) AS orders,
                   CAST(sum(f.sales_amount) AS BIGINT) AS revenue
            FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
            GROUP BY c.customer_key, c.first_name, c.last_name))
GROUP BY purchase_segment ORDER BY avg_customer_revenue DESC NULLS LAST
"""
