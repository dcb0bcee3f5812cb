"""Part-to-whole: shares of revenue, running shares and the Pareto split.

Shares and running shares are exact: running sums of integer revenue divided
by the total once, never sums of rounded shares. Categories and countries are
short lists, so their running share is an ordinary window over the roll-up;
the product Pareto split runs over every product group and uses the bucketed
distributed running sum instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlens.functions import pct2
from starlens.operators import add_share_of_total, global_running_sum, pre_aggregate, with_customers, with_grand_total, with_products
from starlens.plans import sqltext as q


def _running_share(df: DataFrame, keys: list[str], partition: list[str] | None = None) -> DataFrame:
    """Add exact share and running share of ``r`` within ``partition`` (or overall)."""
    order = [F.col("r").desc_nulls_last(), *[F.col(k).asc_nulls_first() for k in keys]]
    base = Window.partitionBy(*partition) if partition else Window.partitionBy()
    running = base.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn("_t", F.sum("r").over(base)).withColumn(
        "_upto", F.coalesce(F.sum("r").over(running), F.lit(0))
    )


def category_revenue_share(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each category's share of revenue and the running share in descending revenue order."""
    per = with_products(sales, products, columns=["category"]).groupBy("category").agg(F.sum("sales_amount").alias("r"))
    shared = _running_share(per, ["category"])
    return shared.orderBy(F.col("r").desc_nulls_last(), F.col("category").asc_nulls_first()).select(
        "category", pct2("r", "_t").alias("revenue_share_pct"), pct2("_upto", "_t").alias("cumulative_share_pct")
    )


CATEGORY_REVENUE_SHARE_SQL = f"""
SELECT category, {q.pct2('r', 't')} AS revenue_share_pct, {q.pct2('upto', 't')} AS cumulative_share_pct
FROM (SELECT category, r, sum(r) OVER () AS t,
             coalesce(sum(r) OVER (ORDER BY r DESC NULLS LAST, category ASC NULLS FIRST
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS upto
      FROM (SELECT p.category, CAST(sum(f.sales_amount) AS BIGINT) AS r
            FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key GROUP BY 1))
ORDER BY r DESC NULLS LAST, category ASC NULLS FIRST
"""


def country_revenue_share(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Each country's customers, orders, revenue share and running share."""
    per_order = pre_aggregate(sales, "customer_key", ["order_number"], {"revenue": F.sum("sales_amount")})
    per = (
        with_customers(per_order, customers, columns=["country"])
        .groupBy("country")
        .agg(
            F.countDistinct("customer_key").alias("total_customers"),
            F.countDistinct("order_number").alias("total_orders"),
            F.sum("revenue").alias("r"),
        )
    )
    shared = _running_share(per, ["country"])
    return shared.orderBy(F.col("r").desc_nulls_last(), F.col("country").asc_nulls_first()).select(
        "country",
        "total_customers",
        "total_orders",
        pct2("r", "_t").alias("revenue_share_pct"),
        pct2("_upto", "_t").alias("cumulative_share_pct"),
    )


COUNTRY_REVENUE_SHARE_SQL = f"""
SELECT country, total_customers, total_orders, {q.pct2('r', 't')} AS revenue_share_pct,
       {q.pct2('upto', 't')} AS cumulative_share_pct
FROM (SELECT *, sum(r) OVER () AS t,
             coalesce(sum(r) OVER (ORDER BY r DESC NULLS LAST, country ASC NULLS FIRST
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS upto
      FROM (SELECT c.country, count(DISTINCT f.customer_key) AS total_customers,
                   count(DISTINCT f.order_number) AS total_orders, CAST(sum(f.sales_amount) AS BIGINT) AS r
            FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key GROUP BY 1))
ORDER BY r DESC NULLS LAST, country ASC NULLS FIRST
"""


def subcategory_revenue_share(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each subcategory's share of its category's revenue and the running share within it."""
    per = (
        with_products(sales, products, columns=["category", "subcategory"])
        .groupBy("category", "subcategory")
        .agg(F.sum("sales_amount").alias("r"))
    )
    shared = _running_share(per, ["subcategory"], partition=["category"])
    return shared.orderBy(
        F.col("category").asc_nulls_first(), F.col("r").desc_nulls_last(), F.col("subcategory").asc_nulls_first()
    ).select(
        "category",
        "subcategory",
        pct2("r", "_t").alias("category_share_pct"),
        pct2("_upto", "_t").alias("cumulative_category_share_pct"),
    )


SUBCATEGORY_REVENUE_SHARE_SQL = f"""
SELECT category, subcategory, {q.pct2('r', 't')} AS category_share_pct,
       {q.pct2('upto', 't')} AS cumulative_category_share_pct
FROM (SELECT *, sum(r) OVER (PARTITION BY category) AS t,
             coalesce(sum(r) OVER (PARTITION BY category ORDER BY r DESC NULLS LAST, subcategory ASC NULLS FIRST
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS upto
      FROM (SELECT p.category, p.subcategory, CAST(sum(f.sales_amount) AS BIGINT) AS r
            FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key GROUP BY 1, 2))
ORDER BY category NULLS FIRST, r DESC NULLS LAST, subcategory NULLS FIRST
"""


def demographic_revenue_share(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Matched customers, revenue and share per (gender, marital status)."""
    per_key = pre_aggregate(sales, "customer_key", [], {"revenue": F.sum("sales_amount")})
    per = (
        with_customers(per_key, customers, columns=["gender", "marital_status"])
        .groupBy("gender", "marital_status")
        .agg(F.countDistinct("dim_customer_key").alias("total_customers"), F.sum("revenue").alias("total_revenue"))
    )
    shared = add_share_of_total(per, "total_revenue", "revenue_share_pct")
    return shared.orderBy(
        F.col("total_revenue").desc_nulls_last(), F.col("gender").asc_nulls_first(), F.col("marital_status").asc_nulls_first()
    )


DEMOGRAPHIC_REVENUE_SHARE_SQL = f"""
SELECT gender, marital_status, total_customers, total_revenue,
       {q.pct2('total_revenue', 'sum(total_revenue) OVER ()')} AS revenue_share_pct
FROM (SELECT c.gender, c.marital_status, count(DISTINCT c.customer_key) AS total_customers,
             CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue
      FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key GROUP BY 1, 2)
ORDER BY total_revenue DESC NULLS LAST
"""

# Pareto labels: groups within the cutoff share, and the rest.
PARETO_LABELS = ("Top Revenue Drivers", "Long Tail Products")


def product_pareto(sales: DataFrame, products: DataFrame, cutoff: float = 80, buckets: int = 64) -> DataFrame:
    """Split product groups (name, category) into the revenue drivers up to ``cutoff`` percent and the long tail."""
    keys = ["product_name", "category"]
    per = with_products(sales, products, columns=keys).groupBy(*keys).agg(F.sum("sales_amount").alias("r"))
    ties = [F.col(k).asc_nulls_first() for k in keys]
    running = global_running_sum(per, "r", "r", "_upto", tie_breakers=ties, buckets=buckets)
    total = with_grand_total(running, {"_t": F.sum("r")}, materialize_input=False)
    share = pct2("_upto", "_t")
    top, tail = PARETO_LABELS
    return total.select(
        "product_name",
        "category",
        F.col("r").cast("double").alias("total_revenue"),
        share.alias("cumulative_share_pct"),
        F.when(share <= cutoff, top).otherwise(tail).alias("pareto_segment"),
    ).orderBy(F.col("total_revenue").desc_nulls_last(), *ties)


PRODUCT_PARETO_SQL = f"""
SELECT product_name, category, CAST(r AS DOUBLE) AS total_revenue, {q.pct2('upto', 't')} AS cumulative_share_pct,
       CASE WHEN {q.pct2('upto', 't')} <= 80 THEN 'Top Revenue Drivers' ELSE 'Long Tail Products' END AS pareto_segment
FROM (SELECT *, sum(r) OVER () AS t,
             coalesce(sum(r) OVER (ORDER BY r DESC NULLS LAST, product_name ASC NULLS FIRST, category ASC NULLS FIRST
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS upto
      FROM (SELECT p.product_name, p.category, CAST(sum(f.sales_amount) AS BIGINT) AS r
            FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key GROUP BY 1, 2))
ORDER BY r DESC NULLS LAST, product_name ASC NULLS FIRST, category ASC NULLS FIRST
"""
