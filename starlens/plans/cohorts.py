"""How customers come back after their first purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlens.functions import month_start
from starlens.functions.dates import month_diff
from starlens.functions.exact import pct2


def customer_cohort_retention(sales: DataFrame) -> DataFrame:
    """Customers still buying, and their revenue, per month of first purchase and months since.

    Lines without a customer or an order date don't count. Lines are first
    summed per customer and month, so a heavy buyer is a few rows in every later step.
    """
    months = (
        sales.where("customer_key IS NOT NULL AND order_date IS NOT NULL")
        .groupBy("customer_key", month_start("order_date").alias("order_month"))
        .agg(F.sum("sales_amount").alias("revenue"))
        .withColumn("cohort_month", F.min("order_month").over(Window.partitionBy("customer_key")))
    )
    cells = months.groupBy("cohort_month", month_diff("cohort_month", "order_month").alias("months_since_first")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("revenue").alias("revenue")
    )
    cohort = Window.partitionBy("cohort_month")
    so_far = cohort.orderBy("months_since_first").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return cells.select(
        "cohort_month",
        "months_since_first",
        F.max(F.when(F.col("months_since_first") == 0, F.col("active_customers"))).over(cohort).alias("cohort_customers"),
        "active_customers",
        F.sum("revenue").over(so_far).alias("cumulative_revenue"),
        "revenue",
    ).select(
        "cohort_month",
        "months_since_first",
        "cohort_customers",
        "active_customers",
        pct2("active_customers", "cohort_customers").alias("retention_pct"),
        "revenue",
        "cumulative_revenue",
    )


CUSTOMER_COHORT_RETENTION_SQL = """
WITH months AS (
  SELECT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS order_month, sum(sales_amount) AS revenue
  FROM fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2),
firsts AS (SELECT customer_key, min(order_month) AS cohort_month FROM months GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_customers FROM firsts GROUP BY 1),
cells AS (
  SELECT cohort_month, date_diff('month', cohort_month, order_month) AS n, count(*) AS active, sum(revenue) AS revenue
  FROM months JOIN firsts USING (customer_key) GROUP BY 1, 2)
SELECT cohort_month, CAST(n AS INTEGER) AS months_since_first, cohort_customers, active AS active_customers,
       ((20000 * active + cohort_customers) // (2 * cohort_customers)) / 100.0 AS retention_pct,
       CAST(revenue AS BIGINT) AS revenue,
       CAST(sum(revenue) OVER (PARTITION BY cohort_month ORDER BY n) AS BIGINT) AS cumulative_revenue
FROM cells JOIN sizes USING (cohort_month)
"""
