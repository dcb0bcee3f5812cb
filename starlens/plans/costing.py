"""Profit with each sale costed at the price of purchase in force on its day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlens.functions import month_start


def cost_periods(products: DataFrame) -> DataFrame:
    """``product_id``, ``cost`` and the days ``valid_from`` (included) to ``valid_to`` (excluded) on which it holds.

    A version without a cost or start date says nothing. Of versions that start
    on one day, that with the highest key counts. A product's first cost also
    holds before its start, its last one without end: these bounds are NULL.
    """
    starts = products.where("product_id IS NOT NULL AND start_date IS NOT NULL AND cost IS NOT NULL").groupBy("product_id", "start_date")
    versions = starts.agg(F.max(F.struct("product_key", "cost"))["cost"].alias("cost"))
    own = Window.partitionBy("product_id").orderBy("start_date")
    return versions.select(
        "product_id", "cost", F.when(F.row_number().over(own) > 1, F.col("start_date")).alias("valid_from"), F.lead("start_date").over(own).alias("valid_to")
    )


def profit_by_cost_in_force(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Units, revenue, cost and profit per product and month, at the cost in force on each order date.

    Versions of a product share its id. Lines are summed per product key and
    day first; all lines of a day have one cost, so the join with the cost
    periods meets days instead of lines, whatever a product sells.
    """
    ids = products.where("product_key IS NOT NULL").groupBy("product_key").agg(F.min("product_id").alias("product_id"))
    days = sales.where("order_date IS NOT NULL").groupBy("product_key", "order_date").agg(F.sum("quantity").alias("units"), F.sum("sales_amount").alias("revenue"))
    day, period = days.join(ids, "product_key", "left").alias("d"), cost_periods(products).alias("p")
    in_force = F.expr("d.product_id = p.product_id AND (valid_from IS NULL OR order_date >= valid_from) AND (valid_to IS NULL OR order_date < valid_to)")
    sums = day.join(period, in_force, "left").groupBy("d.product_id", month_start("order_date").alias("order_month"))
    return sums.agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue"), F.sum(F.col("units") * F.col("cost")).alias("total_cost")).withColumn(
        "profit", F.col("revenue") - F.col("total_cost")
    )


PROFIT_BY_COST_IN_FORCE_SQL = """
WITH ids AS (SELECT product_key, min(product_id) AS product_id FROM dim_products GROUP BY 1),
versions AS (
  SELECT product_id, start_date, cost FROM dim_products WHERE start_date IS NOT NULL AND cost IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_id, start_date ORDER BY product_key DESC NULLS LAST, cost DESC) = 1),
lines AS (
  SELECT row_number() OVER () AS line, i.product_id, f.* FROM fact_sales f LEFT JOIN ids i ON i.product_key = f.product_key
  WHERE order_date IS NOT NULL),
costs AS (
  SELECT line, coalesce(arg_max(cost, start_date) FILTER (WHERE start_date <= order_date), arg_min(cost, start_date)) AS cost
  FROM lines l JOIN versions v ON v.product_id = l.product_id GROUP BY 1)
SELECT product_id, CAST(date_trunc('month', order_date) AS DATE) AS order_month, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(sales_amount) AS BIGINT) AS revenue, CAST(sum(quantity * cost) AS BIGINT) AS total_cost,
       CAST(sum(sales_amount) - sum(quantity * cost) AS BIGINT) AS profit
FROM lines LEFT JOIN costs USING (line) GROUP BY 1, 2
"""
