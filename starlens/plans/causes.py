"""Why revenue changed from one year to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _exact_sum(value: Column) -> Column:
    """The sum of doubles, the same in any order: whole parts and fractions are summed as integers."""
    whole = F.floor(value)
    return F.sum(whole) + F.sum(F.floor((value - whole) * 2**40)) / 2**40


def revenue_change_causes(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each category's yearly change in revenue, split into new and dropped products, volume and price.

    Order lines are summed by product and year first. Each sum then counts for its own
    year and as the year before of the next one, so no year is joined to another.
    A NULL product key is a product of its own, outside all categories.
    """
    categories = products.groupBy("product_key").agg(F.min("category").alias("category"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    yearly = (
        sales.where("order_date IS NOT NULL")
        .groupBy("product_key", F.year("order_date").alias("order_year"))
        .agg(total("sales_amount").alias("revenue"), total("quantity").alias("units"))
    )
    sums = F.struct("revenue", "units")
    none = F.when(F.lit(False), sums)
    both = (
        yearly.select("product_key", F.inline(F.array(
            F.struct(F.col("order_year"), sums.alias("now"), none.alias("before")),
            F.struct((F.col("order_year") + 1).alias("order_year"), none.alias("now"), sums.alias("before")),
        )))
        .groupBy("product_key", "order_year")
        .agg(F.max("now").alias("now"), F.max("before").alias("before"))
    )
    new, dropped, kept = F.col("before").isNull(), F.col("now").isNull(), F.col("before").isNotNull() & F.col("now").isNotNull()
    revenue, previous = F.coalesce("now.revenue", F.lit(0)), F.coalesce("before.revenue", F.lit(0))
    growth = F.when(F.col("before.units") != 0, F.col("now.units") / F.col("before.units") - 1).otherwise(0.0)
    volume = F.when(kept, previous * growth).otherwise(0.0)
    causes = (
        both.join(categories, "product_key", "left")
        .groupBy("category", "order_year")
        .agg(
            F.sum(previous).alias("previous_revenue"),
            F.sum(F.when(new, revenue).otherwise(0)).alias("new_products"),
            F.sum(F.when(dropped, -previous).otherwise(0)).alias("dropped_products"),
            _exact_sum(volume).alias("volume_effect"),
            (F.sum(F.when(kept, revenue - previous).otherwise(0)) - _exact_sum(volume)).alias("price_effect"),
            F.sum(revenue).alias("revenue"),
        )
    )
    # One row for each category and year: the first has no year before it, the last only looks back.
    every = Window.partitionBy()
    bounded = causes.withColumn("first", F.min("order_year").over(every)).withColumn("last", F.max("order_year").over(every))
    return bounded.where("order_year > first AND order_year < last").drop("first", "last")


REVENUE_CHANGE_CAUSES_SQL = """
WITH categories AS (SELECT product_key, min(category) AS category FROM dim_products GROUP BY 1),
yearly AS (
  SELECT category, f.product_key, year(order_date) AS y, coalesce(sum(sales_amount), 0) AS revenue, coalesce(sum(quantity), 0) AS units
  FROM fact_sales f LEFT JOIN categories c ON c.product_key = f.product_key WHERE order_date IS NOT NULL GROUP BY 1, 2, 3),
years AS (SELECT unnest(range(min(y) + 1, max(y) + 1)) AS order_year FROM yearly),
sold AS (SELECT DISTINCT category, product_key FROM yearly),
sides AS (
  SELECT s.category, order_year, n.y AS now, b.y AS before, coalesce(n.revenue, 0) AS revenue, coalesce(b.revenue, 0) AS previous,
         CASE WHEN n.y IS NULL OR b.y IS NULL OR b.units = 0 THEN 0.0
              ELSE CAST(b.revenue AS DOUBLE) * (CAST(n.units AS DOUBLE) / CAST(b.units AS DOUBLE) - 1) END AS volume
  FROM sold s CROSS JOIN years
  LEFT JOIN yearly n ON n.product_key IS NOT DISTINCT FROM s.product_key AND n.y = order_year
  LEFT JOIN yearly b ON b.product_key IS NOT DISTINCT FROM s.product_key AND b.y = order_year - 1
  WHERE n.y IS NOT NULL OR b.y IS NOT NULL)
SELECT category, CAST(order_year AS INTEGER) AS order_year, CAST(sum(previous) AS BIGINT) AS previous_revenue,
       CAST(coalesce(sum(revenue) FILTER (WHERE before IS NULL), 0) AS BIGINT) AS new_products,
       CAST(coalesce(-sum(previous) FILTER (WHERE now IS NULL), 0) AS BIGINT) AS dropped_products,
       sum(CAST(floor(volume) AS BIGINT)) + sum(CAST(floor((volume - floor(volume)) * 1099511627776) AS BIGINT)) / 1099511627776 AS volume_effect,
       coalesce(sum(revenue - previous) FILTER (WHERE now IS NOT NULL AND before IS NOT NULL), 0) - volume_effect AS price_effect,
       CAST(sum(revenue) AS BIGINT) AS revenue
FROM sides GROUP BY 1, 2
"""
