"""Monthly sales by country and category with every subtotal.

Distinct orders and customers can't be added up from finer rows. So each order
(and each customer) is gathered once with the few combinations it occurs in,
names every cell of the cube that these fall into, and counts once in each. What
is shuffled after that is one row per cell and task, not one per line and level.
Until then, countries and categories are numbers, which take less room than names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.functions import month_start
from starlens.operators.joins import stored_small, with_customers, with_products
from starlens.operators.ordering import materialize

DIMENSIONS = ["order_month", "country", "category"]
LEVELS = range(8)


def _one_value(dimension: DataFrame, key: str, value: str) -> DataFrame:
    """One row per key with its smallest value, so that a join repeats no line."""
    return dimension.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(value).alias(value))


def _numbered(dimension: DataFrame, value: str) -> DataFrame:
    """A number for each different ``value`` of a dimension, a short list however many lines there are."""
    names = dimension.select(value).where(F.col(value).isNotNull()).distinct()
    return stored_small(names.select(value, F.monotonically_increasing_id().alias("number")))


def _to_numbers(lines: DataFrame, names: DataFrame, value: str) -> DataFrame:
    return lines.join(names, value, "left").withColumn(value, F.col("number")).drop("number")


def _to_names(cells: DataFrame, names: DataFrame, value: str) -> DataFrame:
    return cells.withColumnRenamed(value, "number").join(names, "number", "left").drop("number")


def _cell(level: int, month: Column, country: Column, category: Column) -> Column:
    """The cell of one combination on ``level``, which adds 4, 2 and 1 for months, countries and categories summed over."""
    month_type, number = "date", "bigint"
    return F.struct(
        F.lit(level).alias("level"),
        (F.lit(None).cast(month_type) if level & 4 else month).alias("order_month"),
        (F.lit(None).cast(number) if level & 2 else country).alias("country"),
        (F.lit(None).cast(number) if level & 1 else category).alias("category"),
    )


def _counted(lines: DataFrame, entity: str, out: str) -> DataFrame:
    """How many different values of ``entity`` each cell has."""
    places = lines.where(F.col(entity).isNotNull()).groupBy(entity).agg(F.collect_set(F.struct(*DIMENSIONS)).alias("places"))
    # Cells of different levels never equal each other, so each level is made distinct alone.
    cells = [F.array_distinct(F.transform("places", lambda p: _cell(level, p.order_month, p.country, p.category))) for level in LEVELS]
    return places.select(F.inline(F.concat(*cells))).groupBy("level", *DIMENSIONS).agg(F.count(F.lit(1)).alias(out))


def sales_cube(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, customers, units and revenue for each combination of month, country and category, and each subtotal.

    A column that is summed over is NULL; ``level`` tells that from a missing value.
    """
    countries, categories = _numbered(customers, "country"), _numbered(products, "category")
    lines = with_products(sales, _one_value(products, "product_key", "category"), columns=["category"])
    lines = _to_numbers(lines, categories, "category")
    # Lines are not added up before this join: that would move most of them once more.
    lines = lines.select("order_number", "customer_key", month_start("order_date").alias("order_month"), "category", "quantity", "sales_amount")
    lines = with_customers(lines, _one_value(customers, "customer_key", "country"), columns=["country"])
    lines = _to_numbers(lines, countries, "country")
    lines = materialize(lines.select("order_number", "customer_key", *DIMENSIONS, "quantity", "sales_amount"))
    sums = lines.groupBy(*DIMENSIONS).agg(F.sum("quantity").alias("units"), F.sum("sales_amount").alias("revenue"))
    sums = sums.select("units", "revenue", F.inline(F.array(*[_cell(level, *map(F.col, DIMENSIONS)) for level in LEVELS])))
    parts = sums.unionByName(_counted(lines, "order_number", "orders"), allowMissingColumns=True)
    parts = parts.unionByName(_counted(lines, "customer_key", "customers"), allowMissingColumns=True)
    cube = parts.groupBy("level", *DIMENSIONS).agg(
        F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
        F.coalesce(F.sum("customers"), F.lit(0)).alias("customers"),
        F.sum("units").alias("units"),
        F.sum("revenue").alias("revenue"),
    )
    cube = _to_names(_to_names(cube, countries, "country"), categories, "category")
    return cube.select("level", *DIMENSIONS, "orders", "customers", "units", "revenue")


SALES_CUBE_SQL = """
WITH lines AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, country, category,
         order_number, f.customer_key, quantity, sales_amount
  FROM fact_sales f
  LEFT JOIN (SELECT customer_key, min(country) AS country FROM dim_customers GROUP BY 1) c ON c.customer_key = f.customer_key
  LEFT JOIN (SELECT product_key, min(category) AS category FROM dim_products GROUP BY 1) p ON p.product_key = f.product_key)
SELECT CAST(4 * grouping(order_month) + 2 * grouping(country) + grouping(category) AS INTEGER) AS level,
       order_month, country, category, count(DISTINCT order_number) AS orders, count(DISTINCT customer_key) AS customers,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(sales_amount) AS BIGINT) AS revenue
FROM lines GROUP BY CUBE (order_month, country, category)
"""
