"""Days on which a category sold far more or less than usual."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlens.operators.calendar import on_every_day

WEEKS = 8
SPREADS = 8


def _median(values: Column) -> Column:
    """The median of an array; NULL if it is empty."""
    in_order, middle = F.sort_array(values), lambda n: F.call_function("div", n, F.lit(2)).cast("int")
    return (F.get(in_order, middle(F.size(values) - 1)) + F.get(in_order, middle(F.size(values)))) / 2


def unusual_sales_days(sales: DataFrame, products: DataFrame, weeks: int = WEEKS, spreads: int = SPREADS) -> DataFrame:
    """Each category's daily revenue, what its season and weekday lead to expect, and whether it is far off.

    A day is compared with the same weekday of the ``weeks`` weeks before and
    after it. Medians say what is usual, so single outliers don't move the
    baseline. Days without sales count as zero.
    """
    categories = products.where("product_key IS NOT NULL").groupBy("product_key").agg(F.min("category").alias("category"))
    days = sales.where("order_date IS NOT NULL").groupBy("product_key", F.col("order_date").alias("day")).agg(F.coalesce(F.sum("sales_amount"), F.lit(0)).alias("revenue"))
    lines = days.join(categories, "product_key", "left").select("category", "day", "revenue", F.lit(1).alias("lines"))
    same_weekday = Window.partitionBy("category", F.weekday("day")).orderBy("day")
    near = F.concat(F.collect_list("revenue").over(same_weekday.rowsBetween(-weeks, -1)), F.collect_list("revenue").over(same_weekday.rowsBetween(1, weeks)))
    compared = on_every_day(lines, "category", ["revenue"], "lines").withColumn("near", near).withColumn("expected", _median(F.col("near")))
    spread = _median(F.transform("near", lambda x: F.abs(x - F.col("expected"))))
    return compared.select("category", "day", "revenue", "expected", spread.alias("spread")).withColumn(
        "unusual", F.abs(F.col("revenue") - F.col("expected")) > spreads * F.col("spread")
    )


UNUSUAL_SALES_DAYS_SQL = f"""
WITH categories AS (SELECT product_key, min(category) AS category FROM dim_products GROUP BY 1),
lines AS (
  SELECT c.category, order_date, sales_amount FROM fact_sales f LEFT JOIN categories c ON c.product_key = f.product_key WHERE order_date IS NOT NULL),
calendar AS (SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) AS day FROM lines),
days AS (
  SELECT g.category, day, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue
  FROM (SELECT DISTINCT category FROM lines) g CROSS JOIN calendar
  LEFT JOIN lines l ON l.category IS NOT DISTINCT FROM g.category AND l.order_date = day GROUP BY 1, 2),
near AS (
  SELECT d.category, d.day, n.revenue AS other FROM days d CROSS JOIN (SELECT 7 * unnest(range(-{WEEKS}, {WEEKS} + 1)) AS apart)
  JOIN days n ON n.category IS NOT DISTINCT FROM d.category AND n.day = d.day + CAST(apart AS INTEGER) WHERE apart <> 0),
usual AS (SELECT category, day, median(other) AS expected FROM near GROUP BY 1, 2),
spreads AS (
  SELECT u.category, u.day, any_value(expected) AS expected, median(abs(other - expected)) AS spread
  FROM usual u JOIN near n ON n.category IS NOT DISTINCT FROM u.category AND n.day = u.day GROUP BY 1, 2)
SELECT d.category, d.day, revenue, expected, spread, abs(revenue - expected) > {SPREADS} * spread AS unusual
FROM days d LEFT JOIN spreads s ON s.category IS NOT DISTINCT FROM d.category AND s.day = d.day
"""
