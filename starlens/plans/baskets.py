"""Which products are ordered together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.operators.joins import stored_small
from starlens.operators.ordering import materialize


def products_bought_together(sales: DataFrame) -> DataFrame:
    """Every pair of products that an order holds, with confidence both ways and lift.

    Orders with the same products are counted as one basket before pairs are
    formed, so the pairs grow with the number of different baskets, not of
    orders. A basket holds each product once, however many lines an order has.
    """
    orders = (
        sales.where("order_number IS NOT NULL AND product_key IS NOT NULL")
        .groupBy("order_number")
        .agg(F.array_sort(F.collect_set("product_key")).alias("basket"))
    )
    baskets = materialize(orders.groupBy("basket").agg(F.count(F.lit(1)).alias("orders")))
    counts = stored_small(
        baskets.select(F.explode("basket").alias("product"), "orders").groupBy("product").agg(F.sum("orders").alias("orders"))
    )
    every = baskets.agg(F.sum("orders").alias("all_orders"))
    pairs = (
        baskets.where(F.size("basket") > 1)
        .select("basket", "orders", F.posexplode("basket").alias("at", "product_a"))
        .select("orders", "product_a", F.explode(F.slice("basket", F.col("at") + 2, F.size("basket"))).alias("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.sum("orders").alias("orders_together"))
    )
    together, a, b = (F.col(c).cast("double") for c in ("orders_together", "orders_a", "orders_b"))
    return (
        pairs.join(counts.select(F.col("product").alias("product_a"), F.col("orders").alias("orders_a")), "product_a")
        .join(counts.select(F.col("product").alias("product_b"), F.col("orders").alias("orders_b")), "product_b")
        .crossJoin(F.broadcast(every))
        .select(
            "product_a",
            "product_b",
            "orders_together",
            "orders_a",
            "orders_b",
            (together / a).alias("confidence_a_b"),
            (together / b).alias("confidence_b_a"),
            (together * F.col("all_orders") / (a * b)).alias("lift"),
        )
    )


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH held AS (
  SELECT DISTINCT order_number, product_key FROM fact_sales WHERE order_number IS NOT NULL AND product_key IS NOT NULL),
counts AS (SELECT product_key, count(*) AS orders FROM held GROUP BY 1),
pairs AS (
  SELECT x.product_key AS product_a, y.product_key AS product_b, count(*) AS orders_together
  FROM held x JOIN held y ON x.order_number = y.order_number AND x.product_key < y.product_key GROUP BY 1, 2)
SELECT product_a, product_b, orders_together, a.orders AS orders_a, b.orders AS orders_b,
       CAST(orders_together AS DOUBLE) / a.orders AS confidence_a_b,
       CAST(orders_together AS DOUBLE) / b.orders AS confidence_b_a,
       CAST(orders_together AS DOUBLE) * (SELECT count(DISTINCT order_number) FROM held)
         / (CAST(a.orders AS DOUBLE) * b.orders) AS lift
FROM pairs JOIN counts a ON a.product_key = product_a JOIN counts b ON b.product_key = product_b
"""
