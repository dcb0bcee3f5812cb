"""Rankings: top and bottom n, top n per group, and rank movement by year.

Top-n over a whole relation is an ordered limit, which Spark runs as a
per-partition top-n followed by a merge of those small lists. Ranks within a
group use ``dense_rank`` over a window partitioned by the group; the filter on
the rank lets Spark cut every partition to its leading ranks before the
shuffle (``WindowGroupLimit``), so the shuffle carries only candidate rows.
Ties at a cut are broken by the grouping columns, so results never depend on
partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlens.functions import day_diff, full_name, int_avg, int_div, pct2
from starlens.operators import pre_aggregate, with_customers, with_grand_total, with_products
from starlens.plans import sqltext as q

PRODUCT_KEYS = ["product_number", "product_name", "category", "subcategory"]


def _product_measures(sales: DataFrame, products: DataFrame) -> DataFrame:
    grouped = (
        with_products(sales, products, columns=PRODUCT_KEYS)
        .groupBy(*PRODUCT_KEYS)
        .agg(
            F.countDistinct("order_number").alias("total_orders"),
            F.sum("quantity").alias("total_units_sold"),
            int_avg("price").alias("avg_selling_price"),
            F.sum("sales_amount").alias("total_revenue"),
        )
    )
    return with_grand_total(grouped, {"_all_revenue": F.sum("total_revenue")}).withColumn(
        "revenue_percentage", pct2("total_revenue", "_all_revenue")
    ).drop("_all_revenue")


def top_products(sales: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """The n products with the highest revenue, with their share of all revenue."""
    order = [F.col("total_revenue").desc_nulls_last(), *[F.col(k).asc_nulls_first() for k in PRODUCT_KEYS]]
    return _product_measures(sales, products).orderBy(*order).limit(n)


def bottom_products(sales: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """The n sold products with the lowest revenue (NULL revenue first)."""
    order = [F.col("total_revenue").asc_nulls_first(), *[F.col(k).asc_nulls_first() for k in PRODUCT_KEYS]]
    return _product_measures(sales, products).orderBy(*order).limit(n)


_PRODUCT_MEASURES_SQL = f"""
SELECT product_number, product_name, category, subcategory, total_orders, total_units_sold, avg_selling_price,
       total_revenue, {q.pct2('total_revenue', 'sum(total_revenue) OVER ()')} AS revenue_percentage
FROM (SELECT p.product_number, p.product_name, p.category, p.subcategory,
             count(DISTINCT f.order_number) AS total_orders, CAST(sum(f.quantity) AS BIGINT) AS total_units_sold,
             {q.int_avg('f.price')} AS avg_selling_price, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue
      FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
      GROUP BY p.product_number, p.product_name, p.category, p.subcategory)
"""
_TIES = "product_number ASC NULLS FIRST, product_name ASC NULLS FIRST, category ASC NULLS FIRST, subcategory ASC NULLS FIRST"
TOP_PRODUCTS_SQL = f"{_PRODUCT_MEASURES_SQL} ORDER BY total_revenue DESC NULLS LAST, {_TIES} LIMIT 10"
BOTTOM_PRODUCTS_SQL = f"{_PRODUCT_MEASURES_SQL} ORDER BY total_revenue ASC NULLS FIRST, {_TIES} LIMIT 10"


def _per_customer_order(sales: DataFrame) -> DataFrame:
    """Revenue and first and last order date per (customer key, order), joined instead of lines."""
    return pre_aggregate(
        sales,
        "customer_key",
        ["order_number"],
        {"revenue": F.sum("sales_amount"), "first_date": F.min("order_date"), "last_date": F.max("order_date")},
    )


def top_customers(sales: DataFrame, customers: DataFrame, n: int = 10) -> DataFrame:
    """The n customers with the highest lifetime revenue, with order history."""
    keys = ["customer_number", "first_name", "last_name", "country"]
    grouped = (
        with_customers(_per_customer_order(sales), customers, columns=keys)
        .groupBy(*keys)
        .agg(
            F.sum("revenue").alias("lifetime_revenue"),
            F.countDistinct("order_number").alias("total_orders"),
            F.min("first_date").alias("first_order"),
            F.max("last_date").alias("last_order"),
        )
    )
    order = [F.col("lifetime_revenue").desc_nulls_last(), *[F.col(k).asc_nulls_first() for k in keys]]
    return (
        grouped.orderBy(*order)
        .limit(n)
        .select(
            "customer_number",
            full_name().alias("customer_name"),
            "country",
            "lifetime_revenue",
            "total_orders",
            "first_order",
            "last_order",
            int_div("lifetime_revenue", "total_orders").alias("avg_order_value"),
            day_diff("first_order", "last_order").alias("customer_lifetime_days"),
        )
    )


TOP_CUSTOMERS_SQL = f"""
SELECT customer_number, {q.full_name()} AS customer_name, country, lifetime_revenue, total_orders,
       first_order, last_order, {q.int_div('lifetime_revenue', 'total_orders')} AS avg_order_value,
       {q.day_diff('first_order', 'last_order')} AS customer_lifetime_days
FROM (SELECT c.customer_number, c.first_name, c.last_name, c.country,
             CAST(sum(f.sales_amount) AS BIGINT) AS lifetime_revenue, count(DISTINCT f.order_number) AS total_orders,
             min(f.order_date) AS first_order, max(f.order_date) AS last_order
      FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
      GROUP BY c.customer_number, c.first_name, c.last_name, c.country)
ORDER BY lifetime_revenue DESC NULLS LAST, customer_number ASC NULLS FIRST, first_name ASC NULLS FIRST,
         last_name ASC NULLS FIRST, country ASC NULLS FIRST
LIMIT 10
"""


def most_active_customers(sales: DataFrame, customers: DataFrame, n: int = 10) -> DataFrame:
    """The n customers (by number and name) with the most orders."""
    keys = ["customer_number", "first_name", "last_name"]
    grouped = (
        with_customers(_per_customer_order(sales), customers, columns=keys)
        .groupBy(*keys)
        .agg(F.countDistinct("order_number").alias("total_orders"), F.sum("revenue").alias("lifetime_revenue"))
    )
    order = [F.col("total_orders").desc_nulls_last(), *[F.col(k).asc_nulls_first() for k in keys]]
    return grouped.orderBy(*order).limit(n).select(
        "customer_number", full_name().alias("customer_name"), "total_orders", "lifetime_revenue"
    )


MOST_ACTIVE_CUSTOMERS_SQL = f"""
SELECT customer_number, {q.full_name()} AS customer_name, total_orders, lifetime_revenue
FROM (SELECT c.customer_number, c.first_name, c.last_name, count(DISTINCT f.order_number) AS total_orders,
             CAST(sum(f.sales_amount) AS BIGINT) AS lifetime_revenue
      FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
      GROUP BY c.customer_number, c.first_name, c.last_name)
ORDER BY total_orders DESC NULLS LAST, customer_number ASC NULLS FIRST, first_name ASC NULLS FIRST,
         last_name ASC NULLS FIRST
LIMIT 10
"""


def top_products_per_category(sales: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """Products (by category, subcategory, name) holding the n highest dense revenue ranks of their category."""
    keys = ["category", "subcategory", "product_name"]
    grouped = (
        with_products(sales, products, columns=keys)
        .groupBy(*keys)
        .agg(F.sum("sales_amount").alias("total_revenue"))
    )
    w = Window.partitionBy("category").orderBy(F.col("total_revenue").desc_nulls_last())
    return (
        grouped.withColumn("revenue_rank", F.dense_rank().over(w))
        .where(F.col("revenue_rank") <= n)
        .orderBy(
            F.col("category").asc_nulls_first(),
            "revenue_rank",
            F.col("subcategory").asc_nulls_first(),
            F.col("product_name").asc_nulls_first(),
        )
    )


TOP_PRODUCTS_PER_CATEGORY_SQL = """
SELECT * FROM (
  SELECT category, subcategory, product_name, total_revenue,
         CAST(dense_rank() OVER (PARTITION BY category ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank
  FROM (SELECT p.category, p.subcategory, p.product_name, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue
        FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
        GROUP BY p.category, p.subcategory, p.product_name))
WHERE revenue_rank <= 5 ORDER BY category NULLS FIRST, revenue_rank
"""


def top_customers_per_country(sales: DataFrame, customers: DataFrame, n: int = 5) -> DataFrame:
    """Customer names holding the n highest dense revenue ranks of their country."""
    keys = ["country", "first_name", "last_name"]
    per_key = pre_aggregate(sales, "customer_key", [], {"revenue": F.sum("sales_amount")})
    grouped = (
        with_customers(per_key, customers, columns=keys)
        .groupBy(*keys)
        .agg(F.sum("revenue").alias("lifetime_revenue"))
    )
    w = Window.partitionBy("country").orderBy(F.col("lifetime_revenue").desc_nulls_last())
    return (
        grouped.withColumn("country_rank", F.dense_rank().over(w))
        .where(F.col("country_rank") <= n)
        .orderBy(
            F.col("country").asc_nulls_first(),
            "country_rank",
            F.col("first_name").asc_nulls_first(),
            F.col("last_name").asc_nulls_first(),
        )
        .select("country", full_name().alias("customer_name"), "lifetime_revenue", "country_rank")
    )


TOP_CUSTOMERS_PER_COUNTRY_SQL = f"""
SELECT country, {q.full_name()} AS customer_name, lifetime_revenue, country_rank FROM (
  SELECT country, first_name, last_name, lifetime_revenue,
         CAST(dense_rank() OVER (PARTITION BY country ORDER BY lifetime_revenue DESC NULLS LAST) AS INTEGER) AS country_rank
  FROM (SELECT c.country, c.first_name, c.last_name, CAST(sum(f.sales_amount) AS BIGINT) AS lifetime_revenue
        FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
        GROUP BY c.country, c.first_name, c.last_name))
WHERE country_rank <= 5 ORDER BY country NULLS FIRST, country_rank
"""

# Rank movement labels: no rank the year before, a better (smaller) rank,
# a worse rank, the same rank.
RANK_STATUS = ("New", "Improved", "Declined", "No Change")


def product_rank_yoy(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each product name's yearly dense revenue rank against its rank in exactly the year before."""
    yearly = (
        with_products(sales.where(F.col("order_date").isNotNull()), products, columns=["product_name"])
        .groupBy("product_name", F.year("order_date").alias("order_year"))
        .agg(F.sum("sales_amount").alias("current_revenue"))
    )
    ranked = yearly.withColumn(
        "current_rank",
        F.dense_rank().over(Window.partitionBy("order_year").orderBy(F.col("current_revenue").desc_nulls_last())),
    )
    by_name = Window.partitionBy("product_name").orderBy("order_year")
    adjacent = (F.lag("order_year").over(by_name) == F.col("order_year") - 1) & F.col("product_name").isNotNull()
    new, improved, declined, same = RANK_STATUS
    return (
        ranked.select(
            "product_name",
            "order_year",
            "current_revenue",
            F.when(adjacent, F.lag("current_revenue").over(by_name)).alias("previous_revenue"),
            "current_rank",
            F.when(adjacent, F.lag("current_rank").over(by_name)).alias("previous_rank"),
        )
        .withColumn(
            "ranking_status",
            F.when(F.col("previous_rank").isNull(), new)
            .when(F.col("current_rank") < F.col("previous_rank"), improved)
            .when(F.col("current_rank") > F.col("previous_rank"), declined)
            .otherwise(same),
        )
        .orderBy(F.col("order_year").desc(), "current_rank", F.col("product_name").asc_nulls_first())
    )


PRODUCT_RANK_YOY_SQL = """
WITH yearly AS (
  SELECT p.product_name, year(f.order_date) AS order_year, CAST(sum(f.sales_amount) AS BIGINT) AS current_revenue
  FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
  WHERE f.order_date IS NOT NULL GROUP BY 1, 2),
ranked AS (
  SELECT *, CAST(dense_rank() OVER (PARTITION BY order_year ORDER BY current_revenue DESC NULLS LAST) AS INTEGER) AS current_rank
  FROM yearly)
SELECT cur.product_name, cur.order_year, cur.current_revenue, prev.current_revenue AS previous_revenue,
       cur.current_rank, prev.current_rank AS previous_rank,
       CASE WHEN prev.current_rank IS NULL THEN 'New'
            WHEN cur.current_rank < prev.current_rank THEN 'Improved'
            WHEN cur.current_rank > prev.current_rank THEN 'Declined'
            ELSE 'No Change' END AS ranking_status
FROM ranked cur LEFT JOIN ranked prev
  ON cur.product_name = prev.product_name AND prev.order_year = cur.order_year - 1
ORDER BY cur.order_year DESC, cur.current_rank
"""
