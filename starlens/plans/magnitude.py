"""Revenue breakdowns by customer and product attributes.

Every order line is joined to the dimension (a repeated key repeats the line;
unmatched lines, NULL keys included, form one NULL group). Distinct customer
and product counts use the fact's own key, so unmatched keys still count in
the NULL group. Shares are exact percentages of the revenue of all groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.functions import calendar_age, int_avg, int_div, resolve_as_of
from starlens.functions.bands import age_group
from starlens.operators import add_share_of_total, pre_aggregate, with_customers, with_products
from starlens.plans import sqltext as q


def _sorted(df: DataFrame, keys: list[str], first: Column) -> DataFrame:
    return df.orderBy(first, *[F.col(k).asc_nulls_first() for k in keys])


def _per_customer_order(sales: DataFrame) -> DataFrame:
    """Units and revenue per (customer key, order): the grain the customer breakdowns need."""
    return pre_aggregate(
        sales, "customer_key", ["order_number"], {"units": F.sum("quantity"), "revenue": F.sum("sales_amount")}
    )


def revenue_by_country(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers, orders, units, revenue, share and revenue per customer by country."""
    g = (
        with_customers(_per_customer_order(sales), customers, columns=["country"])
        .groupBy("country")
        .agg(
            F.countDistinct("customer_key").alias("customers"),
            F.countDistinct("order_number").alias("orders"),
            F.sum("units").alias("units_sold"),
            F.sum("revenue").alias("total_revenue"),
        )
    )
    out = add_share_of_total(g, "total_revenue", "revenue_pct").withColumn(
        "revenue_per_customer", int_div("total_revenue", "customers")
    )
    return _sorted(out, ["country"], F.col("total_revenue").desc_nulls_last())



REVENUE_BY_COUNTRY_SQL = f"""
SELECT country, customers, orders, units_sold, total_revenue,
       {q.pct2('total_revenue', 'sum(total_revenue) OVER ()')} AS revenue_pct,
       {q.int_div('total_revenue', 'customers')} AS revenue_per_customer
FROM (SELECT c.country, count(DISTINCT f.customer_key) AS customers, count(DISTINCT f.order_number) AS orders,
             CAST(sum(f.quantity) AS BIGINT) AS units_sold, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue
      FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key GROUP BY c.country)
ORDER BY total_revenue DESC NULLS LAST
"""


def _revenue_by_customer_attribute(sales: DataFrame, customers: DataFrame, attribute: str) -> DataFrame:
    g = (
        with_customers(_per_customer_order(sales), customers, columns=[attribute])
        .groupBy(attribute)
        .agg(
            F.countDistinct("customer_key").alias("customers"),
            F.countDistinct("order_number").alias("orders"),
            F.sum("units").alias("units_sold"),
            F.sum("revenue").alias("total_revenue"),
        )
    )
    return _sorted(add_share_of_total(g, "total_revenue", "revenue_pct"), [attribute], F.col("total_revenue").desc_nulls_last())


def revenue_by_gender(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers, orders, units, revenue and share by gender."""
    return _revenue_by_customer_attribute(sales, customers, "gender")


def revenue_by_marital_status(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers, orders, units, revenue and share by marital status."""
    return _revenue_by_customer_attribute(sales, customers, "marital_status")


def _attr_sql(attribute: str) -> str:
    return f"""
SELECT {attribute}, customers, orders, units_sold, total_revenue,
       {q.pct2('total_revenue', 'sum(total_revenue) OVER ()')} AS revenue_pct
FROM (SELECT c.{attribute}, count(DISTINCT f.customer_key) AS customers, count(DISTINCT f.order_number) AS orders,
             CAST(sum(f.quantity) AS BIGINT) AS units_sold, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue
      FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key GROUP BY c.{attribute})
ORDER BY total_revenue DESC NULLS LAST
"""


REVENUE_BY_GENDER_SQL = _attr_sql("gender")
REVENUE_BY_MARITAL_STATUS_SQL = _attr_sql("marital_status")


def revenue_by_category(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Products, orders, units, revenue, average selling price and share by category."""
    g = (
        with_products(sales, products, columns=["category"])
        .groupBy("category")
        .agg(
            F.countDistinct("product_key").alias("products"),
            F.countDistinct("order_number").alias("orders"),
            F.sum("quantity").alias("units_sold"),
            F.sum("sales_amount").alias("total_revenue"),
            int_avg("price").alias("avg_selling_price"),
        )
    )
    return _sorted(add_share_of_total(g, "total_revenue", "revenue_pct"), ["category"], F.col("total_revenue").desc_nulls_last())


REVENUE_BY_CATEGORY_SQL = f"""
SELECT category, products, orders, units_sold, total_revenue, avg_selling_price,
       {q.pct2('total_revenue', 'sum(total_revenue) OVER ()')} AS revenue_pct
FROM (SELECT p.category, count(DISTINCT f.product_key) AS products, count(DISTINCT f.order_number) AS orders,
             CAST(sum(f.quantity) AS BIGINT) AS units_sold, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue,
             {q.int_avg('f.price')} AS avg_selling_price
      FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key GROUP BY p.category)
ORDER BY total_revenue DESC NULLS LAST
"""


def revenue_by_subcategory(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Products, units and revenue by category and subcategory."""
    g = (
        with_products(sales, products, columns=["category", "subcategory"])
        .groupBy("category", "subcategory")
        .agg(
            F.countDistinct("product_key").alias("products"),
            F.sum("quantity").alias("units_sold"),
            F.sum("sales_amount").alias("total_revenue"),
        )
    )
    return g.orderBy(
        F.col("category").asc_nulls_first(), F.col("total_revenue").desc_nulls_last(), F.col("subcategory").asc_nulls_first()
    )


REVENUE_BY_SUBCATEGORY_SQL = """
SELECT p.category, p.subcategory, count(DISTINCT f.product_key) AS products,
       CAST(sum(f.quantity) AS BIGINT) AS units_sold, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue
FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
GROUP BY p.category, p.subcategory ORDER BY 1 NULLS FIRST, total_revenue DESC NULLS LAST
"""


def revenue_by_product_line(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Products, units, revenue and average selling price by product line."""
    g = (
        with_products(sales, products, columns=["product_line"])
        .groupBy("product_line")
        .agg(
            F.countDistinct("product_key").alias("products"),
            F.sum("quantity").alias("units_sold"),
            F.sum("sales_amount").alias("total_revenue"),
            int_avg("price").alias("avg_selling_price"),
        )
    )
    return _sorted(g, ["product_line"], F.col("total_revenue").desc_nulls_last())


REVENUE_BY_PRODUCT_LINE_SQL = f"""
SELECT p.product_line, count(DISTINCT f.product_key) AS products, CAST(sum(f.quantity) AS BIGINT) AS units_sold,
       CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue, {q.int_avg('f.price')} AS avg_selling_price
FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
GROUP BY p.product_line ORDER BY total_revenue DESC NULLS LAST
"""


def annual_revenue_by_category(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per year and category: distinct customers, units and revenue of dated lines."""
    g = (
        with_products(sales.where(F.col("order_date").isNotNull()), products, columns=["category"])
        .groupBy(F.year("order_date").alias("order_year"), "category")
        .agg(
            F.countDistinct("customer_key").alias("customers"),
            F.sum("quantity").alias("units_sold"),
            F.sum("sales_amount").alias("total_revenue"),
        )
    )
    return g.orderBy("order_year", F.col("total_revenue").desc_nulls_last(), F.col("category").asc_nulls_first())


ANNUAL_REVENUE_BY_CATEGORY_SQL = """
SELECT year(f.order_date) AS order_year, p.category, count(DISTINCT f.customer_key) AS customers,
       CAST(sum(f.quantity) AS BIGINT) AS units_sold, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue
FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
WHERE f.order_date IS NOT NULL GROUP BY 1, 2 ORDER BY 1, total_revenue DESC NULLS LAST
"""


def annual_revenue_by_country(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Per year and country: distinct customers and revenue of dated lines."""
    yearly = pre_aggregate(
        sales.where(F.col("order_date").isNotNull()).withColumn("order_year", F.year("order_date")),
        "customer_key",
        ["order_year"],
        {"revenue": F.sum("sales_amount")},
    )
    g = (
        with_customers(yearly, customers, columns=["country"])
        .groupBy("order_year", "country")
        .agg(F.countDistinct("customer_key").alias("customers"), F.sum("revenue").alias("total_revenue"))
    )
    return g.orderBy("order_year", F.col("total_revenue").desc_nulls_last(), F.col("country").asc_nulls_first())


ANNUAL_REVENUE_BY_COUNTRY_SQL = """
SELECT year(f.order_date) AS order_year, c.country, count(DISTINCT f.customer_key) AS customers,
       CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
WHERE f.order_date IS NOT NULL GROUP BY 1, 2 ORDER BY 1, total_revenue DESC NULLS LAST
"""

# Labels for ages under 50 and for a missing birthdate in this breakdown.
AGE_BAND_YOUNGEST = "<50"
AGE_BAND_UNKNOWN = "n/a"


def revenue_by_age_gender(sales: DataFrame, customers: DataFrame, as_of=None) -> DataFrame:
    """Revenue of known customers by calendar-year age band and gender (inner join)."""
    as_of_col = resolve_as_of(as_of)
    age = F.when(F.col("birthdate").isNotNull(), calendar_age("birthdate", as_of_col))
    banded = customers.select(
        "customer_key", "gender", age_group(age, AGE_BAND_YOUNGEST, AGE_BAND_UNKNOWN).alias("age_group")
    )
    per_key = pre_aggregate(
        sales, "customer_key", [], {"revenue": F.sum("sales_amount"), "priced_lines": F.count("sales_amount")}
    )
    g = (
        per_key.join(banded, "customer_key", "inner")
        .groupBy("age_group", "gender")
        .agg(
            F.countDistinct("customer_key").alias("customers"),
            F.sum("revenue").alias("total_revenue"),
            int_div(F.sum("revenue"), F.sum("priced_lines")).alias("avg_order_line_revenue"),
        )
    )
    return _sorted(g, ["age_group", "gender"], F.col("total_revenue").desc_nulls_last())


REVENUE_BY_AGE_GENDER_SQL = f"""
SELECT age_group, gender, count(DISTINCT customer_key) AS customers,
       CAST(sum(sales_amount) AS BIGINT) AS total_revenue, {q.int_avg('sales_amount')} AS avg_order_line_revenue
FROM (SELECT f.customer_key, f.sales_amount, c.gender,
             CASE WHEN c.birthdate IS NULL THEN 'n/a'
                  WHEN {q.year_diff('c.birthdate', 'CURRENT_DATE')} < 50 THEN '<50'
                  WHEN {q.year_diff('c.birthdate', 'CURRENT_DATE')} < 60 THEN '50-59'
                  WHEN {q.year_diff('c.birthdate', 'CURRENT_DATE')} < 70 THEN '60-69'
                  WHEN {q.year_diff('c.birthdate', 'CURRENT_DATE')} < 80 THEN '70-79'
                  WHEN {q.year_diff('c.birthdate', 'CURRENT_DATE')} < 90 THEN '80-89'
                  ELSE '90+' END AS age_group
      FROM fact_sales f JOIN dim_customers c ON f.customer_key = c.customer_key)
GROUP BY age_group, gender ORDER BY total_revenue DESC NULLS LAST
"""
