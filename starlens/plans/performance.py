"""Performance against a benchmark: a group mean, the mean of all customers,
a trailing monthly mean, and profit margins.

Means are true means. Each is carried as an exact sum S and a count k, so a
row's distance from the mean is ``(value * k - S) / k``, rounded once, and
labels compare the unrounded quantities (``value * k`` against ``S``).
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlens.functions import full_name, month_start, pct2, ratio2
from starlens.operators import pre_aggregate, with_customers, with_grand_total, with_products
from starlens.operators.ordering import materialize
from starlens.plans import sqltext as q

_WIDE = "decimal(38,0)"


def _scaled_gap(value: str, s: str, k: str) -> Column:
    """``value * k - S`` in wide decimals: k times the distance from the mean."""
    return F.col(value).cast(_WIDE) * F.col(k).cast(_WIDE) - F.col(s).cast(_WIDE)


# Labels for a product above, below and level with its category's mean.
PERFORMER_LABELS = ("High Performer", "Low Performer", "Average Performer")


def product_vs_category_average(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each product's revenue against the mean product revenue of its category."""
    keys = ["product_name", "category", "subcategory"]
    grouped = (
        with_products(sales, products, columns=keys)
        .groupBy(*keys)
        .agg(F.sum("quantity").alias("total_units_sold"), F.sum("sales_amount").alias("total_revenue"))
    )
    # Product groups are used twice (category means, then each product), so
    # they are stored once and the facts are scanned once.
    grouped = materialize(grouped)
    means = grouped.groupBy(F.col("category").alias("_cat")).agg(
        F.sum("total_revenue").alias("_s"), F.count("total_revenue").alias("_k")
    )
    joined = grouped.join(means, grouped["category"].eqNullSafe(means["_cat"]), "left")
    gap = _scaled_gap("total_revenue", "_s", "_k")
    high, low, average = PERFORMER_LABELS
    return (
        joined.select(
            *keys[:3],
            "total_units_sold",
            "total_revenue",
            ratio2(gap, F.col("_k")).alias("revenue_difference"),
            pct2(gap, F.col("_s")).alias("performance_pct"),
            F.when(gap > 0, high).when(gap < 0, low).otherwise(average).alias("performance_status"),
        )
        .orderBy(
            F.col("category").asc_nulls_first(),
            F.col("total_revenue").desc_nulls_last(),
            F.col("product_name").asc_nulls_first(),
            F.col("subcategory").asc_nulls_first(),
        )
    )


PRODUCT_VS_CATEGORY_AVERAGE_SQL = f"""
WITH g AS (
  SELECT p.product_name, p.category, p.subcategory, CAST(sum(f.quantity) AS BIGINT) AS total_units_sold,
         CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue
  FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key GROUP BY 1, 2, 3),
m AS (SELECT *, sum(total_revenue) OVER (PARTITION BY category) AS s, count(total_revenue) OVER (PARTITION BY category) AS k FROM g)
SELECT product_name, category, subcategory, total_units_sold, total_revenue,
       {q.ratio2('CAST(total_revenue AS HUGEINT) * k - s', 'k')} AS revenue_difference,
       {q.pct2('CAST(total_revenue AS HUGEINT) * k - s', 's')} AS performance_pct,
       CASE WHEN CAST(total_revenue AS HUGEINT) * k - s > 0 THEN 'High Performer'
            WHEN CAST(total_revenue AS HUGEINT) * k - s < 0 THEN 'Low Performer'
            ELSE 'Average Performer' END AS performance_status
FROM m ORDER BY category NULLS FIRST, total_revenue DESC NULLS LAST
"""

# Trend labels: no earlier year, more revenue, less revenue, otherwise.
TREND_LABELS = ("New Product", "Growth", "Decline", "Stable")


def product_performance_yoy(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Annual revenue per product against its previous year with sales (inner join, dated lines)."""
    yearly = (
        with_products(sales.where(F.col("order_date").isNotNull()), products, how="inner", columns=["product_name", "category"])
        .groupBy("product_name", "category", F.year("order_date").alias("order_year"))
        .agg(F.sum("sales_amount").alias("annual_revenue"))
    )
    w = Window.partitionBy("product_name").orderBy("order_year", F.col("category").asc_nulls_first())
    new, growth, decline, stable = TREND_LABELS
    return (
        yearly.withColumn("previous_year_revenue", F.lag("annual_revenue").over(w))
        .withColumn("revenue_change", F.col("annual_revenue") - F.col("previous_year_revenue"))
        .withColumn("revenue_growth_pct", pct2("revenue_change", "previous_year_revenue"))
        .withColumn(
            "performance_trend",
            F.when(F.col("previous_year_revenue").isNull(), new)
            .when(F.col("annual_revenue") > F.col("previous_year_revenue"), growth)
            .when(F.col("annual_revenue") < F.col("previous_year_revenue"), decline)
            .otherwise(stable),
        )
        .orderBy(F.col("product_name").asc_nulls_first(), "order_year", F.col("category").asc_nulls_first())
    )


PRODUCT_PERFORMANCE_YOY_SQL = f"""
SELECT product_name, category, order_year, annual_revenue, previous_year_revenue,
       annual_revenue - previous_year_revenue AS revenue_change,
       {q.pct2('annual_revenue - previous_year_revenue', 'previous_year_revenue')} AS revenue_growth_pct,
       CASE WHEN previous_year_revenue IS NULL THEN 'New Product'
            WHEN annual_revenue > previous_year_revenue THEN 'Growth'
            WHEN annual_revenue < previous_year_revenue THEN 'Decline'
            ELSE 'Stable' END AS performance_trend
FROM (SELECT *, lag(annual_revenue) OVER (PARTITION BY product_name ORDER BY order_year, category NULLS FIRST)
                AS previous_year_revenue
      FROM (SELECT p.product_name, p.category, year(f.order_date) AS order_year,
                   CAST(sum(f.sales_amount) AS BIGINT) AS annual_revenue
            FROM fact_sales f JOIN dim_products p ON f.product_key = p.product_key
            WHERE f.order_date IS NOT NULL GROUP BY 1, 2, 3))
ORDER BY product_name NULLS FIRST, order_year
"""

# Labels for a month at or above its trailing mean, and below it.
TREND_STATUS = ("Above Trend", "Below Trend")


def revenue_vs_rolling_average(sales: DataFrame, periods: int = 12) -> DataFrame:
    """Monthly revenue against the true mean of this and the ``periods - 1`` months present before it."""
    monthly = (
        sales.where(F.col("order_date").isNotNull())
        .groupBy(month_start("order_date").alias("order_month"))
        .agg(F.sum("sales_amount").alias("monthly_revenue"))
    )
    w = Window.orderBy("order_month").rowsBetween(-(periods - 1), Window.currentRow)
    with_mean = monthly.withColumn("_s", F.sum("monthly_revenue").over(w)).withColumn(
        "_k", F.count("monthly_revenue").over(w)
    )
    gap = _scaled_gap("monthly_revenue", "_s", "_k")
    above, below = TREND_STATUS
    return with_mean.select(
        "order_month",
        "monthly_revenue",
        ratio2("_s", "_k").alias("rolling_12m_average"),
        ratio2(gap, F.col("_k")).alias("revenue_difference"),
        F.when(gap >= 0, above).otherwise(below).alias("trend_status"),
    ).orderBy("order_month")


REVENUE_VS_ROLLING_AVERAGE_SQL = f"""
SELECT order_month, monthly_revenue, {q.ratio2('s', 'k')} AS rolling_12m_average,
       {q.ratio2('CAST(monthly_revenue AS HUGEINT) * k - s', 'k')} AS revenue_difference,
       CASE WHEN CAST(monthly_revenue AS HUGEINT) * k - s >= 0 THEN 'Above Trend' ELSE 'Below Trend' END AS trend_status
FROM (SELECT *, sum(monthly_revenue) OVER w AS s, count(monthly_revenue) OVER w AS k
      FROM (SELECT {q.month_start('order_date')} AS order_month, CAST(sum(sales_amount) AS BIGINT) AS monthly_revenue
            FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1)
      WINDOW w AS (ORDER BY order_month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW))
ORDER BY order_month
"""

# Customer value labels by multiple of the mean customer revenue, highest
# first; below every multiple (or NULL revenue) is CUSTOMER_VALUE_OTHER.
CUSTOMER_VALUE_MULTIPLES = [("VIP", 2.0), ("High Value", 1.0), ("Average Value", 0.5)]
CUSTOMER_VALUE_OTHER = "Low Value"


def customer_vs_average(sales: DataFrame, customers: DataFrame, multiples=None) -> DataFrame:
    """Each customer's lifetime revenue against the mean over all customers, labelled by multiple."""
    keys = ["customer_number", "first_name", "last_name", "country"]
    per_order = pre_aggregate(sales, "customer_key", ["order_number"], {"revenue": F.sum("sales_amount")})
    grouped = (
        with_customers(per_order, customers, columns=keys)
        .groupBy(*keys)
        .agg(F.countDistinct("order_number").alias("total_orders"), F.sum("revenue").alias("lifetime_revenue"))
    )
    measured = with_grand_total(grouped, {"_s": F.sum("lifetime_revenue"), "_k": F.count("lifetime_revenue")})
    scaled = F.col("lifetime_revenue").cast(_WIDE) * F.col("_k").cast(_WIDE)
    total = F.col("_s").cast(_WIDE)
    label = None
    for name, multiple in multiples or CUSTOMER_VALUE_MULTIPLES:
        # value >= (n / d) * S / k, compared exactly as d * value * k >= n * S
        n, d = Fraction(str(multiple)).as_integer_ratio()
        cond = scaled * F.lit(d).cast(_WIDE) >= total * F.lit(n).cast(_WIDE)
        label = F.when(cond, name) if label is None else label.when(cond, name)
    label = label.otherwise(CUSTOMER_VALUE_OTHER)
    return measured.select(
        "customer_number",
        full_name().alias("customer_name"),
        "country",
        "total_orders",
        "lifetime_revenue",
        ratio2("_s", "_k").alias("average_customer_revenue"),
        ratio2(_scaled_gap("lifetime_revenue", "_s", "_k"), F.col("_k")).alias("revenue_difference"),
        label.alias("customer_segment"),
    ).orderBy(F.col("lifetime_revenue").desc_nulls_last(), *[F.col(k).asc_nulls_first() for k in ("customer_number",)])


CUSTOMER_VS_AVERAGE_SQL = f"""
WITH g AS (
  SELECT c.customer_number, c.first_name, c.last_name, c.country, count(DISTINCT f.order_number) AS total_orders,
         CAST(sum(f.sales_amount) AS BIGINT) AS lifetime_revenue
  FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key GROUP BY 1, 2, 3, 4),
m AS (SELECT *, sum(lifetime_revenue) OVER () AS s, count(lifetime_revenue) OVER () AS k FROM g)
SELECT customer_number, {q.full_name()} AS customer_name, country, total_orders, lifetime_revenue,
       {q.ratio2('s', 'k')} AS average_customer_revenue,
       {q.ratio2('CAST(lifetime_revenue AS HUGEINT) * k - s', 'k')} AS revenue_difference,
       CASE WHEN CAST(lifetime_revenue AS HUGEINT) * k >= 2 * s THEN 'VIP'
            WHEN CAST(lifetime_revenue AS HUGEINT) * k >= s THEN 'High Value'
            WHEN 2 * CAST(lifetime_revenue AS HUGEINT) * k >= s THEN 'Average Value'
            ELSE 'Low Value' END AS customer_segment
FROM m ORDER BY lifetime_revenue DESC NULLS LAST
"""


def product_profit_margin(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Units, revenue, cost, profit and margin per product name and category."""
    keys = ["product_name", "category"]
    grouped = (
        with_products(sales, products, columns=keys + ["cost"])
        .groupBy(*keys)
        .agg(
            F.sum("quantity").alias("total_units_sold"),
            F.sum("sales_amount").alias("total_revenue"),
            F.sum(F.col("cost") * F.col("quantity")).alias("total_cost"),
        )
    )
    return (
        grouped.withColumn("total_profit", F.col("total_revenue") - F.col("total_cost"))
        .withColumn("profit_margin_pct", pct2("total_profit", "total_revenue"))
        .orderBy(F.col("total_profit").desc_nulls_last(), *[F.col(k).asc_nulls_first() for k in keys])
    )


PRODUCT_PROFIT_MARGIN_SQL = f"""
SELECT product_name, category, total_units_sold, total_revenue, total_cost, total_revenue - total_cost AS total_profit,
       {q.pct2('total_revenue - total_cost', 'total_revenue')} AS profit_margin_pct
FROM (SELECT p.product_name, p.category, CAST(sum(f.quantity) AS BIGINT) AS total_units_sold,
             CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue, CAST(sum(p.cost * f.quantity) AS BIGINT) AS total_cost
      FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key GROUP BY 1, 2)
ORDER BY total_profit DESC NULLS LAST
"""
