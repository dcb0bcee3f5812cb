"""Change over time: monthly and yearly roll-ups, growth, seasonality,
moving averages and running totals.

Periods are calendar months (as the first day of the month) or years of the
order date; periods without lines are absent, never zero-filled. Previous
values, moving windows and running totals step over the rows present, so a
gap is skipped rather than counted. The period windows run over the roll-up,
which holds one row per period whatever the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlens.functions import int_avg, int_avg_over, month_name, month_start, pct2
from starlens.operators import with_products
from starlens.plans import sqltext as q


def _dated(sales: DataFrame) -> DataFrame:
    return sales.where(F.col("order_date").isNotNull())


def _running(order_col: str, partition: list[str] | None = None) -> Window:
    w = Window.partitionBy(*partition) if partition else Window
    return w.orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def monthly_performance(sales: DataFrame) -> DataFrame:
    """Per month: orders, distinct customers, units, revenue and truncated mean unit price."""
    return (
        _dated(sales)
        .groupBy(month_start("order_date").alias("order_month"))
        .agg(
            F.countDistinct("order_number").alias("total_orders"),
            F.countDistinct("customer_key").alias("unique_customers"),
            F.sum("quantity").alias("total_units_sold"),
            F.sum("sales_amount").alias("total_revenue"),
            int_avg("price").alias("avg_unit_price"),
        )
        .orderBy("order_month")
    )


MONTHLY_PERFORMANCE_SQL = f"""
SELECT {q.month_start('order_date')} AS order_month, count(DISTINCT order_number) AS total_orders,
       count(DISTINCT customer_key) AS unique_customers, CAST(sum(quantity) AS BIGINT) AS total_units_sold,
       CAST(sum(sales_amount) AS BIGINT) AS total_revenue, {q.int_avg('price')} AS avg_unit_price
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def revenue_growth_yoy(sales: DataFrame) -> DataFrame:
    """Yearly revenue with change and growth against the previous year present."""
    yearly = (
        _dated(sales)
        .groupBy(F.year("order_date").alias("order_year"))
        .agg(
            F.countDistinct("order_number").alias("total_orders"),
            F.countDistinct("customer_key").alias("unique_customers"),
            F.sum("sales_amount").alias("total_revenue"),
        )
    )
    prev = F.lag("total_revenue").over(Window.orderBy("order_year"))
    return (
        yearly.withColumn("previous_revenue", prev)
        .withColumn("revenue_change", F.col("total_revenue") - F.col("previous_revenue"))
        .withColumn("revenue_growth_pct", pct2("revenue_change", "previous_revenue"))
        .orderBy("order_year")
    )


REVENUE_GROWTH_YOY_SQL = f"""
SELECT order_year, total_orders, unique_customers, total_revenue, previous_revenue,
       total_revenue - previous_revenue AS revenue_change,
       {q.pct2('total_revenue - previous_revenue', 'previous_revenue')} AS revenue_growth_pct
FROM (SELECT *, lag(total_revenue) OVER (ORDER BY order_year) AS previous_revenue
      FROM (SELECT year(order_date) AS order_year, count(DISTINCT order_number) AS total_orders,
                   count(DISTINCT customer_key) AS unique_customers, CAST(sum(sales_amount) AS BIGINT) AS total_revenue
            FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1))
ORDER BY order_year
"""


def _monthly_revenue(sales: DataFrame, name: str = "total_revenue") -> DataFrame:
    return _dated(sales).groupBy(month_start("order_date").alias("order_month")).agg(F.sum("sales_amount").alias(name))


def revenue_growth_mom(sales: DataFrame) -> DataFrame:
    """Monthly revenue with change and growth against the previous month present."""
    prev = F.lag("total_revenue").over(Window.orderBy("order_month"))
    return (
        _monthly_revenue(sales)
        .withColumn("previous_month_revenue", prev)
        .withColumn("revenue_change", F.col("total_revenue") - F.col("previous_month_revenue"))
        .withColumn("revenue_growth_pct", pct2("revenue_change", "previous_month_revenue"))
        .orderBy("order_month")
    )


_MONTHLY_REVENUE_SQL = f"""SELECT {q.month_start('order_date')} AS order_month, CAST(sum(sales_amount) AS BIGINT) AS total_revenue
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1"""

REVENUE_GROWTH_MOM_SQL = f"""
SELECT order_month, total_revenue, previous_month_revenue, total_revenue - previous_month_revenue AS revenue_change,
       {q.pct2('total_revenue - previous_month_revenue', 'previous_month_revenue')} AS revenue_growth_pct
FROM (SELECT *, lag(total_revenue) OVER (ORDER BY order_month) AS previous_month_revenue
      FROM ({_MONTHLY_REVENUE_SQL}))
ORDER BY order_month
"""


def _customers_per_month(customers: DataFrame, count_name: str) -> DataFrame:
    return (
        customers.where(F.col("create_date").isNotNull())
        .groupBy(month_start("create_date").alias("customer_month"))
        .agg(F.count(F.lit(1)).alias(count_name))
    )


def monthly_customer_acquisition(customers: DataFrame) -> DataFrame:
    """Customer rows per month of creation; rows without a creation date are left out."""
    return _customers_per_month(customers, "new_customer").orderBy("customer_month")


MONTHLY_CUSTOMER_ACQUISITION_SQL = f"""
SELECT {q.month_start('create_date')} AS customer_month, count(*) AS new_customer
FROM dim_customers WHERE create_date IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def seasonal_revenue(sales: DataFrame) -> DataFrame:
    """Truncated mean revenue of each calendar month over the years in which it has sales."""
    per_year_month = (
        _dated(sales)
        .groupBy(
            F.year("order_date").alias("y"),
            F.month("order_date").alias("month_number"),
            month_name("order_date").alias("month_name"),
        )
        .agg(F.sum("sales_amount").alias("revenue"))
    )
    return (
        per_year_month.groupBy("month_number", "month_name")
        .agg(int_avg("revenue").alias("avg_monthly_revenue"))
        .orderBy("month_number")
    )


SEASONAL_REVENUE_SQL = f"""
SELECT month_number, month_name, {q.int_avg('revenue')} AS avg_monthly_revenue
FROM (SELECT year(order_date) AS y, month(order_date) AS month_number, monthname(order_date) AS month_name,
             CAST(sum(sales_amount) AS BIGINT) AS revenue
      FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1, 2, 3)
GROUP BY month_number, month_name ORDER BY month_number
"""


def revenue_moving_average(sales: DataFrame, periods: int = 3) -> DataFrame:
    """Monthly revenue with a truncated mean over this and the ``periods - 1`` months before it."""
    w = Window.orderBy("order_month").rowsBetween(-(periods - 1), Window.currentRow)
    return (
        _monthly_revenue(sales)
        .withColumn("moving_avg_3_month", int_avg_over("total_revenue", w))
        .orderBy("order_month")
    )


REVENUE_MOVING_AVERAGE_SQL = f"""
SELECT order_month, total_revenue,
       {q.int_div('sum(total_revenue) OVER w', 'count(total_revenue) OVER w')} AS moving_avg_3_month
FROM ({_MONTHLY_REVENUE_SQL})
WINDOW w AS (ORDER BY order_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
ORDER BY order_month
"""


def cumulative_revenue_orders(sales: DataFrame) -> DataFrame:
    """Monthly revenue and orders with running totals from the first month."""
    monthly = (
        _dated(sales)
        .groupBy(month_start("order_date").alias("order_month"))
        .agg(F.sum("sales_amount").alias("monthly_revenue"), F.countDistinct("order_number").alias("monthly_orders"))
    )
    w = _running("order_month")
    return monthly.select(
        "order_month",
        "monthly_revenue",
        F.sum("monthly_revenue").over(w).alias("cumulative_revenue"),
        "monthly_orders",
        F.sum("monthly_orders").over(w).alias("cumulative_orders"),
    ).orderBy("order_month")


CUMULATIVE_REVENUE_ORDERS_SQL = f"""
SELECT order_month, monthly_revenue, CAST(sum(monthly_revenue) OVER w AS BIGINT) AS cumulative_revenue,
       monthly_orders, CAST(sum(monthly_orders) OVER w AS BIGINT) AS cumulative_orders
FROM (SELECT {q.month_start('order_date')} AS order_month, CAST(sum(sales_amount) AS BIGINT) AS monthly_revenue,
             count(DISTINCT order_number) AS monthly_orders
      FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1)
WINDOW w AS (ORDER BY order_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
ORDER BY order_month
"""


def cumulative_units(sales: DataFrame) -> DataFrame:
    """Monthly units sold with a running total."""
    monthly = _dated(sales).groupBy(month_start("order_date").alias("order_month")).agg(
        F.sum("quantity").alias("monthly_units_sold")
    )
    return monthly.withColumn(
        "cumulative_units_sold", F.sum("monthly_units_sold").over(_running("order_month"))
    ).orderBy("order_month")


CUMULATIVE_UNITS_SQL = f"""
SELECT order_month, monthly_units_sold,
       CAST(sum(monthly_units_sold) OVER (ORDER BY order_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
         AS cumulative_units_sold
FROM (SELECT {q.month_start('order_date')} AS order_month, CAST(sum(quantity) AS BIGINT) AS monthly_units_sold
      FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1)
ORDER BY order_month
"""


def cumulative_customers(customers: DataFrame) -> DataFrame:
    """New customer rows per month of creation with a running total."""
    return (
        _customers_per_month(customers, "new_customers")
        .withColumn("cumulative_customers", F.sum("new_customers").over(_running("customer_month")))
        .orderBy("customer_month")
    )


CUMULATIVE_CUSTOMERS_SQL = f"""
SELECT customer_month, new_customers,
       CAST(sum(new_customers) OVER (ORDER BY customer_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
         AS cumulative_customers
FROM (SELECT {q.month_start('create_date')} AS customer_month, count(*) AS new_customers
      FROM dim_customers WHERE create_date IS NOT NULL GROUP BY 1)
ORDER BY customer_month
"""


def cumulative_revenue_by_category(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly revenue per category with a running total within the category."""
    monthly = (
        with_products(_dated(sales), products, columns=["category"])
        .groupBy(month_start("order_date").alias("order_month"), "category")
        .agg(F.sum("sales_amount").alias("monthly_revenue"))
    )
    return monthly.withColumn(
        "cumulative_category_revenue", F.sum("monthly_revenue").over(_running("order_month", ["category"]))
    ).orderBy(F.col("category").asc_nulls_first(), "order_month")


CUMULATIVE_REVENUE_BY_CATEGORY_SQL = f"""
SELECT order_month, category, monthly_revenue,
       CAST(sum(monthly_revenue) OVER (PARTITION BY category ORDER BY order_month
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_category_revenue
FROM (SELECT {q.month_start('f.order_date')} AS order_month, p.category, CAST(sum(f.sales_amount) AS BIGINT) AS monthly_revenue
      FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
      WHERE f.order_date IS NOT NULL GROUP BY 1, 2)
ORDER BY category NULLS FIRST, order_month
"""


def running_average_order_value(sales: DataFrame) -> DataFrame:
    """Truncated mean order value per month and the running truncated mean of those means."""
    orders = (
        _dated(sales)
        .groupBy(month_start("order_date").alias("order_month"), "order_number")
        .agg(F.sum("sales_amount").alias("order_value"))
    )
    monthly = orders.groupBy("order_month").agg(int_avg("order_value").alias("average_order_value"))
    return monthly.withColumn(
        "running_average_order_value", int_avg_over("average_order_value", _running("order_month"))
    ).orderBy("order_month")


RUNNING_AVERAGE_ORDER_VALUE_SQL = f"""
SELECT order_month, average_order_value,
       {q.int_div('sum(average_order_value) OVER w', 'count(average_order_value) OVER w')} AS running_average_order_value
FROM (SELECT order_month, {q.int_avg('order_value')} AS average_order_value
      FROM (SELECT {q.month_start('order_date')} AS order_month, order_number, CAST(sum(sales_amount) AS BIGINT) AS order_value
            FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1, 2)
      GROUP BY order_month)
WINDOW w AS (ORDER BY order_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
ORDER BY order_month
"""
