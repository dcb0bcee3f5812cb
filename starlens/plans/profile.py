"""Profiling the warehouse: row counts, distributions, date spans and measures.

These are the first checks after a load: how many rows each table holds, how
customers and products spread over their attributes, which dates the data
covers, and what the sales measures look like (totals, truncated means,
extremes, deviations, missing values, order sizes and the median).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.functions.bands import band
from starlens.functions import day_diff, int_avg, int_div, month_diff, month_name, year_diff
from starlens.operators.ordering import global_running_sum
from starlens.plans import sqltext as q


def table_row_counts(sales: DataFrame, customers: DataFrame, products: DataFrame, schema: str = "gold") -> DataFrame:
    """Rows per warehouse table, repeated and all-NULL rows included."""
    parts = [
        (f"{schema}.dim_customers", customers),
        (f"{schema}.dim_products", products),
        (f"{schema}.fact_sales", sales),
    ]
    out = None
    for name, df in parts:
        counted = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        out = counted if out is None else out.unionByName(counted)
    return out


TABLE_ROW_COUNTS_SQL = """
SELECT 'gold.dim_customers' AS table_name, count(*) AS row_count FROM dim_customers
UNION ALL SELECT 'gold.dim_products', count(*) FROM dim_products
UNION ALL SELECT 'gold.fact_sales', count(*) FROM fact_sales
"""


def distinct_total(df: DataFrame, column: str, out: str) -> DataFrame:
    """One row: the number of distinct non-NULL values of ``column``."""
    return df.agg(F.countDistinct(column).alias(out))


def value_counts(df: DataFrame, keys: list[str], out: str) -> DataFrame:
    """Rows per distinct combination of ``keys`` (NULL is a value), most frequent first."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(out))
        .orderBy(F.col(out).desc(), *[F.col(k).asc_nulls_first() for k in keys])
    )


def customer_total(customers: DataFrame) -> DataFrame:
    """Distinct customers by business id."""
    return distinct_total(customers, "customer_id", "total_customers")


CUSTOMER_TOTAL_SQL = "SELECT count(DISTINCT customer_id) AS total_customers FROM dim_customers"


def customers_by_country(customers: DataFrame) -> DataFrame:
    return value_counts(customers, ["country"], "customer_count")


def customers_by_gender(customers: DataFrame) -> DataFrame:
    return value_counts(customers, ["gender"], "customer_count")


def customers_by_marital_status(customers: DataFrame) -> DataFrame:
    return value_counts(customers, ["marital_status"], "customer_count")


def customers_by_gender_marital(customers: DataFrame) -> DataFrame:
    """Customer rows per (gender, marital status) pair, in long form."""
    return value_counts(customers, ["gender", "marital_status"], "customer_count")


def _count_sql(table: str, keys: str, out: str) -> str:
    return f"SELECT {keys}, count(*) AS {out} FROM {table} GROUP BY {keys} ORDER BY {out} DESC"


CUSTOMERS_BY_COUNTRY_SQL = _count_sql("dim_customers", "country", "customer_count")
CUSTOMERS_BY_GENDER_SQL = _count_sql("dim_customers", "gender", "customer_count")
CUSTOMERS_BY_MARITAL_STATUS_SQL = _count_sql("dim_customers", "marital_status", "customer_count")
CUSTOMERS_BY_GENDER_MARITAL_SQL = _count_sql("dim_customers", "gender, marital_status", "customer_count")


def product_total(products: DataFrame) -> DataFrame:
    """Distinct products by business id; versions of a product count once."""
    return distinct_total(products, "product_id", "total_products")


PRODUCT_TOTAL_SQL = "SELECT count(DISTINCT product_id) AS total_products FROM dim_products"


def products_by_category(products: DataFrame) -> DataFrame:
    return value_counts(products, ["category"], "product_count")


def products_by_subcategory(products: DataFrame) -> DataFrame:
    return value_counts(products, ["category", "subcategory"], "product_count")


def products_by_line(products: DataFrame) -> DataFrame:
    return value_counts(products, ["product_line"], "product_count")


def products_by_maintenance(products: DataFrame) -> DataFrame:
    return value_counts(products, ["maintenance"], "product_count")


PRODUCTS_BY_CATEGORY_SQL = _count_sql("dim_products", "category", "product_count")
PRODUCTS_BY_SUBCATEGORY_SQL = _count_sql("dim_products", "category, subcategory", "product_count")
PRODUCTS_BY_LINE_SQL = _count_sql("dim_products", "product_line", "product_count")
PRODUCTS_BY_MAINTENANCE_SQL = _count_sql("dim_products", "maintenance", "product_count")

# Unit-cost tiers: (label, lowest cost, highest cost), inclusive; costs in no
# band (NULL, negative, above the last band) take COST_TIER_OTHER.
COST_TIERS = [
    ("No Cost", 0, 0),
    ("1-Low (1$-100$)", 1, 100),
    ("2-Medium (101$-500$)", 101, 500),
    ("3-High (501$-1500$)", 501, 1500),
]
COST_TIER_OTHER = "4-Premium (>1500$)"


def products_by_cost_tier(products: DataFrame, bands=None, other: str = COST_TIER_OTHER) -> DataFrame:
    """Product rows per unit-cost tier; NULL and negative costs fall in the last tier."""
    tiered = products.select(band(F.col("cost"), bands or COST_TIERS, other).alias("cost_tier"))
    return value_counts(tiered, ["cost_tier"], "product_count")


PRODUCTS_BY_COST_TIER_SQL = """
SELECT cost_tier, count(*) AS product_count FROM (
  SELECT CASE WHEN cost BETWEEN 0 AND 0 THEN 'No Cost'
              WHEN cost BETWEEN 1 AND 100 THEN '1-Low (1$-100$)'
              WHEN cost BETWEEN 101 AND 500 THEN '2-Medium (101$-500$)'
              WHEN cost BETWEEN 501 AND 1500 THEN '3-High (501$-1500$)'
              ELSE '4-Premium (>1500$)' END AS cost_tier
  FROM dim_products) GROUP BY cost_tier ORDER BY product_count DESC
"""


def date_span(df: DataFrame, column: str, first: str, last: str, years: str, months: str | None = None) -> DataFrame:
    """One row: earliest and latest non-NULL date and the calendar span between them."""
    agg = df.agg(F.min(column).alias(first), F.max(column).alias(last))
    cols = [F.col(first), F.col(last), year_diff(first, last).alias(years)]
    if months:
        cols.append(month_diff(first, last).alias(months))
    return agg.select(*cols)


def order_date_range(sales: DataFrame) -> DataFrame:
    return date_span(sales, "order_date", "earliest_order", "latest_order", "order_range_years", "order_range_months")


ORDER_DATE_RANGE_SQL = f"""
SELECT earliest_order, latest_order,
       {q.year_diff('earliest_order', 'latest_order')} AS order_range_years,
       {q.month_diff('earliest_order', 'latest_order')} AS order_range_months
FROM (SELECT min(order_date) AS earliest_order, max(order_date) AS latest_order FROM fact_sales)
"""


def customer_date_range(customers: DataFrame) -> DataFrame:
    return date_span(customers, "create_date", "earliest_customer", "latest_customer", "years_of_customer_history")


CUSTOMER_DATE_RANGE_SQL = f"""
SELECT earliest_customer, latest_customer,
       {q.year_diff('earliest_customer', 'latest_customer')} AS years_of_customer_history
FROM (SELECT min(create_date) AS earliest_customer, max(create_date) AS latest_customer FROM dim_customers)
"""


def product_date_range(products: DataFrame) -> DataFrame:
    return date_span(products, "start_date", "earliest_product", "latest_product", "years_of_catalogue_history")


PRODUCT_DATE_RANGE_SQL = f"""
SELECT earliest_product, latest_product,
       {q.year_diff('earliest_product', 'latest_product')} AS years_of_catalogue_history
FROM (SELECT min(start_date) AS earliest_product, max(start_date) AS latest_product FROM dim_products)
"""


def dated(sales: DataFrame) -> DataFrame:
    """Order lines with an order date."""
    return sales.where(F.col("order_date").isNotNull())


def annual_order_trend(sales: DataFrame) -> DataFrame:
    """Per year of order date: orders, revenue, units and distinct customers."""
    return (
        dated(sales)
        .groupBy(F.year("order_date").alias("order_year"))
        .agg(
            F.countDistinct("order_number").alias("total_orders"),
            F.sum("sales_amount").alias("total_revenue"),
            F.sum("quantity").alias("total_units_sold"),
            F.countDistinct("customer_key").alias("unique_customers"),
        )
        .orderBy("order_year")
    )


ANNUAL_ORDER_TREND_SQL = """
SELECT year(order_date) AS order_year, count(DISTINCT order_number) AS total_orders,
       CAST(sum(sales_amount) AS BIGINT) AS total_revenue, CAST(sum(quantity) AS BIGINT) AS total_units_sold,
       count(DISTINCT customer_key) AS unique_customers
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def monthly_order_trend(sales: DataFrame) -> DataFrame:
    """Per year and calendar month: orders and revenue, with the month's name."""
    return (
        dated(sales)
        .groupBy(
            F.year("order_date").alias("order_year"),
            F.month("order_date").alias("order_month"),
            month_name("order_date").alias("month_name"),
        )
        .agg(F.countDistinct("order_number").alias("total_orders"), F.sum("sales_amount").alias("total_revenue"))
        .orderBy("order_year", "order_month")
    )


MONTHLY_ORDER_TREND_SQL = """
SELECT year(order_date) AS order_year, month(order_date) AS order_month, monthname(order_date) AS month_name,
       count(DISTINCT order_number) AS total_orders, CAST(sum(sales_amount) AS BIGINT) AS total_revenue
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1, 2, 3 ORDER BY 1, 2
"""


def shipping_performance(sales: DataFrame) -> DataFrame:
    """Days from order to shipment over shipped, dated lines; early shipments stay negative."""
    days = day_diff("order_date", "shipping_date")
    return (
        sales.where(F.col("order_date").isNotNull() & F.col("shipping_date").isNotNull())
        .select(days.alias("d"))
        .agg(
            F.count(F.lit(1)).alias("shipped_orders"),
            int_avg("d").alias("avg_ship_days"),
            F.min("d").alias("min_ship_days"),
            F.max("d").alias("max_ship_days"),
        )
    )


SHIPPING_PERFORMANCE_SQL = f"""
SELECT count(*) AS shipped_orders, {q.int_avg('d')} AS avg_ship_days, min(d) AS min_ship_days, max(d) AS max_ship_days
FROM (SELECT {q.day_diff('order_date', 'shipping_date')} AS d FROM fact_sales
      WHERE order_date IS NOT NULL AND shipping_date IS NOT NULL)
"""


def count_by_year(df: DataFrame, column: str, out_year: str, out_count: str) -> DataFrame:
    """Rows per calendar year of ``column``; a NULL year is kept as its own row."""
    return (
        df.groupBy(F.year(column).alias(out_year))
        .agg(F.count(F.lit(1)).alias(out_count))
        .orderBy(F.col(out_year).asc_nulls_first())
    )


def new_customers_by_year(customers: DataFrame) -> DataFrame:
    return count_by_year(customers, "create_date", "cohort_year", "new_customers")


def new_products_by_year(products: DataFrame) -> DataFrame:
    return count_by_year(products, "start_date", "introduction_year", "new_products")


NEW_CUSTOMERS_BY_YEAR_SQL = """
SELECT year(create_date) AS cohort_year, count(*) AS new_customers FROM dim_customers
GROUP BY 1 ORDER BY 1 NULLS FIRST
"""
NEW_PRODUCTS_BY_YEAR_SQL = """
SELECT year(start_date) AS introduction_year, count(*) AS new_products FROM dim_products
GROUP BY 1 ORDER BY 1 NULLS FIRST
"""


def measure_statistics(sales: DataFrame) -> DataFrame:
    """One-row profile of sales amount, quantity and price."""
    def stats(col: str, prefix: tuple[str, str, str, str]) -> list[Column]:
        avg_name, min_name, max_name, dev_name = prefix
        return [
            int_avg(col).alias(avg_name),
            F.min(col).alias(min_name),
            F.max(col).alias(max_name),
            F.stddev_samp(col).alias(dev_name),
        ]

    s = stats("sales_amount", ("avg_sales_amount", "min_sales_amount", "max_sales_amount", "sales_std_dev"))
    qn = stats("quantity", ("avg_quantity", "min_quantity", "max_quantity", "quantity_std_dev"))
    p = stats("price", ("avg_unit_price", "min_unit_price", "max_unit_price", "price_std_dev"))
    return sales.agg(
        F.count(F.lit(1)).alias("total_order_line"),
        F.sum("sales_amount").alias("total_revenue"),
        *s,
        F.sum("quantity").alias("total_units_sold"),
        *qn,
        *p,
    )


MEASURE_STATISTICS_SQL = f"""
SELECT count(*) AS total_order_line, CAST(sum(sales_amount) AS BIGINT) AS total_revenue,
       {q.int_avg('sales_amount')} AS avg_sales_amount, min(sales_amount) AS min_sales_amount,
       max(sales_amount) AS max_sales_amount, stddev_samp(sales_amount) AS sales_std_dev,
       CAST(sum(quantity) AS BIGINT) AS total_units_sold, {q.int_avg('quantity')} AS avg_quantity,
       min(quantity) AS min_quantity, max(quantity) AS max_quantity, stddev_samp(quantity) AS quantity_std_dev,
       {q.int_avg('price')} AS avg_unit_price, min(price) AS min_unit_price, max(price) AS max_unit_price,
       stddev_samp(price) AS price_std_dev
FROM fact_sales
"""


def measure_null_counts(sales: DataFrame) -> DataFrame:
    """Missing values per measure; NULL rather than 0 on an empty table."""
    def nulls(c: str) -> Column:
        return F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).cast("bigint")

    return sales.agg(
        nulls("sales_amount").alias("null_sales_amount"),
        nulls("quantity").alias("null_quantity"),
        nulls("price").alias("null_price"),
    )


MEASURE_NULL_COUNTS_SQL = """
SELECT CAST(sum(CASE WHEN sales_amount IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_sales_amount,
       CAST(sum(CASE WHEN quantity IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_quantity,
       CAST(sum(CASE WHEN price IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_price
FROM fact_sales
"""


def business_volume(sales: DataFrame) -> DataFrame:
    """Distinct orders, buying customers and sold products."""
    return sales.agg(
        F.countDistinct("order_number").alias("total_orders"),
        F.countDistinct("customer_key").alias("customers_with_orders"),
        F.countDistinct("product_key").alias("products_sold"),
    )


BUSINESS_VOLUME_SQL = """
SELECT count(DISTINCT order_number) AS total_orders, count(DISTINCT customer_key) AS customers_with_orders,
       count(DISTINCT product_key) AS products_sold
FROM fact_sales
"""


def order_level_statistics(sales: DataFrame) -> DataFrame:
    """Order value and lines per order over all orders (a NULL order number is one order)."""
    orders = sales.groupBy("order_number").agg(
        F.sum("sales_amount").alias("value"), F.count(F.lit(1)).alias("lines")
    )
    return orders.agg(
        int_avg("value").alias("avg_order_value"),
        F.min("value").alias("min_order_value"),
        F.max("value").alias("max_order_value"),
        int_div(F.sum("lines"), F.count(F.lit(1))).alias("avg_lines_per_order"),
        F.min("lines").alias("min_lines_per_order"),
        F.max("lines").alias("max_lines_per_order"),
    )


ORDER_LEVEL_STATISTICS_SQL = f"""
SELECT {q.int_avg('value')} AS avg_order_value, min(value) AS min_order_value, max(value) AS max_order_value,
       {q.int_div('sum(lines)', 'count(*)')} AS avg_lines_per_order,
       min(lines) AS min_lines_per_order, max(lines) AS max_lines_per_order
FROM (SELECT order_number, CAST(sum(sales_amount) AS BIGINT) AS value, count(*) AS lines
      FROM fact_sales GROUP BY order_number)
"""


def exact_quantile(df: DataFrame, column: str, q: float, out: str, buckets: int = 64) -> DataFrame:
    """Exact linearly interpolated quantile of ``column``, computed distributedly.

    Values are first counted per distinct value; a distributed running sum of
    those counts locates the values at ranks floor(p) and ceil(p) with
    p = q * (n - 1). No task ever holds more than one bucket of distinct
    values. One row when ``df`` has rows (NULL when every value is NULL); no
    row when it is empty.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    cum = global_running_sum(counts, column, "_n", "_upto", descending=False, nulls_last=True, buckets=buckets)
    total = cum.agg(F.sum("_n").alias("_total"))
    located = cum.crossJoin(F.broadcast(total)).select(
        F.col(column).cast("double").alias("_v"),
        (F.col("_upto") - F.col("_n")).alias("_from"),
        F.col("_upto"),
        (F.lit(float(q)) * (F.col("_total") - 1)).alias("_p"),
    )
    lo = F.floor("_p")
    hi = F.ceil("_p")
    picks = located.agg(
        F.max(F.when((F.col("_from") <= lo) & (lo < F.col("_upto")), F.col("_v"))).alias("_lo"),
        F.max(F.when((F.col("_from") <= hi) & (hi < F.col("_upto")), F.col("_v"))).alias("_hi"),
        F.max(F.col("_p") - F.floor("_p")).alias("_frac"),
    )
    value = F.col("_lo") + F.col("_frac") * (F.col("_hi") - F.col("_lo"))
    present = df.agg(F.count(F.lit(1)).alias("_rows"))
    return (
        present.where(F.col("_rows") > 0)
        .crossJoin(F.broadcast(picks))
        .select(value.cast("double").alias(out))
    )


def median_sales_amount(sales: DataFrame, q: float = 0.5) -> DataFrame:
    """Exact median (or quantile ``q``) of order-line sales amount."""
    return exact_quantile(sales, "sales_amount", q, "median_sales_amount")


MEDIAN_SALES_AMOUNT_SQL = """
SELECT quantile_cont(sales_amount, 0.5) AS median_sales_amount FROM fact_sales HAVING count(*) > 0
"""
