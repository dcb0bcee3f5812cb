"""The customer and product reports that BI tools read.

Both are available as DataFrame functions and as Spark SQL text over the
warehouse tables, which :mod:`starlens.sources.warehouse` publishes as
persistent views; a view is evaluated when it is read, so it always reflects
the current table contents and that day's date.

The product report's revenue and profit tiles need every product group's
position in a global order. Both forms compute it with the bucketed ordering
of :mod:`starlens.operators.ordering`, never with a window over all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.functions import (
    completed_age,
    day_diff,
    full_name,
    int_avg,
    int_div,
    month_diff,
    pct2,
    ratio2,
    resolve_as_of,
)
from starlens.functions.bands import AGE_DECADES, AGE_OLDEST, AGE_YOUNGEST_BELOW, age_group
from starlens.operators import tiles, with_products
from starlens.operators.joins import stored_small
from starlens.plans import sqltext as q
from starlens.plans.segments import spending_segment

# Labels for ages under 50 and for a missing birthdate in the customer report.
REPORT_AGE_YOUNGEST = "Under 50"
REPORT_AGE_UNKNOWN = "n/a"

# Order lines that one task groups at most, on average.
LINES_A_TASK = 500_000

CUSTOMER_REPORT_KEYS = [
    "customer_number",
    "first_name",
    "last_name",
    "country",
    "marital_status",
    "gender",
    "birthdate",
    "create_date",
]


def _tasks(lines: DataFrame) -> int:
    """How many tasks group ``lines``: more the more lines there are, so that each holds few."""
    return max(lines.sparkSession.sparkContext.defaultParallelism, lines.count() // LINES_A_TASK + 1)


def _with_known_key(lines: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Add ``dim_<key>``: the line's key, or NULL if ``dimension`` lacks it. Only the few keys that it lacks are looked up for each line."""
    unknown = lines.select(key).distinct().join(dimension, key, "left_anti")
    unknown = stored_small(unknown.select(key, F.lit(True).alias("unknown")))
    return lines.join(unknown, key, "left").withColumn(f"dim_{key}", F.when(F.col("unknown").isNull(), F.col(key)))


def _customer_histories(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders, products, sums and first and last dates by ``dim_customer_key``, which is NULL for lines without a customer.

    Orders and products are grouped apart and beside the bare key, by more tasks the more
    lines there are, so that a task holds few and short rows.
    """
    tasks = _tasks(lines)
    lines = _with_known_key(lines, customers, "customer_key")
    orders = lines.repartition(tasks, "dim_customer_key", "order_number").groupBy("dim_customer_key", "order_number").agg(
        F.sum("quantity").alias("quantity"), F.sum("sales_amount").alias("revenue"), F.min("order_date").alias("first"), F.max("order_date").alias("last")
    )
    totals = orders.groupBy("dim_customer_key").agg(
        F.count("order_number").alias("total_orders"),
        F.sum("quantity").alias("total_quantity"),
        F.sum("revenue").alias("lifetime_revenue"),
        F.min("first").alias("first_order_date"),
        F.max("last").alias("last_order_date"),
    )
    products = lines.select("dim_customer_key", "product_key").repartition(tasks, "dim_customer_key", "product_key").distinct()
    products = products.groupBy(F.col("dim_customer_key").alias("buyer")).agg(F.count("product_key").alias("total_products"))
    return totals.join(products, F.col("dim_customer_key").eqNullSafe(F.col("buyer")))


def report_customers(sales: DataFrame, customers: DataFrame, as_of=None) -> DataFrame:
    """One row per customer with dated sales: demographics, history, recency, value KPIs, segment.

    Lines without an order date are left out; lines without a matching
    customer form one row whose customer columns are NULL.
    """
    as_of_col = resolve_as_of(as_of)
    people = customers.groupBy("customer_key", *CUSTOMER_REPORT_KEYS).agg(F.count(F.lit(1)).alias("copies"))
    history = _customer_histories(sales.where(F.col("order_date").isNotNull()), customers)
    # A repeated customer row repeats the lines.
    copies = F.coalesce("copies", F.lit(1))
    summary = (
        history.join(people, F.col("dim_customer_key") == F.col("customer_key"), "left")
        .withColumn("total_quantity", F.col("total_quantity") * copies)
        .withColumn("lifetime_revenue", F.col("lifetime_revenue") * copies)
        .withColumn("customer_lifespan_months", month_diff("first_order_date", "last_order_date"))
        .withColumn("age", completed_age("birthdate", as_of_col))
    )
    revenue, orders, lifespan = F.col("lifetime_revenue"), F.col("total_orders"), F.col("customer_lifespan_months")
    return summary.select(
        F.col("dim_customer_key").alias("customer_key"),
        "customer_number",
        full_name().alias("customer_name"),
        "gender",
        "marital_status",
        "country",
        "birthdate",
        "age",
        age_group(F.col("age"), REPORT_AGE_YOUNGEST, REPORT_AGE_UNKNOWN).alias("age_group"),
        F.col("create_date").alias("customer_since"),
        "first_order_date",
        "last_order_date",
        month_diff("last_order_date", as_of_col).alias("recency_months"),
        "customer_lifespan_months",
        "total_orders",
        "total_products",
        "total_quantity",
        "lifetime_revenue",
        F.when(orders == 0, F.lit(0).cast("bigint")).otherwise(int_div(revenue, orders)).alias("avg_order_value"),
        F.when(lifespan == 0, revenue).otherwise(int_div(revenue, lifespan)).alias("average_monthly_spend"),
        spending_segment(lifespan, revenue).alias("customer_segment"),
    )


def report_customers_at(sales: DataFrame, customers: DataFrame, as_of: str) -> DataFrame:
    """The customer report over the lines dated up to ``as_of``, which each row repeats.

    Snapshots of several dates can be stacked: later sales never change an earlier one.
    """
    day = F.lit(as_of).cast("date")
    report = report_customers(sales.where(F.col("order_date") <= day), customers, as_of)
    return report.select(day.alias("as_of"), "*")


def _age_group_sql(age: str) -> str:
    parts = [f"WHEN {age} IS NULL THEN '{REPORT_AGE_UNKNOWN}'", f"WHEN {age} < {AGE_YOUNGEST_BELOW} THEN '{REPORT_AGE_YOUNGEST}'"]
    parts += [f"WHEN {age} < {below} THEN '{label}'" for label, below in AGE_DECADES]
    return f"CASE {' '.join(parts)} ELSE '{AGE_OLDEST}' END"


def _customer_report_sql(facts: str, dims: str, today: str, diff_months, int_division, concat_name: str, age_expr: str) -> str:
    return f"""
SELECT customer_key, customer_number, customer_name, gender, marital_status, country, birthdate, age,
       {_age_group_sql('age')} AS age_group, create_date AS customer_since, first_order_date, last_order_date,
       {diff_months('last_order_date', today)} AS recency_months, customer_lifespan_months,
       total_orders, total_products, total_quantity, lifetime_revenue,
       CASE WHEN total_orders = 0 THEN 0 ELSE {int_division('lifetime_revenue', 'total_orders')} END AS avg_order_value,
       CASE WHEN customer_lifespan_months = 0 THEN lifetime_revenue
            ELSE {int_division('lifetime_revenue', 'customer_lifespan_months')} END AS average_monthly_spend,
       CASE WHEN customer_lifespan_months >= 12 AND lifetime_revenue > 5000 THEN 'VIP'
            WHEN customer_lifespan_months >= 12 AND lifetime_revenue <= 5000 THEN 'Regular'
            ELSE 'New' END AS customer_segment
FROM (SELECT c.customer_key, c.customer_number, {concat_name} AS customer_name, c.gender, c.marital_status, c.country,
             c.birthdate, c.create_date, {age_expr} AS age,
             count(DISTINCT f.order_number) AS total_orders, count(DISTINCT f.product_key) AS total_products,
             CAST(sum(f.quantity) AS BIGINT) AS total_quantity, CAST(sum(f.sales_amount) AS BIGINT) AS lifetime_revenue,
             min(f.order_date) AS first_order_date, max(f.order_date) AS last_order_date,
             {diff_months('min(f.order_date)', 'max(f.order_date)')} AS customer_lifespan_months
      FROM {facts} f LEFT JOIN {dims} c ON f.customer_key = c.customer_key
      WHERE f.order_date IS NOT NULL
      GROUP BY c.customer_key, c.customer_number, c.first_name, c.last_name, c.country, c.marital_status,
               c.gender, c.birthdate, c.create_date)
"""


def _customers_at_sql(as_of: str) -> str:
    """The customer report's statement with a fixed date, over the lines up to it."""
    facts = f"(SELECT * FROM fact_sales WHERE order_date <= DATE '{as_of}')"
    dated = REPORT_CUSTOMERS_SQL.replace("CURRENT_DATE", f"DATE '{as_of}'").replace("FROM fact_sales f", f"FROM {facts} f")
    return f"SELECT DATE '{as_of}' AS as_of, * FROM ({dated})"


REPORT_CUSTOMERS_SQL = _customer_report_sql(
    "fact_sales",
    "dim_customers",
    "CURRENT_DATE",
    q.month_diff,
    lambda n, d: f"CAST({n} AS BIGINT) // {d}",
    q.full_name("c.first_name", "c.last_name"),
    "CAST(year(CURRENT_DATE) - year(c.birthdate) - CASE WHEN c.birthdate + to_months(CAST(12 * (year(CURRENT_DATE) - "
    "year(c.birthdate)) AS INTEGER)) > CURRENT_DATE THEN 1 ELSE 0 END AS INTEGER)",
)


REPORT_CUSTOMERS_AT_SQL = _customers_at_sql("2022-12-31")


def _spark_month_diff(a: str, b: str) -> str:
    return f"CAST((year({b}) - year({a})) * 12 + month({b}) - month({a}) AS INT)"


def report_customers_view_sql(db: str) -> str:
    """Spark SQL text of the customer report over the tables of namespace ``db``."""
    return _customer_report_sql(
        f"{db}.fact_sales",
        f"{db}.dim_customers",
        "current_date()",
        _spark_month_diff,
        lambda n, d: f"{n} div {d}",
        "concat_ws('', c.first_name, ' ', c.last_name)",
        "year(current_date()) - year(c.birthdate) - CASE WHEN add_months(c.birthdate, 12 * (year(current_date()) - "
        "year(c.birthdate))) > current_date() THEN 1 ELSE 0 END",
    )


PRODUCT_REPORT_KEYS = [
    "product_number",
    "product_name",
    "category",
    "subcategory",
    "product_line",
    "maintenance",
    "cost",
    "start_date",
]
PRODUCT_TILE_TIES = ["product_key", *PRODUCT_REPORT_KEYS]
# Tile labels, first tile (largest values) first.
REVENUE_TILE_LABELS = ("High Revenue", "Medium Revenue", "Low Revenue")
PROFIT_TILE_LABELS = ("High Profit", "Medium Profit", "Low Profit")


def _tile_label(tile: str, labels: tuple[str, str, str]):
    high, medium, low = labels
    return F.when(F.col(tile) == 1, high).when(F.col(tile) == 2, medium).otherwise(low)


def _product_histories(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, customers, sums and first and last dates by ``product_key``, which is NULL for lines without a product.

    Orders and customers are counted apart and beside the bare key, so that a task holds few and short rows.
    """
    tasks = _tasks(lines)
    lines = _with_known_key(lines, products, "product_key")

    def different(column: str, out: str) -> DataFrame:
        pairs = lines.select(F.col("dim_product_key").alias(f"{out}_key"), column).repartition(tasks, f"{out}_key", column).distinct()
        return pairs.groupBy(f"{out}_key").agg(F.count(column).alias(out))

    history = lines.groupBy(F.col("dim_product_key").alias("product_key")).agg(
        F.sum("quantity").alias("total_quantity"),
        F.sum("sales_amount").alias("total_revenue"),
        int_avg("price").alias("average_selling_price"),
        F.min("order_date").alias("first_sale_date"),
        F.max("order_date").alias("last_sale_date"),
    )
    for column, out in (("order_number", "total_orders"), ("customer_key", "total_customers")):
        history = history.join(different(column, out), F.col("product_key").eqNullSafe(F.col(f"{out}_key"))).drop(f"{out}_key")
    return history


def report_products(
    sales: DataFrame, products: DataFrame, customers: DataFrame, as_of=None, buckets: int = 64
) -> DataFrame:
    """One row per product version with sales: revenue, cost, profit, recency, averages, reach and tiles.

    All lines count, dated or not; lines without a matching product form one
    row whose product columns are NULL. ``customer_reach_pct`` divides by the
    number of rows of the customer table, including customers who never bought.
    """
    as_of_col = resolve_as_of(as_of)
    versions = products.groupBy("product_key", *PRODUCT_REPORT_KEYS).agg(F.count(F.lit(1)).alias("copies"))
    # A repeated product row repeats the lines.
    copies = F.coalesce("copies", F.lit(1))
    summary = (
        with_products(_product_histories(sales, products), versions, columns=[*PRODUCT_REPORT_KEYS, "copies"])
        .withColumn("total_quantity", F.col("total_quantity") * copies)
        .withColumn("total_revenue", F.col("total_revenue") * copies)
        .withColumn("total_cost", F.col("cost") * F.col("total_quantity"))
        .withColumn("total_profit", F.col("total_revenue") - F.col("total_cost"))
        .withColumn("product_lifespan_months", month_diff("first_sale_date", "last_sale_date"))
        .drop("dim_product_key", "copies")
    )
    reach_base = customers.agg(F.count(F.lit(1)).alias("_customer_rows"))
    revenue, orders, lifespan = F.col("total_revenue"), F.col("total_orders"), F.col("product_lifespan_months")
    ties = [F.col(k).asc_nulls_first() for k in PRODUCT_TILE_TIES]
    tiled = tiles(summary, 3, "total_revenue", "_revenue_tile", tie_breakers=ties, buckets=buckets)
    # The first tiling reads the stored summary; recomputing it for the second
    # is cheap, so the second does not store its input again.
    tiled = tiles(tiled, 3, "total_profit", "_profit_tile", tie_breakers=ties, buckets=buckets, materialize_input=False)
    return tiled.crossJoin(F.broadcast(reach_base)).select(
        "product_key",
        *PRODUCT_REPORT_KEYS,
        "total_orders",
        "total_customers",
        "total_quantity",
        "total_revenue",
        "total_cost",
        "total_profit",
        "average_selling_price",
        "first_sale_date",
        "last_sale_date",
        "product_lifespan_months",
        int_div("total_quantity", orders).alias("average_units_per_order"),
        day_diff("last_sale_date", as_of_col).alias("days_since_last_sale"),
        ratio2(revenue, orders).alias("average_order_revenue"),
        F.when(lifespan == 0, revenue.cast("double")).otherwise(ratio2(revenue, lifespan)).alias("average_monthly_revenue"),
        pct2("total_profit", revenue).alias("profit_margin_pct"),
        pct2("total_customers", "_customer_rows").alias("customer_reach_pct"),
        _tile_label("_revenue_tile", REVENUE_TILE_LABELS).alias("product_segment"),
        _tile_label("_profit_tile", PROFIT_TILE_LABELS).alias("profit_segment"),
    )


_PRODUCT_SUMMARY_COLUMNS = """p.product_key, p.product_number, p.product_name, p.category, p.subcategory,
             p.product_line, p.maintenance, p.cost, p.start_date,
             count(DISTINCT f.order_number) AS total_orders, count(DISTINCT f.customer_key) AS total_customers,
             CAST(sum(f.quantity) AS BIGINT) AS total_quantity, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue,
             CAST(sum(p.cost * f.quantity) AS BIGINT) AS total_cost,
             CAST(sum(f.sales_amount) AS BIGINT) - CAST(sum(p.cost * f.quantity) AS BIGINT) AS total_profit,
             {avg_price} AS average_selling_price,
             min(f.order_date) AS first_sale_date, max(f.order_date) AS last_sale_date,
             {lifespan} AS product_lifespan_months"""
_PRODUCT_GROUP = """p.product_key, p.product_number, p.product_name, p.category, p.subcategory, p.product_line,
               p.maintenance, p.cost, p.start_date"""
_TIE_ORDER = ", ".join(f"{k} ASC NULLS FIRST" for k in PRODUCT_TILE_TIES)


def _product_kpis(ratio, pct, int_division, days: str) -> str:
    return f"""product_key, product_number, product_name, category, subcategory, product_line, maintenance, cost,
       start_date, total_orders, total_customers, total_quantity, total_revenue, total_cost, total_profit,
       average_selling_price, first_sale_date, last_sale_date, product_lifespan_months,
       {int_division('total_quantity', 'total_orders')} AS average_units_per_order,
       {days} AS days_since_last_sale,
       {ratio('total_revenue', 'total_orders')} AS average_order_revenue,
       CASE WHEN product_lifespan_months = 0 THEN CAST(total_revenue AS DOUBLE)
            ELSE {ratio('total_revenue', 'product_lifespan_months')} END AS average_monthly_revenue,
       {pct('total_profit', 'total_revenue')} AS profit_margin_pct,
       {pct('total_customers', 'customer_rows')} AS customer_reach_pct"""


REPORT_PRODUCTS_SQL = f"""
SELECT {_product_kpis(q.ratio2, q.pct2, q.int_div, q.day_diff('last_sale_date', 'CURRENT_DATE'))},
       CASE ntile(3) OVER (ORDER BY total_revenue DESC NULLS LAST, {_TIE_ORDER})
            WHEN 1 THEN 'High Revenue' WHEN 2 THEN 'Medium Revenue' ELSE 'Low Revenue' END AS product_segment,
       CASE ntile(3) OVER (ORDER BY total_profit DESC NULLS LAST, {_TIE_ORDER})
            WHEN 1 THEN 'High Profit' WHEN 2 THEN 'Medium Profit' ELSE 'Low Profit' END AS profit_segment
FROM (SELECT {_PRODUCT_SUMMARY_COLUMNS.format(avg_price=q.int_avg('f.price'), lifespan=q.month_diff('min(f.order_date)', 'max(f.order_date)'))}
      FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
      GROUP BY {_PRODUCT_GROUP})
CROSS JOIN (SELECT count(*) AS customer_rows FROM dim_customers)
"""


def _spark_ratio2(n: str, d: str) -> str:
    an = f"CAST(abs({n}) AS DECIMAL(38,0))"
    ad = f"CAST(abs({d}) AS DECIMAL(38,0))"
    sign = f"CAST(signum({n}) AS BIGINT) * CAST(signum({d}) AS BIGINT)"
    return f"(CASE WHEN {d} <> 0 THEN CAST({sign} * ((200 * {an} + {ad}) div (2 * {ad})) AS DOUBLE) / 100.0 END)"


def _spark_pct2(n: str, d: str) -> str:
    return _spark_ratio2(f"(CAST({n} AS DECIMAL(38,0)) * 100)", d)


def _spark_int_div(n: str, d: str) -> str:
    return f"(CASE WHEN {d} <> 0 THEN {n} div {d} END)"


def _spark_tile_positions(source: str, value: str, prefix: str, buckets: int) -> str:
    """CTEs giving each row of ``source`` its position in ``value`` order, bucketed as in ``tiles``."""
    probs = ", ".join(repr(i / buckets) for i in range(1, buckets))
    return f"""{prefix}_bounds AS (SELECT percentile_approx({value}, array({probs}), 10000) AS b FROM {source}),
{prefix}_bucketed AS (
  SELECT s.*, CASE WHEN {value} IS NULL THEN {buckets}
                   ELSE {buckets - 1} - coalesce(size(filter(bd.b, x -> x < {value})), 0) END AS {prefix}_bucket
  FROM {source} s CROSS JOIN {prefix}_bounds bd),
{prefix}_offsets AS (
  SELECT {prefix}_bucket,
         coalesce(sum(count(*)) OVER (ORDER BY {prefix}_bucket ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before,
         sum(count(*)) OVER () AS total
  FROM {prefix}_bucketed GROUP BY {prefix}_bucket),
{prefix}_positions AS (
  SELECT b.*, o.total AS {prefix}_n,
         row_number() OVER (PARTITION BY b.{prefix}_bucket ORDER BY {value} DESC NULLS LAST, {_TIE_ORDER}) + o.before
           AS {prefix}_pos
  FROM {prefix}_bucketed b JOIN {prefix}_offsets o ON b.{prefix}_bucket = o.{prefix}_bucket)"""


def _spark_tile(pos: str, n: str) -> str:
    small = f"({n} div 3)"
    extra = f"({n} % 3)"
    big = f"({extra} * ({small} + 1))"
    return (
        f"(CASE WHEN {pos} <= {big} THEN ({pos} - 1) div ({small} + 1) + 1 "
        f"ELSE {extra} + ({pos} - {big} - 1) div greatest({small}, 1) + 1 END)"
    )


def report_products_view_sql(db: str, buckets: int = 64) -> str:
    """Spark SQL text of the product report over the tables of namespace ``db``."""
    summary = _PRODUCT_SUMMARY_COLUMNS.format(
        avg_price="(CASE WHEN count(f.price) <> 0 THEN sum(f.price) div count(f.price) END)",
        lifespan=_spark_month_diff("min(f.order_date)", "max(f.order_date)"),
    )
    kpis = _product_kpis(
        _spark_ratio2, _spark_pct2, _spark_int_div, "datediff(current_date(), last_sale_date)"
    )
    return f"""
WITH summary AS (
  SELECT {summary}
  FROM {db}.fact_sales f LEFT JOIN {db}.dim_products p ON f.product_key = p.product_key
  GROUP BY {_PRODUCT_GROUP}),
kpis AS (
  SELECT {kpis}
  FROM summary CROSS JOIN (SELECT count(*) AS customer_rows FROM {db}.dim_customers)),
{_spark_tile_positions('kpis', 'total_revenue', 'rev', buckets)},
{_spark_tile_positions('rev_positions', 'total_profit', 'pro', buckets)}
SELECT product_key, product_number, product_name, category, subcategory, product_line, maintenance, cost, start_date,
       total_orders, total_customers, total_quantity, total_revenue, total_cost, total_profit, average_selling_price,
       first_sale_date, last_sale_date, product_lifespan_months, average_units_per_order, days_since_last_sale,
       average_order_revenue, average_monthly_revenue, profit_margin_pct, customer_reach_pct,
       CASE {_spark_tile('rev_pos', 'rev_n')} WHEN 1 THEN 'High Revenue' WHEN 2 THEN 'Medium Revenue'
            ELSE 'Low Revenue' END AS product_segment,
       CASE {_spark_tile('pro_pos', 'pro_n')} WHEN 1 THEN 'High Profit' WHEN 2 THEN 'Medium Profit'
            ELSE 'Low Profit' END AS profit_segment
FROM pro_positions
"""
