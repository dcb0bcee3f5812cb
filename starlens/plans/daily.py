"""How many orders or customers were in some state on each day.

A state that lasts from one day to another is two events, one where it starts
and one where it ends. Running totals over the events give every day's count,
without a row for each line and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlens.operators.calendar import on_every_day

ACTIVE_DAYS = 30


def _event(day: Column, **changes: Column | int) -> Column:
    return F.struct(day.alias("day"), *[(F.lit(x) if isinstance(x, int) else x).cast("long").alias(name) for name, x in changes.items()])


def open_shipments_by_day(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Lines waiting to be shipped, those of them overdue and their revenue, per country and day.

    A line waits from its order date to the day before its shipping date and is
    overdue after its due date. A customer key with several countries
    counts for the first by alphabet; unknown customers form a NULL country.
    """
    countries = customers.where("customer_key IS NOT NULL").groupBy("customer_key").agg(F.min("country").alias("country"))
    lines = sales.where("order_date IS NOT NULL").select("customer_key", "order_date", "shipping_date", "due_date", F.coalesce("sales_amount", F.lit(0)).alias("amount"))
    ordered, shipped = F.col("order_date"), F.col("shipping_date")
    waits = shipped.isNull() | (shipped > ordered)
    late_from = F.when(F.col("due_date").isNotNull(), F.greatest(ordered, F.date_add("due_date", 1)))
    late = waits & late_from.isNotNull() & (shipped.isNull() | (late_from < shipped))
    start = _event(ordered, lines=1, open=waits.cast("int"), overdue=0, revenue=F.when(waits, F.col("amount")).otherwise(0))
    end = _event(F.when(waits, shipped), lines=0, open=-1, overdue=-late.cast("int"), revenue=-F.col("amount"))
    overdue = _event(F.when(late, late_from), lines=0, open=0, overdue=1, revenue=0)
    events = lines.join(countries, "customer_key", "left").select("country", F.inline(F.array(start, end, overdue))).where("day IS NOT NULL")
    so_far = Window.partitionBy("country").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return on_every_day(events, "country", ["open", "overdue", "revenue"], "lines").select(
        "country",
        "day",
        F.sum("open").over(so_far).alias("open_lines"),
        F.sum("overdue").over(so_far).alias("overdue_lines"),
        F.sum("revenue").over(so_far).alias("open_revenue"),
    )


def active_customers_by_day(sales: DataFrame, days: int = ACTIVE_DAYS) -> DataFrame:
    """Customers who ordered within the last ``days`` days, and those gained and lost since the day before.

    Each customer's order days are joined into stretches without a longer
    pause; a stretch gains the customer on its first day and loses them
    ``days`` days after its last order.
    """
    bought = sales.where("customer_key IS NOT NULL AND order_date IS NOT NULL").select("customer_key", F.col("order_date").alias("bought")).distinct()
    own = Window.partitionBy("customer_key").orderBy("bought")
    before, after = F.date_diff("bought", F.lag("bought").over(own)), F.date_diff(F.lead("bought").over(own), "bought")
    breaks = lambda pause: (F.coalesce(pause, F.lit(days + 1)) > days).cast("int")
    stretches = bought.select("bought", breaks(before).alias("starts"), breaks(after).alias("ends"))
    order = _event(F.col("bought"), customers=1, gained=F.col("starts"), lapsed=0)
    lapse = _event(F.when(F.col("ends") == 1, F.date_add("bought", days)), customers=0, gained=0, lapsed=1)
    events = stretches.select(F.lit(0).alias("all"), F.inline(F.array(order, lapse))).where("day IS NOT NULL")
    so_far = Window.partitionBy("all").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return on_every_day(events, "all", ["gained", "lapsed"], "customers").select(
        "day", F.sum(F.col("gained") - F.col("lapsed")).over(so_far).alias("active_customers"), F.col("gained").alias("gained_customers"), F.col("lapsed").alias("lapsed_customers")
    )


OPEN_SHIPMENTS_BY_DAY_SQL = """
WITH countries AS (SELECT customer_key, min(country) AS country FROM dim_customers GROUP BY 1),
lines AS (
  SELECT c.country, f.* FROM fact_sales f LEFT JOIN countries c ON c.customer_key = f.customer_key WHERE order_date IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) AS day FROM lines),
groups AS (SELECT DISTINCT country FROM lines)
SELECT g.country, d.day, count(l.order_date) AS open_lines, count(l.order_date) FILTER (WHERE l.due_date < d.day) AS overdue_lines,
       CAST(coalesce(sum(l.sales_amount), 0) AS BIGINT) AS open_revenue
FROM groups g CROSS JOIN days d
LEFT JOIN lines l ON l.country IS NOT DISTINCT FROM g.country AND l.order_date <= d.day AND coalesce(l.shipping_date > d.day, true)
GROUP BY 1, 2
"""

ACTIVE_CUSTOMERS_BY_DAY_SQL = f"""
WITH bought AS (SELECT DISTINCT customer_key, order_date FROM fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) AS day FROM bought),
active AS (SELECT DISTINCT day, customer_key FROM days JOIN bought ON order_date BETWEEN day - {ACTIVE_DAYS - 1} AND day)
SELECT d.day, count(a.customer_key) AS active_customers, count(a.customer_key) FILTER (WHERE y.customer_key IS NULL) AS gained_customers,
       (SELECT count(*) FROM active p WHERE p.day = d.day - 1
          AND NOT EXISTS (SELECT 1 FROM active n WHERE n.day = p.day + 1 AND n.customer_key = p.customer_key)) AS lapsed_customers
FROM days d LEFT JOIN active a ON a.day = d.day LEFT JOIN active y ON y.day = d.day - 1 AND y.customer_key = a.customer_key
GROUP BY 1
"""
