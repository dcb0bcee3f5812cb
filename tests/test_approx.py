"""Approximate figures stay within their stated bounds of the exact ones."""

import pytest
from pyspark.sql import functions as F

from starlens import jobs
from starlens.plans import approx, magnitude
from starlens.sources.star import read_sales, read_star


def within(approx_value, exact):
    if exact == 0:
        return approx_value == 0
    if exact < 40:
        return abs(approx_value - exact) <= 2
    return abs(approx_value - exact) <= 0.05 * exact


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_bounds(spark, data_root, scale):
    s = read_star(spark, f"{data_root}/{scale}")
    exact = {r.country: (r.customers, r.total_revenue) for r in magnitude.revenue_by_country(s.sales, s.customers).collect()}
    for r in approx.approx_customers_by_country(s.sales, s.customers).collect():
        assert within(r.approx_customers, exact[r.country][0])
        assert r.total_revenue == exact[r.country][1]
    v = approx.approx_business_volume(s.sales).first()
    e = s.sales.agg(F.countDistinct("order_number"), F.countDistinct("customer_key"), F.countDistinct("product_key"), F.count(F.lit(1))).first()
    assert within(v.approx_orders, e[0]) and within(v.approx_customers, e[1]) and within(v.approx_products, e[2])
    assert v.line_count == e[3]
    m = approx.approx_median_sales_amount(s.sales).first()[0]
    values = s.sales.where(F.col("sales_amount").isNotNull())
    n = values.count()
    below = values.where(F.col("sales_amount") < m).count()
    at_or_below = values.where(F.col("sales_amount") <= m).count()
    assert below <= n / 2 + 0.01 * n and at_or_below >= n / 2 - 0.01 * n
    assert values.where(F.col("sales_amount") == m).count() > 0


def test_empty_table_gives_no_median_row(spark):
    empty = spark.createDataFrame([], "sales_amount long")
    assert approx.approx_median_sales_amount(empty).count() == 0


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_customers_of_every_period_are_close(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    bought = {(r[0], r[1].replace(day=1)) for r in read_sales(spark, folder).select("customer_key", "order_date").dropna().distinct().collect()}
    months = {m: {c for c, n in bought if n == m} for m in {m for _, m in bought}}
    got = jobs.approx_customers_by_period(spark, folder).collect()
    span = (max(months).year - min(months).year) * 12 + max(months).month - min(months).month + 1
    assert len(got) == len({(r[0], r[1]) for r in got}) == span * (span + 1) // 2
    errors = []
    for r in got:
        exact = len(set().union(*(c for m, c in months.items() if r.first_month <= m <= r.last_month)))
        errors.append(0 if abs(r.customers - exact) <= 2 else abs(r.customers - exact) / max(exact, 1))
    assert max(errors) <= 0.15 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
