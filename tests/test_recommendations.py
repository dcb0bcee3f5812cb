"""Recommendations are held to what customers bought afterwards."""

import datetime as dt

import pytest

from starlens import jobs
from starlens.plans.recommendations import product_recommendations
from tests.compare import data_dir, duckdb_rows

FIRST_SQL = """
SELECT customer_key, product_key, min(order_date), max(order_date) FROM fact_sales
WHERE customer_key IS NOT NULL AND product_key IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2
"""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_offers_are_new_and_as_good_as_the_best_sellers(spark, scale):
    bought = {(c, p): (first, last) for c, p, first, last in duckdb_rows(data_dir(scale), FIRST_SQL)[1]}
    latest = max(last for _, last in bought.values())
    rows = jobs.product_recommendations(spark, data_dir(scale)).collect()
    hits = {}
    for as_of in (latest, latest - dt.timedelta(days=90)):
        known, buyers = {}, {}
        for (customer, product), (first, _) in bought.items():
            if first <= as_of:
                known.setdefault(customer, set()).add(product)
                buyers[product] = buyers.get(product, 0) + 1
        offers = {}
        for r in rows:
            if r.as_of == as_of:
                offers.setdefault(r.customer_key, {})[r.rank] = r.product_key
                assert r.bought_later == (None if as_of == latest else (r.customer_key, r.product_key) in bought)
        assert sum(map(len, offers.values())) == sum(r.as_of == as_of for r in rows)
        assert set(offers) == set(known)
        best = sorted(buyers, key=lambda p: (-buyers[p], p))
        for customer, ranked in offers.items():
            assert sorted(ranked) == list(range(1, min(10, len(buyers) - len(known[customer])) + 1))
            assert len(set(ranked.values())) == len(ranked) and set(ranked.values()) <= set(buyers) - known[customer]
        plain = [(c, p) for c in known for p in [p for p in best if p not in known[c]][:10]]
        hits[as_of] = sum(pair in bought for pair in plain), sum(bool(r.bought_later) for r in rows if r.as_of == as_of)
    plain, learned = hits[latest - dt.timedelta(days=90)]
    assert learned >= 0.9 * plain


def test_few_products_and_no_sales(spark):
    day = dt.date(2024, 5, 1)
    rows = [(1, 1, day), (1, 2, day), (2, 1, day), (2, 1, day), (None, 3, day), (3, None, day), (3, 4, None)]
    sales = spark.createDataFrame(rows, "customer_key long, product_key long, order_date date")
    assert [tuple(r) for r in product_recommendations(sales).collect()] == [(day, 2, 1, 2, None)]
    assert product_recommendations(sales.limit(0)).collect() == []
