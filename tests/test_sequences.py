"""Purchase sequences against following every customer by hand."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from starlens import jobs
from starlens.plans import sequences
from starlens.plans.sequences import _followers, purchase_sequences
from tests.compare import data_dir, duckdb_rows

LINES_SQL = """
SELECT customer_key, category, order_date FROM fact_sales f
JOIN (SELECT product_key, min(category) AS category FROM dim_products GROUP BY 1) p ON p.product_key = f.product_key
WHERE customer_key IS NOT NULL AND order_date IS NOT NULL AND category IS NOT NULL GROUP BY ALL
"""


def followed(lines):
    """Every sequence that 5 percent of the customers follow, tried category by category on each customer."""
    bought = defaultdict(lambda: defaultdict(set))
    for customer, category, day in lines:
        bought[customer][category].add(day)
    names = {category for own in bought.values() for category in own}
    level = {(name,): {c: own[name] for c, own in bought.items() if name in own} for name in names}
    found = {}
    while level:
        longer = {}
        for sequence, ends in level.items():
            for name in names:
                reached = {c: {d for d in bought[c].get(name, ()) if any(0 < (d - e).days <= 90 for e in days)} for c, days in ends.items()}
                reached = {c: days for c, days in reached.items() if days}
                if reached and 20 * len(reached) >= len(bought):
                    longer[(*sequence, name)] = reached
                    found[(*sequence, name)] = (len(reached), 100 * len(reached) / len(bought), 100 * len(reached) / len(ends))
        level = longer
    return found


def rows(result):
    result = result.collect()
    found = {tuple(r.sequence): (r.customers, r.support_pct, r.continued_pct) for r in result}
    assert len(found) == len(result)
    return found


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_sequences_of_the_tables(spark, scale):
    expected = followed(duckdb_rows(data_dir(scale), LINES_SQL)[1])
    assert any(len(s) > 2 for s in expected)
    assert rows(jobs.purchase_sequences(spark, data_dir(scale))) == expected


def test_gaps_of_exactly_ninety_days_and_recurring_categories(spark):
    start = dt.date(2024, 1, 1)
    products = spark.createDataFrame([(1, "B"), (1, "A"), (2, "C"), (3, None), (None, "D")], "product_key long, category string")
    days = [(1, 1, 0), (1, 2, 90), (1, 2, 181), (1, 1, 181), (2, 1, 5), (2, 2, 5), (2, 1, 6), (3, 3, 0), (None, 1, 0), (4, None, 0)]
    sales = spark.createDataFrame([(c, p, start + dt.timedelta(d)) for c, p, d in days] + [(1, 1, None)], "customer_key long, product_key long, order_date date")
    assert rows(purchase_sequences(sales, products)) == {("A", "C"): (1, 50.0, 50.0), ("A", "A"): (1, 50.0, 50.0), ("C", "A"): (1, 50.0, 50.0)}
    assert purchase_sequences(sales.limit(0), products).isEmpty()


def test_random_histories(spark):
    rng = random.Random(4)
    start = dt.date(2024, 1, 1)
    lines = {(rng.randrange(30), rng.randrange(3), start + dt.timedelta(rng.randrange(700))) for _ in range(220)}
    products = spark.createDataFrame([(i, "XYZ"[i]) for i in range(3)], "product_key long, category string")
    result = purchase_sequences(spark.createDataFrame(list(lines), "customer_key long, product_key long, order_date date"), products)
    assert rows(result) == followed([(c, "XYZ"[p], d) for c, p, d in lines])


def test_followers_are_counted_in_place(spark):
    """However many customers follow a sequence, a task gives one row for it."""
    history = spark.createDataFrame([([2 * day + day % 2 for day in range(9)],)] * 500, "purchases array<long>").coalesce(1)
    counts = history.mapInArrow(_followers({(0, 1): [0], (1,): [0, 1]}, kinds=2, within=1), "sequence array<int>, customers long").collect()
    assert {tuple(r.sequence): r.customers for r in counts} == {(0, 1, 0): 500, (1, 0): 500} and len(counts) == 2


def test_lines_are_only_moved_to_their_customer(spark, monkeypatch):
    """With a product list that is short enough to broadcast, one shuffle by customer is all the lines need."""
    stored = []
    monkeypatch.setattr(sequences, "materialize", lambda history: stored.append(history) or history)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "64k")
    try:
        jobs.purchase_sequences(spark, data_dir("sf0.01"))
        plan = stored[0]._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" not in plan and "RoundRobinPartitioning" not in plan
