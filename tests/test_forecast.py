"""Forecasts are held to what happened in the months they did not see."""

import datetime as dt

import pytest

from starlens import jobs
from tests.compare import data_dir, duckdb_rows

MONTHLY_SQL = """
SELECT category, CAST(date_trunc('month', order_date) AS DATE) AS order_month, coalesce(sum(sales_amount), 0) AS revenue
FROM fact_sales f LEFT JOIN (SELECT product_key, min(category) AS category FROM dim_products GROUP BY 1) p
  ON p.product_key = f.product_key WHERE order_date IS NOT NULL GROUP BY 1, 2
"""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_revenue_forecast_beats_repeating_last_year(spark, scale):
    known = {(c, m): int(r) for c, m, r in duckdb_rows(data_dir(scale), MONTHLY_SQL)[1]}
    latest = max(m for _, m in known)
    rows = jobs.revenue_forecast(spark, data_dir(scale)).collect()
    assert len(rows) == 24 * len({c for c, _ in known})
    past = [r for r in rows if r.order_month <= latest]
    assert all(r.revenue == known.get((r.category, r.order_month), 0) for r in past)
    assert all(r.revenue is None and r.forecast is not None for r in rows if r.order_month > latest)
    year_ago = [known.get((r.category, r.order_month.replace(year=r.order_month.year - 1)), 0) for r in past]
    assert sum(abs(r.forecast - r.revenue) for r in past) <= sum(abs(y - r.revenue) for y, r in zip(year_ago, past))


def _auc(pairs):
    """Share of (ordered again, did not) pairs in which the first has the higher score; ties count half."""
    yes, no = ([s for s, again in pairs if again is x] for x in (True, False))
    return sum((a > b) + (a == b) / 2 for a in yes for b in no) / (len(yes) * len(no))


def test_repurchase_scores_rank_as_well_as_order_counts(spark):
    folder = data_dir("sf0.01")
    counts = dict(
        duckdb_rows(
            folder,
            """SELECT customer_key, count(DISTINCT order_number) FROM fact_sales WHERE customer_key IS NOT NULL
               AND order_date <= (SELECT max(order_date) - 90 FROM fact_sales WHERE customer_key IS NOT NULL) GROUP BY 1""",
        )[1]
    )
    rows = jobs.customer_repurchase_scores(spark, folder).collect()
    assert len({r.customer_key for r in rows}) == len(rows)
    assert all(0 <= r.score <= 1 for r in rows)
    judged = [r for r in rows if r.ordered_again is not None]
    assert {r.customer_key for r in judged} == set(counts)
    plain = _auc([(counts[r.customer_key], r.ordered_again) for r in judged])
    assert _auc([(r.backtest_score, r.ordered_again) for r in judged]) >= plain - 0.05
