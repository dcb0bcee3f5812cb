"""Bad numbers reject their line, and listing the catalog leaves loaded tables alone."""

import datetime as dt

import pytest

from starlens import jobs
from starlens.plans.performance import customer_vs_average
from starlens.plans.reports import report_customers_at
from starlens.schema import CUSTOMERS, EXPORT_LINES, SALES
from starlens.sources import warehouse
from starlens.streaming import sales_feed

# Made-up export lines with quantities that the column can't hold.
QUANTITIES = [5, 255, 256, 32768, 99999, -40000, 10**17]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(i, "q.csv", i + 1, dt.datetime(2023, 1, 2), f"SO{i},1,1,2023-01-01,,,10,{q},2") for i, q in enumerate(QUANTITIES, start=1)]
    return spark.createDataFrame(rows, EXPORT_LINES)


def test_quantities_out_of_range_do_not_stop_the_feed(spark, lines, tmp_path):
    landing, base = str(tmp_path / "landing"), str(tmp_path / "feed")
    lines.where("false").write.parquet(landing)
    sales_feed.run_sales_feed(spark, landing, base)
    assert sales_feed.ingested_rows(spark, base).count() == 0
    lines.write.mode("append").parquet(landing)
    sales_feed.run_sales_feed(spark, landing, base)
    assert sales_feed.ingested_rows(spark, base).count() == 2
    assert {r.line_id for r in sales_feed.feed_rejects(spark, base).collect()} == {3, 4, 5, 6, 7}


def test_catalog_jobs_keep_loaded_rows(spark, lines, data_root):
    warehouse.load_sales_csv(spark, lines)
    for job in (jobs.publish_report_views, jobs.catalog_tables, jobs.catalog_columns):
        job(spark, f"{data_root}/sf0.001").collect()
        assert spark.table("gold.fact_sales").count() == 2


def test_customer_multiples_may_be_any_fraction(spark):
    customers = spark.createDataFrame([(i, i, f"CU{i}", "A", str(i)) + (None,) * 5 for i in (1, 2)], CUSTOMERS)
    sales = spark.createDataFrame([(f"SO{i}", 1, i, None, None, None, amount, 1, amount) for i, amount in ((1, 80), (2, 120))], SALES)
    labels = customer_vs_average(sales, customers, [("Good", 0.75)]).collect()
    assert [r.customer_segment for r in labels] == ["Good", "Good"]


def test_later_sales_do_not_change_a_snapshot(spark):
    customers = spark.createDataFrame([(1, 1, "CU1", "A", "B") + (None,) * 5], CUSTOMERS)
    day = dt.date
    sales = spark.createDataFrame([("SO1", 1, 1, day(2020, 1, 5), None, None, 70, 1, 70), ("SO2", 1, 1, day(2021, 3, 1), None, None, 30, 1, 30)], SALES)
    row = report_customers_at(sales, customers, "2020-12-31").first()
    assert (row.as_of, row.lifetime_revenue, row.recency_months) == (day(2020, 12, 31), 70, 11)
    assert report_customers_at(sales, customers, "2019-12-31").isEmpty()
