"""The product report on odd keys, and how it groups the order lines."""

import re
import tempfile

from starlens import jobs
from starlens.plans import reports
from starlens.schema import CUSTOMERS, PRODUCTS, SALES
from tests.compare import assert_same, data_dir
from tests.edge_star import CUSTOMER_ROWS, PRODUCT_ROWS, SALES_ROWS, D


def test_repeated_products_versions_and_missing_keys(spark):
    """Rows made up for the test: a product row that comes twice, two versions under one key, lines without a product or price."""
    folder = tempfile.mkdtemp(prefix="run-")
    day = D("2020-03-01")
    sales = [(o, p, c, day, None, None, amount, quantity, price) for o, p, c, amount, quantity, price in [
        ("O1", 10, 2, 5, 1, 5), (None, 11, None, -7, 2, -3), ("O7", None, 98, 9, None, 1), ("O8", 14, 1, None, None, None), ("O8", None, None, 1, 1, None)]]
    products = [PRODUCT_ROWS[0], (11, 5, "P11", "Helmet", "B", "Gear", "Safety", "No", 120, "S", D("2021-07-01")), (14, *[None] * 10), (None, *PRODUCT_ROWS[1][1:])]
    for name, rows, schema in (("fact_sales", SALES_ROWS + sales, SALES), ("dim_customers", CUSTOMER_ROWS, CUSTOMERS), ("dim_products", PRODUCT_ROWS + products, PRODUCTS)):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    assert_same(jobs.report_products(spark, folder), folder, reports.REPORT_PRODUCTS_SQL)
    empty = [spark.createDataFrame([], schema) for schema in (SALES, PRODUCTS, CUSTOMERS)]
    assert reports.report_products(*empty).isEmpty()


def test_orders_and_customers_are_counted_apart_by_more_tasks_for_more_lines(spark, monkeypatch):
    """Counted together, each line is held three times in one task, beside all of its product's columns."""
    summaries, tiles = [], reports.tiles
    monkeypatch.setattr(reports, "tiles", lambda df, *args, **options: summaries.append(df) or tiles(df, *args, **options))
    monkeypatch.setattr(reports, "LINES_A_TASK", 500)
    jobs.report_products(spark, data_dir("sf0.01"))
    plan = summaries[0]._jdf.queryExecution().executedPlan().toString()
    lines = spark.read.parquet(f"{data_dir('sf0.01')}/fact_sales.parquet").count()
    assert "Expand" not in plan
    assert set(re.findall(r"(\d+)\), REPARTITION_BY_NUM", plan)) == {str(lines // 500 + 1)}
