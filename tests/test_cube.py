"""The sales cube on odd keys and names, and what it moves to get there."""

import re
import tempfile

from starlens import jobs
from starlens.plans import cube
from starlens.schema import CUSTOMERS, PRODUCTS, SALES
from tests.compare import assert_same, data_dir
from tests.edge_star import CUSTOMER_ROWS, PRODUCT_ROWS, SALES_ROWS, D


def test_odd_keys_and_names(spark):
    """Rows made up for the test: orders of several customers and months, missing and repeated keys and names."""
    folder = tempfile.mkdtemp(prefix="run-")
    day = D("2020-03-01")
    sales = [(o, p, c, d, None, None, 10, 1, 10) for o, p, c, d in [
        ("O1", 10, 2, day), ("O1", 10, 5, day), ("O1", 10, 5, day), (None, 11, 5, day), ("O9", None, None, None), ("O9", 14, None, day), ("O9", 15, 6, day), (None, None, None, None)]]
    customers = [(key, None, None, None, None, country, None, None, None, None) for key, country in [(5, "FR"), (5, "DE"), (5, None), (6, None), (None, "IT"), (1, "")]]
    products = [(key, None, None, None, None, category, None, None, None, None, None) for key, category in [(14, None), (14, "gear"), (14, "Gear"), (15, None), (None, "Toys")]]
    for name, rows, schema in (("fact_sales", SALES_ROWS + sales, SALES), ("dim_customers", CUSTOMER_ROWS + customers, CUSTOMERS), ("dim_products", PRODUCT_ROWS + products, PRODUCTS)):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    assert_same(jobs.sales_cube(spark, folder), folder, cube.SALES_CUBE_SQL)
    empty = [spark.createDataFrame([], schema) for schema in (SALES, CUSTOMERS, PRODUCTS)]
    assert cube.sales_cube(*empty).isEmpty()


def test_lines_are_not_moved_by_order_and_carry_no_names(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(cube, "materialize", lambda lines: stored.append(lines) or lines)
    jobs.sales_cube(spark, data_dir("sf0.001"))
    (lines,) = stored
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\([^)]*order_number", plan)
    assert dict(lines.dtypes)["country"] == dict(lines.dtypes)["category"] == "bigint"
