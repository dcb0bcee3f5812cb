"""Warehouse tables, loads, published views and the catalog listing."""

import pytest
from pyspark.sql import functions as F

from starlens.plans import reports
from starlens.sources import warehouse
from starlens.sources.star import read_star, read_table

DB = "gold_test"


@pytest.fixture(scope="module")
def staged(spark, data_root):
    star = read_star(spark, f"{data_root}/sf0.01")
    warehouse.create_gold_tables(spark, DB, replace=True)
    warehouse.fill_empty_tables(spark, star.sales, star.customers, star.products, DB)
    warehouse.publish_report_views(spark, DB)
    return star


def same_rows(a, b):
    return sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


def test_views_equal_the_dataframe_reports(spark, staged):
    assert same_rows(spark.table(f"{DB}.report_customers"), reports.report_customers(staged.sales, staged.customers))
    assert same_rows(
        spark.table(f"{DB}.report_products"),
        reports.report_products(staged.sales, staged.products, staged.customers),
    )
    assert spark.table(f"{DB}.report_products").schema.simpleString() == reports.report_products(
        staged.sales, staged.products, staged.customers).schema.simpleString()


def test_catalog_lists_tables_then_views(spark, staged):
    got = [tuple(r) for r in warehouse.catalog_tables(spark, DB).collect()]
    assert got == [
        (DB, "dim_customers", "BASE TABLE"),
        (DB, "dim_products", "BASE TABLE"),
        (DB, "fact_sales", "BASE TABLE"),
        (DB, "report_customers", "VIEW"),
        (DB, "report_products", "VIEW"),
    ]
    cols = warehouse.catalog_columns(spark, DB)
    counts = {r.table_name: r["count"] for r in cols.groupBy("table_name").count().collect()}
    assert counts == {"dim_customers": 10, "dim_products": 11, "fact_sales": 9, "report_customers": 21, "report_products": 27}
    names = cols.where(F.col("column_name") == "first_name").first()
    assert (names.data_type, names.max_length, names.is_nullable) == ("string", 50, "YES")


def test_publishing_twice_replaces_and_views_follow_a_refresh(spark, staged, data_root):
    again = warehouse.publish_report_views(spark, DB)
    assert [tuple(r) for r in again.collect()] == [("report_customers", 21), ("report_products", 27)]
    before = spark.table(f"{DB}.report_customers").count()
    warehouse.full_refresh(staged.sales.limit(0), f"{DB}.fact_sales")
    assert spark.table(f"{DB}.report_customers").count() == 0
    warehouse.full_refresh(staged.sales, f"{DB}.fact_sales")
    assert spark.table(f"{DB}.report_customers").count() == before


def test_full_load_is_repeatable_and_counts_every_line(spark, data_root):
    folder = f"{data_root}/sf0.01"
    lines = [read_table(spark, folder, t) for t in ("customer_csv_lines", "product_csv_lines", "sales_csv_lines")]
    first = {r.table_name: (r.loaded_rows, r.rejected_lines) for r in warehouse.warehouse_full_load(spark, *lines, db=DB).collect()}
    second = {r.table_name: (r.loaded_rows, r.rejected_lines) for r in warehouse.warehouse_full_load(spark, *lines, db=DB).collect()}
    assert first == second
    for table, (loaded, _) in first.items():
        assert spark.table(f"{DB}.{table}").count() == loaded
    assert spark.table(f"{DB}_quarantine.fact_sales").count() == first["fact_sales"][1]


def test_unreadable_input_changes_no_table(spark, data_root):
    folder = f"{data_root}/sf0.01"
    good = [read_table(spark, folder, t) for t in ("customer_csv_lines", "product_csv_lines")]
    before = spark.table(f"{DB}.dim_customers").count()
    # A sales input missing its line column cannot be parsed at all.
    broken = read_table(spark, folder, "sales_csv_lines").drop("line")
    with pytest.raises(Exception):
        warehouse.warehouse_full_load(spark, *good, broken, db=DB)
    assert spark.table(f"{DB}.dim_customers").count() == before
