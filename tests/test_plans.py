"""Physical plans: no Python in the hot path, pruned scans, distributed ordering."""

import re

import pytest

from starlens import jobs
from starlens.plans import reports


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["revenue_by_country", "report_customers", "report_products", "product_pareto",
                                  "median_sales_amount", "top_customers_per_country", "load_sales_csv"])
def test_no_python_evaluation(spark, data_root, name):
    text = plan(getattr(jobs, name)(spark, f"{data_root}/sf0.01"))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_scan_reads_only_needed_columns_and_pushes_filters(spark, data_root):
    text = plan(jobs.monthly_order_trend(spark, f"{data_root}/sf0.01"))
    read_schemas = [line.split("ReadSchema: ")[1] for line in text.splitlines() if "ReadSchema: " in line]
    assert read_schemas == ["struct<order_number:string,order_date:date,sales_amount:bigint>"]
    assert "PushedFilters: [IsNotNull(order_date)]" in text


def test_global_orders_are_partitioned(spark, data_root):
    for name in ("product_pareto", "report_products"):
        text = plan(getattr(jobs, name)(spark, f"{data_root}/sf0.01"))
        assert "_order_bucket" in text


@pytest.mark.parametrize("name", ["report_customers", "report_customers_at"])
def test_customer_report_counts_orders_and_products_apart(spark, data_root, name):
    """Counted together, each line is held several times in one task, beside all of its customer's columns."""
    assert "Expand" not in plan(getattr(jobs, name)(spark, f"{data_root}/sf0.01"))


def test_customer_report_takes_more_tasks_for_more_lines(spark, data_root, monkeypatch):
    """With a fixed number of tasks, the groups that one holds would grow with the table."""
    monkeypatch.setattr(reports, "LINES_A_TASK", 500)
    dated = spark.read.parquet(f"{data_root}/sf0.01/fact_sales.parquet").where("order_date <= '2022-12-31'").count()
    text = plan(jobs.report_customers_at(spark, f"{data_root}/sf0.01"))
    assert set(re.findall(r"(\d+)\), REPARTITION_BY_NUM", text)) == {str(dated // 500 + 1)}
