"""Results stay exact when one key holds a third of all order lines.

The skewed tables are derived from the test tables: every third line is
reassigned to one customer and every sixth to one order number, so that the
pre-aggregation and join paths see a hot key.
"""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from starlens import jobs
from tests.compare import assert_same, data_dir
from tests.reference_sql import reference_sql

SKEW_JOBS = [
    "revenue_by_country",
    "revenue_by_gender",
    "annual_revenue_by_country",
    "revenue_by_age_gender",
    "top_customers",
    "most_active_customers",
    "top_customers_per_country",
    "customer_vs_average",
    "customer_spending_segments",
    "customer_frequency_segments",
    "country_revenue_share",
    "demographic_revenue_share",
    "report_customers",
    "referential_integrity_check",
    "order_level_statistics",
]


@pytest.fixture(scope="module")
def skewed(spark):
    source = data_dir("sf0.01")
    folder = tempfile.mkdtemp(prefix="run-")
    facts = spark.read.parquet(f"{source}/fact_sales.parquet").withColumn("_i", F.monotonically_increasing_id())
    hot = facts.select(
        *[
            F.when(F.col("_i") % 3 == 0, F.lit(7).cast("bigint")).otherwise(F.col(c)).alias(c) if c == "customer_key"
            else F.when(F.col("_i") % 6 == 0, F.lit("SO-HOT")).otherwise(F.col(c)).alias(c) if c == "order_number"
            else F.col(c)
            for c in facts.columns
            if c != "_i"
        ]
    )
    hot.write.parquet(f"{folder}/fact_sales.parquet")
    for t in ("dim_customers", "dim_products"):
        spark.read.parquet(f"{source}/{t}.parquet").write.parquet(f"{folder}/{t}.parquet")
    return folder


@pytest.mark.parametrize("name", SKEW_JOBS)
def test_hot_keys_give_exact_results(spark, skewed, name):
    assert os.path.exists(f"{skewed}/fact_sales.parquet")
    assert_same(getattr(jobs, name)(spark, skewed), skewed, reference_sql()[name])
