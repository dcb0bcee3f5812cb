"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

import pytest

from starlens import jobs
from tests.compare import assert_same, data_dir
from tests.reference_sql import reference_sql

SQL = reference_sql()
# Sums of fractions depend on summation order; compare them rounded.
FLOAT_DIGITS = {"measure_statistics": 6, "revenue_change_causes": 4}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    result = getattr(jobs, name)(spark, folder)
    assert_same(result, folder, SQL[name], float_digits=FLOAT_DIGITS.get(name))
