"""The bucketed global ordering operators agree with plain windows."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starlens.operators import global_position, global_running_sum, tiles


@pytest.fixture(scope="module")
def values(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(700):
        v = rnd.choice([None, 0, 5, 5, 5, 17, rnd.randint(-50, 5000), rnd.randint(0, 100)])
        rows.append((i, f"k{rnd.randint(0, 40)}" if i % 9 else None, v))
    return spark.createDataFrame(rows, "id long, name string, v long").repartition(5)


def brute(df, descending, nulls_last):
    v = F.col("v")
    primary = (v.desc_nulls_last() if nulls_last else v.desc_nulls_first()) if descending else (
        v.asc_nulls_last() if nulls_last else v.asc_nulls_first())
    w = Window.orderBy(primary, F.col("name").asc_nulls_first(), "id")
    return {
        r.id: (r.pos, r.run, r.tile)
        for r in df.select(
            "id",
            F.row_number().over(w).alias("pos"),
            F.coalesce(F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0)).alias("run"),
            F.ntile(3).over(w).alias("tile"),
        ).collect()
    }


@pytest.mark.parametrize("descending,nulls_last", [(True, True), (False, True), (False, False), (True, False)])
@pytest.mark.parametrize("buckets", [1, 4, 32])
def test_matches_single_window(values, descending, nulls_last, buckets):
    ties = [F.col("name").asc_nulls_first(), F.col("id").asc()]
    expected = brute(values, descending, nulls_last)
    kw = dict(tie_breakers=ties, descending=descending, nulls_last=nulls_last, buckets=buckets)
    pos = {r.id: r.p for r in global_position(values, "v", "p", **kw).collect()}
    run = {r.id: r.s for r in global_running_sum(values, "v", "v", "s", **kw).collect()}
    tile = {r.id: r.t for r in tiles(values, 3, "v", "t", **kw).collect()}
    assert pos == {k: e[0] for k, e in expected.items()}
    assert run == {k: e[1] for k, e in expected.items()}
    assert tile == {k: e[2] for k, e in expected.items()}


@pytest.mark.parametrize("n_rows", [0, 1, 2, 4, 5])
def test_tiles_on_tiny_inputs(spark, n_rows):
    df = spark.createDataFrame([(i, i * 10) for i in range(n_rows)], "id long, v long")
    got = sorted((r.id, r.t) for r in tiles(df, 3, "v", "t", tie_breakers=[F.col("id")]).collect())
    w = Window.orderBy(F.col("v").desc(), "id")
    want = sorted((r.id, r.t) for r in df.select("id", F.ntile(3).over(w).alias("t")).collect())
    assert got == want
