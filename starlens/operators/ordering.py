"""Running sums, positions and tiles over a whole relation, kept distributed.

A window with an ORDER BY but no PARTITION BY moves every row into a single
task. For relations that grow (customers, products) these operators split the
ordering instead:

1. Approximate quantiles of the primary sort value (one aggregate, one row
   holding at most ``buckets - 1`` boundaries) assign each row a bucket that is
   monotone in that value, so ties always share a bucket.
2. Per-bucket sums and counts (at most ``buckets + 2`` rows) give, through a
   window over that tiny table, the totals of all earlier buckets.
3. A window partitioned by bucket orders each bucket on the full sort key;
   adding the earlier buckets' totals gives the global running sum and the
   global position. Every task holds one bucket, not the whole relation.

The input is used three times (boundaries, bucket totals, positions). It is
usually an aggregate over the fact table, and the three uses prune it to
different columns, so Spark would not reuse one computation for all of them.
The operators therefore first write the input once with a reliable
``checkpoint()`` into the shared checkpoint folder and read that copy three
times: the fact table is scanned once, and a lost executor recomputes nothing
upstream of the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlens.session import shared_dir

_B = "_order_bucket"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and continue from that copy."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _with_positions(
    df: DataFrame,
    sort_value: str,
    descending: bool,
    nulls_last: bool,
    tie_breakers: list[Column],
    value: str | None,
    buckets: int,
    materialize_input: bool = True,
) -> DataFrame:
    if materialize_input:
        df = materialize(df)
    probs = [i / buckets for i in range(1, buckets)]
    bounds = df.agg(F.percentile_approx(sort_value, probs, 10000).alias("_order_bounds"))
    rank_in_bounds = F.coalesce(F.size(F.filter("_order_bounds", lambda b: b < F.col(sort_value))), F.lit(0))
    if descending:
        rank_in_bounds = F.lit(buckets - 1) - rank_in_bounds
    null_bucket = F.lit(buckets) if nulls_last else F.lit(-1)
    bucketed = (
        df.crossJoin(F.broadcast(bounds))
        .withColumn(_B, F.when(F.col(sort_value).isNull(), null_bucket).otherwise(rank_in_bounds))
        .drop("_order_bounds")
    )

    sum_col = F.sum(value) if value is not None else F.lit(None).cast("bigint")
    stats = bucketed.groupBy(_B).agg(sum_col.alias("_bucket_sum"), F.count(F.lit(1)).alias("_bucket_rows"))
    before = Window.orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    offsets = stats.select(
        _B,
        F.coalesce(F.sum("_bucket_sum").over(before), F.lit(0)).alias("_sum_before"),
        F.coalesce(F.sum("_bucket_rows").over(before), F.lit(0)).alias("_rows_before"),
        F.sum("_bucket_rows").over(every).alias("_rows_total"),
    )

    primary = F.col(sort_value)
    primary = (
        (primary.desc_nulls_last() if nulls_last else primary.desc_nulls_first())
        if descending
        else (primary.asc_nulls_last() if nulls_last else primary.asc_nulls_first())
    )
    in_bucket = Window.partitionBy(_B).orderBy(primary, *tie_breakers)
    running = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = bucketed.join(F.broadcast(offsets), _B).withColumn(
        "_position", F.row_number().over(in_bucket) + F.col("_rows_before")
    )
    if value is not None:
        out = out.withColumn(
            "_running", F.coalesce(F.sum(value).over(running), F.lit(0)) + F.col("_sum_before")
        )
    return out


def global_running_sum(
    df: DataFrame,
    sort_value: str,
    value: str,
    out: str,
    tie_breakers: list[Column] | None = None,
    descending: bool = True,
    nulls_last: bool = True,
    buckets: int = 64,
    materialize_input: bool = True,
) -> DataFrame:
    """Add ``out``: the sum of non-NULL ``value`` over this row and all rows before it.

    Rows are ordered by ``sort_value`` (descending and NULL last by default),
    then by ``tie_breakers``. ``materialize_input=False`` skips the checkpoint
    for an input that is already cheap to recompute.
    """
    ranked = _with_positions(df, sort_value, descending, nulls_last, tie_breakers or [], value, buckets, materialize_input)
    return ranked.withColumn(out, F.col("_running")).select(*df.columns, out)


def global_position(
    df: DataFrame,
    sort_value: str,
    out: str,
    tie_breakers: list[Column] | None = None,
    descending: bool = True,
    nulls_last: bool = True,
    buckets: int = 64,
    materialize_input: bool = True,
) -> DataFrame:
    """Add ``out``: the 1-based position of the row in the given order."""
    ranked = _with_positions(df, sort_value, descending, nulls_last, tie_breakers or [], None, buckets, materialize_input)
    return ranked.withColumn(out, F.col("_position")).select(*df.columns, out)


def tiles(
    df: DataFrame,
    n: int,
    sort_value: str,
    out: str,
    tie_breakers: list[Column] | None = None,
    descending: bool = True,
    nulls_last: bool = True,
    buckets: int = 64,
    materialize_input: bool = True,
) -> DataFrame:
    """Add ``out``: the tile 1..n of each row, as SQL ``NTILE(n)`` assigns it.

    Of N rows the first ``N mod n`` tiles hold ``N div n + 1`` rows and the
    others ``N div n``.
    """
    ranked = _with_positions(df, sort_value, descending, nulls_last, tie_breakers or [], None, buckets, materialize_input)
    pos = F.col("_position")
    total = F.col("_rows_total")
    small = F.call_function("div", total, F.lit(n))
    extra = total % n
    big_rows = extra * (small + 1)
    tile = F.when(
        pos <= big_rows, F.call_function("div", pos - 1, small + 1) + 1
    ).otherwise(extra + F.call_function("div", pos - big_rows - 1, F.greatest(small, F.lit(1))) + 1)
    return ranked.withColumn(out, tile.cast("int")).select(*df.columns, out)
