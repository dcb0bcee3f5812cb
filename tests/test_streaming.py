"""The streaming feed gives the batch result whatever its stops, restarts and replays."""

import os
import tempfile

from pyspark.sql import functions as F
from starlens.streaming import sales_feed


def land(lines, folder, parts):
    bounds = lines.agg(F.min("line_id"), F.max("line_id")).first()
    lo, hi = bounds
    step = (hi - lo) // parts + 1
    for i in range(parts):
        chunk = lines.where((F.col("line_id") >= lo + i * step) & (F.col("line_id") < lo + (i + 1) * step))
        chunk.coalesce(1).write.parquet(f"{folder}/chunk_{i:02d}")


def test_redelivered_file_is_skipped(spark):
    import datetime as dt
    # Made-up deliveries: the same file lands twice with different content.
    t1, t2 = dt.datetime(2023, 1, 1), dt.datetime(2023, 2, 1)
    rows = [
        (1, "f.csv", 1, t1, "h"),
        (2, "f.csv", 2, t1, "SO1,1,1,2023-01-01,,,10,1,10"),
        (3, "f.csv", 1, t2, "h"),
        (4, "f.csv", 2, t2, "SO2,1,1,2023-01-01,,,10,1,10"),
    ]
    landing = tempfile.mkdtemp(prefix="run-")
    base = tempfile.mkdtemp(prefix="run-")
    schema = "line_id long, file_name string, line_no int, arrived_at timestamp_ntz, line string"
    df = spark.createDataFrame(rows, schema)
    df.where("line_id <= 2").coalesce(1).write.parquet(f"{landing}/a")
    sales_feed.run_sales_feed(spark, f"{landing}/*/*.parquet", base)
    df.where("line_id > 2").coalesce(1).write.parquet(f"{landing}/b")
    sales_feed.run_sales_feed(spark, f"{landing}/*/*.parquet", base)
    assert [r.order_number for r in sales_feed.ingested_rows(spark, base).collect()] == ["SO1"]
