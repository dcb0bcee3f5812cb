"""Final days and the fact table stay the same however the feed is cut into batches, stopped and replayed."""

import datetime as dt
import os
import tempfile

from starlens.schema import SALES
from starlens.sources import warehouse
from starlens.sources.star import conform
from starlens.streaming import sales_feed
from tests.test_streaming import land

SCHEMA = "line_id long, file_name string, line_no int, arrived_at timestamp_ntz, line string"


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def forget_last_commit(base):
    """The next run replays the last batch, as after a crash before its commit."""
    last = max(int(n) for n in os.listdir(f"{base}/checkpoint/commits") if n.isdigit())
    os.remove(f"{base}/checkpoint/commits/{last}")
    os.remove(f"{base}/checkpoint/commits/.{last}.crc")


def test_any_portions_give_the_same_days_and_facts(spark, data_root, monkeypatch):
    lines = spark.read.parquet(f"{data_root}/sf0.01/sales_csv_lines.parquet")
    landing = tempfile.mkdtemp(prefix="run-")
    land(lines, landing, 7)
    source, table = f"{landing}/chunk_*/*.parquet", "feed_test.fact_sales"
    warehouse.create_gold_tables(spark, "feed_test", replace=True)
    monkeypatch.setattr(sales_feed, "COMPACT_EVERY", 3)
    whole, parts = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    sales_feed.run_sales_feed(spark, source, whole)
    sales_feed.run_sales_feed(spark, source, parts, max_files_per_trigger=1, fact_table=table)
    days = rows(sales_feed.final_daily_sales(spark, parts))
    forget_last_commit(parts)
    sales_feed.run_sales_feed(spark, source, parts, max_files_per_trigger=1, fact_table=table)
    for read in (sales_feed.final_daily_sales, sales_feed.late_lines, sales_feed.monthly_revenue, sales_feed.ingested_rows):
        assert rows(read(spark, parts)) == rows(read(spark, whole)) != []
    assert rows(sales_feed.final_daily_sales(spark, parts)) == days
    assert rows(spark.table(table)) == rows(sales_feed.ingested_rows(spark, whole).drop("file_name", "line_no"))


def test_a_crash_between_two_files_of_an_append_loses_and_doubles_nothing(spark):
    warehouse.create_gold_tables(spark, "feed_test", replace=True)
    table, staging = "feed_test.fact_sales", f"{tempfile.mkdtemp(prefix='run-')}/batch"
    sales = spark.range(20).selectExpr("'SO' || id AS order_number", "id AS product_key", *[f"NULL AS {c}" for c in sales_feed.FACT_COLUMNS[2:]])
    sales = conform(sales, SALES).repartition(4)
    sales.write.parquet(staging)
    one = next(f for f in sorted(os.listdir(staging)) if f.startswith("part-"))
    location = spark.sql(f"DESCRIBE FORMATTED {table}").where("col_name = 'Location'").first()["data_type"].removeprefix("file:")
    os.rename(f"{staging}/{one}", f"{location}/{one}")  # as far as the first try came
    for _ in range(2):
        sales_feed.append_once(sales, table, staging)
        assert sorted(r.product_key for r in spark.table(table).collect()) == list(range(20))


def test_days_close_once_and_late_lines_are_listed(spark):
    # Made-up deliveries: 1 January closes on 15 February at midnight.
    landed = [
        (1, "a.csv", 1, "2023-01-02 10:00", "header"), (2, "a.csv", 2, "2023-01-02 10:00", "SO1,1,1,2023-01-01,,,10,1,10"), (3, "a.csv", 3, "2023-01-02 10:00", "SO1,1,1,2023-01-01,,,,,"),
        (4, "b.csv", 1, "2023-02-14 23:59", "header"), (5, "b.csv", 2, "2023-02-14 23:59", ",1,1,2023-01-01,,,5,2,10"), (6, "b.csv", 3, "2023-02-14 23:59", "SO2,1,1,,,,5,2,10"),
        (7, "c.csv", 1, "2023-02-15 00:00", "header"), (8, "c.csv", 2, "2023-02-15 00:00", "SO3,1,1,2023-01-01,,,7,1,7"), (9, "c.csv", 3, "2023-02-15 00:00", "SO4,1,1,2023-01-02,,,7,1,7"),
    ]
    landing, base = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    for name in "abc":
        mine = [(i, f, n, dt.datetime.fromisoformat(t), line) for i, f, n, t, line in landed if f[0] == name]
        spark.createDataFrame(mine, SCHEMA).coalesce(1).write.parquet(f"{landing}/{name}")
        sales_feed.run_sales_feed(spark, f"{landing}/*/*.parquet", base)
        if name != "c":
            assert sales_feed.final_daily_sales(spark, base).isEmpty()
    assert rows(sales_feed.final_daily_sales(spark, base)) == [(dt.date(2023, 1, 1), 3, 1, 3, 15)]
    assert [(r.file_name, r.line_no) for r in sales_feed.late_lines(spark, base).collect()] == [("c.csv", 2)]
