"""Stream sales export lines into the fact table, exactly once per file.

A Structured Streaming query reads landed export lines (Parquet files of
``line_id, file_name, line_no, arrived_at, line``) in arrival order. Every
micro-batch is handled by :class:`SalesFeedSink`:

1. Files first seen in this batch are registered with their first arrival
   time; a file name already registered by an earlier batch keeps its first
   arrival, so a later re-delivery of the same file is skipped entirely.
2. Data lines of first arrivals are validated and parsed with the batch
   loader's rules; accepted rows are appended to the fact output and rejected
   lines to a quarantine, both with their file name and line number.
3. Monthly figures are kept up to date: revenue and line counts per order
   month of this batch, plus the (month, order) pairs not seen in any earlier
   batch, so distinct orders per month add up across batches. Lines arriving
   weeks late still count in the month of their order date.

4. Accepted rows are appended to the warehouse fact table, if the feed has one
   (see :func:`append_once`).
5. A day's sales are final when the feed's clock, the latest arrival so far, has
   passed the day's closing time. Days that close in this batch are summed
   and given out once; lines that come after their day closed are listed.

Every output of batch N goes to its own ``batch_id=N`` folder, written with
overwrite, and every lookup of earlier state reads only ``batch_id < N``. The
register of files is written whole every :data:`COMPACT_EVERY` batches, so a
batch reads few folders of it; orders are looked up only in their own months.
Replaying a batch after a failure (Spark replays the last uncommitted batch
from the checkpoint, with the same data) therefore rewrites exactly the same
files: nothing is lost or doubled however often the query stops and restarts.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlens.functions import month_start
from starlens.operators.ordering import materialize
from starlens.schema import EXPORT_LINES, SALES
from starlens.sources.exports import LINE_COLUMNS, SALES_EXPORT, data_lines, export_sql, parse_lines, rejected_lines

FACT_COLUMNS = [f.name for f in SALES.fields]
INGESTED_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType()), *SALES.fields]
)
FILES_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("first_arrived_at", T.TimestampNTZType())]
)
REJECTS_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)
PAIRS_SCHEMA = T.StructType([T.StructField("order_number", T.StringType()), T.StructField("order_month", T.DateType())])
MONTHLY_SCHEMA = T.StructType(
    [
        T.StructField("order_month", T.DateType()),
        T.StructField("revenue", T.LongType()),
        T.StructField("lines", T.LongType()),
        T.StructField("new_orders", T.LongType()),
    ]
)
DAY_COLUMNS = ["order_date", "order_number", "quantity", "sales_amount"]
DAY_SCHEMA = T.StructType([T.StructField("order_month", T.DateType()), *[SALES[c] for c in DAY_COLUMNS]])
CLOCK_SCHEMA = T.StructType([T.StructField("clock", T.TimestampNTZType())])
FINAL_SCHEMA = T.StructType(
    [T.StructField("order_date", T.DateType()), *[T.StructField(c, T.LongType()) for c in ("order_lines", "total_orders", "units", "revenue")]]
)
LATE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
    ]
)
BATCH = T.StructField("batch_id", T.LongType())

WAIT_DAYS = 45  # lines land up to 40 days after their order date's delivery
COMPACT_EVERY = 20
MOST_FILES = 500


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, BATCH])


def _read_parts(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All batch folders under ``path``; empty when the path does not exist yet.

    Any other trouble with earlier state stops the feed, since taking it for
    empty would ingest files again.
    """
    if not _exists(spark, path):
        return spark.createDataFrame([], _with_batch(schema))
    return spark.read.schema(_with_batch(schema)).parquet(path)


def _exists(spark: SparkSession, path: str) -> bool:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def append_once(rows: DataFrame, table: str, staging: str) -> None:
    """Append ``rows`` to a Parquet table; repeating the call with the same ``staging`` folder adds nothing.

    The rows are written to the staging folder once and then moved into the
    table file by file. A file is either still staged or already in the table, so
    a call that follows a crash moves just what is left.
    """
    spark = rows.sparkSession
    if not _exists(spark, f"{staging}/_SUCCESS"):
        rows.select(*[F.col(f.name).cast(f.dataType) for f in spark.table(table).schema]).write.mode("overwrite").parquet(staging)
    path = spark._jvm.org.apache.hadoop.fs.Path
    target = spark.sql(f"DESCRIBE FORMATTED {table}").where("col_name = 'Location'").first()["data_type"]
    folder = path(staging)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    for status in files.listStatus(folder):
        name = status.getPath().getName()
        if name.startswith("part-") and not files.rename(status.getPath(), path(f"{target}/{name}")):
            raise OSError(f"{name} could not be moved to {target}")
    spark.catalog.refreshTable(table)


class SalesFeedSink:
    """Idempotent ``foreachBatch`` handler writing under ``base_dir`` and, if named, to the table ``fact_table``."""

    def __init__(self, base_dir: str, fact_table: str | None = None, wait_days: int = WAIT_DAYS):
        self.base_dir = base_dir.rstrip("/")
        self.fact_table = fact_table
        self.wait_days = wait_days

    def path(self, name: str) -> str:
        return f"{self.base_dir}/{name}"

    def _write(self, df: DataFrame, name: str, batch_id: int) -> DataFrame:
        target = f"{self.path(name)}/batch_id={batch_id}"
        df.write.mode("overwrite").parquet(target)
        return df.sparkSession.read.schema(df.schema).parquet(target)

    def _registered_files(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Files seen before this batch: from the last batch that wrote them all, and those since."""
        folder = lambda batch: f"{self.path('files')}/batch_id={batch}"
        whole = next((b for b in range((batch_id - 1) // COMPACT_EVERY * COMPACT_EVERY, 0, -COMPACT_EVERY) if _exists(spark, folder(b))), 0)
        known = [folder(b) for b in range(whole, batch_id) if _exists(spark, folder(b))]
        return spark.read.schema(FILES_SCHEMA).parquet(*known) if known else spark.createDataFrame([], FILES_SCHEMA)

    def _write_months(self, df: DataFrame, name: str, batch_id: int) -> None:
        """Write this batch's rows to the folders of their ``order_month``, in place of what an earlier try left."""
        rows = df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("order_month", "batch_id").parquet(self.path(name))

    def _read_months(self, spark: SparkSession, name: str, schema: T.StructType, months: list[date]) -> DataFrame:
        """Rows of all batches in these months; no other month's folder is listed."""
        folders = [f for f in (f"{self.path(name)}/order_month={m}" for m in months) if _exists(spark, f)]
        reader = spark.read.schema(_with_batch(schema)).option("basePath", self.path(name))
        return reader.parquet(*folders) if folders else spark.createDataFrame([], _with_batch(schema))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.withColumn("arrived_at", F.col("arrived_at").cast("timestamp_ntz"))
        known = self._registered_files(spark, batch_id)
        arrivals = batch.groupBy("file_name").agg(F.min("arrived_at").alias("first_arrived_at"))
        new_files = arrivals.join(known, "file_name", "left_anti")
        if batch_id % COMPACT_EVERY == 0:
            registry = self._write(known.unionByName(new_files), "files", batch_id)
        else:
            registry = known.unionByName(self._write(new_files, "files", batch_id))
        lines, files = batch.alias("l"), registry.alias("r")
        same_arrival = (F.col("l.file_name") == F.col("r.file_name")) & (F.col("l.arrived_at") == F.col("r.first_arrived_at"))
        first_arrival = lines.join(files, same_arrival, "left_semi")
        parsed = self._write(parse_lines(data_lines(first_arrival), SALES_EXPORT, [*LINE_COLUMNS, "arrived_at"]), "parsed", batch_id)
        accepted = parsed.where(F.col("reject_reason").isNull())
        rows = self._write(accepted.select("file_name", "line_no", *FACT_COLUMNS), "accepted", batch_id)
        self._write(rejected_lines(parsed), "rejected", batch_id)
        self._update_months(spark, rows, batch_id)
        self._close_days(spark, batch, accepted, batch_id)
        if self.fact_table:
            append_once(rows, self.fact_table, f"{self.path('facts')}/batch_id={batch_id}")

    def _update_months(self, spark: SparkSession, accepted: DataFrame, batch_id: int) -> None:
        dated = accepted.where(F.col("order_date").isNotNull()).withColumn("order_month", month_start("order_date"))
        figures = dated.groupBy("order_month").agg(
            F.sum("sales_amount").alias("revenue"), F.count(F.lit(1)).alias("lines")
        )
        months = [r[0] for r in figures.select("order_month").collect()]  # calendar months, a short list
        earlier = self._read_months(spark, "month_orders", PAIRS_SCHEMA, months).where(F.col("batch_id") < batch_id)
        pairs = (
            dated.where(F.col("order_number").isNotNull())
            .select("order_number", "order_month")
            .distinct()
            .join(earlier, ["order_number", "order_month"], "left_anti")
        )
        pairs = materialize(pairs)  # read from the folder that it is written to
        self._write_months(pairs, "month_orders", batch_id)
        new_pairs = pairs.groupBy("order_month").agg(F.count(F.lit(1)).alias("new_orders"))
        monthly = figures.join(new_pairs, "order_month", "left").select(
            "order_month", "revenue", "lines", F.coalesce("new_orders", F.lit(0)).alias("new_orders")
        )
        self._write(monthly, "monthly", batch_id)

    def _close_days(self, spark: SparkSession, batch: DataFrame, accepted: DataFrame, batch_id: int) -> None:
        """Give out the days that closed since the batch before, and list lines that came after their day closed."""
        before = _read_parts(spark, self.path("clock"), CLOCK_SCHEMA).where(F.col("batch_id") < batch_id).agg(F.max("clock")).first()[0]
        latest = batch.agg(F.max("arrived_at")).first()[0]
        clock = max((t for t in (before, latest) if t is not None), default=None)
        if clock is None:  # no line has ever arrived
            return
        in_time = F.col("arrived_at") < F.date_add("order_date", self.wait_days).cast("timestamp_ntz")
        dated = accepted.where(F.col("order_date").isNotNull())
        self._write(dated.where(~in_time).select("file_name", "line_no", "order_date", "arrived_at"), "late", batch_id)
        self._write_months(dated.where(in_time).select(month_start("order_date").alias("order_month"), *DAY_COLUMNS), "day_lines", batch_id)
        self._write(spark.createDataFrame([(clock,)], CLOCK_SCHEMA), "clock", batch_id)

        last = clock.date() - timedelta(self.wait_days)  # the last day that is closed now
        closed = F.col("order_date") <= last
        if before is not None:
            closed &= F.col("order_date") > before.date() - timedelta(self.wait_days)
            first = before.date() - timedelta(self.wait_days)
            months = [date(m // 12, m % 12 + 1, 1) for m in range(first.year * 12 + first.month - 1, last.year * 12 + last.month)]
            lines = self._read_months(spark, "day_lines", DAY_SCHEMA, months)
        else:  # nothing is closed yet, so all lines are this batch's own
            lines = _read_parts(spark, self.path("day_lines"), DAY_SCHEMA)
        days = lines.where(closed & (F.col("batch_id") <= batch_id)).groupBy("order_date").agg(
            F.count(F.lit(1)).alias("order_lines"),
            F.countDistinct("order_number").alias("total_orders"),
            F.sum("quantity").alias("units"),
            F.sum("sales_amount").alias("revenue"),
        )
        self._write(days, "final_days", batch_id)


def start_sales_feed(
    spark: SparkSession,
    source: str,
    base_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int = MOST_FILES,
    fact_table: str | None = None,
    wait_days: int = WAIT_DAYS,
):
    """Start the feed over the landed line files at ``source`` (folder or glob).

    The folder may still be empty. Progress is checkpointed under ``base_dir``; starting again with the same
    ``base_dir`` resumes where the last run stopped.
    """
    reader = spark.readStream.schema(EXPORT_LINES).option("maxFilesPerTrigger", max_files_per_trigger)
    sink = SalesFeedSink(base_dir, fact_table, wait_days)
    writer = (
        reader.parquet(source)
        .writeStream.foreachBatch(sink)
        .option("checkpointLocation", f"{base_dir.rstrip('/')}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_sales_feed(spark: SparkSession, source: str, base_dir: str, max_files_per_trigger: int = MOST_FILES, fact_table: str | None = None) -> None:
    """Process every line landed so far, then stop."""
    query = start_sales_feed(spark, source, base_dir, True, max_files_per_trigger, fact_table)
    query.awaitTermination()


def ingested_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact rows appended by the feed so far, with their file name and line number."""
    return _read_parts(spark, f"{base_dir.rstrip('/')}/accepted", INGESTED_SCHEMA).drop("batch_id")


def feed_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines the feed rejected so far, with the reason."""
    return _read_parts(spark, f"{base_dir.rstrip('/')}/rejected", REJECTS_SCHEMA).drop("batch_id")


def final_daily_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sales of every day that is closed; a row never changes once it is there."""
    return _read_parts(spark, f"{base_dir.rstrip('/')}/final_days", FINAL_SCHEMA).drop("batch_id")


def late_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted lines that came after their day had closed, with file name and line number."""
    return _read_parts(spark, f"{base_dir.rstrip('/')}/late", LATE_SCHEMA).drop("batch_id")


def monthly_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue, order lines and distinct orders per order month over everything ingested so far."""
    parts = _read_parts(spark, f"{base_dir.rstrip('/')}/monthly", MONTHLY_SCHEMA)
    return (
        parts.groupBy("order_month")
        .agg(
            F.sum("revenue").alias("total_revenue"),
            F.sum("lines").alias("order_lines"),
            F.sum("new_orders").alias("total_orders"),
        )
        .orderBy("order_month")
    )


SALES_FEED_STREAM_REJECTS_SQL = f"""
SELECT line_id, file_name, line_no, line, reject_reason AS reason
FROM ({export_sql('sales_csv_lines', SALES_EXPORT, arrival='min')}) WHERE reject_reason IS NOT NULL"""

_FIRST_ARRIVAL_ROWS_SQL = f"""
SELECT file_name, line_no, {', '.join(FACT_COLUMNS)}
FROM ({export_sql('sales_csv_lines', SALES_EXPORT, arrival='min')}) WHERE reject_reason IS NULL"""

SALES_FEED_STREAM_INGEST_SQL = _FIRST_ARRIVAL_ROWS_SQL

STREAMING_MONTHLY_REVENUE_SQL = f"""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, CAST(sum(sales_amount) AS BIGINT) AS total_revenue,
       count(*) AS order_lines, count(DISTINCT order_number) AS total_orders
FROM ({_FIRST_ARRIVAL_ROWS_SQL}) WHERE order_date IS NOT NULL GROUP BY 1 ORDER BY 1
"""

FINAL_DAILY_SALES_SQL = f"""
SELECT order_date, count(*) AS order_lines, count(DISTINCT order_number) AS total_orders,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(sales_amount) AS BIGINT) AS revenue
FROM ({export_sql('sales_csv_lines', SALES_EXPORT, arrival='min')})
WHERE reject_reason IS NULL AND arrived_at < order_date + INTERVAL {WAIT_DAYS} DAY
GROUP BY 1 HAVING order_date + INTERVAL {WAIT_DAYS} DAY <= (SELECT max(arrived_at) FROM sales_csv_lines)
"""
