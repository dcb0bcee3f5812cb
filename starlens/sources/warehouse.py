"""The warehouse namespace: tables, loads, quarantine, report views, catalog.

Loads are full refreshes. Each run first parses every export it was given and
writes the parsed lines (accepted and rejected, with the reason) to a staging
folder for that run under the shared checkpoint folder; only when all inputs
have been read and validated does it overwrite the tables, so an unreadable
input leaves every table as it was. The staged runs double as the audit trail
of what each load saw.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlens.plans.reports import report_customers_view_sql, report_products_view_sql
from starlens.schema import CUSTOMERS, TABLES, ddl
from starlens.session import new_run_dir, shared_dir
from starlens.sources.exports import (
    CUSTOMER_EXPORT,
    PRODUCT_EXPORT,
    SALES_EXPORT,
    ExportLayout,
    accepted_rows,
    parse_export,
    rejected_lines,
)
from starlens.sources.history import customer_versions, parse_deliveries
from starlens.sources.merge import merge_customers, parse_changes
from starlens.sources.star import conform

DEFAULT_DB = "gold"
MARTS_DB = "marts"
REPORT_VIEWS = ("report_customers", "report_products")


def _ensure_namespace(spark: SparkSession, db: str) -> None:
    """Create ``db`` if the catalog lacks it, in a fresh folder under the shared folder.

    A catalog that outlives the session (a metastore) keeps its namespace and
    location; a session-scoped catalog gets a new folder each time, so files
    left by an earlier session never collide with new managed tables.
    """
    if not spark.catalog.databaseExists(db):
        location = f"{shared_dir(spark)}/starlens/warehouse/{db}-{uuid.uuid4().hex}.db"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{location}'")


def create_gold_tables(spark: SparkSession, db: str = DEFAULT_DB, replace: bool = False) -> None:
    """Create the namespace and the three typed tables if absent.

    With ``replace`` the namespace is dropped first, tables, views and data
    included.
    """
    if replace:
        spark.sql(f"DROP DATABASE IF EXISTS {db} CASCADE")
        spark.sql(f"DROP DATABASE IF EXISTS {quarantine_namespace(db)} CASCADE")
    _ensure_namespace(spark, db)
    for name, schema in TABLES.items():
        spark.sql(f"CREATE TABLE IF NOT EXISTS {db}.{name} ({ddl(schema)}) USING parquet")


def full_refresh(df: DataFrame, table: str) -> None:
    """Replace the contents of ``table`` with ``df`` (matched by column order)."""
    df.write.insertInto(table, overwrite=True)


def quarantine_namespace(db: str) -> str:
    """Namespace holding the rejected lines of each table's last load."""
    return f"{db}_quarantine"


def _quarantine_table(db: str, table: str) -> str:
    return f"{quarantine_namespace(db)}.{table}"


def _ensure_quarantine(spark: SparkSession, db: str, table: str) -> None:
    qdb = quarantine_namespace(db)
    _ensure_namespace(spark, qdb)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_quarantine_table(db, table)} "
        "(line_id BIGINT, file_name STRING, line_no INT, line STRING, reason STRING) USING parquet"
    )


def _stage(spark: SparkSession, run_dir: str, layout: ExportLayout, lines: DataFrame) -> DataFrame:
    """Parse an export once and write the parsed lines to the run's staging folder."""
    path = f"{run_dir}/{layout.table}"
    parse_export(lines, layout).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _publish_load(spark: SparkSession, db: str, layout: ExportLayout, staged: DataFrame) -> None:
    full_refresh(conform(accepted_rows(staged, layout), layout.schema), f"{db}.{layout.table}")
    _ensure_quarantine(spark, db, layout.table)
    full_refresh(rejected_lines(staged), _quarantine_table(db, layout.table))


def load_export(spark: SparkSession, lines: DataFrame, layout: ExportLayout, db: str = DEFAULT_DB) -> DataFrame:
    """Validate one export, quarantine its bad lines and fully refresh its table.

    Returns the refreshed table.
    """
    create_gold_tables(spark, db)
    staged = _stage(spark, new_run_dir(spark, "loads"), layout, lines)
    _publish_load(spark, db, layout, staged)
    return spark.table(f"{db}.{layout.table}")


def load_customers_csv(spark: SparkSession, lines: DataFrame, db: str = DEFAULT_DB) -> DataFrame:
    return load_export(spark, lines, CUSTOMER_EXPORT, db)


def load_products_csv(spark: SparkSession, lines: DataFrame, db: str = DEFAULT_DB) -> DataFrame:
    return load_export(spark, lines, PRODUCT_EXPORT, db)


def load_sales_csv(spark: SparkSession, lines: DataFrame, db: str = DEFAULT_DB) -> DataFrame:
    return load_export(spark, lines, SALES_EXPORT, db)


LOAD_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("loaded_rows", T.LongType()),
        T.StructField("rejected_lines", T.LongType()),
    ]
)


def warehouse_full_load(
    spark: SparkSession,
    customer_lines: DataFrame,
    product_lines: DataFrame,
    sales_lines: DataFrame,
    db: str = DEFAULT_DB,
) -> DataFrame:
    """Set up the tables, then load customers, products and sales from their exports.

    All three exports are parsed and staged before the first table is
    written. Returns loaded and rejected line counts per table.
    """
    create_gold_tables(spark, db)
    run_dir = new_run_dir(spark, "loads")
    staged = [
        (layout, _stage(spark, run_dir, layout, lines))
        for layout, lines in (
            (CUSTOMER_EXPORT, customer_lines),
            (PRODUCT_EXPORT, product_lines),
            (SALES_EXPORT, sales_lines),
        )
    ]
    counts = []
    for layout, parsed in staged:
        _publish_load(spark, db, layout, parsed)
        counts.append(
            parsed.agg(
                F.lit(layout.table).alias("table_name"),
                F.count(F.when(F.col("reject_reason").isNull(), 1)).alias("loaded_rows"),
                F.count(F.when(F.col("reject_reason").isNotNull(), 1)).alias("rejected_lines"),
            )
        )
    out = counts[0]
    for more in counts[1:]:
        out = out.unionByName(more)
    return out


def merge_customer_export(spark: SparkSession, lines: DataFrame, customers: DataFrame, db: str = DEFAULT_DB) -> DataFrame:
    """Merge an export into ``customers``, store the result as the warehouse customer table and quarantine bad lines.

    Returns the table's rows with what happened to each.
    """
    create_gold_tables(spark, db)
    run_dir = new_run_dir(spark, "merges")
    parse_changes(lines).write.parquet(f"{run_dir}/parsed")
    parsed = spark.read.parquet(f"{run_dir}/parsed")
    merge_customers(customers, parsed).write.parquet(f"{run_dir}/merged")
    merged = spark.read.parquet(f"{run_dir}/merged")
    full_refresh(conform(merged, CUSTOMERS), f"{db}.dim_customers")
    _ensure_quarantine(spark, db, "dim_customers")
    full_refresh(rejected_lines(parsed), _quarantine_table(db, "dim_customers"))
    return merged


def publish_table(df: DataFrame, name: str, db: str = MARTS_DB) -> DataFrame:
    """Store ``df`` as table ``name`` for BI tools, in place of its last version, and return the table."""
    spark = df.sparkSession
    _ensure_namespace(spark, db)
    df.write.mode("overwrite").format("parquet").saveAsTable(f"{db}.{name}")
    return spark.table(f"{db}.{name}")


def store_customer_history(spark: SparkSession, lines: DataFrame, customers: DataFrame, db: str = MARTS_DB) -> DataFrame:
    """Store every state of each customer as table ``customer_history`` and quarantine the deliveries' bad lines.

    All arrivals are parsed before a table is written, so an unreadable one changes nothing.
    """
    staged = f"{new_run_dir(spark, 'history')}/parsed"
    parse_deliveries(lines).write.parquet(staged)
    parsed = spark.read.parquet(staged)
    history = publish_table(customer_versions(customers, parsed), "customer_history", db)
    _ensure_quarantine(spark, db, "customer_history")
    full_refresh(rejected_lines(parsed), _quarantine_table(db, "customer_history"))
    return history


def fill_empty_tables(spark: SparkSession, sales: DataFrame, customers: DataFrame, products: DataFrame, db: str = DEFAULT_DB) -> None:
    """Create the tables if needed and fill those without rows; loaded data is never touched."""
    create_gold_tables(spark, db)
    for name, df in (("dim_customers", customers), ("dim_products", products), ("fact_sales", sales)):
        if spark.table(f"{db}.{name}").isEmpty():
            full_refresh(conform(df, TABLES[name]), f"{db}.{name}")


def publish_report_views(spark: SparkSession, db: str = DEFAULT_DB, buckets: int = 64, as_of: str | None = None) -> DataFrame:
    """Create or replace the views ``report_customers`` and ``report_products`` in ``db``.

    The views are SQL over the warehouse tables, evaluated when read. Their
    reference date is the day of reading, or ``as_of`` (YYYY-MM-DD) if given.
    Returns each view's name and column count.
    """
    today = f"DATE'{date.fromisoformat(as_of)}'" if as_of else "current_date()"
    for view, sql in (("report_customers", report_customers_view_sql(db)), ("report_products", report_products_view_sql(db, buckets))):
        spark.sql(f"CREATE OR REPLACE VIEW {db}.{view} AS {sql.replace('current_date()', today)}")
    rows = [Row(view_name=v, column_count=len(spark.table(f"{db}.{v}").columns)) for v in REPORT_VIEWS]
    return spark.createDataFrame(rows, "view_name string, column_count int")


def catalog_tables(spark: SparkSession, db: str = DEFAULT_DB) -> DataFrame:
    """Tables and persistent views of ``db`` with their kind; temporary views are left out."""
    rows = [
        Row(schema_name=db, table_name=t.name, object_type="VIEW" if t.tableType == "VIEW" else "BASE TABLE")
        for t in spark.catalog.listTables(db)
        if not t.isTemporary
    ]
    schema = "schema_name string, table_name string, object_type string"
    return spark.createDataFrame(rows, schema).orderBy("object_type", "table_name")


def catalog_columns(spark: SparkSession, db: str = DEFAULT_DB) -> DataFrame:
    """Every column of every table and persistent view of ``db``: position, type, length, nullability."""
    rows = []
    for t in spark.catalog.listTables(db):
        if t.isTemporary:
            continue
        for pos, f in enumerate(spark.table(f"{db}.{t.name}").schema.fields, start=1):
            declared = f.metadata.get("__CHAR_VARCHAR_TYPE_STRING")
            length = int(declared[declared.index("(") + 1 : -1]) if declared else None
            rows.append(
                Row(
                    table_name=t.name,
                    column_name=f.name,
                    col_position=pos,
                    data_type=f.dataType.simpleString(),
                    max_length=length,
                    is_nullable="YES" if f.nullable else "NO",
                )
            )
    schema = "table_name string, column_name string, col_position int, data_type string, max_length int, is_nullable string"
    return spark.createDataFrame(rows, schema).orderBy("table_name", "col_position")


# What publishing returns and what the namespace then lists, as literal rows.
PUBLISH_REPORT_VIEWS_SQL = """
SELECT 'report_customers' AS view_name, CAST(21 AS INTEGER) AS column_count
UNION ALL SELECT 'report_products', CAST(27 AS INTEGER)
"""
CATALOG_TABLES_SQL = """
SELECT 'gold' AS schema_name, t AS table_name, k AS object_type
FROM (VALUES ('dim_customers', 'BASE TABLE'), ('dim_products', 'BASE TABLE'), ('fact_sales', 'BASE TABLE'),
             ('report_customers', 'VIEW'), ('report_products', 'VIEW')) AS v(t, k)
ORDER BY object_type, table_name
"""
