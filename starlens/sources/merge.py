"""Bring the customer table up to date from a newer export."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.operators.ordering import materialize
from starlens.schema import CUSTOMERS
from starlens.sources.exports import CUSTOMER_EXPORT, export_sql, parse_export

COLUMNS = [f.name for f in CUSTOMERS.fields]


def parse_changes(lines: DataFrame) -> DataFrame:
    """The parsed export; a line without a customer key is rejected too, as it names no row to change."""
    reason = F.when(F.col("customer_key").isNull(), "customer_key is empty")
    return parse_export(lines, CUSTOMER_EXPORT).withColumn("reject_reason", F.coalesce("reject_reason", reason))


def merge_customers(customers: DataFrame, parsed: DataFrame) -> DataFrame:
    """``customers`` after the merge, with ``change``: new, updated, unchanged or kept.

    Of several lines for one key, that with the highest ``line_id`` counts. It
    replaces every row the table had for the key. Rows whose key the export
    lacks, and rows without a key, stay as they are.
    """
    accepted = parsed.where("reject_reason IS NULL")
    latest = accepted.groupBy("customer_key").agg(F.max_by(F.struct(*COLUMNS), "line_id").alias("row"))
    latest = materialize(latest.select("row.*"))
    old, new = customers.alias("old"), latest.alias("new")
    same_key = F.col("old.customer_key") == F.col("new.customer_key")
    equal = reduce(and_, [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in COLUMNS])
    known = old.join(new, same_key).groupBy(F.col("new.customer_key").alias("customer_key")).agg(F.every(equal).alias("equal"))
    change = F.when(F.col("equal").isNull(), "new").when(F.col("equal"), "unchanged").otherwise("updated")
    changed = latest.join(known, "customer_key", "left").select(*COLUMNS, change.alias("change"))
    kept = old.join(new, same_key, "left_anti").select(*COLUMNS, F.lit("kept").alias("change"))
    return changed.unionByName(kept)


MERGE_CUSTOMER_EXPORT_SQL = f"""
WITH latest AS (
  SELECT {', '.join(COLUMNS)} FROM ({export_sql('customer_csv_lines', CUSTOMER_EXPORT)})
  WHERE reject_reason IS NULL AND customer_key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_key ORDER BY line_id DESC) = 1),
known AS (
  SELECT n.customer_key, bool_and({' AND '.join(f'o.{c} IS NOT DISTINCT FROM n.{c}' for c in COLUMNS)}) AS equal
  FROM dim_customers o JOIN latest n ON o.customer_key = n.customer_key GROUP BY 1)
SELECT l.*, CASE WHEN equal IS NULL THEN 'new' WHEN equal THEN 'unchanged' ELSE 'updated' END AS change
FROM latest l LEFT JOIN known k ON k.customer_key = l.customer_key
UNION ALL
SELECT {', '.join(COLUMNS)}, 'kept' FROM dim_customers o
WHERE NOT EXISTS (SELECT 1 FROM latest n WHERE n.customer_key = o.customer_key)
"""
