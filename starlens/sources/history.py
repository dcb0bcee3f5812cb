"""Every state of each customer with the time it was valid, from successive export deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlens.schema import CUSTOMERS
from starlens.sources.exports import CUSTOMER_EXPORT, LINE_COLUMNS, data_lines, export_sql, parse_lines

COLUMNS = [f.name for f in CUSTOMERS.fields]
ATTRIBUTES = COLUMNS[1:]


def parse_deliveries(lines: DataFrame) -> DataFrame:
    """The parsed lines of every arrival of every file, with ``arrived_at``; lines without a customer key are rejected."""
    reason = F.when(F.col("customer_key").isNull(), "customer_key is empty")
    parsed = parse_lines(data_lines(lines), CUSTOMER_EXPORT, [*LINE_COLUMNS, "arrived_at"])
    return parsed.withColumn("reject_reason", F.coalesce("reject_reason", reason))


def customer_versions(customers: DataFrame, parsed: DataFrame) -> DataFrame:
    """One row per customer key and version, valid from ``valid_from`` until ``valid_to``.

    The table's state comes first and has no start; if a key has several rows
    there, the smallest counts. Of a key's lines that arrived together, the last
    counts. A line that repeats the latest state makes no version.
    """
    state = F.struct(*ATTRIBUTES)
    first = customers.where("customer_key IS NOT NULL").groupBy("customer_key").agg(F.min(state).alias("state"))
    later = parsed.where("reject_reason IS NULL").groupBy("customer_key", "arrived_at").agg(F.max_by(state, "line_id").alias("state"))
    states = first.select("customer_key", F.lit(None).cast("timestamp_ntz").alias("valid_from"), "state").union(
        later.select("customer_key", F.col("arrived_at").cast("timestamp_ntz"), "state")
    )
    own = Window.partitionBy("customer_key").orderBy(F.col("valid_from").asc_nulls_first())
    repeats = (F.row_number().over(own) > 1) & F.col("state").eqNullSafe(F.lag("state").over(own))
    changes = states.withColumn("_repeats", repeats).where("NOT _repeats")
    return changes.select("customer_key", F.row_number().over(own).alias("version"), "state.*", "valid_from", F.lead("valid_from").over(own).alias("valid_to"))


CUSTOMER_HISTORY_SQL = f"""
WITH states AS (
  SELECT * FROM (
    SELECT {', '.join(COLUMNS)}, CAST(NULL AS TIMESTAMP) AS valid_from FROM dim_customers WHERE customer_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_key ORDER BY {', '.join(f'{c} NULLS FIRST' for c in ATTRIBUTES)}) = 1)
  UNION ALL
  SELECT * FROM (
    SELECT {', '.join(COLUMNS)}, arrived_at FROM ({export_sql('customer_csv_lines', CUSTOMER_EXPORT, arrival=None)})
    WHERE reject_reason IS NULL AND customer_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_key, arrived_at ORDER BY line_id DESC) = 1)),
marked AS (
  SELECT *, row_number() OVER own AS n, lag(({', '.join(ATTRIBUTES)})) OVER own AS earlier
  FROM states WINDOW own AS (PARTITION BY customer_key ORDER BY valid_from NULLS FIRST)),
changes AS (SELECT * FROM marked WHERE n = 1 OR ({', '.join(ATTRIBUTES)}) IS DISTINCT FROM earlier)
SELECT customer_key, CAST(row_number() OVER own AS INTEGER) AS version, {', '.join(ATTRIBUTES)}, valid_from, lead(valid_from) OVER own AS valid_to
FROM changes WINDOW own AS (PARTITION BY customer_key ORDER BY valid_from NULLS FIRST)
"""
