"""Referential integrity of the star before analyses join it.

Counts, per foreign key of the fact table, the lines with a NULL key, the
lines whose key no dimension row has (and how many such keys), the dimension
keys that occur more than once, and the lines a join would repeat because
their key occurs more than once.

Both sides are reduced to one row per key before they meet: the fact table
to a line count per key (a partial aggregation, so a key holding a third of
all lines costs one row per map task, not a hot shuffle partition) and the
dimension to a row count per key. The join then moves one row per distinct
key instead of every order line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_integrity(facts: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """One row of integrity counts of ``facts.key`` against ``dimension.key``."""
    fact_keys = facts.groupBy(key).agg(F.count(F.lit(1)).alias("_lines"))
    dim_keys = dimension.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_dim_rows"))
    joined = fact_keys.join(dim_keys, key, "full_outer")
    is_fact_key = F.col("_lines").isNotNull()
    orphan = is_fact_key & F.col(key).isNotNull() & F.col("_dim_rows").isNull()
    fanout = is_fact_key & (F.col("_dim_rows") > 1)
    return joined.agg(
        F.lit(key).alias("key_column"),
        F.coalesce(F.sum(F.when(is_fact_key & F.col(key).isNull(), F.col("_lines"))), F.lit(0)).alias("null_lines"),
        F.coalesce(F.sum(F.when(orphan, F.col("_lines"))), F.lit(0)).alias("orphan_lines"),
        F.count(F.when(orphan, 1)).alias("orphan_keys"),
        F.count(F.when(F.col("_dim_rows") > 1, 1)).alias("repeated_dimension_keys"),
        F.coalesce(F.sum(F.when(fanout, F.col("_lines"))), F.lit(0)).alias("fanout_lines"),
    )


def referential_integrity_check(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Integrity counts of the fact table's customer and product keys."""
    return key_integrity(sales, customers, "customer_key").unionByName(key_integrity(sales, products, "product_key"))


def _integrity_sql(key: str, dim: str) -> str:
    return f"""
SELECT '{key}' AS key_column,
       count(*) FILTER (WHERE f.{key} IS NULL) AS null_lines,
       count(*) FILTER (WHERE f.{key} IS NOT NULL AND d.n IS NULL) AS orphan_lines,
       count(DISTINCT f.{key}) FILTER (WHERE f.{key} IS NOT NULL AND d.n IS NULL) AS orphan_keys,
       (SELECT count(*) FROM (SELECT {key} FROM {dim} WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1))
         AS repeated_dimension_keys,
       count(*) FILTER (WHERE d.n > 1) AS fanout_lines
FROM fact_sales f LEFT JOIN (SELECT {key}, count(*) AS n FROM {dim} WHERE {key} IS NOT NULL GROUP BY {key}) d
  ON f.{key} = d.{key}"""


REFERENTIAL_INTEGRITY_CHECK_SQL = (
    _integrity_sql("customer_key", "dim_customers") + "\nUNION ALL" + _integrity_sql("product_key", "dim_products")
)
