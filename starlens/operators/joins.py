"""Joining order lines to a dimension.

Lines keep their own key and gain the dimension's key under a prefixed name,
so analyses can count the fact key (unmatched keys included) or the
dimension key (matched rows only). A repeated dimension key repeats the line,
as an equi-join does; unmatched lines keep NULL dimension columns and so fall
into one NULL group.

No broadcast is forced. The product catalog is small and bounded, and the
planner broadcasts it under ``spark.sql.autoBroadcastJoinThreshold``; the
customer table grows with the facts, so above that threshold the planner
shuffles both sides and adaptive execution splits skewed keys (heavy buyers,
NULL keys) across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.operators.ordering import materialize

SMALL_TABLE_ROWS = 500_000


def stored_small(rows: DataFrame, most: int = SMALL_TABLE_ROWS) -> DataFrame:
    """``rows`` stored once, and marked for a broadcast join if there are at most ``most`` of them.

    The planner can't know how far an aggregate shrinks its input, so it would
    shuffle the large side of such a join. Beyond ``most`` rows it still may.
    """
    rows = materialize(rows)
    return F.broadcast(rows) if rows.count() <= most else rows


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "left",
    dim_key_alias: str | None = None,
    dim_columns: list[str] | None = None,
) -> DataFrame:
    """Join ``facts`` to ``dimension`` on ``key``, keeping both key columns.

    The dimension's key is renamed ``dim_key_alias`` (default ``dim_<key>``).
    ``dim_columns`` limits the dimension columns carried over.
    """
    alias = dim_key_alias or f"dim_{key}"
    cols = dim_columns if dim_columns is not None else [c for c in dimension.columns if c != key]
    dim = dimension.select(F.col(key).alias(alias), *cols)
    return facts.join(dim, facts[key] == dim[alias], how)


def with_customers(sales: DataFrame, customers: DataFrame, how: str = "left", columns: list[str] | None = None) -> DataFrame:
    """Order lines joined to customers; the customer's key is ``dim_customer_key``."""
    return join_dimension(sales, customers, "customer_key", how, dim_columns=columns)


def with_products(sales: DataFrame, products: DataFrame, how: str = "left", columns: list[str] | None = None) -> DataFrame:
    """Order lines joined to products; the product's key is ``dim_product_key``."""
    return join_dimension(sales, products, "product_key", how, dim_columns=columns)


def pre_aggregate(facts: DataFrame, key: str, grain: list[str], partials: dict[str, "F.Column"]) -> DataFrame:
    """Partial aggregates of ``facts`` per ``key`` (and ``grain``) before a dimension join.

    Joining these instead of the order lines gives the same result for
    measures that merge across rows (sums, counts, minima, maxima, distinct
    counts of ``key`` or of a ``grain`` column): a repeated dimension key still
    repeats the key's figures, and unmatched keys still fall into one NULL
    group. A key holding a large share of all lines becomes one row per map
    task before the shuffle and one row in the join, so it cannot overload a
    join partition. Without a ``grain`` the output is also partitioned by
    ``key``, as a shuffle join with a large dimension needs it.
    """
    return facts.groupBy(key, *grain).agg(*[expr.alias(name) for name, expr in partials.items()])
