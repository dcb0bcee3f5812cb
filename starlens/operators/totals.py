"""Totals over a whole relation, attached to every row.

Two shapes, both reading the source once:

* A roll-up over a short list of groups (countries, categories, genders)
  holds a few hundred rows at most, whatever the data volume. Its total is a
  window over that roll-up: one tiny task, and no second pass over the facts.
* A relation of customers or products can be large. It is written once to the
  shared checkpoint folder, and the total is a one-row aggregate of that copy
  attached by broadcast cross join: bounded in size, no window without
  partition keys, and the facts are still scanned only once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlens.functions.exact import pct2
from starlens.operators.ordering import materialize


def with_grand_total(df: DataFrame, aggregates: dict[str, Column], materialize_input: bool = True) -> DataFrame:
    """Append columns holding global aggregates of ``df`` to each of its rows.

    ``df`` is checkpointed first unless ``materialize_input`` is false (for an
    input that is already stored or cheap to recompute).
    """
    if materialize_input:
        df = materialize(df)
    totals = df.agg(*[expr.alias(name) for name, expr in aggregates.items()])
    return df.crossJoin(F.broadcast(totals))


def add_share_of_total(df: DataFrame, value: str, out: str) -> DataFrame:
    """Add ``out`` = ``value`` as an exact percentage of its sum over all rows.

    For roll-ups over a short list of groups; see the module notes.
    """
    return df.withColumn(out, pct2(F.col(value), F.sum(value).over(Window.partitionBy())))
