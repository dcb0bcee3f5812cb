"""Dropping documents that an operator found."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.operators.joins import stored_small


def without_ids(docs: DataFrame, ids: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose id is not in the one column of ``ids``; rows without an id stay."""
    ids = stored_small(ids.toDF("_dropped_id").distinct())
    return docs.join(ids, F.col(doc_id) == F.col("_dropped_id"), "left_anti")
