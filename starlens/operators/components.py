"""Connected components of a large graph given as pairs of nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.operators.ordering import materialize


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link each node's neighbours (only the smaller ones unless ``large``) to the smallest of them."""
    ends = edges.union(edges.select("b", "a")).toDF("a", "b") if large else edges
    least = ends.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    moved = ends.join(least, "a")
    if large:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    return moved.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for nodes with a link.

    ``edges`` has two columns of one type; direction, repeats and loops don't
    matter, and pairs with a null are ignored. Alternates the large-star and
    small-star steps, each a partial minimum and a join, until every node
    points at its root. A node with very many links is never gathered in one
    place: its minimum combines before the shuffle and adaptive execution
    splits the join.
    """
    a, b = edges.columns
    pairs = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(F.col(a).isNotNull() & F.col(b).isNotNull())
    pairs = materialize(pairs.where("a <> b").distinct())
    state = None
    while True:
        new = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003), F.sum(F.xxhash64("b", "a") % 999_983)).first()
        if new == state or not new[0]:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                pairs.select("b", "b").distinct()
            )
        state = new
        pairs = materialize(_star(_star(pairs, large=True), large=False))
