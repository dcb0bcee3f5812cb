"""Figures for every calendar day, counted from the days on which something changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.operators.ordering import materialize


def on_every_day(changes: DataFrame, group: str, sums: list[str], counted: str) -> DataFrame:
    """Sums per value of ``group`` and day, for every day of one calendar.

    ``changes`` has ``day``, ``group``, the columns to sum and ``counted``.
    The calendar runs from the first to the last day on which ``counted`` is
    positive for any group; a group has a row for each of its days, with zeros
    where nothing changed. Changes are summed per group and day before
    anything else, so the later steps don't grow with the data.
    """
    daily = materialize(changes.groupBy(group, "day").agg(*[F.sum(c).alias(c) for c in [*sums, counted]]))
    days = daily.where(F.col(counted) > 0).agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    groups = daily.select(group).distinct().crossJoin(F.broadcast(days))
    calendar = groups.select(group, F.explode(F.sequence("first_day", "last_day")).alias("day"), *[F.lit(0).cast("long").alias(c) for c in sums])
    every = calendar.withColumn("_in_calendar", F.lit(True)).unionByName(daily.select(group, "day", *sums, F.lit(None).cast("boolean").alias("_in_calendar")))
    totals = every.groupBy(group, "day").agg(*[F.sum(c).alias(c) for c in sums], F.max("_in_calendar").alias("_in_calendar"))
    return totals.where("_in_calendar").drop("_in_calendar")
