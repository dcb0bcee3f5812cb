"""Ordered labelling of values into bands; the first matching band wins.

Values outside every band, NULL included, take the fallback label, so a NULL
cost or revenue lands in the last band exactly as a searched CASE would put it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age decades shared by the age breakdown and the customer report, as
# (label, first age above the band). Ages below 50 and unknown ages take
# labels the caller passes; the two reports spell them differently.
AGE_YOUNGEST_BELOW = 50
AGE_DECADES = [("50-59", 60), ("60-69", 70), ("70-79", 80), ("80-89", 90)]
AGE_OLDEST = "90+"


def band(value: Column, bands: list[tuple[str, int, int]], other: str) -> Column:
    """Label of the first inclusive ``(label, low, high)`` band holding ``value``, else ``other``."""
    expr = None
    for label, low, high in bands:
        cond = value.between(low, high)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(other)


def threshold_band(value: Column, thresholds: list[tuple[str, int]], other: str) -> Column:
    """Label of the first ``(label, minimum)`` whose minimum ``value`` reaches, else ``other``."""
    expr = None
    for label, minimum in thresholds:
        cond = value >= minimum
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(other)


def age_group(age: Column, youngest: str, unknown: str) -> Column:
    """Decade band of an age in years: ``unknown`` for NULL, ``youngest`` below 50."""
    expr = F.when(age.isNull(), unknown).when(age < AGE_YOUNGEST_BELOW, youngest)
    for label, below in AGE_DECADES:
        expr = expr.when(age < below, label)
    return expr.otherwise(AGE_OLDEST)
