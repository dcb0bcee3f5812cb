"""Exact integer means, truncating division and exact 2-decimal rounding.

Integer averages truncate toward zero (-1.5 becomes -1), divisions by zero
give NULL instead of an error, and every rounded figure is a ratio of two
integers rounded half away from zero on exact decimal arithmetic, never on
a binary double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(n: Column | str, d: Column | str) -> Column:
    """Integer division truncated toward zero; NULL when ``d`` is 0 or NULL."""
    n, d = _col(n), _col(d)
    return F.when(d != 0, F.call_function("div", n, d))


def int_avg(c: Column | str) -> Column:
    """Aggregate: sum of non-NULL values divided by their count, truncated."""
    c = _col(c)
    return int_div(F.sum(c), F.count(c))


def int_avg_over(c: Column | str, window) -> Column:
    """Window form of :func:`int_avg` over ``window``."""
    c = _col(c)
    return int_div(F.sum(c).over(window), F.count(c).over(window))


def ratio2(n: Column | str, d: Column | str) -> Column:
    """``n / d`` rounded half away from zero to 2 decimals, as a double.

    Computed as ``sign * ((200|n| + |d|) div 2|d|) / 100`` in 38-digit
    decimals, so no binary rounding error can move a value across a half.
    NULL when either side is NULL or ``d`` is 0.
    """
    n, d = _col(n), _col(d)
    an = F.abs(n).cast(_WIDE)
    ad = F.abs(d).cast(_WIDE)
    q = F.call_function("div", an * F.lit(200).cast(_WIDE) + ad, ad * F.lit(2).cast(_WIDE))
    sign = F.signum(n).cast("bigint") * F.signum(d).cast("bigint")
    return F.when(d != 0, (sign * q).cast("double") / F.lit(100.0))


def pct2(n: Column | str, d: Column | str) -> Column:
    """Percentage ``100 * n / d`` rounded exactly to 2 decimals."""
    return ratio2(_col(n).cast(_WIDE) * F.lit(100).cast(_WIDE), d)
