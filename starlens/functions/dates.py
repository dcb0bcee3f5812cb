"""Calendar arithmetic.

Year and month differences count calendar boundaries crossed, not elapsed
time: 31 December to 1 January is one year and one month. Day differences
are plain day counts.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def resolve_as_of(as_of: _dt.date | str | Column | None) -> Column:
    """The reference date of a report: today's date unless pinned."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, str):
        as_of = _dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def year_diff(start: Column | str, end: Column | str) -> Column:
    """Calendar years crossed from ``start`` to ``end``."""
    return F.year(_col(end)) - F.year(_col(start))


def month_diff(start: Column | str, end: Column | str) -> Column:
    """Calendar months crossed from ``start`` to ``end``."""
    start, end = _col(start), _col(end)
    return year_diff(start, end) * 12 + F.month(end) - F.month(start)


def day_diff(start: Column | str, end: Column | str) -> Column:
    """Days from ``start`` to ``end``."""
    return F.datediff(_col(end), _col(start))


def month_start(d: Column | str) -> Column:
    """First day of the month of ``d``, as a date."""
    return F.trunc(_col(d), "month")


def month_name(d: Column | str) -> Column:
    """Full English month name of ``d`` ('January' ... 'December')."""
    return F.date_format(_col(d), "MMMM")


def calendar_age(birthdate: Column | str, as_of: Column) -> Column:
    """Age as the difference of calendar years, ignoring the birthday."""
    return year_diff(birthdate, as_of)


def completed_age(birthdate: Column | str, as_of: Column) -> Column:
    """Completed years at ``as_of``; a 29 February birthday completes on 28 February."""
    birthdate = _col(birthdate)
    years = year_diff(birthdate, as_of)
    not_yet = F.add_months(birthdate, years * 12) > as_of
    return years - F.when(not_yet, 1).otherwise(0)
