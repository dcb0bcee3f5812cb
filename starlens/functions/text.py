"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name(first: Column | str = "first_name", last: Column | str = "last_name") -> Column:
    """First name, a space, last name; a NULL part reads as empty and the space stays."""
    first = F.col(first) if isinstance(first, str) else first
    last = F.col(last) if isinstance(last, str) else last
    return F.concat_ws("", first, F.lit(" "), last)
