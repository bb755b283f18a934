"""Period labels and look-back windows.

Look-backs take an explicit `as_of` date; nothing reads the clock. Month windows are inclusive
of both ends (`as_of`'s month minus N through `as_of`'s month); date windows exclude the start
day: `add_months(as_of, -N) < d <= as_of`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _d(x) -> Column:
    if isinstance(x, Column):
        return x
    return F.lit(str(x)).cast("date")


def month_label(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "yyyy-MM")


def quarter_label(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.concat(F.year(c).cast("string"), F.lit("Q"), F.quarter(c).cast("string"))


def month_window(month_col: str, as_of, months: int) -> Column:
    """`yyyy-MM` strings from as_of's month minus `months` through as_of's month."""
    start = F.date_format(F.add_months(_d(as_of), -months), "yyyy-MM")
    end = F.date_format(_d(as_of), "yyyy-MM")
    return (F.col(month_col) >= start) & (F.col(month_col) <= end)


def in_last_months(date_col: str, as_of, months: int) -> Column:
    a = _d(as_of)
    return (F.col(date_col) > F.add_months(a, -months)) & (F.col(date_col) <= a)


def months_between_boundaries(start: str | Column, end) -> Column:
    """Month boundaries crossed: 12 x year difference + month difference."""
    s = F.col(start) if isinstance(start, str) else start
    e = _d(end)
    return (F.lit(12) * (F.year(e) - F.year(s)) + (F.month(e) - F.month(s))).cast("int")
