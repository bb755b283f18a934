"""Null-safe ratios, percents and rounding used by every report."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(x)


def ratio(num, den) -> Column:
    """num / den as a double; null when the denominator is zero or null."""
    return F.try_divide(_c(num).cast("double"), _c(den).cast("double"))


def pct(num, den) -> Column:
    """100 x num / den as a double; null when the denominator is zero or null."""
    return F.lit(100.0) * ratio(num, den)


def ratio_or_zero(num, den) -> Column:
    """Dashboard division: a zero or null denominator gives 0, a null numerator stays null."""
    n, d = _c(num), _c(den)
    return (
        F.when(n.isNull(), F.lit(None).cast("double"))
        .when(d.isNull() | (d == 0), F.lit(0.0))
        .otherwise(n.cast("double") / d.cast("double"))
    )


def mean(x) -> Column:
    """Mean of non-null values as a double: the exact sum divided by the count; null if none."""
    c = _c(x)
    return F.try_divide(F.sum(c).cast("double"), F.count(c).cast("double"))


def dec_lit(value: str | Decimal) -> Column:
    return F.lit(Decimal(str(value)))


def round_half_up(x, places: int) -> Column:
    """Half-up rounding. Spark's round is half-up for decimals and for a double's shortest text form."""
    return F.round(_c(x), places)


def sum_dec(x) -> Column:
    """Sum that is 0 rather than null over no rows."""
    return F.coalesce(F.sum(_c(x)), F.lit(Decimal("0.00")))
