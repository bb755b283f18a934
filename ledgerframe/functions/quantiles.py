"""Exact order statistics that scale.

Spark's exact `percentile` buffers every value of a group in one task. Two distributed
alternatives are used instead:

* `discrete_median`: for small integer domains (credit scores), a count per distinct value
  followed by a cumulative sum over that small histogram.
* `exact_percentile`: for continuous values (incomes), `percentile_approx` brackets the wanted
  rank, exact counts verify the bracket, and only the rows inside the bracket are ranked.
  Groups whose bracket fails verification fall back to their full range, which is still exact.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def discrete_median(df: DataFrame, value: str, by: list[str]) -> DataFrame:
    """Exact median (mean of the two middle values when even) of `value` per group.

    Returns `by + [n, median_lo, median_hi, median]` where `median` is a double.
    """
    hist = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count("*").alias("_c"))
    w_cum = Window.partitionBy(*by).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    w_all = Window.partitionBy(*by)
    hist = hist.withColumn("_cum", F.sum("_c").over(w_cum)).withColumn("_n", F.sum("_c").over(w_all))
    lo_idx = F.floor((F.col("_n") - 1) / 2)
    hi_idx = F.floor(F.col("_n") / 2)
    start = F.col("_cum") - F.col("_c")

    def covers(idx: Column) -> Column:
        return (start <= idx) & (idx <= F.col("_cum") - 1)

    return hist.groupBy(*by).agg(
        F.first("_n").alias("n"),
        F.min(F.when(covers(lo_idx), F.col(value))).alias("median_lo"),
        F.min(F.when(covers(hi_idx), F.col(value))).alias("median_hi"),
    ).withColumn("median", (F.col("median_lo").cast("double") + F.col("median_hi").cast("double")) / 2)


def exact_percentile(df: DataFrame, value: str, by: list[str], p: float | str,
                     accuracy: int = 100000) -> DataFrame:
    """Exact linearly interpolated percentile per group.

    The rank position is p x (n - 1) counted from 0; the result interpolates between the
    order statistics at its floor and ceiling. Returns `by + [n, v_min, v_max, pct_lo,
    pct_hi, frac]` where the percentile is `pct_lo + (pct_hi - pct_lo) * frac`, with `frac` an
    exact decimal, so callers can keep decimal arithmetic.
    """
    pd = Decimal(str(p))
    margin = min(Decimal("0.5"), Decimal(4) / Decimal(accuracy))
    p_lo = float(max(Decimal(0), pd - margin))
    p_hi = float(min(Decimal(1), pd + margin))
    vals = df.where(F.col(value).isNotNull()).select(*by, value)
    gcols = [F.col(b) for b in by]

    stats = vals.groupBy(*gcols).agg(
        F.count("*").alias("n"),
        F.min(value).alias("v_min"),
        F.max(value).alias("v_max"),
        F.percentile_approx(value, [p_lo, p_hi], accuracy).alias("_b"),
    )
    pos = F.lit(pd) * (F.col("n") - 1)
    stats = (
        stats.withColumn("_r_lo", F.floor(pos).cast("long"))
        .withColumn("_r_hi", F.ceil(pos).cast("long"))
        .withColumn("frac", (pos - F.floor(pos)).cast("decimal(20,10)"))
        .withColumn("_L", F.col("_b")[0])
        .withColumn("_U", F.col("_b")[1])
        .drop("_b")
    )
    joined = _join_on(vals, stats, by)
    check = joined.groupBy(*gcols).agg(
        F.count_if(F.col(value) < F.col("_L")).alias("_below"),
        F.count_if(F.col(value) <= F.col("_U")).alias("_upto"),
    )
    stats = _join_on(stats, check, by)
    ok = (F.col("_below") <= F.col("_r_lo")) & (F.col("_upto") >= F.col("_r_hi") + 1)
    stats = (
        stats.withColumn("_L", F.when(ok, F.col("_L")).otherwise(F.col("v_min")))
        .withColumn("_U", F.when(ok, F.col("_U")).otherwise(F.col("v_max")))
        .withColumn("_below", F.when(ok, F.col("_below")).otherwise(F.lit(0)))
    )
    band = _join_on(vals, stats.select(*by, "_L", "_U", "_below", "_r_lo", "_r_hi"), by).where(
        (F.col(value) >= F.col("_L")) & (F.col(value) <= F.col("_U"))
    )
    # Equal values share a row, so a value that many rows hold does not make its group larger.
    counts = band.groupBy(*gcols, value, "_below", "_r_lo", "_r_hi").agg(F.count("*").alias("_times"))
    w = Window.partitionBy(*gcols).orderBy(value)
    counts = counts.withColumn("_past", F.sum("_times").over(w) + F.col("_below"))
    at = lambda rank: F.min(F.when((F.col(rank) < F.col("_past")) & (F.col(rank) >= F.col("_past") - F.col("_times")), F.col(value)))
    picked = counts.groupBy(*gcols).agg(at("_r_lo").alias("pct_lo"), at("_r_hi").alias("pct_hi"))
    out = _join_on(stats.select(*by, "n", "v_min", "v_max", "frac"), picked, by)
    return out


def interpolate(lo: Column, hi: Column, frac: Column) -> Column:
    return lo + (hi - lo) * frac


def _join_on(left: DataFrame, right: DataFrame, by: list[str]) -> DataFrame:
    """Attach per-group statistics; ungrouped (one-row) statistics become scalar subqueries."""
    if by:
        return left.join(right, by, "inner")
    one = right.select(F.struct("*")).scalar().alias("_one")
    return left.select("*", one).select(*left.columns, *[F.col(f"_one.{c}").alias(c) for c in right.columns])
