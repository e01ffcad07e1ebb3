"""Exact order statistics per group that scale with the data.

``exact_percentiles`` never holds a group's values in memory.  It counts each
distinct value per group (a partial aggregation, so a hot group is reduced
before the shuffle), then walks the sorted distinct values of each group with a
running count, and reads off the values on both sides of each wanted position.
The window sorts distinct values only, and spills like any sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    percentiles: dict[str, float],
    weight: str | None = None,
) -> DataFrame:
    """Percentiles by linear interpolation at position p*(n-1) of the sorted values.

    Returns the group columns, ``n`` (non-null values) and one double column per
    entry of ``percentiles`` (name -> p).  Null values are ignored.  When
    ``weight`` names a count column, each row stands for that many values, so
    callers may pass pre-aggregated (value, count) rows.
    """
    k = F.sum(weight) if weight else F.count(F.lit(1))
    hist = df.where(F.col(value).isNotNull()).groupBy(*group, value).agg(k.alias("_k"))
    part = Window.partitionBy(*group)
    running = part.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = (
        hist.withColumn("_upto", F.sum("_k").over(running))
        .withColumn("_n", F.sum("_k").over(part))
        .withColumn("_from", F.col("_upto") - F.col("_k"))
    )
    aggs = [F.max("_n").alias("n")]
    for name, p in percentiles.items():
        pos = F.lit(p) * (F.col("_n") - 1)
        lo = F.floor(pos)
        hi = F.ceil(pos)
        # A value covers 0-based positions [_from, _upto).
        at_lo = (F.col("_from") <= lo) & (lo < F.col("_upto"))
        at_hi = (F.col("_from") <= hi) & (hi < F.col("_upto"))
        aggs.append(F.max(F.when(at_lo, F.col(value).cast("double"))).alias(f"_{name}_lo"))
        aggs.append(F.max(F.when(at_hi, F.col(value).cast("double"))).alias(f"_{name}_hi"))
        aggs.append(F.max(pos - lo).alias(f"_{name}_frac"))
    out = hist.groupBy(*group).agg(*aggs)
    cols = [*group, "n"]
    for name in percentiles:
        lo, hi, frac = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_frac")
        out = out.withColumn(name, lo + (hi - lo) * frac)
        cols.append(name)
    return out.select(*cols)
