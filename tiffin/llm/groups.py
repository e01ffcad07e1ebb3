"""Per-group totals brought back to every row, safe for groups that hold a third of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A group's rows are first counted in this many slices, so no task sees more
#: than that share of one group, and no window more rows than this per group.
SLICES = 64


def with_group_totals(
    rows: DataFrame, keys: list[str], spread_by: str, totals: dict[str, tuple[Column, str]]
) -> DataFrame:
    """Each row with totals over all rows that share its ``keys``.

    ``totals`` maps an output column to the value summed up and how: ``sum``,
    ``min`` or ``max``.  ``spread_by`` is a column whose values differ within a
    group; its hash cuts every group into slices.  Slices are aggregated, their
    totals combined per group, and the result joined back by group and slice.
    """
    combine = {"sum": F.sum, "min": F.min, "max": F.max}
    sliced = rows.withColumn("_slice", F.pmod(F.xxhash64(spread_by), F.lit(SLICES)).cast("int"))
    parts = sliced.groupBy(*keys, "_slice").agg(*[combine[how](value).alias(name) for name, (value, how) in totals.items()])
    whole = Window.partitionBy(*keys)
    combined = parts.select(*keys, "_slice", *[combine[how](name).over(whole).alias(name) for name, (_, how) in totals.items()])
    return sliced.join(combined, [*keys, "_slice"]).drop("_slice")
