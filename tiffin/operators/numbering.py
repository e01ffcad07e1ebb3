"""Gapless numbers within groups, for groups too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.session import stored


def numbered(rows: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """``rows`` with a gapless number from 0 within each ``group``, in the given order.

    Rows are range-partitioned, so a group may span many tasks.  Each task's
    rows are numbered from the group's count in the tasks before it.  These
    counts have at most one row per task and one per group; callers pass
    groups whose number is bounded, so that they can be broadcast.
    """
    placed = stored(
        rows.repartitionByRange(group, *order)
        .sortWithinPartitions(group, *order)
        .withColumn("_at", F.monotonically_increasing_id())
        .withColumn("_task", F.shiftright("_at", 33)),
        "numbered-rows",
    )
    before = Window.partitionBy(group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy(group, "_task").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    offsets = starts.select(group, "_task", (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    return placed.join(F.broadcast(offsets), [group, "_task"]).withColumn(name, F.col("_at") + F.col("_shift")).drop("_at", "_task", "_shift")
