"""Joins on time: the latest earlier event of each row, and pairs of intervals that overlap.

Both cut time into blocks, so that a key that holds a third of all rows is
spread over as many tasks as its history has blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400


def _block(time: Column, seconds: int) -> Column:
    return F.floor(F.unix_micros(time) / (seconds * 1_000_000))


def latest_before(
    rows: DataFrame, events: DataFrame, keys: Sequence[str], time: str, event_time: str, ties: Sequence[str], block_seconds: int = DAY
) -> DataFrame:
    """``rows`` with ``latest``: the event of the same keys with the greatest time at or before the row's.

    ``latest`` is a struct of ``event_time`` and the columns ``ties``, which
    decide between events of the same time (the greatest wins); null if there is
    no such event, however far back.  Rows and events are merged in time order
    within each block, and what the blocks before have seen last is carried over
    their edge.  Keys and times must not be null.
    """
    seen = F.struct(event_time, *ties)
    merged = rows.select(*keys, F.col(time).alias("_time"), F.struct("*").alias("_row")).unionByName(
        events.select(*keys, F.col(event_time).alias("_time"), seen.alias("_seen")), allowMissingColumns=True
    )
    blocks = merged.withColumn("_block", _block(F.col("_time"), block_seconds))
    # The frame takes in all events of the row's own time.
    within = Window.partitionBy(*keys, "_block").orderBy("_time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    lasts = blocks.groupBy(*keys, "_block").agg(F.max("_seen").alias("_last"))
    carried = lasts.select(*keys, "_block", F.max("_last").over(before).alias("_carried"))
    placed = blocks.withColumn("_within", F.max("_seen").over(within)).where("_row is not null")
    return placed.join(carried, [*keys, "_block"]).select("_row.*", F.coalesce("_within", "_carried").alias("latest"))


def overlapping_pairs(rows: DataFrame, key: str, start: str, end: str, different: str, block_seconds: int = 3_600) -> DataFrame:
    """Pairs of intervals [start, end) of one ``key`` that share a moment, as structs ``a`` and ``b``.

    Each pair comes once, with the smaller ``different`` as ``a``; rows equal
    in it are no pair.  An interval is copied into every block of time it
    touches, and a pair counts only in the block where its overlap begins.
    """
    last = _block(F.col(end) - F.expr("INTERVAL 1 MICROSECOND"), block_seconds)
    copies = rows.where(F.col(start) < F.col(end)).select(
        F.col(key).alias("_key"), F.explode(F.sequence(_block(F.col(start), block_seconds), last)).alias("_block"), F.struct(*rows.columns).alias("a")
    )
    begins = F.greatest(F.col(f"a.{start}"), F.col(f"b.{start}"))
    return (
        copies.join(copies.withColumnRenamed("a", "b"), ["_key", "_block"])
        .where(F.col(f"a.{different}") < F.col(f"b.{different}"))
        .where((begins < F.col(f"a.{end}")) & (begins < F.col(f"b.{end}")) & (_block(begins, block_seconds) == F.col("_block")))
        .select("a", "b")
    )
