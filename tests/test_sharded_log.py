"""The log as a stream with a position per shard, on a small made-up log."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tiffin.schema import ORDER_LOG
from tiffin.sources import sharded_log
from tiffin.sources.sharded_log import RowGroup, ranges, read_shards, shard_positions, write_shards
from tiffin.streaming.latest import start_delivery

NOW = {"availableNow": True}


def add(spark, folder, *records):
    """Store made-up records, given as (shard, sequence number)."""
    start = dt.datetime(2026, 11, 24)
    rows = [(f"{s}-{q}".encode(), str(q), s, q, start + dt.timedelta(minutes=q)) for s, q in records]
    write_shards(spark.createDataFrame(rows, ORDER_LOG), os.path.join(folder, "log"))


def deliver(spark, folder, positions=None):
    log = read_shards(spark, os.path.join(folder, "log"), positions)
    start_delivery(log, os.path.join(folder, "out"), os.path.join(folder, "checkpoint"), NOW).awaitTermination()
    rows = spark.read.parquet(os.path.join(folder, "out")).collect()
    assert all(bytes(r.data) == f"{r.shard_id}-{r.sequence_number}".encode() for r in rows)
    return sorted((r.shard_id, r.sequence_number) for r in rows)


def test_each_shard_goes_on_from_its_own_position(spark, scratch):
    add(spark, scratch, (0, 1), (0, 2), (0, 3), (0, 3), (1, 1), (1, 2), (2, 7))
    positions = {0: 2, 1: 5}  # shard 1 was read further than what is stored; shard 2 is new
    assert deliver(spark, scratch, positions) == [(0, 3), (2, 7)]
    # A copy of a delivered record, a lagging shard's old records, and a shard that appears now.
    add(spark, scratch, (0, 3), (0, 4), (1, 4), (1, 6), (3, 1))
    assert deliver(spark, scratch, positions) == [(0, 3), (0, 4), (1, 6), (2, 7), (3, 1)]
    assert deliver(spark, scratch, positions) == [(0, 3), (0, 4), (1, 6), (2, 7), (3, 1)]


def test_without_positions_the_stream_starts_after_the_newest_records(spark, scratch):
    add(spark, scratch, (0, 1), (1, 9))
    log = read_shards(spark, os.path.join(scratch, "log"))
    start_delivery(log, os.path.join(scratch, "out"), os.path.join(scratch, "checkpoint"), NOW).awaitTermination()
    add(spark, scratch, (0, 2), (1, 10))
    assert deliver(spark, scratch) == [(0, 2), (1, 10)]


def test_positions_are_the_greatest_numbers_read(spark):
    log = spark.createDataFrame([(0, 5), (0, 6), (1, 2)], "shard_id int, sequence_number long")
    assert shard_positions(log, log["sequence_number"] < 6) == {0: 5, 1: 2}


@pytest.mark.parametrize("above", [None, 0, 250, 999])
def test_a_busy_shard_is_cut_into_ranges_without_gap_or_overlap(monkeypatch, above):
    monkeypatch.setattr(sharded_log, "TASK_RECORDS", 100)
    groups = [RowGroup("a", i, i * 60 + 1, i * 60 + 90, 90) for i in range(20)]
    cut = ranges(4, above, 1000, groups)
    assert [r.above for r in cut] == [above, *[r.last for r in cut[:-1]]] and cut[-1].last == 1000
    for r in cut:
        wanted = {n for n in range((above or 0) + 1, 1001) if (r.above is None or n > r.above) and n <= r.last}
        assert wanted <= {n for g in r.groups for n in range(g.first, g.last + 1)}
    assert ranges(4, 1000, 1000, groups) == []


def test_every_session_of_an_application_can_read_the_log(spark, scratch):
    for session in (spark, spark.newSession(), spark.newSession(), spark):
        assert read_shards(session, scratch, {}).isStreaming
