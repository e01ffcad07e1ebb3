"""Time joins, table versions, skylines and stored summaries: laws and made-up edge cases."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import numpy as np
import pytest

from tests.oracle import duckdb_rows
from tiffin.operators.skyline import unbeaten
from tiffin.operators.summaries import rolling_visitors, store_daily_visitors
from tiffin.operators.time_joins import latest_before, overlapping_pairs
from tiffin.operators.versions import version_changes
from tiffin.plans import dashboard, mart_jobs

DAY = dt.datetime(2026, 6, 1)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_change_feed_turns_the_old_version_into_the_new_one(spark, data_dir, scale):
    path = os.path.join(data_dir, scale)
    table = Counter(map(tuple, spark.read.parquet(f"{path}/fact_orders.parquet").collect()))
    old_ids = {row[0] for row in table}
    new = Counter(map(tuple, mart_jobs.merge_stream_into_fact(spark, path).collect()))
    new_ids = {row[0] for row in new}
    for change, copies, *row in mart_jobs.fact_change_feed(spark, path).collect():
        adds = change in ("insert", "update_after")
        assert copies > 0 and (change in ("insert", "delete")) == (row[0] not in (old_ids if adds else new_ids))
        table[tuple(row)] += copies if adds else -copies
    assert +table == new and min(table.values()) >= 0


def test_changes_count_repeats_and_nulls(spark):
    old = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (None, "x")], "id int, v string")
    new = spark.createDataFrame([(1, "a"), (2, None), (None, "x"), (None, "x"), (3, "b")], "id int, v string")
    got = sorted(map(tuple, version_changes(old, new, "id").collect()), key=str)
    assert got == [("insert", 1, 3, "b"), ("update_after", 1, None, "x"), ("update_before", 1, 1, "a")]


def test_latest_event_over_block_edges_with_one_busy_key(spark):
    def at(minute):
        return DAY + dt.timedelta(minutes=minute)

    rng = np.random.default_rng(2)
    events = [("busy", at(int(m)), int(i)) for i, m in enumerate(rng.integers(0, 9000, 400))] + [("calm", at(5), 1), ("calm", at(5), 2)]
    rows = [("busy", at(int(m))) for m in rng.integers(0, 12000, 400)] + [("calm", at(4)), ("calm", at(5)), ("calm", at(90_000)), ("none", at(1))]
    found = latest_before(
        spark.createDataFrame(rows, "k string, t timestamp"), spark.createDataFrame(events, "k string, e timestamp, i int"), ["k"], "t", "e", ["i"], 3600
    )
    want = Counter((k, t, max(((e, i) for q, e, i in events if q == k and e <= t), default=None)) for k, t in rows)
    assert Counter((r.k, r.t, tuple(r.latest) if r.latest else None) for r in found.collect()) == want


def test_overlaps_come_once_and_touching_intervals_do_not_overlap(spark):
    rows = [(1, DAY, DAY + dt.timedelta(hours=5), 1), (1, DAY + dt.timedelta(hours=1), DAY + dt.timedelta(hours=30), 2),
            (1, DAY + dt.timedelta(hours=30), DAY + dt.timedelta(hours=31), 3), (2, DAY, DAY + dt.timedelta(hours=9), 4), (None, DAY, DAY, 5)]
    pairs = overlapping_pairs(spark.createDataFrame(rows, "k int, s timestamp, e timestamp, i int"), "k", "s", "e", "i")
    assert [(r.a.i, r.b.i) for r in pairs.collect()] == [(1, 2)]


def test_skyline_equals_all_comparisons():
    points = np.random.default_rng(4).integers(0, 9, (500, 3)).astype(float)
    want = {i for i, p in enumerate(points) if not any((q >= p).all() and (q > p).any() for q in points)}
    assert set(unbeaten(points)) == want and len(unbeaten(points)) == len(want)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rolling_customers_within_five_percent(spark, data_dir, scale):
    path = os.path.join(data_dir, scale)
    ranges = ", ".join(
        f"(SELECT count(DISTINCT customer_id) FROM o WHERE o.day BETWEEN d.day - {n - 1} AND d.day)" for n in (1, 7, 28)
    )
    sql = f"""WITH o AS (SELECT customer_id, order_date::date AS day FROM fact_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL)
              SELECT d.day, {ranges} FROM (SELECT DISTINCT day FROM o) d"""
    want = {day: counts for day, *counts in duckdb_rows(path, sql)[1]}
    got = {day: estimates for day, *estimates in dashboard.rolling_active_customers(spark, path).collect()}
    assert got.keys() == want.keys()
    assert all(abs(e - n) <= 0.05 * n for day, counts in want.items() for e, n in zip(got[day], counts))


def test_a_day_stored_again_replaces_only_its_summary(spark, scratch):
    path = os.path.join(scratch, "summaries")

    def store(*rows):
        store_daily_visitors(spark.createDataFrame(list(rows), "who int, at timestamp"), path, "who", "at")

    store((1, DAY), (2, DAY), (1, DAY + dt.timedelta(days=1)), (None, DAY), (3, None))
    store((4, DAY + dt.timedelta(days=1)), (5, DAY + dt.timedelta(days=1)))
    rows = rolling_visitors(spark, path, {"one": 1, "two": 2}).orderBy("day").collect()
    assert [(r.one, r.two) for r in rows] == [(2, 2), (2, 4)]
