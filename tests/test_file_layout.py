"""File layout jobs: per-day folders rewrite alone, compaction packs small tables into one file."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter
from decimal import Decimal

from tiffin.operators import mart as M
from tiffin.schema import FACT_ORDERS


def fact_rows(day: dt.datetime, ids, status: str):
    return [
        (i, 1, 2, 3, day + dt.timedelta(minutes=i), 30, Decimal("10.00"), Decimal("1.00"), Decimal("0.50"), status)
        for i in ids
    ]


def test_writing_a_day_again_replaces_only_that_day(spark, scratch):
    # Made-up orders on three days, then the middle day written again with other rows.
    d1, d2, d3 = dt.datetime(2026, 11, 1), dt.datetime(2026, 11, 2), dt.datetime(2026, 11, 3)
    first = fact_rows(d1, range(1, 4), "Delivered") + fact_rows(d2, range(4, 8), "Processing") + fact_rows(d3, range(8, 9), "Cancelled")
    first.append((99, None, None, None, None, None, None, None, None, None))
    path = os.path.join(scratch, "by_day")
    M.write_by_day(spark.createDataFrame(first, FACT_ORDERS.struct()), path)
    again = fact_rows(d2, range(40, 42), "Delivered")
    M.write_by_day(spark.createDataFrame(again, FACT_ORDERS.struct()), path)
    back = spark.read.parquet(path)
    got = Counter((r.order_day, r.order_id) for r in back.collect())
    want = Counter(
        [(d1.date(), i) for i in range(1, 4)] + [(d2.date(), i) for i in range(40, 42)] + [(d3.date(), 8), (None, 99)]
    )
    assert got == want


def test_compaction_packs_a_small_table_into_one_file(spark, scratch, data_dir):
    source = os.path.join(data_dir, "sf0.01", "fact_orders.parquet")
    table = os.path.join(scratch, "compacted")
    out = M.compact(spark, source, table)
    files = out.inputFiles()
    assert len(files) == 1
    assert Counter(tuple(r) for r in out.collect()) == Counter(tuple(r) for r in spark.read.parquet(source).collect())


def test_compaction_packs_many_small_files_into_one(spark, scratch):
    source, target = os.path.join(scratch, "source"), os.path.join(scratch, "target")
    spark.range(2000).repartition(200).write.parquet(source)
    assert M.compact(spark, source, target).count() == 2000
    assert len(glob.glob(os.path.join(target, "v-*", "*.parquet"))) == 1


def test_backfill_again_appends_nothing(spark, scratch):
    day = dt.datetime(2026, 11, 24)
    orders = spark.createDataFrame(fact_rows(day, range(5), "Delivered"), FACT_ORDERS.struct())
    accepted = orders.selectExpr("*", "0 as shard_id", "order_id as sequence_number", "order_date as arrival_ts")
    fact, segments = orders.where("order_id < 2"), os.path.join(scratch, "segments")
    for _ in range(2):
        rows = M.append_backfill(spark, fact, accepted, segments, day, day + dt.timedelta(days=1))
        assert sorted(r.order_id for r in rows.collect()) == [2, 3, 4]


def test_large_csv_files_are_split_unless_lines_may_break(spark, scratch):
    path = os.path.join(scratch, "rows")
    rows = spark.range(20_000).selectExpr("id", "concat('a, \"b\" ', id) as name")
    M.write_csv(rows.coalesce(1), path)
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        split, whole = (M.read_csv(spark, path, "id long, name string", line_breaks) for line_breaks in (False, True))
        assert split.rdd.getNumPartitions() > 4 and whole.rdd.getNumPartitions() == 1
        assert split.exceptAll(rows).isEmpty() and split.count() == whole.count() == 20_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
