"""Queries whose answers are approximate, sampled or laid out freely, checked by their laws.

Exact counterparts come from DuckDB over the same tables.
"""

from __future__ import annotations

import json
import math
import os
from collections import Counter
from decimal import Decimal

import pytest

from tests.oracle import canon, duckdb_rows
from tiffin.plans import dashboard, mart_jobs

SCALES = ["sf0.01", "odd"]

DELIVERED = "lower(trim(order_status)) = 'delivered'"


@pytest.fixture(scope="module", params=SCALES)
def tables_dir(request, data_dir):
    return os.path.join(data_dir, request.param)


def exact(tables_dir, sql):
    return duckdb_rows(tables_dir, sql)[1]


def test_approx_distinct_customers_within_five_percent(spark, tables_dir):
    truth = dict(
        (d, (n, c))
        for d, n, c in exact(
            tables_dir,
            "SELECT CAST(order_date AS DATE), count(*), count(DISTINCT customer_id) FROM "
            "(SELECT DISTINCT * FROM fact_orders) WHERE order_date IS NOT NULL GROUP BY 1",
        )
    )
    got = dashboard.approx_distinct_customers_daily(spark, tables_dir).collect()
    assert {r.day for r in got} == set(truth)
    for r in got:
        orders, customers = truth[r.day]
        assert r.orders == orders
        assert abs(r.approx_customers - customers) <= 0.05 * customers


def test_approx_percentiles_within_rank_band(spark, tables_dir):
    values = {}
    for rid, t in exact(
        tables_dir,
        f"SELECT restaurant_id, delivery_time FROM (SELECT DISTINCT * FROM fact_orders) "
        f"WHERE restaurant_id IS NOT NULL AND delivery_time IS NOT NULL AND {DELIVERED}",
    ):
        values.setdefault(rid, []).append(t)
    got = dashboard.approx_delivery_percentiles(spark, tables_dir).collect()
    assert {r.restaurant_id for r in got} == set(values)
    for r in got:
        times = sorted(values[r.restaurant_id])
        n = len(times)
        assert r.deliveries == n
        for p, v in ((0.5, r.p50_minutes), (0.9, r.p90_minutes)):
            target, band = math.ceil(p * n), max(1, 0.01 * n)
            ranks = [i + 1 for i, x in enumerate(times) if x == v]
            assert any(abs(rank - target) <= band for rank in ranks), (r, p)


def test_heavy_hitters(spark, tables_dir):
    rows = exact(
        tables_dir,
        "SELECT restaurant_id, count(*) * 1.0 / sum(count(*)) OVER () FROM (SELECT DISTINCT * FROM fact_orders) "
        "WHERE restaurant_id IS NOT NULL GROUP BY 1",
    )
    share = {rid: float(s) for rid, s in rows}
    got = {r.restaurant_id: r.share for r in dashboard.heavy_hitter_restaurants(spark, tables_dir).collect()}
    assert {rid for rid, s in share.items() if s >= 0.01} <= set(got)
    for rid, s in got.items():
        assert share[rid] >= 0.009
        assert abs(s - share[rid]) <= 0.05 * share[rid]


def test_stratified_sample(spark, tables_dir):
    strata = dict(
        exact(tables_dir, "SELECT lower(trim(order_status)), count(*) FROM (SELECT DISTINCT * FROM fact_orders) GROUP BY 1")
    )
    first = dashboard.stratified_order_sample(spark, tables_dir)
    rows = first.collect()
    again = Counter(tuple(r) for r in dashboard.stratified_order_sample(spark, tables_dir).collect())
    assert Counter(tuple(r) for r in rows) == again
    population = Counter(
        tuple(canon(v) for v in r) for r in exact(tables_dir, "SELECT DISTINCT * FROM fact_orders")
    )
    sampled = Counter(tuple(canon(v) for v in tuple(r)[1:]) for r in rows)
    assert max(sampled.values(), default=1) == 1
    assert not (sampled - population)
    sizes = Counter(r.stratum for r in rows)
    for stratum, n in strata.items():
        assert abs(sizes.get(stratum, 0) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1, stratum


def test_publish_keyed_json_round_trips(spark, tables_dir):
    from pyspark.sql import functions as F

    from tiffin.functions.json_codec import order_columns, typed_order
    from tiffin.schema import FACT_ORDERS

    published = mart_jobs.publish_keyed_json(spark, tables_dir)
    back = published.select("partition_key", *order_columns(typed_order(F.col("data"))))
    fact = spark.read.parquet(os.path.join(tables_dir, "fact_orders.parquet"))
    assert Counter(tuple(r) for r in back.select(*FACT_ORDERS.names).collect()) == Counter(
        tuple(r) for r in fact.select(*FACT_ORDERS.names).collect()
    )
    for r in back.select("partition_key", "order_id").collect():
        assert r.partition_key == str(r.order_id)
    sample = published.first()
    assert isinstance(json.loads(sample.data), dict)


def test_compaction_and_day_folders_keep_every_row(spark, tables_dir):
    fact = spark.read.parquet(os.path.join(tables_dir, "fact_orders.parquet"))
    want = Counter(tuple(r) for r in fact.collect())
    assert Counter(tuple(r) for r in mart_jobs.compact_fact_orders(spark, tables_dir).collect()) == want
    per_day = dict(exact(tables_dir, "SELECT CAST(order_date AS DATE), count(*) FROM fact_orders GROUP BY 1"))
    got = {r.order_day: r.row_count for r in mart_jobs.write_fact_by_day(spark, tables_dir).collect()}
    assert got == per_day


def test_rating_vs_delivery_time(spark, tables_dir):
    sql = f"""
        WITH r AS (
            SELECT restaurant_id,
                   CASE WHEN regexp_full_match(trim(restaurant_rating), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                        AND abs(round(CAST(trim(restaurant_rating) AS DECIMAL(38,10)), 1)) < 100
                        THEN round(CAST(trim(restaurant_rating) AS DECIMAL(38,10)), 1) END AS rating
            FROM dim_restaurants),
        d AS (
            SELECT restaurant_id, avg(delivery_time) AS mean_time
            FROM (SELECT DISTINCT * FROM fact_orders)
            WHERE {DELIVERED} AND delivery_time IS NOT NULL GROUP BY 1)
        SELECT count(*), corr(CAST(rating AS DOUBLE), mean_time)
        FROM r JOIN d USING (restaurant_id) WHERE rating IS NOT NULL
    """
    (n, corr), = exact(tables_dir, sql)
    (got,) = dashboard.rating_vs_delivery_time(spark, tables_dir).collect()
    assert got.restaurants == n
    if corr is None or (isinstance(corr, float) and math.isnan(corr)):
        assert got.correlation is None
    else:
        assert abs(got.correlation - corr) < 1e-9


def test_generated_orders_hold_their_ranges(spark, data_dir):
    tables_dir = os.path.join(data_dir, "sf0.001")
    df = mart_jobs.generate_orders(spark, tables_dir)
    stats = df.selectExpr(
        "count(*) AS n", "count(DISTINCT order_id) AS ids", "min(order_id) AS lo", "max(order_id) AS hi",
        "min(delivery_time) AS t0", "max(delivery_time) AS t1", "min(order_value) AS v0", "max(order_value) AS v1",
        "min(delivery_fee) AS f0", "max(delivery_fee) AS f1", "min(tip_amount) AS p0", "max(tip_amount) AS p1",
        "min(order_date) AS d0", "max(order_date) AS d1",
        "count_if(" + " OR ".join(f"{c} IS NULL" for c in df.columns) + ") AS nulls",
    ).first()
    assert stats.n == stats.ids == 1_000_000 and (stats.lo, stats.hi) == (800, 800 + 1_000_000 - 1)
    assert 20 <= stats.t0 and stats.t1 <= 80
    assert Decimal("100.00") <= stats.v0 and stats.v1 <= Decimal("10000.00")
    assert Decimal("10.00") <= stats.f0 and stats.f1 <= Decimal("100.00")
    assert Decimal("0.00") <= stats.p0 and stats.p1 <= Decimal("100.00")
    assert stats.nulls == 0
    import datetime as dt

    assert dt.datetime(2026, 11, 1) <= stats.d0 and stats.d1 <= dt.datetime(2026, 12, 1)
    for dim, key in (("dim_customers", "customer_id"), ("dim_restaurants", "restaurant_id"), ("dim_riders", "rider_id")):
        keys = spark.read.parquet(os.path.join(tables_dir, f"{dim}.parquet")).select(key)
        assert df.select(key).join(keys, key, "left_anti").limit(1).count() == 0
    statuses = {r.order_status for r in df.select("order_status").distinct().collect()}
    assert statuses == {"Delivered", "Cancelled", "On the way", "Processing"}
    sample = df.where("order_id < 900").orderBy("order_id").collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = mart_jobs.generate_orders(spark, tables_dir).where("order_id < 900").orderBy("order_id").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sample == again
