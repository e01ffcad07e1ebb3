"""Segmentation, learned models and the forecast meet their laws on held-out rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.oracle import duckdb_rows
from tiffin.operators import models as M
from tiffin.operators.menu import restaurant_recommendations
from tiffin.plans import dashboard

SPLIT = "TIMESTAMP '2026-11-01 00:00:00'"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_rfm_segments_are_stable(spark, tables_dir):
    df = dashboard.customer_rfm_segments(spark, tables_dir).toPandas()
    (n,), = duckdb_rows(
        tables_dir,
        "SELECT count(DISTINCT customer_id) FROM (SELECT DISTINCT * FROM fact_orders) WHERE customer_id IS NOT NULL "
        "AND order_date IS NOT NULL AND coalesce(lower(trim(order_status)), '') <> 'cancelled'",
    )[1]
    assert len(df) == n and df.customer_id.is_unique
    assert set(df.segment) == {0, 1, 2, 3}
    x = df[["recency_days", "frequency", "monetary"]].astype(float).to_numpy()
    z = (x - x.mean(axis=0)) / np.where(x.std(axis=0) == 0, 1, x.std(axis=0))
    seg = df.segment.to_numpy()
    centroids = np.stack([z[seg == k].mean(axis=0) for k in range(4)])
    dist = ((z[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)
    own = dist[np.arange(len(z)), seg]
    assert (own <= dist.min(axis=1) + 1e-9).all()


def test_delivery_time_model_beats_the_mean(spark, tables_dir):
    rows = duckdb_rows(
        tables_dir,
        "SELECT order_id, order_date, delivery_time, order_date < " + SPLIT + " FROM (SELECT DISTINCT * FROM fact_orders) "
        "WHERE lower(trim(order_status)) = 'delivered' AND delivery_time IS NOT NULL AND order_date IS NOT NULL",
    )[1]
    train = [t for _, _, t, is_train in rows if is_train]
    test = [(o, d.replace(tzinfo=None) if d.tzinfo else d, t) for o, d, t, is_train in rows if not is_train]
    mean = sum(train) / len(train)
    pred = dashboard.delivery_time_model(spark, tables_dir).collect()
    assert len(pred) == len(test)
    assert all(0 <= p.predicted_minutes <= 1440 and math.isfinite(p.predicted_minutes) for p in pred)
    by_key = {}
    for p in pred:
        by_key.setdefault((p.order_id, p.order_date), []).append(p.predicted_minutes)
    errors, base = [], []
    for o, d, t in test:
        errors.append(abs(by_key[(o, d)].pop() - t))
        base.append(abs(mean - t))
    assert sum(errors) <= 1.02 * sum(base)


def test_cancellation_model_beats_the_base_rate(spark, tables_dir):
    rows = duckdb_rows(
        tables_dir,
        "SELECT order_id, order_date, lower(trim(order_status)) = 'cancelled', order_date < " + SPLIT +
        " FROM (SELECT DISTINCT * FROM fact_orders) WHERE order_date IS NOT NULL "
        "AND lower(trim(order_status)) IN ('delivered', 'cancelled')",
    )[1]
    train = [y for _, _, y, is_train in rows if is_train]
    test = [(o, d.replace(tzinfo=None) if d.tzinfo else d, y) for o, d, y, is_train in rows if not is_train]
    rate = sum(train) / len(train)
    pred = dashboard.cancellation_model(spark, tables_dir).collect()
    assert len(pred) == len(test)
    by_key = {}
    for p in pred:
        assert 0 <= p.p_cancel <= 1
        by_key.setdefault((p.order_id, p.order_date), []).append(p.p_cancel)

    def loss(p, y):
        p = min(max(p, 1e-6), 1 - 1e-6)
        return -math.log(p) if y else -math.log(1 - p)

    model = sum(loss(by_key[(o, d)].pop(), y) for o, d, y in test)
    base = sum(loss(rate, y) for _, _, y in test)
    assert model <= 1.01 * base


def test_forecast_covers_the_next_week(spark, tables_dir):
    out = dashboard.daily_order_forecast(spark, tables_dir).collect()
    (last,), = duckdb_rows(tables_dir, "SELECT max(CAST(order_date AS DATE)) FROM fact_orders")[1]
    days = {r.day for r in out}
    assert days == {last + dt.timedelta(days=i) for i in range(1, 8)}
    assert all(r.forecast_orders >= 0 for r in out)


def test_forecast_counts_restaurants_of_unknown_cuisine(spark):
    # Made-up orders: three a day for four weeks at a restaurant without a cuisine.
    fact = spark.range(28 * 3).selectExpr(
        "id as order_id", "7L as restaurant_id", "timestamp'2026-10-01 12:00:00' + make_dt_interval(cast(id div 3 as int)) as order_date"
    )
    restaurants = spark.createDataFrame([(7, None)], "restaurant_id long, cuisine_type string")
    got = M.daily_order_forecast(fact, restaurants).collect()
    assert [(r.cuisine, r.forecast_orders) for r in got] == [(None, 3.0)] * 7


def test_recommendations_are_new_to_the_customer(spark):
    # Made-up orders: restaurant r gets 20 - r orders; customer 1 knows the two most popular ones.
    orders = [(100 + i, r) for r in range(20) for i in range(20 - r)] + [(1, 0), (1, 1)]
    rows = [(i, c, r, "2026-10-01") for i, (c, r) in enumerate(orders)]
    fact = spark.createDataFrame(rows, "order_id long, customer_id long, restaurant_id long, order_date string")
    got = restaurant_recommendations(fact.withColumn("order_date", F.to_timestamp("order_date")), "2026-11-01").collect()
    assert [r.restaurant_id for r in sorted((r for r in got if r.customer_id == 1), key=lambda r: r.rank)] == list(range(2, 12))
    tried = {}
    for c, r in orders:
        tried.setdefault(c, set()).add(r)
    assert all(r.restaurant_id not in tried[r.customer_id] for r in got)
    assert all(sum(r.customer_id == c for r in got) == min(10, 20 - len(t)) for c, t in tried.items())
