"""Dimension loads keep exactly the rows that fit the declared types, typed as declared."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from tiffin.operators.quality import CONFORM
from tiffin.plans import mart_jobs


def text(s):
    return None if s is None or s == "" else s


def date(s):
    if s is None or s == "":
        return None, True
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", s):
        return None, False
    try:
        return dt.date.fromisoformat(s), True
    except ValueError:
        return None, False


def rating(s):
    t = None if s is None else s.strip()
    if not t:
        return None, True
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", t):
        return None, False
    d = Decimal(t).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)
    return (d, True) if abs(d) < 100 else (None, False)


def fits(r, limits):
    return all(r[c] is None or len(r[c]) <= n for c, n in limits.items())


def customers(rows):
    out = []
    for r in rows:
        d, ok = date(r["registration_date"])
        limits = {"customer_name": 255, "customer_email": 255, "customer_phone": 50, "customer_address": 500}
        if ok and fits(r, limits):
            out.append((r["customer_id"], *[text(r[c]) for c in limits], d))
    return out


def restaurants(rows):
    out = []
    for r in rows:
        v, ok = rating(r["restaurant_rating"])
        limits = {"restaurant_name": 255, "cuisine_type": 100, "restaurant_address": 500}
        if ok and fits(r, limits):
            out.append((r["restaurant_id"], *[text(r[c]) for c in limits], v))
    return out


def riders(rows):
    out = []
    for r in rows:
        v, ok = rating(r["rider_rating"])
        limits = {"rider_name": 255, "rider_phone": 50, "rider_vehicle_type": 50, "vehicle_id": 50}
        if ok and fits(r, limits):
            out.append((r["rider_id"], *[text(r[c]) for c in limits], v))
    return out


MODELS = {
    "dim_customers": (customers, mart_jobs.load_dim_customers),
    "dim_restaurants": (restaurants, mart_jobs.load_dim_restaurants),
    "dim_riders": (riders, mart_jobs.load_dim_riders),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("table", sorted(MODELS))
def test_load_matches_rules(spark, data_dir, scale, table):
    path = os.path.join(data_dir, scale)
    model, load = MODELS[table]
    want = Counter(model(pq.read_table(os.path.join(path, f"{table}.parquet")).to_pylist()))
    assert Counter(tuple(r) for r in load(spark, path).collect()) == want


def test_awkward_restaurant_rows(spark):
    # Made-up extract rows: ratings in every shape the loader must accept or reject.
    rows = [
        (1, "Café, \"Chez\" Nous", " italian ", "1 Main St, Apt 2", "1.25"),
        (2, "Plain", "Chinese", "", " 4.5 "),
        (3, "Too high", "Indian", "x", "100.0"),
        (4, "Not a number", "Mexican", "x", "n/a"),
        (5, "Blank rating", None, "x", ""),
        (6, "N" * 256, "American", "x", "3.0"),
        (7, "Max", "Japanese", "a" * 500, "99.94"),
        (8, "Round up", "Japanese", "x", "99.95"),
        (9, "Negative", "Japanese", "x", "-0.05"),
    ]
    cols = ["restaurant_id", "restaurant_name", "cuisine_type", "restaurant_address", "restaurant_rating"]
    df = spark.createDataFrame(rows, "restaurant_id bigint, restaurant_name string, cuisine_type string, "
                               "restaurant_address string, restaurant_rating string")
    accepted, rejected = CONFORM["dim_restaurants"](df)
    want = Counter(restaurants([dict(zip(cols, r)) for r in rows]))
    assert Counter(tuple(r) for r in accepted.collect()) == want
    assert {r.restaurant_id for r in rejected.collect()} == {3, 4, 6, 8}
    assert all(r.reason for r in rejected.collect())
