"""Restaurant versions from extracts, and erased customers, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter

from tiffin.operators import customers as C
from tiffin.operators.history import apply_extract, count_while_valid, start_history
from tiffin.plans import mart_jobs

TIMES = [dt.datetime(2026, month, 1) for month in (6, 8, 10, 11)]


def test_history_keeps_a_version_per_run_of_equal_extracts(spark):
    # 1 never changes, 2 changes and changes back, 3 leaves and returns, 4 comes late, 5 turns null.
    extracts = [
        [(1, "a"), (2, "x"), (3, "c"), (3, "c"), (5, "e")],
        [(1, "a"), (2, "y"), (5, None)],
        [(1, "a"), (2, "x"), (3, "c"), (4, None), (5, None)],
    ]
    frames = [spark.createDataFrame(rows, "id int, name string") for rows in extracts]
    history = start_history(frames[0], TIMES[0])
    for frame, time in zip(frames[1:], TIMES[1:]):
        history = apply_extract(history, frame, "id", time)
    june, august, october, november = TIMES
    want = Counter([
        (1, "a", june, None), (2, "x", june, august), (2, "y", august, october), (2, "x", october, None), (3, "c", june, august),
        (3, "c", october, None), (4, None, october, None), (5, "e", june, august), (5, None, august, None),
    ])
    assert Counter(map(tuple, history.collect())) == want
    for time in (october, november):  # an extract without changes adds nothing
        assert Counter(map(tuple, apply_extract(history, frames[2], "id", time).collect())) == want

    events = [(2, june), (2, august - dt.timedelta(seconds=1)), (2, august), (2, october), (2, october), (3, august), (None, june), (9, june), (1, None)]
    counted = count_while_valid(history, spark.createDataFrame(events, "id int, at timestamp"), "id", "at", "n")
    found = {(r.id, r.valid_from): r.n for r in counted.collect() if r.n}
    assert found == {(2, june): 2, (2, august): 1, (2, october): 2} and counted.count() == len(want)


def test_erased_customers_leave_the_log_and_others_stay_to_the_byte(spark):
    payloads = [
        '{"OrderID": 1, "CustomerID": 50, "OrderValue": 12.340, "OrderStatus": "On \\"the\\" way", "Notes": {"a": 1, "a": "Ann"}}',
        '{"CustomerID": "50", "OrderDate": null, "orderValue": 3}',
        '{"OrderID": 3,  "CustomerID": 51, "Notes": "stays"}',
        '{"OrderID": 4, "customerid": 50}',
        '[{"CustomerID": 50}]',
        '{"CustomerID": 50} {}',
        "",
        '{"CustomerID": null}',
    ]
    log = spark.createDataFrame([(i, bytearray(p.encode())) for i, p in enumerate(payloads)] + [(8, None)], "n int, data binary")
    erased = spark.createDataFrame([(50,), (50,), (100,)], "customer_id long")
    new = {r.n: None if r.data is None else bytes(r.data).decode() for r in C.anonymous_log(log, erased).collect()}
    assert json.loads(new[0]) == {"OrderID": 1, "CustomerID": None, "OrderValue": 12.34, "OrderStatus": 'On "the" way'}
    assert json.loads(new[1]) == {"CustomerID": None, "OrderDate": None}
    assert [new[i] for i in range(2, 9)] == [*payloads[2:], None]

    orders = spark.createDataFrame([(1, 50), (1, 50), (2, 51), (3, None)], "order_id long, customer_id long")
    counts = C.erasure_counts(erased, orders, log)
    assert {tuple(r) for r in counts.collect()} == {(50, 2, 2), (100, 0, 0)}
    kept = C.without_customer(orders, erased)
    assert Counter(map(tuple, kept.collect())) == Counter([(1, None), (1, None), (2, 51), (3, None)])
    again = C.erasure_counts(erased, kept, C.anonymous_log(log, erased))
    assert {tuple(r) for r in again.collect()} == {(50, 0, 0), (100, 0, 0)}


def test_orders_move_to_the_customer_that_stays(spark):
    customers = spark.createDataFrame(
        [(1, " A@x.org"), (2, None), (3, "a@X.org "), (4, ""), (5, "b@x.org")], "customer_id long, customer_email string"
    )
    keys = C.kept_keys(customers)
    assert {tuple(r) for r in keys.collect()} == {(1, 1), (2, 2), (3, 1), (4, 4), (5, 5)}
    orders = spark.createDataFrame([(7, 3), (8, 5), (9, None), (10, 99)], "order_id long, customer_id long")
    assert {tuple(r) for r in C.move_orders(orders, keys).collect()} == {(7, 1), (8, 5), (9, None), (10, 99)}


def test_erasing_on_stored_tables(spark, data_dir):
    path = os.path.join(data_dir, "odd")
    asked = spark.read.parquet(f"{path}/dim_customers.parquet").where("customer_id % 5 = 0").select("customer_id")
    got = mart_jobs.erase_customers(spark, path, asked).collect()
    orders = Counter(r.customer_id for r in spark.read.parquet(f"{path}/fact_orders.parquet").collect())
    records: Counter = Counter()
    for row in spark.read.parquet(f"{path}/order_log.parquet").collect():
        try:
            record = json.loads(bytes(row.data))
        except ValueError:
            continue
        if isinstance(record, dict) and record.get("CustomerID") is not None:
            records[int(record["CustomerID"])] += 1
    assert got and all((r.fact_rows, r.log_rows) == (orders[r.customer_id], records[r.customer_id]) for r in got)
