"""The log queries agree with a plain-Python model of the same rules."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import pytest

from tests.log_model import FACT_COLUMNS, LogModel, fact_tuple, naive_utc, parse_fields, status_key
from tiffin.plans import log_queries

SCALES = ["sf0.001", "odd"]


def canon(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return naive_utc(v)


def rows(df) -> Counter:
    return Counter(tuple(canon(v) for v in r) for r in df.collect())


def expected(tuples) -> Counter:
    return Counter(tuple(canon(v) for v in t) for t in tuples)


@pytest.fixture(scope="module", params=SCALES)
def scale(request, data_dir):
    path = os.path.join(data_dir, request.param)
    return path, LogModel(path)


def test_parse_order_json(spark, scale):
    path, model = scale
    want = []
    parse_order = ["order_id", "customer_id", "rider_id", "restaurant_id", *FACT_COLUMNS[4:]]
    for (shard, seq), r in model.records.items():
        fields, malformed = parse_fields(r["data"])
        want.append((shard, seq, *[fields[c] for c in parse_order], malformed))
    assert rows(log_queries.parse_order_json(spark, path)) == expected(want)


def test_conform_and_quarantine(spark, scale):
    path, model = scale
    want = [(r["shard_id"], r["sequence_number"], r["arrival_ts"], *fact_tuple(r)) for r in model.accepted]
    assert rows(log_queries.conform_fact_orders(spark, path)) == expected(want)
    got = log_queries.corrupt_record_quarantine(spark, path).select("shard_id", "sequence_number", "reason")
    assert rows(got) == expected(model.rejected)


def test_dedup_orders_keeps_first_record(spark, scale):
    path, model = scale
    df = log_queries.dedup_orders(spark, path)
    assert rows(df) == expected(fact_tuple(r) for r in model.first_per_order(model.accepted))


def test_late_order_report(spark, scale):
    path, model = scale
    marks = model.watermarks()
    want = []
    for r in model.accepted:
        if model.is_late(r, marks):
            wm = marks[model.batch_of(r)]
            minutes = (wm - r["order_date"]).total_seconds() / 60
            want.append((r["shard_id"], r["sequence_number"], r["order_id"], r["order_date"], r["arrival_ts"], wm, minutes))
    assert rows(log_queries.late_order_report(spark, path)) == expected(want)


def test_order_status_latest_and_reconciliation(spark, scale, data_dir):
    path, model = scale
    import pyarrow.parquet as pq

    fact = Counter(r["order_id"] for r in pq.read_table(f"{path}/fact_orders.parquet", columns=["order_id"]).to_pylist())
    latest, recon, closed = [], [], []
    for oid, rs in model.by_order().items():
        last = rs[-1]
        latest.append((oid, status_key(last["order_status"]), rs[0]["arrival_ts"], last["arrival_ts"], len(rs)))
        statuses = {status_key(r["order_status"]) for r in rs} - {None}
        recon.append((oid, len(rs), len(statuses), fact.get(oid, 0), fact.get(oid, 0) > 0))
        closing = [r for r in rs if status_key(r["order_status"]) in ("delivered", "cancelled")]
        if closing:
            c, first_seen = closing[0], rs[0]["arrival_ts"]
            minutes = (c["arrival_ts"] - first_seen).total_seconds() / 60
            closed.append((oid, first_seen, c["arrival_ts"], status_key(c["order_status"]), minutes))
    assert rows(log_queries.order_status_latest(spark, path)) == expected(latest)
    assert rows(log_queries.fact_stream_reconciliation(spark, path)) == expected(recon)
    assert rows(log_queries.order_lifecycle_durations(spark, path)) == expected(closed)


def test_decode_payload_keeps_bytes_exact(spark, scale):
    path, model = scale
    want = [(s, q, bytes(r["data"]).decode("utf-8", errors="replace")) for (s, q), r in model.records.items()]
    assert rows(log_queries.decode_payload(spark, path)) == expected(want)


# Made-up records covering each way a payload can fail or be read.
EDGE_PAYLOADS = [
    b'{"OrderID": 1, "CustomerID": 2, "RiderID": 3, "RestaurantID": 4, "OrderDate": "2026-11-24T10:00:00",'
    b' "DeliveryTime": 30, "OrderValue": 12.345, "DeliveryFee": 1.005, "TipAmount": 0, "OrderStatus": "Delivered"}',
    b'{"OrderID": 2, "OrderDate": "2026-11-24T10:00:00+02:00", "OrderStatus": " delivered "}',
    b'{"OrderID": 3, "OrderDate": "2026-11-24T10:00:00.123456"}',
    b'{"OrderID": 4, "OrderDate": "24/11/2026 10:00"}',
    b'{"OrderID": "5"}',
    b'{"OrderID": 6, "DeliveryTime": 30.5}',
    b'{"OrderID": 7, "OrderValue": 1000000.00}',
    b'{"OrderID": 8, "orderValue": 12.5}',
    b'{"OrderID": 9, "OrderStatus": "' + b"x" * 51 + b'"}',
    b'{"OrderID": null, "CustomerID": 1}',
    b'{"CustomerID": 1}',
    b"{}",
    b"null",
    b"[1, 2]",
    b"",
    b"<html>not json</html>",
    b'{"OrderID": 10, "OrderValue": 5',
    b'{"OrderID": 11, "Notes": "\xc3\xa9t\xc3\xa9 \xff"}',
    b'{"OrderID": 12, "DeliveryTime": 3000000000}',
    b'{"OrderID": 9223372036854775807}',
    # More than one object, or text after it, also such that closes what a parser may have wrapped around it.
    b'{"OrderID": 20} trailing text',
    b'{"OrderID": 21}{"OrderID": 22}',
    b'{"OrderID": 23}, {"OrderID": 24}',
    b'{"OrderID": 25}, "value": {"OrderID": 26}',
    b'{"OrderID": 27}], "x": [1',
    # Order times that are not a full date and time, and values of another JSON type.
    b'{"OrderID": 30, "OrderDate": 1764000000}',
    b'{"OrderID": 31, "OrderDate": "2026-1-4T1:2:3"}',
    b'{"OrderID": 32, "OrderDate": "2026-11-24T10:00:00 Europe/Paris"}',
    b'{"OrderID": 33, "OrderDate": "T10:00:00"}',
    b'{"OrderID": 34, "OrderDate": "2026-02-30T10:00:00"}',
    b'{"OrderID": 35, "OrderStatus": {"a": 1}}',
    b'{"OrderID": 36, "OrderStatus": 7}',
    b'{"OrderID": 37, "OrderValue": "12.50"}',
    b' {"OrderID": 38, "OrderDate": "2026-11-24T10:00:00Z"}\n',
]


def test_edge_records(spark, scratch):
    from tiffin.schema import ORDER_LOG

    base = dt.datetime(2026, 11, 24, 12, 0, 0)
    records = [
        (p, str(i), i % 2, 100 + i, base + dt.timedelta(seconds=i)) for i, p in enumerate(EDGE_PAYLOADS)
    ]
    records.append(records[0])  # the same record twice counts once
    spark.createDataFrame(records, ORDER_LOG).write.parquet(os.path.join(scratch, "order_log.parquet"))
    model = LogModel(scratch)
    got_parse = {(r.shard_id, r.sequence_number): r for r in log_queries.parse_order_json(spark, scratch).collect()}
    assert len(got_parse) == len(EDGE_PAYLOADS)
    for (shard, seq), r in model.records.items():
        fields, malformed = parse_fields(r["data"])
        g = got_parse[(shard, seq)]
        assert g.malformed == malformed, (r["data"], g)
        for c in FACT_COLUMNS:
            assert canon(g[c]) == canon(fields[c]), (c, r["data"], g)
    first = got_parse[(0, 100)]
    assert first.order_value == Decimal("12.35") and first.delivery_fee == Decimal("1.01")
    assert got_parse[(1, 101)].order_date == dt.datetime(2026, 11, 24, 8, 0, 0)
    quarantine = {(r.shard_id, r.sequence_number): r.reason for r in log_queries.corrupt_record_quarantine(spark, scratch).collect()}
    assert quarantine == {(s, q): reason for s, q, reason in model.rejected}
    accepted = {r.order_id for r in log_queries.conform_fact_orders(spark, scratch).collect()}
    assert accepted == {1, 2, 3, 8, 11, 38, 9223372036854775807}


def test_merge_and_backfill(spark, scale):
    import pyarrow.parquet as pq

    from tiffin.plans import mart_jobs

    path, model = scale
    fact = [tuple(naive_utc(v) for v in r.values()) for r in pq.read_table(f"{path}/fact_orders.parquet").select(FACT_COLUMNS).to_pylist()]
    latest = {oid: rs[-1] for oid, rs in model.by_order().items()}
    kept = {r for r in fact if r[0] not in latest}
    want = list(kept) + [fact_tuple(r) for r in latest.values()]
    assert rows(mart_jobs.merge_stream_into_fact(spark, path)) == expected(want)

    start, end = dt.datetime(2026, 11, 25), dt.datetime(2026, 11, 28)
    in_fact = {r[0] for r in fact}
    in_range = [r for r in model.accepted if start <= r["arrival_ts"] < end]
    want = [fact_tuple(r) for r in model.first_per_order(in_range) if r["order_id"] not in in_fact]
    assert rows(mart_jobs.backfill_orders(spark, path)) == expected(want)


def test_jdbc_append_is_lossless_and_skips_present_keys(spark, scale):
    from tiffin.plans import mart_jobs

    path, model = scale
    want = [fact_tuple(r) for r in model.first_per_order(model.accepted)]
    assert rows(mart_jobs.jdbc_append_orders(spark, path)) == expected(want)


def test_schema_drift_report(spark, scale):
    from tests.log_model import FIELDS, load_json

    path, model = scale
    counts = Counter()
    for r in model.records.values():
        obj = load_json(r["data"])
        if not isinstance(obj, dict):
            continue
        for name in obj:
            if name not in FIELDS:
                counts[(name, "unknown")] += 1
        for name in FIELDS:
            if name not in obj:
                counts[(name, "missing")] += 1
    want = [(name, kind, n) for (name, kind), n in counts.items()]
    assert rows(log_queries.schema_drift_report(spark, path)) == expected(want)


def test_stream_arrival_lag(spark, scale):
    path, model = scale

    def percentile(values, p):
        pos = p * (len(values) - 1)
        lo = int(pos)
        hi = min(lo + 1, len(values) - 1)
        return values[lo] + (values[hi] - values[lo]) * (pos - lo)

    hours = {}
    for r in model.accepted:
        if r["order_date"] is not None:
            hour = r["arrival_ts"].replace(minute=0, second=0, microsecond=0)
            hours.setdefault(hour, []).append((r["arrival_ts"] - r["order_date"]).total_seconds())
    want = []
    for hour, lags in hours.items():
        lags.sort()
        late = sum(1 for x in lags if x > 600) / len(lags)
        want.append((hour, len(lags), percentile(lags, 0.5), percentile(lags, 0.95), late))
    got = log_queries.stream_arrival_lag(spark, path).collect()
    assert rows_close(got, want)


def rows_close(got, want) -> bool:
    by_key = {r[0]: r for r in want}
    assert {naive_utc(r[0]) for r in got} == set(by_key)
    for r in got:
        w = by_key[naive_utc(r[0])]
        assert r[1] == w[1]
        for a, b in zip(r[2:], w[2:]):
            assert abs(a - b) <= 1e-6 * max(1.0, abs(b)), (r, w)
    return True
