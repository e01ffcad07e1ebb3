"""A plain-Python model of the order log rules, for checking the Spark queries.

It reads the stored log with pyarrow and applies the rules record by record:
strict JSON, case-sensitive names, 64-bit ids, 32-bit delivery times, amounts
rounded half-up to cents within decimal(8,2), ISO-8601 order times (zoneless
read as UTC), statuses of at most 50 characters, copies of a record counted
once, and the ingest's day-by-day watermark.  It is slow and simple on purpose.
"""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

FIELDS = {
    "OrderID": ("order_id", "id"),
    "CustomerID": ("customer_id", "id"),
    "RiderID": ("rider_id", "id"),
    "RestaurantID": ("restaurant_id", "id"),
    "OrderDate": ("order_date", "time"),
    "DeliveryTime": ("delivery_time", "int"),
    "OrderValue": ("order_value", "money"),
    "DeliveryFee": ("delivery_fee", "money"),
    "TipAmount": ("tip_amount", "money"),
    "OrderStatus": ("order_status", "text"),
}
FACT_COLUMNS = [
    "order_id", "customer_id", "restaurant_id", "rider_id", "order_date",
    "delivery_time", "order_value", "delivery_fee", "tip_amount", "order_status",
]


class Unfit(Exception):
    pass


def _reject_constant(_):
    raise Unfit()


def naive_utc(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def convert(kind: str, v):
    if kind in ("id", "int"):
        if isinstance(v, bool) or not isinstance(v, int):
            raise Unfit()
        limit = 2**63 if kind == "id" else 2**31
        if not -limit <= v < limit:
            raise Unfit()
        return v
    if kind == "money":
        if isinstance(v, bool) or not isinstance(v, (int, Decimal)):
            raise Unfit()
        d = Decimal(v).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        if abs(d) >= Decimal("1000000"):
            raise Unfit()
        return d
    if kind == "time":
        if not isinstance(v, str):
            raise Unfit()
        try:
            t = dt.datetime.fromisoformat(v)
        except ValueError:
            raise Unfit() from None
        return naive_utc(t)
    if not isinstance(v, str):
        raise Unfit()
    return v


def load_json(data: bytes):
    text = bytes(data).decode("utf-8", errors="replace")
    try:
        return json.loads(text, parse_float=Decimal, parse_constant=_reject_constant)
    except (ValueError, Unfit):
        return None


def parse_fields(data: bytes) -> tuple[dict, bool]:
    """(fields by fact column name, malformed) as the permissive parse gives them."""
    obj = load_json(data)
    row = {col: None for col, _ in FIELDS.values()}
    if not isinstance(obj, dict):
        return row, True
    malformed = False
    for name, (col, kind) in FIELDS.items():
        v = obj.get(name)
        if v is None:
            continue
        try:
            row[col] = convert(kind, v)
        except Unfit:
            malformed = True
    return row, malformed


def classify(data: bytes) -> tuple[dict | None, str | None]:
    """(typed order, None) for an accepted record, else (None, first reason)."""
    obj = load_json(data)
    if not isinstance(obj, dict):
        return None, "not_json"
    if obj.get("OrderID") is None:
        return None, "no_order_id"
    row, malformed = parse_fields(data)
    if malformed:
        return None, "bad_value"
    if row["order_status"] is not None and len(row["order_status"]) > 50:
        return None, "too_long"
    return row, None


class LogModel:
    def __init__(self, tables_dir: str):
        rows = pq.read_table(f"{tables_dir}/order_log.parquet").to_pylist()
        self.records = {}
        for r in rows:
            r["arrival_ts"] = naive_utc(r["arrival_ts"])
            self.records.setdefault((r["shard_id"], r["sequence_number"]), r)
        self.days = sorted({r["arrival_ts"].date() for r in rows})
        self.accepted, self.rejected = [], []
        for (shard, seq), r in self.records.items():
            order, reason = classify(r["data"])
            if order is None:
                self.rejected.append((shard, seq, reason))
            else:
                self.accepted.append({"shard_id": shard, "sequence_number": seq, "arrival_ts": r["arrival_ts"], **order})
        self.accepted.sort(key=lambda r: (r["arrival_ts"], r["shard_id"], r["sequence_number"]))

    def batch_of(self, r) -> int:
        return self.days.index(r["arrival_ts"].date())

    def watermarks(self) -> dict[int, dt.datetime]:
        """Watermark per daily batch: greatest order time of batches two or more earlier, ms, less 10 minutes."""
        greatest: dict[int, dt.datetime] = {}
        for r in self.accepted:
            if r["order_date"] is not None:
                b = self.batch_of(r)
                greatest[b] = max(greatest.get(b, r["order_date"]), r["order_date"])
        out = {}
        for b in range(len(self.days)):
            prior = [t for k, t in greatest.items() if k <= b - 2]
            if prior:
                m = max(prior)
                out[b] = m.replace(microsecond=m.microsecond // 1000 * 1000) - dt.timedelta(minutes=10)
        return out

    def is_late(self, r, marks) -> bool:
        wm = marks.get(self.batch_of(r))
        return wm is not None and r["order_date"] is not None and r["order_date"] <= wm

    def first_per_order(self, records) -> list[dict]:
        first: dict = {}
        for r in records:
            first.setdefault(r["order_id"], r)
        return list(first.values())

    def ingested(self) -> list[dict]:
        marks = self.watermarks()
        return self.first_per_order(r for r in self.accepted if not self.is_late(r, marks))

    def by_order(self) -> dict[int, list[dict]]:
        groups = defaultdict(list)
        for r in self.accepted:
            groups[r["order_id"]].append(r)
        return groups


def status_key(s):
    return None if s is None else s.strip().lower()


def fact_tuple(r: dict) -> tuple:
    return tuple(r[c] for c in FACT_COLUMNS)
