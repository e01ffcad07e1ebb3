"""Duplicate contacts and identity clusters agree with a plain-Python answer."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from tiffin.operators import identity as I


def email_key(s):
    s = None if s is None else s.strip().lower()
    return s or None


def phone_key(s):
    if s is None:
        return None
    digits = re.sub(r"[^0-9]", "", re.sub(r"[xX].*$", "", s)).lstrip("0")
    if len(digits) == 11 and digits.startswith("1"):
        digits = digits[1:]
    return digits if len(digits) >= 7 else None


def expected(rows):
    groups = defaultdict(set)
    for cid, email, phone in rows:
        for kind, key in (("email", email_key(email)), ("phone", phone_key(phone))):
            if key:
                groups[(kind, key)].add(cid)
    pairs = defaultdict(set)
    for (kind, _), ids in groups.items():
        ids = sorted(ids)
        for i, a in enumerate(ids):
            for b in ids[i + 1:]:
                pairs[(a, b)].add(kind)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comps = defaultdict(list)
    for x in parent:
        comps[find(x)].append(x)
    match = Counter((a, b, "both" if len(k) == 2 else next(iter(k))) for (a, b), k in pairs.items())
    clusters = Counter((x, min(m), len(m)) for m in comps.values() if len(m) >= 2 for x in m)
    return match, clusters


def customers(spark):
    # Made-up contacts: one email shared by a large group, chains linked through phones,
    # extensions, country prefixes, short numbers and blanks.
    rows = [(i, "Shared@Example.com " if i % 2 else "shared@example.com", None) for i in range(1, 121)]
    rows += [
        (200, "a@x.io", "555-123-4567"),
        (201, "b@x.io", "1 (555) 123-4567 x12"),
        (202, "b@x.io", "0555 765 4321"),
        (203, "c@x.io", "555-765-4321"),
        (204, "", "123"),
        (205, None, "123"),
        (206, "d@x.io", None),
        (207, "  ", "12345678901"),
        (208, "e@x.io", "2345678901"),
    ]
    return rows, spark.createDataFrame(rows, "customer_id bigint, customer_email string, customer_phone string")


def test_pairs_and_clusters(spark):
    rows, df = customers(spark)
    match, clusters = expected(rows)
    got = Counter(tuple(r) for r in I.duplicate_contacts(df).collect())
    assert got == match
    sliced = Counter(tuple(r) for r in I.duplicate_contacts(df, slice_rows=7).collect())
    assert sliced == match
    assert Counter(tuple(r) for r in I.identity_clusters(df).collect()) == clusters
