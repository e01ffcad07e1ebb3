"""The filter audit against filters that are really applied, one order after the other."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

from tiffin.llm import filter_audit, queries

SPACE = r"[\x20\x09-\x0D]+"


def faults(rows):
    """The letters of the filters that each document fails, by their definitions."""
    out, first = {}, {}
    for doc, text in sorted((d, t or "") for d, t in rows):
        words = [w for w in re.split(SPACE, text) if w]
        failed = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": text in first,
        }
        first.setdefault(text, doc)
        out[doc] = {f for f, bad in failed.items() if bad}
    return out


def test_audit_equals_filters_applied_in_turn(spark, data_dir):
    path = f"{data_dir}/odd"
    docs = spark.read.parquet(f"{path}/documents.parquet").collect()
    labels = {r.doc_id: r for r in spark.read.parquet(f"{path}/labels.parquet").collect()}
    failed, want = faults([(r.doc_id, r.text) for r in docs]), {}
    for part in {r.source or "" for r in docs}:
        ids = [r.doc_id for r in docs if (r.source or "") == part]
        total = Counter()
        for order in map("".join, permutations("ABCDE")):
            left = set(ids)
            for step, f in enumerate(order, 1):
                gone = {i for i in left if f in failed[i]}
                left -= gone
                total[f] += len(gone)
                want[part, order, step] = [
                    f, len(left), len(gone), sum(f in failed[i] for i in ids) - len(gone), sum(failed[i] == {f} for i in ids),
                    sum(i in labels and labels[i].quality == 1 for i in gone), sum(i in labels and labels[i].toxic == 1 for i in gone),
                ]
        for (p, order, step), row in want.items():
            if p == part:
                row.append(total[row[0]])
    rows = queries.audited_filters(spark, path).collect()
    assert {(r.part, r.filter_order, r.step): list(r)[3:] for r in rows} == want and len(rows) == len(want)


def test_shares_add_up_to_all_removals():
    for filters in (2, 3, 5):
        weights = filter_audit.fair_share_weights(filters)
        total = weights.sum(axis=0)
        assert total[0] == 0 and not total[1:-1].any() and total[-1] > 0


def test_odd_documents(spark):
    rows = [(None, None, None, 1), (2, None, "s", 1), (2, None, "s", 1), (3, "", "s", 1), (4, "A" * 50_000, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, mask int")
    found = {(r.doc_id, r.part, r.mask) for r in filter_audit.failed_filters(docs).collect()}
    assert found == {(None, "", 1), (2, "s", 1), (3, "s", 17), (4, "", 5)}
    labels = spark.createDataFrame([(4, 1, 0), (4, 1, 1)], "doc_id long, quality int, toxic int")
    audit = filter_audit.audit_orders(filter_audit.with_labels(filter_audit.failed_filters(docs), labels))
    first = audit.where("part = '' and filter_order = 'CABDE' and step = 1").first()
    assert (first.kept, first.removed, first.good_lost, first.toxic_lost) == (1, 1, 1, 1)
    assert audit.count() == 2 * 600
    assert filter_audit.audit_orders(filter_audit.with_labels(filter_audit.failed_filters(docs.limit(0)), labels)).count() == 0
