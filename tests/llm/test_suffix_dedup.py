"""Removed bytes against a brute-force count of every window."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from tiffin.llm import suffix_dedup


def plain(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        covered = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                covered[i : i + length] = b"\1" * length
        kept = bytes(b for b, c in zip(d, covered) if not c)
        runs = sum(1 for i, c in enumerate(covered) if c and (i == 0 or not covered[i - 1]))
        out.append((len(d), sum(covered), runs, hashlib.sha256(kept).hexdigest()))
    return out


@pytest.mark.parametrize(("crowd", "piece"), [(1000, 1 << 22), (2, 150)])
def test_repeats_match_brute_force(spark, monkeypatch, crowd, piece):
    monkeypatch.setattr(suffix_dedup, "CROWD", crowd)
    monkeypatch.setattr(suffix_dedup, "PIECE", piece)
    rng = random.Random(12)

    def prose(n):
        return "".join(rng.choice(["a", "b", "e ", "é", "\n", "th"]) for _ in range(n))

    passages = [prose(rng.randrange(50, 400)) for _ in range(12)]
    texts = [None, "", "x", "x" * 100, "y" * 101, "z" * 700, "abc" * 300, passages[0], passages[0]]
    for _ in range(150):
        parts = [prose(rng.randrange(150)) for _ in range(3)]
        for _ in range(rng.randrange(3)):
            passage = rng.choice(passages)
            a, b = sorted((rng.randrange(len(passage)), rng.randrange(len(passage))))
            parts.insert(rng.randrange(len(parts)), passage if rng.random() < 0.6 else passage[a:b])
        texts.append("".join(parts))
    texts += [texts[20]] * 30 + ["tail" + texts[21]] * 2
    docs = spark.createDataFrame([(t, i, 0, "k") for i, t in enumerate(texts)], "text string, doc_id long, first int, anchor string")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in suffix_dedup.remove_repeats(docs, 100).collect()}
    assert [got[i] for i in range(len(texts))] == plain(texts, 100)
    assert suffix_dedup.remove_repeats(docs.limit(0)).count() == 0


def test_anchor_shared_by_texts_without_a_repeat(spark):
    shared = "".join(random.Random(1).choice("abcdefgh") for _ in range(95))
    texts = ["k" + "0123456789" + shared + "A" * 9, "m" + "9876543210" + shared + "B" * 9]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in suffix_dedup.remove_repeats(docs, 100).collect()}
    assert [got[i] for i in range(2)] == plain(texts, 100) and got[0][1] == 0
