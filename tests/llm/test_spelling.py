"""Spelling variants against a search over all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from tiffin.llm import spelling


def near(a: str, b: str) -> bool:
    """One letter replaced, inserted or deleted."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(texts, least_letters=5, least_count=3):
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    words = {w: n for w, n in counts.items() if n >= least_count and len(w) >= least_letters}
    links = {w: [v for v in words if near(w, v)] for w in words}
    forms = {}
    for w, others in links.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        forms[w] = best if best and words[best] >= 2 * words[w] else None
    out = {}
    for w, n in words.items():
        root = w
        while forms[root]:
            root = forms[root]
        out[w] = (forms[w], root, n, len(links[w]), words[forms[w]] if forms[w] else None)
    return out


def made_up_texts():
    """Texts invented for this test: few letters, so that many words are near each other."""
    random.seed(5)
    words = ["".join(random.choices("aeinrÉéØ", k=random.choice((4, 5, 5, 6, 7)))) for _ in range(1500)]
    texts = [" ".join(random.choices(words, [1 / (i + 1) for i in range(len(words))], k=60)) for _ in range(400)]
    return [*texts, None, "", "x" * 30_000 + " " + "x" * 29_999, "42 ... !", *["Cooking, COOKING; cooking-cookin cookn"] * 9]


@pytest.mark.parametrize("cell_words", [20_000, 40])
def test_equals_search_over_all_pairs(spark, monkeypatch, cell_words):
    monkeypatch.setattr(spelling, "CELL_WORDS", cell_words)
    texts = made_up_texts()
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int").repartition(5)
    rows = spelling.spelling_variants(docs).collect()
    assert rows[0].asDict().keys() == {"word", "form", "root", "n", "n_near", "form_n"}
    want = expected(texts)
    assert {r.word: tuple(r)[1:] for r in rows} == want and len(rows) == len(want)
    assert want["cookin"][:2] == ("cooking", "cooking") and want["cookn"][1] != "cooking"


def test_cells_cover_each_point_once_and_miss_no_near_one():
    points = np.random.default_rng(1).integers(0, 3, (3000, spelling.DIMENSIONS))
    tree, everyone = spelling.cells_of(points, 100), np.arange(len(points))
    home = np.full(len(points), -1)
    for number, at in tree.near(points, everyone, 0):
        assert (home[at] == -1).all()
        home[at] = number
    assert (home >= 0).all() and np.bincount(home).max() <= 100
    moved = points.copy()
    moved[:, 3] += 1
    reached = {(n, i) for n, at in tree.near(moved, everyone, 1) for i in at}
    assert all((n, i) in reached for i, n in enumerate(home))


def test_empty_table(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
