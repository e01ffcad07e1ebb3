"""Shards keep groups together and stay even; edited benchmark items are found, clean texts aren't."""

from __future__ import annotations

import heapq
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tiffin.llm.decontaminate import ItemSearch, best_edit_distances, corpus_pair_counts, find_benchmark_items, pair_counts
from tiffin.llm.sharding import balanced_shards, deal


@pytest.mark.parametrize("seed", range(20))
def test_deal_equals_one_by_one_scheduling(seed):
    rng = random.Random(seed)
    loads = [float(rng.randrange(1000)) for _ in range(rng.randrange(1, 30))]
    groups, size = rng.choice([0, 1, 5, 40, 5000]), rng.choice([1, 7, 300])
    heap = [(load, i) for i, load in enumerate(loads)]
    heapq.heapify(heap)
    for _ in range(groups):
        load, i = heap[0]
        heapq.heapreplace(heap, (load + size, i))
    want, taken = sorted(x for x, _ in heap), deal(loads, groups, size)
    assert sum(taken) == groups
    assert sorted(loads) == pytest.approx(want)


def test_shards(spark):
    rng = random.Random(8)
    texts = [None, "", "é", "x" * 90_000] + ["copy " * 50] * 300
    texts += ["".join(rng.choice("abc ") for _ in range(int(rng.paretovariate(1.0) * 30) % 8000)) for _ in range(3000)]
    rows = [(t, i, 5, "s") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "text string, doc_id long, size int, shard string")
    got = balanced_shards(docs, 24).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(texts)))
    where, loads, slots = defaultdict(set), Counter(), defaultdict(list)
    for r in got:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 8, zlib.crc32(data))
        where[data].add(r.shard)
        loads[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert all(len(s) == 1 for s in where.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    alone = where[b"x" * 90_000] | where[b"copy " * 50]  # each larger than the mean shard
    rest = [loads[s] for s in range(24) if s not in alone]
    assert len(alone) == 2
    assert max(rest) - min(rest) < 0.02 * max(rest)
    assert balanced_shards(docs.limit(0), 24).count() == 0


def plain_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(pattern, 1):
        last, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (a != b)))
    return min(row)


@pytest.mark.parametrize("longest", [64, 128, 192])
def test_edit_distance(longest):
    rng = random.Random(9)
    patterns = [bytes(rng.choice(b"abc") for _ in range(rng.randrange(longest - 63, longest + 1))) for _ in range(100)]
    texts = [bytes(rng.choice(b"abc") for _ in range(rng.randrange(240))) for _ in range(100)]
    columns = np.array([[*text, *[256] * (240 - len(text))] for text in texts]).T
    got = best_edit_distances(patterns, np.arange(100), columns)
    assert got.tolist() == [plain_distance(p, t) for p, t in zip(patterns, texts)]


def test_edited_items_are_found(spark):
    rng = random.Random(10)
    vocabulary = ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randrange(2, 9))) for _ in range(800)]

    def prose(n):
        return [rng.choice(vocabulary) for _ in range(n)]

    items = [prose(rng.randrange(12, 60)) for _ in range(40)] + [["two", "words"]]
    texts, want = [None, "", " \n"], set()
    for i in range(400):
        words = prose(rng.randrange(300))
        if i % 4 == 0:
            item = rng.randrange(40)
            edited = [rng.choice([w, w, w, w.upper() + "  "]) for w in items[item]]
            for _ in range(len(edited) // 12):
                edited[rng.randrange(len(edited))] = rng.choice(["", "zq"])
            at = rng.randrange(len(words) + 1)
            words[at:at] = edited
            want.add((len(texts), item))
        texts.append(" ".join(words))
    texts.append("Here are TWO\twords")
    want.add((len(texts) - 1, 40))
    docs = spark.createDataFrame([(t, i, 1) for i, t in enumerate(texts)], "text string, doc_id long, item_id int")
    table = [(i, " ".join(words), 0) for i, words in enumerate(items)] + [(98, None, 0), (99, "", 0)]
    benchmark = spark.createDataFrame(table, "item_id long, text string, doc_id int")
    got = find_benchmark_items(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == want
    assert all(r.similarity >= 0.8 for r in got)
    assert find_benchmark_items(docs.limit(0), benchmark).count() == 0
    assert find_benchmark_items(docs, benchmark.limit(0)).count() == 0


def test_evenly_edited_items_are_found(spark):
    """Neither a few edits that break up every run of four words, nor all allowed ones, hide an item."""
    rng = random.Random(12)
    vocabulary = ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randrange(3, 9))) for _ in range(800)]

    def prose(n):
        return " ".join(rng.choice(vocabulary) for _ in range(n))

    items = [prose(15 + i % 30) for i in range(100)]
    texts = []
    for item in items:
        words = item.split()
        for i in range(3, len(words), 4):
            words[i] = "z" + words[i][1:]
        most = list(item)
        for i in range(len(item) // 5):
            most[5 * i + 2] = rng.choice("abcdefghijklmnopqrstuvwxyz")
        texts += [f"{prose(rng.randrange(80))} {edited} {prose(rng.randrange(80))}" for edited in (" ".join(words), "".join(most))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {(r.doc_id, r.item_id) for r in find_benchmark_items(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()}
    assert got <= {(i, i // 2) for i in range(200)}
    assert sum((i, i // 2) in got for i in range(0, 200, 2)) == 100
    assert sum((i, i // 2) in got for i in range(1, 200, 2)) >= 97


def test_ordinary_text_is_learned_from_every_text_as_a_whole(spark):
    rng = random.Random(13)
    texts = ["".join(rng.choice("abcdefgh ") for _ in range(rng.randrange(200))).strip() for _ in range(5000)]
    texts += [None, "", "x", " ".join(["word"] * 2000) + " end"]
    docs = spark.createDataFrame([(t or "",) for t in texts], "text string").repartition(7)
    pairs, total = corpus_pair_counts(docs)
    assert total == sum(len(" ".join((t or "").split())) for t in texts)
    want, _ = pair_counts(t or "" for t in texts)
    assert np.array_equal(pairs, want)
    # One more text at the end, or the last word of a long one, counts like any other.
    assert not np.array_equal(pair_counts([*(t or "" for t in texts[:-1]), texts[-1][:-3] + "and"])[0], want)
    assert corpus_pair_counts(docs.limit(0))[1] == 0


def test_an_item_is_judged_alike_whatever_else_is_searched():
    rng = random.Random(14)
    texts = ["".join(rng.choice("abcdefgh ") for _ in range(400)) for _ in range(300)]
    items = [(i, "".join(rng.choice("abcdefgh ") for _ in range(100 + 10 * i)) + ".") for i in range(20)]
    pairs, total = pair_counts(texts)
    together = ItemSearch.build(items, pairs, total, 0.8, 0.99)
    for place, (key, words) in enumerate(together.items):
        alone = ItemSearch.build([(key, words.decode())], pairs, total, 0.8, 0.99)
        assert alone.least[0] == pytest.approx(together.least[place], rel=1e-3)
