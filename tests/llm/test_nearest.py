"""Nearest neighbours against a search over all vectors."""

from __future__ import annotations

import numpy as np

from tiffin.llm import nearest, queries


def true_neighbours(rows, is_query, k=10):
    ids = np.array(sorted(rows))
    vectors = np.array([rows[i] for i in ids], float)
    out = {}
    for i in ids[[is_query(i) for i in ids]]:
        scores = np.sqrt(((vectors - np.array(rows[i], float)) ** 2).sum(1))
        order = [j for j in np.lexsort((ids, scores)) if ids[j] != i][:k]
        out[int(i)] = [(int(ids[j]), float(scores[j])) for j in order]
    return out


def usable(vector):
    return vector is not None and all(x is not None and np.isfinite(x) for x in vector) and any(vector)


def found_by_query(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def recall(found, want):
    return sum(len({v for v, _ in found[q]} & {v for v, _ in near}) for q, near in want.items()) / sum(map(len, want.values()))


def test_recall_over_whole_tables(spark, data_dir):
    for folder in ("sf0.1", "odd"):
        path = f"{data_dir}/{folder}"
        rows = {r.vec_id: r.embedding for r in spark.read.parquet(f"{path}/embeddings.parquet").collect() if usable(r.embedding)}
        want = true_neighbours(rows, lambda i: i % 100 == 0)
        result = queries.nearest_embeddings(spark, path)
        assert dict(result.dtypes) == {"query_id": "bigint", "rank": "int", "vec_id": "bigint", "score": "double"}
        found = found_by_query(result)
        assert found.keys() == want.keys() and recall(found, want) >= 0.9
        for q, near in found.items():
            assert len(near) == 10 and near == sorted(near, key=lambda x: (x[1], x[0]))
            for v, score in near:
                assert abs(score - np.linalg.norm(np.array(rows[q], float) - np.array(rows[v], float))) < 1e-12


def test_a_third_of_all_vectors_equal_and_lists_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(nearest, "LIST_ROWS", 300)
    monkeypatch.setattr(nearest, "LIST_QUERIES", 7)
    rng = np.random.default_rng(3)
    groups = rng.standard_normal((12, 24)) * 3
    vectors = groups[rng.integers(0, 12, 3000)] + rng.standard_normal((3000, 24))
    vectors[::3] = vectors[0]
    table = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, list string")
    found = found_by_query(nearest.nearest_neighbours(table, lambda i: i % 50 == 0, k=5))
    want = true_neighbours(dict(enumerate(vectors)), lambda i: i % 50 == 0, k=5)
    assert recall(found, want) >= 0.9
    assert [v for v, _ in found[0]] == [3, 6, 9, 12, 15] and [v for v, _ in found[150]] == [0, 3, 6, 9, 12]


def test_odd_vectors(spark):
    rows = [
        (0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [0.0, 0.0]), (3, [float("nan"), 1.0]), (4, None), (5, [None, 1.0]),
        (6, [1.0]), (7, []), (8, [float("inf"), 1.0]), (None, [1.0, 1.0]), (9, [1.0, 3.0]),
    ]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = found_by_query(nearest.nearest_neighbours(table, lambda i: i >= 0))
    assert found == {0: [(1, 2**0.5), (9, 3.0)], 1: [(0, 2**0.5), (9, 5**0.5)], 9: [(1, 5**0.5), (0, 3.0)]}
    for few in (table.limit(0), table.where("vec_id = 1"), table.where("vec_id = 2")):
        assert nearest.nearest_neighbours(few, lambda i: i >= 0).collect() == []


def test_tests_seldom_abandon_a_true_neighbour():
    rng = np.random.default_rng(9)
    for seen in (4, 16, 48):
        shares = rng.chisquare(seen, 200_000)
        shares /= shares + rng.chisquare(64 - seen, 200_000)
        assert 0 < (shares > nearest.share_bound(seen, 64)).mean() < 2 * nearest.ERROR
