"""Approximate nearest neighbours: probed lists, scanned a few dimensions at a time.

Every vector is put into the list of its nearest centre.  A query looks only
into the lists whose centres are nearest to it; how many are needed is measured
on sampled queries, whose true neighbours a full scan finds.

Within a list, vectors are turned by one random rotation, after which any first
few dimensions hold a fair share of a distance.  Distances are summed up in
blocks of columns.  After each block a hypothesis test asks whether the whole
distance can still be within the query's bound, given the part seen so far; if
not, the candidate is abandoned.  The bound comes from the query's own list,
which is searched first.  Survivors are measured exactly on the vectors as given.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffin.session import stored

#: Vectors that the centres are learned from, and queries that the number of lists to probe is measured on.
CENTRE_SAMPLE = 20_000
QUERY_SAMPLE = 200
#: Share of the sampled queries' true neighbours that must lie in the probed lists.
RECALL = 0.97
#: Chance that one test abandons a candidate that is within the bound.
ERROR = 0.001
#: Share of all dimensions after which candidates are tested.
TESTED = (0.25, 0.5, 0.75)
#: Vectors of a list, and queries of it, that one task compares.
LIST_ROWS = 8192
LIST_QUERIES = 4096
#: Distances that a task holds at a time.
HELD = 1 << 17

FOUND = "query_id long, vec_id long, score double"


@dataclass
class Index:
    """``rows`` (vec_id, vector, list) of all vectors, and what a search needs to know about them."""

    rows: DataFrame
    centres: np.ndarray
    rotation: np.ndarray


def matrix(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of equally long vectors as the rows of a matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(vectors), -1)


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Of all rows of ``a`` to all rows of ``b``, by one matrix product."""
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2 * a @ b.T, 0)


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(vec_id, vector): finite vectors other than zero, of the most frequent length, one per id.

    Of rows that repeat an id, the least vector counts.  Rows without an id are left out.
    """
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = table.where(finite & F.exists(vector, lambda x: x != 0) & F.col(id_col).isNotNull())
    rows = good.select(F.col(id_col).cast("long").alias("vec_id"), vector.alias("vector"))
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size("vector") == (lengths["length"] if lengths else 0)).groupBy("vec_id").agg(F.min("vector").alias("vector"))


def sampled(rows: DataFrame, id_col: str, most: int, total: int) -> pa.Table:
    """About ``most`` of ``total`` rows, chosen by a hash of their ids."""
    parts = 1 << 40
    return rows.where(F.pmod(F.xxhash64(F.lit(3), id_col), F.lit(parts)) < int(parts * min(1.0, most / max(total, 1)))).toArrow()


def learn_centres(sample: np.ndarray, lists: int, passes: int = 10) -> np.ndarray:
    """Centres of ``lists`` groups of the sample, by Lloyd's algorithm from seeded starts."""
    centres = sample[np.random.default_rng(7).permutation(len(sample))[:lists]]
    for _ in range(passes):
        nearest = squared_distances(sample, centres).argmin(1)
        counts = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def build_index(table: DataFrame, id_col: str = "vec_id", vector_col: str = "vector") -> Index | None:
    """Every usable vector in the list of its nearest centre; None if there is none.

    Centres come from a sample of about ``CENTRE_SAMPLE`` vectors.  Their number
    grows with the square root of the table, so that lists and the number of
    them stay in balance.
    """
    rows = stored(usable_vectors(table, id_col, vector_col), "vectors")
    total = rows.count()
    if not total:
        return None
    sample = sampled(rows, "vec_id", CENTRE_SAMPLE, total)
    centres = learn_centres(matrix(sample.column("vector")), max(1, round(total**0.5 / 4)))

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = matrix(batch.column(1))
                step = max(1, HELD // len(centres))
                at = [squared_distances(vectors[i : i + step], centres).argmin(1) for i in range(0, len(vectors), step)]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(at), pa.int32())], ["vec_id", "vector", "list"])

    indexed = stored(rows.mapInArrow(listed, "vec_id long, vector array<double>, list int"), "vector-lists")
    rotation, _ = np.linalg.qr(np.random.default_rng(11).standard_normal((centres.shape[1], centres.shape[1])))
    return Index(indexed, centres, rotation)


def share_bound(seen: int, dimensions: int) -> float:
    """The share of a squared distance that ``seen`` rotated dimensions exceed with a chance of only ``ERROR``.

    After a random rotation this share follows a beta distribution.
    """
    x = np.linspace(0, 1, 20_001)[1:-1]
    density = (seen / 2 - 1) * np.log(x) + ((dimensions - seen) / 2 - 1) * np.log1p(-x)
    mass = np.cumsum(np.exp(density - density.max()))
    return float(x[np.searchsorted(mass, (1 - ERROR) * mass[-1])])


def nearest_in_list(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, bounds: np.ndarray, rotation: np.ndarray, k: int):
    """(query, vector, distance) of each query's ``k`` nearest vectors within its bound; ties go to smaller ids."""
    dimensions = rotation.shape[0]
    stops = sorted({round(share * dimensions) for share in TESTED} - {0, dimensions})
    turned, asked = vectors @ rotation, queries @ rotation
    rounding = 1e-12 * max((vectors**2).sum(1).max(), (queries**2).sum(1).max())
    limits = bounds**2
    start = stops[0] if stops else dimensions
    partial = squared_distances(asked[:, :start], turned[:, :start])
    within = partial <= limits[:, None] * (share_bound(start, dimensions) if stops else 1) + rounding
    q, v = np.nonzero(within & (query_ids[:, None] != ids[None, :]))
    partial = partial[q, v]
    for stop in [*stops[1:], dimensions] if stops else []:
        partial = partial + ((asked[q, start:stop] - turned[v, start:stop]) ** 2).sum(1)
        keep = partial <= limits[q] * (share_bound(stop, dimensions) if stop < dimensions else 1) + rounding
        q, v, partial, start = q[keep], v[keep], partial[keep], stop
    scores = np.sqrt(((queries[q] - vectors[v]) ** 2).sum(1))
    order = np.lexsort((ids[v], scores, q))
    q, v, scores = q[order], v[order], scores[order]
    rank = np.arange(len(q)) - np.searchsorted(q, q)
    return query_ids[q[rank < k]], ids[v[rank < k]], scores[rank < k]


def search_lists(index: Index, asked: DataFrame, k: int) -> DataFrame:
    """Up to ``k`` neighbours of each row of ``asked`` (query_id, query, bound, list) from its list.

    A long list, or one that many queries probe, is cut into blocks of both;
    each pair of blocks is compared in a task of its own.
    """
    rotation, asked = index.rotation, stored(asked, "probed-lists")

    def blocks(rows: DataFrame, most: int, name: str) -> DataFrame:
        return rows.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / most).cast("int").alias(name))

    def own(id_col: str, count: str) -> Column:
        return F.pmod(F.xxhash64(id_col), F.col(count)).cast("int")

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    # One row per probed list.
    sizes = F.broadcast(stored(blocks(index.rows, LIST_ROWS, "vector_blocks").join(blocks(asked, LIST_QUERIES, "query_blocks"), "list"), "list-blocks"))
    left = index.rows.join(sizes, "list").select(
        "list", "vec_id", "vector", own("vec_id", "vector_blocks").alias("vector_block"), every("query_blocks").alias("query_block")
    )
    right = asked.join(sizes, "list").select(
        "list", "query_id", "query", "bound", every("vector_blocks").alias("vector_block"), own("query_id", "query_blocks").alias("query_block")
    )
    keys = ["list", "vector_block", "query_block"]

    def compared(some: pa.Table, seeking: pa.Table) -> pa.Table:
        found = []
        if some.num_rows and seeking.num_rows:
            members, ids = matrix(some.column("vector")), some.column("vec_id").to_numpy()
            wanted, query_ids = matrix(seeking.column("query")), seeking.column("query_id").to_numpy()
            bounds, step = seeking.column("bound").to_numpy(), max(1, HELD // len(ids))
            for at in range(0, len(query_ids), step):
                part = slice(at, at + step)
                found.append(nearest_in_list(members, ids, wanted[part], query_ids[part], bounds[part], rotation, k))
        columns = [np.concatenate([f[i] for f in found]) if found else np.zeros(0) for i in range(3)]
        return pa.table([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.float64())], ["query_id", "vec_id", "score"])

    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(compared, FOUND)


def nearest_rows(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest of each query's finds, with their ``rank`` from 1."""
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def lists_to_probe(index: Index, queries: DataFrame, total: int, k: int) -> int:
    """How many lists hold ``RECALL`` of the true neighbours of about ``QUERY_SAMPLE`` queries, found by a full scan."""
    drawn = sampled(queries, "query_id", QUERY_SAMPLE, total)
    if not drawn.num_rows:
        return len(index.centres)
    asked, query_ids = matrix(drawn.column("query")), drawn.column("query_id").to_numpy()

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)]
        for batch in batches:
            ids, vectors, lists = batch.column(0).to_numpy(), matrix(batch.column(1)), batch.column(2).to_numpy()
            step = max(k, HELD // len(asked))
            for at in range(0, batch.num_rows, step):
                apart = squared_distances(asked, vectors[at : at + step])
                apart[query_ids[:, None] == ids[None, at : at + step]] = np.inf
                near = np.argsort(apart, axis=1)[:, :k]
                q, v = np.repeat(np.arange(len(asked)), near.shape[1]), near.ravel()
                best = [np.concatenate(x) for x in zip(best, (q, ids[at + v], apart[q, v], lists[at + v]))]
                order = np.lexsort((best[1], best[2], best[0]))
                best = [x[order] for x in best]
                keep = (np.arange(len(order)) - np.searchsorted(best[0], best[0]) < k) & np.isfinite(best[2])
                best = [x[keep] for x in best]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in best], ["query_id", "vec_id", "score", "list"])

    # Here query_id is the query's place in the sample.
    scan = index.rows.select("vec_id", "vector", "list").mapInArrow(scanned, f"{FOUND}, list long")
    found = nearest_rows(scan, k).select("query_id", "list").toArrow()
    if not found.num_rows:
        return 1
    ranks = squared_distances(asked, index.centres).argsort(1).argsort(1)
    needed = np.sort(ranks[found.column(0).to_numpy(), found.column(1).to_numpy()])
    return int(needed[int(np.ceil(RECALL * len(needed))) - 1]) + 1


def nearest_neighbours(table: DataFrame, is_query: Callable[[Column], Column], k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest found of every row for which ``is_query(id)`` holds.

    All other rows of the table are candidates.  ``score`` is the Euclidean
    distance in double precision, on the vectors as given; ties go to smaller
    ids.  With fewer than ``k`` candidates, all are returned.  Vectors that are
    null or zero, hold nulls or values that aren't finite, or differ in length
    from most of the table take no part.  Of rows that repeat an id, one counts.
    Other columns are ignored.  An empty table gives an empty result.
    """
    index = build_index(table, id_col, vector_col)
    if index is None:
        return table.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    queries = index.rows.where(is_query(F.col("vec_id"))).select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"))
    probes = lists_to_probe(index, queries, queries.count(), k)
    centres = index.centres

    def probed(first: int, last: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    lists = squared_distances(matrix(batch.column(1)), centres).argsort(1)[:, first:last].astype(np.int32)
                    at = pa.array(np.repeat(np.arange(batch.num_rows), lists.shape[1]))
                    yield pa.RecordBatch.from_arrays([*[c.take(at) for c in batch.columns], pa.array(lists.ravel())], ["query_id", "query", "bound", "list"])

        return route

    schema = "query_id long, query array<double>, bound double, list int"
    unbounded = queries.withColumn("bound", F.lit(float("inf")))
    own = stored(search_lists(index, unbounded.mapInArrow(probed(0, 1), schema), k), "neighbours")
    last = nearest_rows(own, k).where(F.col("rank") == k).select("query_id", F.col("score").alias("bound"))
    bounded = queries.join(last, "query_id", "left").na.fill(float("inf"), ["bound"]).select("query_id", "query", "bound")
    rest = [search_lists(index, bounded.mapInArrow(probed(1, probes), schema), k)] if probes > 1 else []
    return nearest_rows(reduce(DataFrame.unionByName, rest, own), k).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
