"""How the filters of a cleaning run overlap: what each removes, alone, in any order, and as a fair share.

A document is reduced to the set of filters it fails, kept as a bit mask.  The
documents per mask then give, for every coalition of filters, how many of them
it removes together: 32 numbers for five filters.  All the rest follows from
this table.  Filters that run one after the other remove the difference of two
coalitions.  A filter's fair share of all removals (its Shapley value) is the
solution of a least-squares problem over the coalitions, weighted by the Shapley
kernel, under the constraint that the shares add up to what all filters remove.
The problem is linear in the table, so it is solved once, in exact fractions.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm.groups import with_group_totals
from tiffin.llm.text import ASCII_UPPER, text_or_empty, wide_hash
from tiffin.session import stored

#: The filters in bit order: too short, repetitive, shouting, holding mark-up signs, a repeated text.
FILTERS = "ABCDE"
LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 2
SIGNS = b"#$%&*|"

AUDIT_SCHEMA = (
    "part string, filter_order string, step int, filter string, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def text_faults(data: bytes, characters: int) -> int:
    """The first four filters that a text fails, one bit each."""
    words = data.split()
    capitals = len(data) - len(data.translate(None, ASCII_UPPER.encode()))
    return (
        (len(words) < LEAST_WORDS)
        | (100 * len(set(words)) < LEAST_DISTINCT_PERCENT * len(words)) << 1
        | (100 * capitals > MOST_CAPITALS_PERCENT * characters) << 2
        | any(sign in data for sign in SIGNS) << 3
    )


def failed_filters(docs: DataFrame, part_col: str = "source", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, part, mask): the filters that every document fails, one bit each in the order of ``FILTERS``.

    A text fails the last filter when a document with a smaller id has the same
    text, whether or not another filter removes that one.  Null texts count as
    empty, null parts as the empty string.  A row without an id is never a
    repeat and makes none.  Other columns are ignored.
    """

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *kept, texts, sizes = batch.columns
            masks = [text_faults(t.as_py(), n) for t, n in zip(texts, sizes.to_pylist())]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(masks, pa.int32())], ["doc_id", "part", "h1", "h2", "mask"])

    text = text_or_empty(text_col)
    h1, h2 = wide_hash(text)
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
        h1.alias("h1"),
        h2.alias("h2"),
        text.cast("binary").alias("text"),
        F.char_length(text).alias("characters"),
    ).mapInArrow(judged, "doc_id long, part string, h1 long, h2 long, mask int")
    # Written out, so that texts are read once.
    firsts = with_group_totals(stored(rows, "judged-documents"), ["h1", "h2"], "doc_id", {"first_id": (F.col("doc_id"), "min")})
    repeated = F.coalesce(F.col("first_id") < F.col("doc_id"), F.lit(False))
    return firsts.select("doc_id", "part", F.when(repeated, F.col("mask") + 16).otherwise(F.col("mask")).alias("mask"))


def fair_share_weights(filters: int) -> np.ndarray:
    """Integers that turn the removals of all coalitions into each filter's share, summed over all orders.

    Row i holds the weights of filter i over the coalitions 0 to 2^filters - 1.
    They solve the normal equations of the kernel-weighted least squares, with
    a multiplier for the constraint that the shares add up to the last removal.
    """
    full = 2**filters - 1
    kernel = {s: Fraction(filters - 1, comb(filters, k) * k * (filters - k)) for s in range(1, full) if (k := s.bit_count())}
    rows = []
    for i in range(filters):
        left = [sum(w for s, w in kernel.items() if s >> i & s >> j & 1) for j in range(filters)]
        rows.append([*left, Fraction(1), *[kernel.get(s, Fraction(0)) * (s >> i & 1) for s in range(full + 1)]])
    rows.append([Fraction(1)] * filters + [Fraction(0)] + [Fraction(s == full) for s in range(full + 1)])
    for i in range(filters + 1):  # Gauss-Jordan elimination
        pivot = next(r for r in range(i, filters + 1) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(filters + 1):
            if r != i and rows[r][i]:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i])]
    shares = [[x * factorial(filters) for x in row[filters + 1 :]] for row in rows[:filters]]
    return np.array([[int(x) for x in row] for row in shares], np.int64)


def audit_orders(documents: DataFrame, filters: str = FILTERS) -> DataFrame:
    """Every order of the filters, step by step, for every part of a corpus.

    ``documents`` has one row per document: ``part``, ``mask`` (the filters it
    fails), ``good`` and ``toxic``.  One row per part, order and step:

    * ``kept`` and ``removed``: documents after and through this step;
    * ``redundant``: those that fail this filter but were gone before;
    * ``unique_fails``: those that fail no other filter;
    * ``good_lost``, ``toxic_lost``: the removed ones labelled so;
    * ``shapley``: what the filter removes, summed over all orders.

    An empty table gives an empty result.  A part's documents are counted per
    mask before they move, so one large part is no burden.
    """
    weights = fair_share_weights(len(filters))

    def steps(counts: pd.DataFrame) -> pd.DataFrame:
        coalitions = np.arange(2 ** len(filters))
        hit = (coalitions[:, None] & counts["mask"].to_numpy()[None, :]) != 0
        removed, good, toxic = (hit @ counts[c].to_numpy() for c in ("documents", "good", "toxic"))
        total, shares = counts["documents"].sum(), weights @ removed
        rows = []
        for order in permutations(range(len(filters))):
            before = 0
            for step, f in enumerate(order, 1):
                after = before | 1 << f
                lost = removed[after] - removed[before]
                rows.append((
                    counts["part"].iloc[0], "".join(filters[i] for i in order), step, filters[f],
                    total - removed[after], lost, removed[1 << f] - lost, removed[-1] - removed[~(1 << f)],
                    good[after] - good[before], toxic[after] - toxic[before], shares[f],
                ))
                before = after
        return pd.DataFrame(rows, columns=[field.split()[0] for field in AUDIT_SCHEMA.split(", ")])

    counts = documents.groupBy("part", "mask").agg(
        F.count(F.lit(1)).alias("documents"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )
    return counts.groupBy("part").applyInPandas(steps, AUDIT_SCHEMA)


def with_labels(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents with ``good`` and ``toxic``, false where unlabelled; of several labels one is enough."""
    known = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return documents.join(known, "doc_id", "left").na.fill(False, ["good", "toxic"])
