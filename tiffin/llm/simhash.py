"""Near duplicates by SimHash, with a segment-popcount embedding to find close fingerprints.

A 64-bit fingerprint is mapped to the number of set bits in each of its 32
two-bit segments.  The Manhattan distance of two such vectors is never above
the Hamming distance of the fingerprints, so a range join on the vectors finds
every close pair.  The join uses a grid: the segments are cut into d + 2 groups
for a distance of d, and two vectors within d agree entirely on at least two
groups.  Each pair of groups with its counts is a cell; pairs inside a cell are
filtered by Manhattan distance and then verified on the fingerprints.

Equal fingerprints are collapsed first.  A cell is compared in blocks, each
pair of blocks in a task of its own, and hands on a spanning forest of its
links instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.llm.groups import with_group_totals
from tiffin.llm.text import text_or_empty
from tiffin.operators.components import connected_components
from tiffin.session import stored

SEGMENTS = 32
LOW_BITS = 0x5555555555555555
#: Fingerprints of one cell that are compared at a time.
BLOCK = 2048
#: Shingles whose bits are counted at a time.
SHINGLES = 1 << 16


def fingerprint(text: str, shingle_words: int) -> int:
    """The SimHash of a text's word shingles, A-Z lower-cased, repeats included; 0 without any word."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(starts), SHINGLES):
        part = [digest(joined[a:b], 42) for a, b in zip(starts[at : at + SHINGLES], ends[at : at + SHINGLES])]
        bits = np.unpackbits(np.array(part, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint), the 64 bits as a signed long; a null text counts as empty."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.columns
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([ids, pa.array(prints)], ["doc_id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_or_empty(text_col).alias("text"))
    return rows.mapInArrow(hashed, "doc_id long, fingerprint long")


def segment_counts(print_: Column) -> Column:
    """The 32 bit counts in one long: 0, 1 and 2 as 00, 01 and 11, so that distances are bit differences."""
    either = print_.bitwiseOR(F.shiftrightunsigned(print_, 1)).bitwiseAND(F.lit(LOW_BITS))
    both = print_.bitwiseAND(F.shiftrightunsigned(print_, 1)).bitwiseAND(F.lit(LOW_BITS))
    return either.bitwiseOR(F.shiftleft(both, 1))


def grid_cells(counts: Column, max_bits: int) -> Column:
    """The cells of a vector: one hash for each pair of segment groups and the counts in them."""
    edges = [round(i * SEGMENTS / (max_bits + 2)) for i in range(max_bits + 3)]
    groups = [sum(3 << (2 * s) for s in range(a, b)) for a, b in zip(edges, edges[1:])]
    masks = [(a | b) - (1 << 64) * ((a | b) >> 63) for a, b in combinations(groups, 2)]
    return F.array(*[F.xxhash64(F.lit(i), counts.bitwiseAND(F.lit(m))) for i, m in enumerate(masks)])


def _unite(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked rows the same, least label."""
    while True:
        la, lb = labels[a], labels[b]
        apart = la != lb
        if not apart.any():
            return
        a, b, la, lb = a[apart], b[apart], la[apart], lb[apart]
        np.minimum.at(labels, np.maximum(la, lb), np.minimum(la, lb))
        while (further := labels[labels]).tobytes() != labels.tobytes():
            labels[:] = further


def _forest(group: np.ndarray, prints: np.ndarray, counts: np.ndarray, max_bits: int) -> np.ndarray:
    """For rows sorted by group, the first row of each one's linked set within its group."""
    labels, left, step = np.arange(len(group)), np.arange(len(group)), 0
    while len(left):
        step += 1
        left = left[left < len(group) - step]
        left = left[group[left] == group[left + step]]
        near = left[np.bitwise_count(counts[left] ^ counts[left + step]) <= max_bits]
        near = near[np.bitwise_count(prints[near] ^ prints[near + step]) <= max_bits]
        if len(near):
            _unite(labels, near, near + step)
    return labels


def close_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """(src, dst) links that connect all nodes whose fingerprints differ in at most ``max_bits`` bits.

    ``prints`` has one row per distinct ``fingerprint`` with its ``node``.
    Two nodes are connected by the links exactly when a chain of such pairs
    joins them.
    """
    counts = prints.withColumn("counts", segment_counts(F.col("fingerprint")))
    cells = counts.select("node", "fingerprint", "counts", F.explode(grid_cells(F.col("counts"), max_bits)).alias("cell"))
    shared = with_group_totals(cells, ["cell"], "node", {"rows": (F.lit(1), "sum")}).where("rows > 1")
    blocks = shared.withColumn("blocks", F.ceil(F.col("rows") / BLOCK).cast("int")).withColumn(
        "block", F.pmod(F.xxhash64("fingerprint", "node"), F.col("blocks")).cast("int")
    )
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    keys = ["cell", "low", "high"]
    tasks = (
        blocks.select("node", "fingerprint", "counts", "cell", "block", other)
        .select("cell", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "node", "fingerprint", "counts")
        .repartition(*keys)
        .sortWithinPartitions(*keys)
    )

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(rows: list[np.ndarray]) -> pa.RecordBatch:
            cell, low, high, node, fingerprint, count = rows
            new = np.concatenate(([False], (np.diff(cell) != 0) | (np.diff(low) != 0) | (np.diff(high) != 0)))
            labels = _forest(np.cumsum(new), fingerprint.view(np.uint64), count.view(np.uint64), max_bits)
            at = np.flatnonzero(labels != np.arange(len(labels)))
            return pa.RecordBatch.from_arrays([pa.array(node[at]), pa.array(node[labels[at]])], ["src", "dst"])

        held: list[np.ndarray] | None = None  # the last group may go on in the next batch
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            rows = [np.concatenate(x) for x in zip(held, rows)] if held else rows
            last = (rows[0] == rows[0][-1]) & (rows[1] == rows[1][-1]) & (rows[2] == rows[2][-1])
            start = len(last) - int(np.argmin(last[::-1])) if not last.all() else 0
            held = [x[start:].copy() for x in rows]
            if start:
                yield links([x[:start] for x in rows])
        if held:
            yield links(held)

    return tasks.mapInArrow(linked, "src long, dst long").distinct()


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Each document's id, its ``fingerprint`` (signed long) and ``component_id``.

    Documents are linked when their fingerprints differ in at most
    ``max_bits`` bits; the component's id is the smallest id reachable over
    such links, the document's own if it has none.  Texts without a word,
    null ones among them, have the fingerprint 0 and are linked like any
    other.  Other columns of ``docs`` are ignored.  An empty table gives an
    empty result.
    """
    prints = stored(fingerprints(docs, shingle_words, id_col, text_col), "simhash-prints")
    nodes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "simhash-nodes")
    labels = connected_components(close_links(nodes, max_bits))
    named = nodes.join(labels, "node", "left").select("fingerprint", F.coalesce("label", "node").alias("component_id"))
    # Written out, so that a fingerprint shared by many documents can be split in the join.
    return prints.join(stored(named, "simhash-components"), "fingerprint").select("doc_id", "fingerprint", "component_id")
