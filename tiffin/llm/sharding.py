"""Shards of near-equal bytes by longest-processing-time scheduling.

Documents with equal texts stay together as one group.  Groups go from the
largest to the smallest, each to the shard with the least bytes so far, held in
a heap.  Groups whose sizes agree to about 0.4 % form a size class and are
interchangeable, so the heap works on a histogram of a few thousand classes,
however many groups there are; the cluster then deals each class out by rank.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm.text import text_or_empty, wide_hash
from tiffin.operators.numbering import numbered
from tiffin.session import stored

#: Bytes that a document takes besides its text.
HEADER_BYTES = 8


def deal(loads: list[float], groups: int, size: float) -> list[int]:
    """How many of ``groups`` equally large groups each shard gets; adds them to ``loads``.

    The result is that of giving one group at a time to the least-loaded shard.
    Shards are first filled up to a common level, so the heap only sees the
    last few groups.
    """
    taken = [0] * len(loads)
    level = 0.0
    for filled, load in enumerate(ordered := sorted(loads), 1):
        level = (sum(ordered[:filled]) + groups * size) / filled
        if filled == len(loads) or level <= ordered[filled]:
            break
    for shard, load in enumerate(loads):
        taken[shard] = max(0, int((level - load) / size) - 1)
    heap = [(load + taken[shard] * size, shard) for shard, load in enumerate(loads)]
    heapq.heapify(heap)
    for _ in range(groups - sum(taken)):
        load, shard = heap[0]
        heapq.heapreplace(heap, (load + size, shard))
        taken[shard] += 1
    loads[:] = [load + n * size for load, n in zip(loads, taken)]
    return taken


def balanced_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's id, ``size``, ``text_crc32``, ``shard`` and ``slot`` (gapless from 0 in its shard).

    ``size`` is the text's UTF-8 bytes plus ``HEADER_BYTES``.  A null text has
    no bytes and counts as equal to an empty one.  Repeated ids are kept as
    they are.  A group larger than the mean shard has one to itself if that
    keeps the others even.  Other columns of ``docs`` are ignored.  An empty
    table gives an empty result.
    """
    text = text_or_empty(text_col)
    h1, h2 = wide_hash(text)
    rows = stored(
        docs.select(
            F.col(id_col).alias("doc_id"), (F.octet_length(text) + HEADER_BYTES).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"), h1.alias("h1"), h2.alias("h2"),
        ),
        "shard-rows",
    )
    # A class is the size's power of two and the eight bits after the leading one.
    power = F.length(F.bin("bytes")) - 1
    groups = numbered(
        rows.groupBy("h1", "h2")
        .agg(F.sum("size").alias("bytes"))
        .withColumn("class", (power * 256 + F.floor(F.col("bytes") / F.pow(F.lit(2.0), power) * 256) - 256).cast("int")),
        "class", ["h1", "h2"], "rank",
    )
    histogram = groups.groupBy("class").agg(F.count(F.lit(1)).alias("groups"), F.avg("bytes").alias("bytes")).collect()
    loads, upto = [0.0] * shards, []
    for row in sorted(histogram, key=lambda r: -r["class"]):
        total, ends = 0, []
        for taken in deal(loads, row.groups, row.bytes):
            total += taken
            ends.append(total)
        upto.append((row["class"], ends))
    # One row per size class: at most 256 for each power of two.
    ends = F.broadcast(docs.sparkSession.createDataFrame(upto, "class int, ends array<long>"))
    shard = F.size(F.filter("ends", lambda end: end <= F.col("rank"))).alias("shard")
    placed = rows.join(stored(groups.join(ends, "class").select("h1", "h2", shard), "shard-groups"), ["h1", "h2"])
    return numbered(placed.select("doc_id", "size", "text_crc32", "shard"), "shard", ["doc_id"], "slot")
