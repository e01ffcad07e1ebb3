"""Connected components of a graph given as an edge list.

Alternating large-star and small-star steps (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014).  Each step links nodes to the
least neighbour of a node they touch, so a path halves in length per round and
a chain of a thousand nodes settles in about ten.  Nothing but two sums per
round reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.session import stored


def _least_below(edges: DataFrame) -> DataFrame:
    """(high, least): each node that has a smaller neighbour, with the least one.

    Written out, so that the joins with it see two plain shuffles and adaptive
    execution can split a node that holds a large part of all edges.
    """
    return stored(edges.groupBy("high").agg(F.min("low").alias("least")), "components-least")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour above a node to the least neighbour of that node."""
    least = _least_below(edges).withColumnRenamed("high", "low")
    return edges.join(least, "low", "left").select("high", F.coalesce("least", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the least of them."""
    least = _least_below(edges)
    siblings = edges.join(least, "high").where(F.col("low") != F.col("least"))
    return (
        siblings.select(F.col("low").alias("high"), F.col("least").alias("low"))
        .unionByName(least.select("high", F.col("least").alias("low")))
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, label) for every node of an edge, label being the least node of its component.

    ``edges`` has the columns ``src`` and ``dst`` of one sortable type, in any
    direction, repeats allowed.  Rows with a null end are ignored.  A node
    linked only to itself is its own component.
    """
    ends = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    loops = ends.where(F.col("src") == F.col("dst")).select(F.col("src").alias("node"))
    current = stored(
        ends.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low"))
        .distinct(),
        "components-edges",
    )
    before = None
    while True:
        state = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        current = stored(_small_star(stored(_large_star(current), "components-edges")), "components-edges")
    members = current.select(F.col("high").alias("node"), F.col("low").alias("label"))
    roots = current.select(F.col("low").alias("node")).distinct()
    alone = loops.distinct().join(members.select("node").unionByName(roots), "node", "left_anti")
    return members.unionByName(roots.unionByName(alone).select("node", F.col("node").alias("label")))
