"""Exact duplicates by progressive refinement.

Documents are first grouped by length.  Those whose length occurs again are
grouped by the hash of a short prefix, and only those that still have company
are compared by the hash of their full content.  Every step moves narrow rows
(an id, a length and hashes), never text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm.groups import with_group_totals
from tiffin.llm.text import text_or_empty
from tiffin.session import stored

PREFIX_CHARS = 128


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they are identical after each run of ASCII white
    space has become one space.  Of equal texts the smallest id stays.  A null
    text counts as empty, so null and empty texts form one group.  Other
    columns of ``docs`` are ignored.  An empty table gives an empty result.
    """
    normal = docs.select(
        F.col(id_col).alias("doc_id"),
        F.regexp_replace(text_or_empty(text_col), r"[\x20\x09-\x0D]+", " ").alias("normal"),
    )
    # The result carries the digest of every text, so it is taken in the one pass that reads texts.
    prints = stored(
        normal.select(
            "doc_id",
            F.octet_length("normal").alias("bytes"),
            F.xxhash64(F.substring("normal", 1, PREFIX_CHARS)).alias("prefix"),
            F.unhex(F.sha2("normal", 256)).alias("digest"),
        ),
        "exact-prints",
    )
    same_length = _split(prints, ["bytes"])
    same_prefix = _split(same_length[True], ["bytes", "prefix"])
    groups = with_group_totals(
        same_prefix[True], ["bytes", "digest"], "doc_id", {"keep_id": (F.col("doc_id"), "min"), "group_size": (F.lit(1), "sum")}
    ).select("doc_id", "keep_id", "group_size", "digest")
    alone = [
        part.select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "digest")
        for part in (same_length[False], same_prefix[False])
    ]
    return groups.unionByName(alone[0]).unionByName(alone[1]).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def _split(rows: DataFrame, keys: list[str]) -> dict[bool, DataFrame]:
    """Rows that share their keys with another row (True), and those that don't (False)."""
    counted = stored(with_group_totals(rows, keys, "doc_id", {"_rows": (F.lit(1), "sum")}), "exact-step")
    return {True: counted.where("_rows > 1").drop("_rows"), False: counted.where("_rows = 1").drop("_rows")}
