"""Repeated lines removed with levelled sorted runs of line hashes.

The corpus is read in batches, from the largest ids down.  A batch's line keys
are merged against the runs written so far: keys that a run already shows to
be repeated are settled and leave, the others become a run of their own,
sorted by hash.  Runs of one level are compacted into one run of the next
level once there are enough of them.  Reading ids downwards means that the
first batch to hold a line also holds its last document, the one that keeps it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm.text import SPACES, lower_ascii, text_or_empty, wide_hash
from tiffin.session import stored

KEY = ["h1", "h2"]


@dataclass
class LineRuns:
    """Line hashes with the number of documents that hold them and the largest id among these."""

    min_docs: int
    fanout: int = 3
    levels: list[list[DataFrame]] = field(default_factory=lambda: [[]])

    def add(self, lines: DataFrame) -> None:
        """Merge a batch of (h1, h2, doc_id), one row per document and key, into the runs."""
        fresh = lines.groupBy(*KEY).agg(F.count(F.lit(1)).alias("docs"), F.max("doc_id").alias("last_doc"))
        for run in [run for level in self.levels for run in level]:
            settled = run.where(F.col("docs") >= self.min_docs).select(*KEY)
            fresh = fresh.join(settled, KEY, "left_anti")
        self._push(fresh, 0)

    def _push(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(stored(run.sortWithinPartitions(*KEY), f"line-run-{level}"))
        if len(self.levels[level]) >= self.fanout:
            merged = self._merged(self.levels[level])
            self.levels[level] = []
            self._push(merged, level + 1)

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        rows = runs[0]
        for run in runs[1:]:
            rows = rows.unionByName(run)
        return rows.groupBy(*KEY).agg(F.sum("docs").alias("docs"), F.max("last_doc").alias("last_doc"))

    def repeated(self) -> DataFrame:
        """(h1, h2, last_doc) of every key found in at least ``min_docs`` documents."""
        merged = self._merged([run for level in self.levels for run in level])
        return stored(merged.where(F.col("docs") >= self.min_docs).select(*KEY, "last_doc"), "line-repeated")


def drop_repeated_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_chars: int = 20,
    min_docs: int = 3,
    batches: int = 4,
) -> DataFrame:
    """Each document's id, ``n_lines``, ``n_dropped`` and ``kept_text``.

    A line's key is the line without ASCII white space at its ends and with
    A-Z lower-cased.  Keys of at least ``min_chars`` characters that occur in
    at least ``min_docs`` documents lose all their lines, except in the
    document with the largest id that holds them.  The other lines stay, joined
    by line feeds.  A null or empty text is one empty line.  Other columns of
    ``docs`` are ignored.  An empty table gives an empty result.  Ids should be
    unique: different texts under one id count as documents of their own, which
    both keep what the largest id keeps; exact repeats of a row count once.

    ``batches`` cuts the id range into equal parts; it changes how much is
    merged at a time, never the result.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text"))
    docs = docs.withColumn("version", F.xxhash64("text"))
    keys = stored(_line_keys(docs, min_chars), "line-keys")

    runs = LineRuns(min_docs)
    low, high = keys.agg(F.min("doc_id"), F.max("doc_id")).first()
    if low is None:
        low = high = 0
    width = (high - low) // batches + 1
    for start in range(low + (batches - 1) * width, low - 1, -width):
        batch = keys.where((F.col("doc_id") >= start) & (F.col("doc_id") < start + width))
        runs.add(batch.select(*KEY, "doc_id"))

    dropped = (
        keys.join(runs.repeated(), KEY)
        .where(F.col("doc_id") != F.col("last_doc"))
        .groupBy("doc_id", "version")
        .agg(F.flatten(F.collect_list("positions")).alias("dropped"))
    )
    lines = docs.join(dropped, ["doc_id", "version"], "left").select(
        "doc_id", F.split("text", "\n", -1).alias("lines"), F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped")
    )
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    return lines.select(
        "doc_id",
        F.size("lines").cast("long").alias("n_lines"),
        F.size("dropped").cast("long").alias("n_dropped"),
        F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n").alias("kept_text"),
    )


def _line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """(doc_id, version, h1, h2, positions): one row per document and long enough line key."""
    line = docs.select("doc_id", "version", F.posexplode(F.split("text", "\n", -1)).alias("position", "line"))
    key = line.select("doc_id", "version", "position", lower_ascii(F.btrim("line", F.lit(SPACES))).alias("key"))
    h1, h2 = wide_hash(F.col("key"))
    hashed = key.where(F.char_length("key") >= min_chars).select("doc_id", "version", "position", h1.alias("h1"), h2.alias("h2"))
    return hashed.groupBy("doc_id", "version", *KEY).agg(F.collect_set("position").alias("positions"))
