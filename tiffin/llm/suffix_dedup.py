"""Removal of every byte that lies in a long string occurring more than once.

A suffix array would need a row for every byte of the corpus.  Here one
position is chosen in each window of ``length`` bytes by the window's content
alone: that of its smallest hashed 32-byte string, its anchor.  Equal windows
have equal anchors at equal places, so only windows around equal anchors need
comparing, and neighbouring windows that share an anchor are handled as one
span of text.

1. Spans whose anchor occurs once are unique and leave.
2. Of spans with the same text one is looked at.  If there are several, all
   their windows are repeated.
3. Where different spans share an anchor, their windows are compared with each
   other.  All of them contain the anchor, so the repeated ones of a span cover
   one stretch without a gap.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm.groups import with_group_totals
from tiffin.llm.text import text_or_empty
from tiffin.session import stored

ANCHOR = 32
#: Texts are cut into pieces of so many windows, which bounds memory and leaves 24 bits for a position.
PIECE = 1 << 22
#: Spans of one anchor that a task compares at once: about 3 MB of text and 150 MB of hashes.  Anchors with
#: more different spans have their windows counted one by one across the cluster, however many there are.
CROWD = 10_000
ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63)]
POSITION = np.uint64((1 << 24) - 1)


def window_hashes(data: np.ndarray, size: int, seed: int = 1) -> np.ndarray:
    """A 64-bit hash of each run of ``size`` bytes, built from runs of 1, 2, 4 ... bytes."""
    table = np.random.default_rng(seed).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    hashes, width = table[data], 1
    while width < size:
        step = min(width, size - width)  # the last two runs may overlap
        factor = ODD[width.bit_length() % len(ODD)] + np.uint64(2 * width)
        hashes = (hashes[:-step] ^ (hashes[:-step] >> np.uint64(29))) * factor + hashes[step:]
        width += step
    return hashes


def anchor_spans(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First and last window, anchor position and anchor hash of each span of windows with one anchor."""
    hashes = window_hashes(data, ANCHOR)
    order = (hashes ^ (hashes >> np.uint64(31))) * ODD[0]
    least = (order & ~POSITION) | np.arange(len(order), dtype=np.uint64)  # of equal ones the leftmost
    width, windows = 1, length - ANCHOR + 1
    while width < windows:
        step = min(width, windows - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    cut = np.flatnonzero(least[1:] != least[:-1]) + 1
    first, last = np.concatenate(([0], cut)), np.concatenate((cut, [len(least)])) - 1
    at = (least[first] & POSITION).astype(np.int64)
    return first, last, at, hashes[at]


def _spans(docs: DataFrame, length: int) -> DataFrame:
    """(doc_id, first, last, anchor, span): every span of every text, with the hashes of its anchor and its text."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list[np.ndarray]] = [[] for _ in range(5)]
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                raw = text.as_py().encode()
                for start in range(0, len(raw) - length + 1, PIECE):
                    piece = raw[start : start + PIECE + length - 1]
                    first, last, at, anchor = anchor_spans(np.frombuffer(piece, np.uint8), length)
                    digest = xxhash.xxh3_64_intdigest
                    span = [digest(piece[a : b + length], c - a) for a, b, c in zip(first.tolist(), last.tolist(), at.tolist())]
                    rows = np.full(len(first), doc), first + start, last + start, anchor.view(np.int64), np.array(span, np.uint64).view(np.int64)
                    for column, values in zip(columns, rows):
                        column.append(values)
            if columns[0]:
                arrays = [pa.array(np.concatenate(c)) for c in columns]
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "first", "last", "anchor", "span"])

    return docs.mapInArrow(found, "doc_id long, first long, last long, anchor long, span long")


def _packed(docs: DataFrame) -> DataFrame:
    """(doc_id, data): texts as compressed UTF-8, so that moving them takes less."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            data = pa.array([packer.compress(t.as_py().encode()) for t in batch.column(1)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), data], ["doc_id", "data"])

    return docs.mapInArrow(pack, "doc_id long, data binary")


def _span_texts(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """(anchor, span, offset, text) of the wanted spans: whole with offset -1, or a digest per window for crowds."""
    lists = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("first", "last", "anchor", "span", "spans")).alias("wanted"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            rows = []
            for data, spans in zip(batch.column(0), batch.column(1)):
                text = unpack(data.as_py())
                for s in spans.as_py():
                    part = text[s["first"] : s["last"] + length]
                    if s["spans"] <= CROWD:
                        rows.append((s["anchor"], s["span"], -1, part))
                    else:
                        digests = (xxhash.xxh3_128_digest(part[i : i + length]) for i in range(len(part) - length + 1))
                        rows += [(s["anchor"], s["span"], i, digest) for i, digest in enumerate(digests)]
            if rows:
                types = pa.int64(), pa.int64(), pa.int32(), pa.binary()
                arrays = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays(arrays, ["anchor", "span", "offset", "text"])

    joined = _packed(docs).join(lists, "doc_id").select("data", "wanted")
    return stored(joined.mapInArrow(cut, "anchor long, span long, offset int, text binary"), "repeats-texts")


def compare_spans(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For (anchor, span, text) sorted by anchor: the first and last window of a span that another one repeats."""

    def repeated(anchor: np.ndarray, span: np.ndarray, text: list[bytes]) -> pa.RecordBatch:
        size = np.array([len(t) for t in text])
        data = np.frombuffer(b"".join(text), np.uint8)
        start = np.cumsum(size) - size
        row = np.repeat(np.arange(len(text)), size - length + 1)
        offset = np.arange(len(row)) - np.repeat(np.cumsum(size - length + 1) - (size - length + 1), size - length + 1)
        at = start[row] + offset
        key = (window_hashes(data, length)[at] ^ anchor[row].view(np.uint64)) * ODD[1]
        check = window_hashes(data, length, seed=2)[at]
        order = np.argsort(key)
        same = (key[order[1:]] == key[order[:-1]]) & (check[order[1:]] == check[order[:-1]])
        again = np.zeros(len(row), bool)
        again[order[1:][same]] = again[order[:-1][same]] = True
        hit = np.flatnonzero(again)  # by row and offset
        rows, first = np.unique(row[hit], return_index=True)
        last = np.concatenate((first[1:], np.full(min(1, len(hit)), len(hit)))) - 1
        columns = anchor[rows], span[rows], offset[hit[first]], offset[hit[last]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "span", "low", "high"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, span, text = np.empty(0, np.int64), np.empty(0, np.int64), []
        for batch in batches:
            anchor = np.concatenate((anchor, batch.column(0).to_numpy()))
            span = np.concatenate((span, batch.column(1).to_numpy()))
            text += batch.column(2).to_pylist()
            whole = int(np.searchsorted(anchor, anchor[-1])) if len(anchor) else 0  # the last anchor may go on
            if whole:
                yield repeated(anchor[:whole], span[:whole], text[:whole])
                anchor, span, text = anchor[whole:], span[whole:], text[whole:]
        if text:
            yield repeated(anchor, span, text)

    return run


def repeated_stretches(docs: DataFrame, length: int) -> DataFrame:
    """(doc_id, start, end) byte ranges that cover exactly the strings of ``length`` bytes starting more than once."""
    spans = stored(_spans(docs, length), "repeats-spans")
    # Written out, so that an anchor with very many spans can be split in the join.
    anchors = stored(spans.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor"), "repeats-anchors")
    shared = stored(spans.join(anchors, "anchor"), "repeats-shared")
    texts = stored(
        shared.groupBy("anchor", "span").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc_id", "first", "last")).alias("one")),
        "repeats-classes",
    )
    mixed = with_group_totals(texts, ["anchor"], "span", {"spans": (F.lit(1), "sum")}).where("spans > 1")
    cut = _span_texts(docs, mixed.select("anchor", "span", "spans", "one.*"), length)

    few = cut.where("offset = -1").select("anchor", "span", "text").repartition("anchor").sortWithinPartitions("anchor")
    compared = few.mapInArrow(compare_spans(length), "anchor long, span long, low long, high long")
    crowds = with_group_totals(cut.where("offset >= 0"), ["text"], "span", {"n": (F.lit(1), "sum")}).where("n > 1")
    counted = crowds.groupBy("anchor", "span").agg(F.min("offset").cast("long").alias("low"), F.max("offset").cast("long").alias("high"))

    single = texts.where("copies = 1").select("anchor", "span", "one.*").join(compared.unionByName(counted), ["anchor", "span"])
    several = shared.join(stored(texts.where("copies > 1").select("anchor", "span"), "repeats-several"), ["anchor", "span"])
    return single.select("doc_id", (F.col("first") + F.col("low")).alias("start"), (F.col("first") + F.col("high") + length).alias("end")).unionByName(
        several.select("doc_id", F.col("first").alias("start"), (F.col("last") + length).alias("end"))
    )


def remove_repeats(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's id, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept`` (bytes) and ``kept_sha256``.

    A byte is removed when it lies in a string of ``length`` bytes that also
    starts anywhere else in the corpus, the same document included; strings
    may overlap and never cross documents.  ``n_spans`` counts the removed
    runs.  What stays is given as bytes, since a cut may split a character.
    Ids must be unique.  A null text counts as empty.  Other columns of
    ``docs`` are ignored.  An empty table gives an empty result.
    """
    if length < 2 * ANCHOR:
        raise ValueError(f"length must be at least {2 * ANCHOR}")
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_or_empty(text_col).alias("text"))
    stretches = repeated_stretches(rows, length).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("cuts"))

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            out = []
            for doc, data, cuts in zip(*(batch.column(i) for i in range(3))):
                text, kept, end, removed, runs = unpack(data.as_py()), [], 0, 0, 0
                for cut in sorted((c["start"], c["end"]) for c in cuts.as_py() or ()):
                    if cut[0] > end or not runs:
                        kept.append(text[end : cut[0]])
                        runs, end = runs + 1, cut[0]
                    removed += max(0, cut[1] - end)
                    end = max(end, cut[1])
                rest = b"".join([*kept, text[end:]])
                out.append((doc.as_py(), len(text), removed, runs, rest, hashlib.sha256(rest).hexdigest()))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), CLEANED.types)], CLEANED.names)

    joined = _packed(rows).join(stretches, "doc_id", "left").select("doc_id", "data", "cuts")
    return joined.mapInArrow(cleaned, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")


CLEANED = pa.schema(
    {"doc_id": pa.int64(), "n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(), "kept": pa.binary(), "kept_sha256": pa.string()}
)
