"""Benchmark items found inside documents, also when they were edited.

Windows of every item's size are laid over the whole text, a cell of 32 bytes
apart.  A window's score for an item is the sum of one weight per trigram, from
the matched filter that tells the item from ordinary text: from how often all
texts of the corpus hold each trigram, and which trigrams they hold together.
How low an item's score may fall at the target recall is worked out from the item.
Places that reach this score and hold as many of the item's runs of four bytes
as the allowed edits must leave are verified exactly.  Items too short for a
telling score are compared exactly everywhere.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm.text import text_or_empty

#: Items are searched in blocks of about this many bytes, which bounds what is sent to the tasks.
BLOCK_BYTES = 4_000_000
#: Bytes from one window to the next.
CELL = 32
#: Trigrams are hashed to so many bits.
GRAM_BITS = 11
#: Items of up to this many bytes fit one machine word and are compared everywhere.
SHORT = 64
#: Items scored together, and bytes of text at a time: what both take stays in the processor's cache.
GROUP, SLAB = 256, 1 << 16
#: Places verified together.
LANES = 4096
#: Allowed edits leave some runs of so many bytes whole; these are hashed to so many bits.
RUN, RUN_BITS = 4, 13
#: Bytes from one start to the next where these are counted.
STRIDE = 16
#: The letters that edits put in, and how many places within a gap between edits are told apart.
LETTERS, PHASES = np.arange(97, 123, dtype=np.uint8), 8
#: The normal distribution as so many values that are equally likely.
NORMAL = np.array([NormalDist().inv_cdf((i + 0.5) / 200) for i in range(200)])
#: Trigrams that lie within so many bytes are counted as held together.
WINDOW = 8 * CELL
#: Sixteen windows are added up with these signs before pairs are counted: products of different windows then cancel
#: out on average.  The signs' sum, squared, is the number of windows, so what all of them share counts as often as it should.
SIGNS = np.repeat(np.array([1, 1, -1, 1, 1, -1, 1, -1, 1, 1, -1, 1, -1, 1, 1, -1]), WINDOW)
#: So many of these sums are multiplied at a time.
SUMS = 1024
#: The counts of trigram pairs are added up over the cluster in bands of so many rows.
BAND = 16
COUNTS = pa.schema({"first": pa.int64(), "total": pa.int64(), "pairs": pa.binary()})
FOUND = pa.schema(
    {"doc_id": pa.int64(), "item_id": pa.int64(), "edit_distance": pa.int64(), "similarity": pa.float64()}
)


def normalise(text: str) -> bytes:
    """A text in UTF-8, A-Z lower-cased, with single spaces between words."""
    return b" ".join(text.encode().lower().split())


def allowed_edits(size: int, similarity: float) -> int:
    return int(size * (1 - similarity) + 1e-9)


def best_edit_distances(patterns: list[bytes], which: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """For every column of ``texts``, the least edit distance between any part of it and its pattern.

    Myers' bit vectors in blocks of 64 (Hyyrö, 2003), for all columns at once.
    ``which`` is each column's pattern; all patterns need the same number of
    blocks.  256 in a text stands for no byte.
    """
    one, last = np.uint64(1), np.uint64(63)
    blocks = (len(patterns[0]) + 63) // 64
    equal = np.zeros((blocks, len(patterns) * 257), np.uint64)
    for n, pattern in enumerate(patterns):
        for i, c in enumerate(pattern):
            equal[i // 64, n * 257 + c] |= one << np.uint64(i % 64)
    sizes = np.array([len(p) for p in patterns])[which]
    end = ((sizes - 1) % 64).astype(np.uint64)
    up = [np.full(len(which), ~np.uint64(0)) for _ in range(blocks)]
    down = [np.zeros(len(which), np.uint64) for _ in range(blocks)]
    score, best, base = sizes.copy(), sizes.copy(), which * 257
    for row in texts:
        place = base + row
        more = less = np.uint64(0)
        for k in range(blocks):
            eq = equal[k].take(place)
            vertical = eq | down[k]
            eq |= less
            diagonal = (((eq & up[k]) + up[k]) ^ up[k]) | eq
            rise, fall = down[k] | ~(diagonal | up[k]), diagonal & up[k]
            bit = last if k < blocks - 1 else end
            next_more, next_less = rise >> bit & one, fall >> bit & one
            rise, fall = rise << one | more, fall << one | less
            up[k], down[k] = fall | ~(vertical | rise), rise & vertical
            more, less = next_more, next_less
        score += more.view(np.int64) - less.view(np.int64)
        np.minimum(best, score, out=best)
    return best


def _grams(text: np.ndarray) -> np.ndarray:
    """The hashed trigram that starts at each byte but the last two."""
    x = text.astype(np.uint32)
    joined = x[..., :-2] | x[..., 1:-1] << np.uint32(8) | x[..., 2:] << np.uint32(16)
    return (joined * np.uint32(2654435761) >> np.uint32(32 - GRAM_BITS)).astype(np.intp)


def _runs(text: np.ndarray) -> np.ndarray:
    """The hashed run of four bytes that starts at each byte but the last three."""
    x = text.astype(np.uint32)
    joined = x[:-3] | x[1:-2] << np.uint32(8) | x[2:-1] << np.uint32(16) | x[3:] << np.uint32(24)
    return (joined * np.uint32(2654435761) >> np.uint32(32 - RUN_BITS)).astype(np.int32)


def pair_counts(texts: Iterable[str]) -> tuple[np.ndarray, int]:
    """How often windows of the texts hold each pair of trigrams, right on average, and the number of trigrams."""
    size = 1 << GRAM_BITS
    pairs, sums = np.zeros((size, size)), np.zeros((SUMS, size), np.float32)
    filled = total = 0
    for text in texts:
        data = np.frombuffer(normalise(text) + b"  ", np.uint8)
        total += len(data) - 2
        for at in range(0, len(data) - 2, len(SIGNS)):
            if filled == SUMS:
                pairs += sums.T @ sums
                filled = 0
            grams = _grams(data[at : at + len(SIGNS) + 2])
            sums[filled] = np.bincount(grams, SIGNS[: len(grams)], minlength=size)
            filled += 1
    pairs += sums[:filled].T @ sums[:filled]
    return pairs, total


@dataclass(frozen=True)
class ItemSearch:
    """Finds items in texts.  ``items`` are (id, normalised text), shortest first; weights and least scores are those of the long ones."""

    items: list[tuple[int, bytes]]
    similarity: float
    weights: np.ndarray
    least: np.ndarray

    @classmethod
    def build(cls, items: list[tuple[int, str]], pairs: np.ndarray, total: int, similarity: float, recall: float) -> ItemSearch:
        """``pairs`` and ``total`` are the corpus's ``pair_counts``."""
        known = sorted(((key, words) for key, text in items if (words := normalise(text))), key=lambda item: (len(item[1]), item))
        long = [text for _, text in known if len(text) > SHORT]
        if not long:
            return cls(known, similarity, np.zeros((1 << GRAM_BITS, 0), np.int16), np.zeros(0))
        weights, varied = cls._weights(long, pairs, total)
        least = [cls._least_score(text, weights[:, i], varied[i], similarity, recall) for i, text in enumerate(long)]
        return cls(known, similarity, weights, np.array(least))

    @staticmethod
    def _weights(items: list[bytes], pairs: np.ndarray, total: int) -> tuple[np.ndarray, np.ndarray]:
        """A column per item: its trigrams beyond the usual, divided by how those of ordinary text vary; and the variance of its score per byte of such text."""
        size, count = 1 << GRAM_BITS, max(total / WINDOW, 1)
        # A sum's trigrams add up to its width, so the rows add up to what texts hold, weighted by width.
        held = pairs.sum(axis=1)
        usual = held / max(held.sum(), 1)
        spread = (pairs - np.outer(held, usual)) / count
        # In a small corpus no single window may count so much that an item within it passes for ordinary text.
        steady = spread + max(0.1, 5000 / count) * np.eye(size)
        own = np.stack([np.bincount(_grams(np.frombuffer(t, np.uint8)), minlength=size) - usual * len(t) for t in items], axis=1)
        weights = np.linalg.solve(steady, own)
        weights -= usual @ weights  # ordinary text scores 0 on average
        weights *= 1000 / np.abs(weights).max(axis=0)  # a cell's sum fits 16 bits
        return np.rint(weights).astype(np.int16), (weights * (spread @ weights)).sum(axis=0) / WINDOW

    @staticmethod
    def _least_score(text: bytes, weights: np.ndarray, varied: float, similarity: float, recall: float) -> float:
        """The score that copies with all allowed edits reach at the given recall, amid ordinary text.

        Edits with even gaps cost most, because no two of them share a trigram.
        The scores of such copies follow from the item itself, for every place
        where the edits and the windows may begin and every letter put in, with
        all these bytes replaced or all deleted.
        """
        data, edits, width = np.frombuffer(text, np.uint8), allowed_edits(len(text), similarity), round(len(text) / CELL) * CELL
        around = max(varied, 0.0) * (edits + CELL)  # the text beside a copy scores 0 on average, but varies
        starts = np.arange(-2 * CELL, 2 * CELL)
        scores: tuple[list[np.ndarray], list[np.ndarray]] = ([], [])
        for phase in (np.arange(PHASES) + 0.5) / PHASES:
            places = ((np.arange(edits) + phase) * len(text) / max(edits, 1)).astype(int)
            replaced = np.repeat(data[None], len(LETTERS), axis=0)
            replaced[:, places] = LETTERS[:, None]
            for copies, found in zip((replaced, np.delete(data, places)[None]), scores):
                held = weights[_grams(copies)].astype(np.float64)
                # Letters vary on their own: each one's variance is that of the three trigrams that hold it.
                beside = np.pad(held, ((0, 0), (2, 2 + len(text) - copies.shape[1])))
                letters = sum(beside[:, places + i] for i in range(3)).var(axis=0).sum()
                sums = np.append(0, np.cumsum(held.mean(axis=0)))
                within = sums[np.clip(starts + width, 0, len(sums) - 1)] - sums[np.clip(starts, 0, len(sums) - 1)]
                best = within.reshape(-1, CELL).max(axis=0)
                found.append(best[:, None] + NORMAL * (letters + around) ** 0.5)
        return min(float(np.quantile(found, 1 - recall)) for found in scores)

    def find(self, texts: Iterable[str]) -> list[tuple[int, int, int, float]]:
        """(text number, item id, edit distance, similarity) of each item found in each text."""
        if not self.items:
            return []
        places: list[tuple[int, int, bytes]] = []
        fresh: list[tuple[int, int, bytes]] = []
        overlap = 2 * len(self.items[-1][1]) + 2 * CELL
        slab: list[tuple[int, bytes]] = []
        held = 0
        for n, text in enumerate(texts):
            data = normalise(text)
            for at in range(0, len(data), SLAB):
                slab.append((n, data[at : at + SLAB + overlap]))
                held += len(slab[-1][1])
                if held >= SLAB:
                    fresh += self._places(slab)
                    slab, held = [], 0
                if len(fresh) >= LANES:
                    places += self._likely(fresh)
                    fresh = []
        if slab:
            fresh += self._places(slab)
        places += self._likely(fresh)
        return [(n, self.items[i][0], d, 1 - d / len(self.items[i][1])) for (n, i), d in self._verified(places).items()]

    def _likely(self, places: list[tuple[int, int, bytes]]) -> list[tuple[int, int, bytes]]:
        """The places with enough runs of their item close together; an edit breaks at most ``RUN`` of an item's runs."""
        if not places:
            return []
        own, which = np.unique([item for _, item, _ in places], return_inverse=True)
        sizes = np.array([len(self.items[i][1]) for i in own.tolist()])
        allowed = np.array([allowed_edits(size, self.similarity) for size in sizes.tolist()])
        held = np.zeros((len(own), 1 << RUN_BITS), np.bool_)
        for row, i in zip(held, own.tolist()):
            row[_runs(np.frombuffer(self.items[i][1].ljust(RUN), np.uint8))] = True
        lengths = np.array([len(data) for _, _, data in places])
        ends = np.cumsum(lengths)
        begins = ends - lengths
        runs = _runs(np.frombuffer(b"".join(data for _, _, data in places) + b" " * (RUN - 1), np.uint8))
        runs += np.repeat((which << RUN_BITS).astype(np.int32), lengths)
        seen = np.zeros(len(runs) + 1, np.int32)
        np.cumsum(held.ravel().take(runs), out=seen[1:])
        # A longer copy has as many more runs by its insertions, so those in its first bytes, as many as the item has, are enough.
        reach = (sizes - (RUN - 1) + STRIDE - 1)[which]
        tries = (lengths + STRIDE - 1) // STRIDE
        firsts = np.cumsum(tries) - tries
        start = np.repeat(begins - firsts * STRIDE, tries) + np.arange(int(tries.sum())) * STRIDE
        stop = np.minimum(start + np.repeat(reach, tries), np.repeat(ends, tries))
        enough = np.flatnonzero(seen[stop] - seen[start] >= np.repeat((sizes - (RUN - 1) - RUN * allowed)[which], tries))
        if not len(enough):
            return []
        place = np.searchsorted(firsts, enough, "right") - 1
        kept, low = np.unique(place, return_index=True)
        high = np.append(low[1:], len(place)) - 1
        # Only the part from the first such start to the end of the longest copy at the last one can hold the item.
        last = start[enough[high]] + (sizes + allowed)[which[kept]] + STRIDE
        parts = np.stack([kept, start[enough[low]] - begins[kept], last - begins[kept]], axis=1)
        return [(*places[i][:2], places[i][2][begin:end]) for i, begin, end in parts.tolist()]

    def _verified(self, places: list[tuple[int, int, bytes]]) -> dict[tuple[int, int], int]:
        """The least distance per text and item, where it is allowed."""
        best: dict[tuple[int, int], int] = {}
        # The first half of an item is never further away than the whole, and rules out most places.
        for half in (True, False):
            near = []
            for place, distance in self._distances(places, half):
                n, item, _ = place
                allowed = allowed_edits(len(self.items[item][1]), self.similarity)
                if distance <= allowed:
                    near.append(place)
                    if not half:
                        best[n, item] = min(distance, best.get((n, item), allowed))
            places = near
        return best

    def _distances(self, places: list[tuple[int, int, bytes]], half: bool) -> Iterator[tuple[tuple[int, int, bytes], int]]:
        """Each place with the least distance between a part of it and its item, or the item's first half in words of 64 bytes."""
        blocks = [(len(self.items[item][1]) + 63) // 64 for _, item, _ in places]
        if half:
            blocks = [(count + 1) // 2 for count in blocks]
        order = sorted(range(len(places)), key=lambda i: (blocks[i], len(places[i][2])))
        for count, alike in groupby(order, key=blocks.__getitem__):
            while part := [places[i] for i in islice(alike, LANES)]:
                own, which = np.unique([item for _, item, _ in part], return_inverse=True)
                rows = np.full((len(part), len(part[-1][2])), 256, np.int16)
                for row, (_, _, data) in zip(rows, part):
                    row[: len(data)] = np.frombuffer(data, np.uint8)
                patterns = [self.items[i][1][: 64 * count] for i in own.tolist()]
                yield from zip(part, best_edit_distances(patterns, which, np.ascontiguousarray(rows.T)).tolist())

    def _places(self, slab: list[tuple[int, bytes]]) -> list[tuple[int, int, bytes]]:
        """(text number, item's place in ``items``, part of the text) wherever the item may be."""
        # Every text starts a new cell, and the longest window fits behind the last one.
        cells = np.array([len(data) // CELL + 1 for _, data in slab])
        begins = (np.cumsum(cells) - cells) * CELL
        tail = b" " * (len(self.items[-1][1]) + 2 * CELL)
        joined = b"".join(data.ljust(size * CELL) for (_, data), size in zip(slab, cells.tolist())) + tail
        count = len(joined) // CELL - 1
        text = np.frombuffer(joined, np.uint8)[: count * CELL + 2]
        short = len(self.items) - len(self.least)
        lengths = np.array([len(t) for _, t in self.items])
        edits = np.array([allowed_edits(size, self.similarity) for size in lengths.tolist()])
        pieces = [(n, data, begin) for (n, data), begin in zip(slab, begins.tolist())]
        found: list[tuple[int, int, bytes]] = []

        def add(items: np.ndarray, firsts: np.ndarray, lasts: np.ndarray) -> None:
            sizes = lengths[items]
            allowed = edits[items]
            starts, ends = firsts - allowed - CELL, lasts + allowed + CELL
            texts = np.maximum(0, np.searchsorted(begins, starts, "right") - 1)
            behind = np.searchsorted(begins, ends)
            for item, start, end, least, k, last in np.stack([items, starts, ends, sizes - allowed, texts, behind], axis=1).tolist():
                for n, data, begin in pieces[k:last]:
                    part = data[max(0, start - begin) : max(0, end - begin)]
                    if len(part) >= least:
                        found.append((n, item, part))

        if short:
            lane, margin = 16 * CELL, 2 * SHORT
            starts = np.arange(0, len(joined), lane)
            padded = np.frombuffer(joined.ljust(len(starts) * lane + margin), np.uint8)
            lanes = padded[starts + np.arange(lane + margin)[:, None]]
            for item, (_, pattern) in enumerate(self.items[:short]):
                distances = best_edit_distances([pattern], np.zeros(len(starts), np.int64), lanes)
                near = starts[distances <= allowed_edits(len(pattern), self.similarity)]
                add(np.full(len(near), item), near, near + lane + margin)

        grams = np.ascontiguousarray(_grams(text).reshape(count, CELL).T)
        for group in range(0, len(self.least), GROUP):
            weights = np.ascontiguousarray(self.weights[:, group : group + GROUP])
            sums = np.zeros((count + 1, weights.shape[1]), np.int32)
            for at in range(0, count, 256):
                # One trigram of every cell at a time, so that whole rows are added.
                part = weights.take(grams[0, at : at + 256], axis=0)
                more = np.empty_like(part)
                for row in grams[1:, at : at + 256]:
                    part += weights.take(row, axis=0, out=more, mode="clip")
                sums[at + 1 : at + 257] = part
            np.cumsum(sums, axis=0, out=sums)
            sizes = np.array([round(len(t) / CELL) for _, t in self.items[short + group : short + group + GROUP]])
            for size in np.unique(sizes).tolist():
                low, high = np.searchsorted(sizes, [size, size + 1]).tolist()
                near = sums[size:, low:high] - sums[:-size, low:high] >= np.ceil(self.least[group + low : group + high]).astype(np.int32)
                at, item = np.divmod(np.flatnonzero(near), high - low)
                order = np.lexsort((at, item))
                at, item = at[order], item[order]
                # Up to four windows next to each other are one place.
                new = np.append(True, (np.diff(item) != 0) | (np.diff(at // 4) != 0))[: len(at)]
                first, last = np.flatnonzero(new), np.flatnonzero(np.append(new[1:], True)[: len(at)])
                add(short + group + low + item[first], at[first] * CELL, (at[last] + size) * CELL)
        return found


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    similarity: float = 0.8,
    recall: float = 0.99,
) -> DataFrame:
    """(doc_id, item_id, edit_distance, similarity) of every benchmark item found in a document.

    An item is found when some part of the document is within an edit distance
    of ``1 - similarity`` of the item's length.  Both sides are compared with
    A-Z lower-cased and runs of ASCII white space as one space.  ``recall`` is
    the share found of the copies that have all allowed edits, wherever these
    lie; with fewer edits more are found, and of items up to 64 bytes all.
    The work grows with the number of items times the size of the texts.

    Null texts and those without a word are never found and hold nothing.
    Repeated item ids give one row each.  Other columns are ignored.  Without
    documents or items the result is empty.
    """
    items = benchmark.select(F.col(item_col).cast("long").alias("item_id"), F.col(item_text_col).alias("text")).where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_or_empty(text_col).alias("text"))
    pairs, total = corpus_pair_counts(rows)
    found = [
        _search(rows, items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect(), pairs, total, similarity, recall)
        for block in range(blocks)
    ]
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result


def corpus_pair_counts(rows: DataFrame) -> tuple[np.ndarray, int]:
    """``pair_counts`` of the column ``text``.  The counts have a fixed size, and the driver gets only their sums."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, total = pair_counts(text.as_py() for batch in batches for text in batch.column(0))
        for first in range(0, len(pairs) if total else 0, BAND):
            # The counts are symmetric: what lies right of the band is in later ones.
            band = pairs[first : first + BAND, : first + BAND].tobytes()
            yield pa.RecordBatch.from_pydict({"first": [first], "total": [total], "pairs": [band]}, schema=COUNTS)

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, total = 0, 0
        for band in (band for batch in batches for band in batch.to_pylist()):
            pairs, total = pairs + np.frombuffer(band["pairs"]), total + band["total"]
        yield pa.RecordBatch.from_pydict({"first": [band["first"]], "total": [total], "pairs": [pairs.tobytes()]}, schema=COUNTS)

    fields = "first long, total long, pairs binary"
    pairs, total = np.zeros((1 << GRAM_BITS, 1 << GRAM_BITS)), 0
    for row in rows.select("text").mapInArrow(counted, fields).groupBy("first").applyInArrow(added, fields).collect():
        band, end = np.frombuffer(row.pairs).reshape(BAND, -1), row.first + BAND
        pairs[row.first : end, :end] = band
        pairs[:end, row.first : end] = band.T
        total = row.total
    return pairs, total


def _search(rows: DataFrame, items: list, pairs: np.ndarray, total: int, similarity: float, recall: float) -> DataFrame:
    search = rows.sparkSession.sparkContext.broadcast(ItemSearch.build([(r.item_id, r.text) for r in items], pairs, total, similarity, recall))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_pylist()
            hits = search.value.find(text.as_py() for text in batch.column(1))
            columns = {"doc_id": [ids[h[0]] for h in hits], "item_id": [h[1] for h in hits]}
            columns |= {"edit_distance": [h[2] for h in hits], "similarity": [h[3] for h in hits]}
            yield pa.RecordBatch.from_pydict(columns, schema=FOUND)

    return rows.mapInArrow(searched, "doc_id long, item_id long, edit_distance long, similarity double")
