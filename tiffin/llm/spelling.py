"""Spelling variants: words one edit apart, each tied to the most common of its near words.

A word is mapped to the counts of its letters.  One replaced letter changes two
counts by one, one inserted or deleted letter changes one, so near words lie
within a Manhattan distance of 2 or 1 of each other.  K-d trees over these
vectors, one per word length, find all candidates, and a check of the letter
order decides.

Each length's vectors are first cut into cells by the top of a tree, built from
a bounded sample.  A word is stored in one cell and looked up in every cell
whose box lies near enough.  Each cell is then searched in a task of its own,
with a smaller tree over its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm.text import text_or_empty
from tiffin.session import stored

#: Latin-1 text with A-Z lower-cased and a space for all that is no letter.
ONLY_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))
#: Letter counts are kept for a to z, and for all other letters by code in this many columns.
OTHER_LETTERS = 6
DIMENSIONS = 26 + OTHER_LETTERS
#: The box of all letter counts.
EVERYWHERE = np.zeros(DIMENSIONS, np.int8), np.full(DIMENSIONS, 2, np.int8)
#: Words per cell, and words that all trees together are built from.
CELL_WORDS = 20_000
SAMPLE_WORDS = 200_000
#: Words at the bottom of a task's tree, and letters or pairs that it compares at a time.
LEAF_WORDS = 256
COMPARED = 1 << 22


def only_letters(text: str) -> bytes:
    """A text's words, which are runs of the letters A-Z, a-z and U+00C0 to U+00FF, in Latin-1 with spaces between."""
    return text.encode("latin-1", "replace").translate(ONLY_LETTERS)


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(word, n): the words of all texts, A-Z lower-cased, and how often each occurs; a null text has none."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            joined = only_letters(b" ".join(batch.column(0).to_pylist()).decode(errors="replace"))
            # Split and counted byte by byte, for which any encoding will do.
            counts = pc.ascii_split_whitespace(pa.array([joined], pa.large_binary()).view(pa.large_string())).flatten().value_counts()
            words = [w.decode("latin-1") for w in counts.field(0).view(pa.large_binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), counts.field(1)], ["word", "n"])

    texts = docs.select(text_or_empty(text_col).cast("binary").alias("text"))
    return texts.mapInArrow(counted, "word string, n long").where("word != ''").groupBy("word").agg(F.sum("n").alias("n"))


def letters(words: list[str], length: int) -> np.ndarray:
    """Words of one length as rows of code points."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), length)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """How often each letter occurs in each row, 2 standing for more; this never makes a distance longer."""
    columns = np.where((codes >= 97) & (codes < 123), codes - 97, 26 + codes % OTHER_LETTERS)
    flat = np.arange(len(codes))[:, None] * DIMENSIONS + columns
    return np.minimum(np.bincount(flat.ravel(), minlength=len(codes) * DIMENSIONS), 2).astype(np.int8).reshape(len(codes), DIMENSIONS)


def packed(counts: np.ndarray) -> np.ndarray:
    """Letter counts in 64 bits each: 0, 1 and 2 as no, one and two bits, so that distances are bit differences."""
    return np.packbits(np.concatenate((counts > 0, counts > 1), axis=1), axis=1).view(np.uint64).ravel()


def distance_to_box(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Manhattan distance of each point to the nearest place in a box."""
    return (np.maximum(low - points, 0) + np.maximum(points - high, 0)).sum(axis=1, dtype=np.int16)


def halves(points: np.ndarray) -> tuple[int, int] | None:
    """The dimension and value that cut points most evenly; None if all are equal."""
    below = np.array([(points <= value).sum(axis=0) for value in (0, 1)])
    value, column = np.unravel_index(np.abs(2 * below - len(points)).argmin(), below.shape)
    return (int(column), int(value)) if 0 < below[value, column] < len(points) else None


@dataclass
class Cell:
    """A box of letter counts: a numbered one, or one cut in two."""

    low: np.ndarray
    high: np.ndarray
    number: int = 0
    parts: tuple[Cell, ...] = ()

    def near(self, points: np.ndarray, at: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
        """Each numbered cell within ``radius`` of some points, with the places of these points."""
        at = at[distance_to_box(points[at], self.low, self.high) <= radius]
        if not len(at):
            return
        if not self.parts:
            yield self.number, at
        for part in self.parts:
            yield from part.near(points, at, radius)


def cells_of(points: np.ndarray, most: float) -> Cell:
    """The top of a k-d tree: boxes that cover all letter counts, each with at most ``most`` of the points."""
    numbers = iter(range(len(points) + 1))

    def cut(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> Cell:
        split = halves(points) if len(points) > most else None
        if split is None:
            return Cell(low, high, next(numbers))
        column, value = split
        below, high_below, low_above = points[:, column] <= value, high.copy(), low.copy()
        high_below[column], low_above[column] = value, value + 1
        return Cell(low, high, parts=(cut(points[below], low, high_below), cut(points[~below], low_above, high)))

    return cut(points, *EVERYWHERE)


def candidates(points: np.ndarray, seekers: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (point, seeker) within the Manhattan distance ``radius``, found in a k-d tree over the points."""
    codes, sought = packed(points), packed(seekers)
    stack = [(np.arange(len(points)), np.arange(len(seekers)))]
    while stack:
        inside, near = stack.pop()
        box = points[inside]
        near = near[distance_to_box(seekers[near], box.min(axis=0), box.max(axis=0)) <= radius]
        split = halves(box) if len(inside) > LEAF_WORDS and len(near) else None
        if split:
            below = box[:, split[0]] <= split[1]
            stack += [(inside[below], near), (inside[~below], near)]
            continue
        step = max(1, COMPARED // len(inside))
        for start in range(0, len(near), step):
            part = near[start : start + step]
            a, b = np.nonzero(np.bitwise_count(codes[inside][:, None] ^ sought[part][None, :]) <= radius)
            yield inside[a], part[b]


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether row i of ``b`` is row i of ``a`` with one letter replaced (equal lengths) or inserted (one longer)."""
    length = a.shape[1]
    if b.shape[1] == length:
        return (a != b).sum(axis=1) == 1
    same_start = np.logical_and.accumulate(a == b[:, :length], axis=1).sum(axis=1)
    same_end = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return same_start + same_end >= length


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n): every ordered pair of words one edit apart, with how often the second one occurs."""
    sized = words.withColumn("length", F.char_length("word"))
    share = SAMPLE_WORDS / max(words.count(), 1)
    drawn = sized if share >= 1 else sized.where(F.pmod(F.xxhash64("word"), F.lit(1_000_000)) < int(share * 1_000_000))
    by_length: dict[int, list[str]] = {}
    for row in drawn.select("length", "word").collect():
        by_length.setdefault(row["length"], []).append(row["word"])
    most = CELL_WORDS * min(share, 1)
    trees = {n: cells_of(letter_counts(letters(some, n)), most) for n, some in by_length.items() if len(some) > most}
    whole = Cell(*EVERYWHERE)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, counts, lengths = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            for length in np.unique(lengths):
                at = np.flatnonzero(lengths == length)
                points = letter_counts(letters(list(words[at]), length))
                everyone = np.arange(len(at))
                # Stored with words of its length, looked up there and among words one letter shorter.
                for size, role, radius in ((length, 0, 0), (length, 1, 2), (length - 1, 1, 1)):
                    for number, some in trees.get(size, whole).near(points, everyone, radius):
                        rows = at[some]
                        same = [pa.array(np.full(len(rows), x, np.int32)) for x in (size, number, role)]
                        yield pa.RecordBatch.from_arrays(
                            [*same, pa.array(words[rows], pa.string()), pa.array(counts[rows])], ["size", "cell", "role", "word", "n"]
                        )

    def matched(cell: pa.Table) -> pa.Table:
        role, words, counts = (cell.column(c).to_numpy() for c in ("role", "word", "n"))
        size, found = cell.column("size")[0].as_py(), []
        home, seeking = np.flatnonzero(role == 0), np.flatnonzero(role == 1)
        if len(home):
            codes = letters(list(words[home]), size)
            points, longer = letter_counts(codes), np.char.str_len(words[seeking].astype(str)) > size
            for length, seekers in ((size, seeking[~longer]), (size + 1, seeking[longer])):
                if not len(seekers):
                    continue
                others = letters(list(words[seekers]), length)
                for a, b in candidates(points, letter_counts(others), 2 if length == size else 1):
                    step = max(1, COMPARED // length)
                    for start in range(0, len(a), step):
                        x, y = a[start : start + step], b[start : start + step]
                        good = one_edit(codes[x], others[y])
                        x, y = home[x[good]], seekers[y[good]]
                        found.append((y, x))
                        if length > size:
                            found.append((x, y))
        a, b = (np.concatenate([f[i] for f in found]) if found else np.zeros(0, int) for i in (0, 1))
        return pa.table({"word": pa.array(words[a], pa.string()), "near": pa.array(words[b], pa.string()), "near_n": pa.array(counts[b], pa.int64())})

    cells = sized.select("word", "n", "length").mapInArrow(placed, "size int, cell int, role int, word string, n long")
    return cells.groupBy("size", "cell").applyInArrow(matched, "word string, near string, near_n long")


def follow_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where each word of (word, form) ends when forms are followed to the last.

    Every pass doubles the steps taken.  A form occurs at least twice as often
    as its word, so no chain is longer than the digits of a count and six
    passes settle all.
    """
    current = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = current.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = stored(current.join(onward, "root", "left").select("word", "root", "further"), "spelling-roots")
        if moved.where("further is not null").isEmpty():
            return current
        current = moved.select("word", F.coalesce("further", "root").alias("root"))


def spelling_variants(docs: DataFrame, least_letters: int = 5, least_count: int = 3, text_col: str = "text") -> DataFrame:
    """Each common word of the texts with the form it is likely a variant of.

    Words have at least ``least_letters`` letters and occur at least
    ``least_count`` times.  Two are near when one inserted, deleted or replaced
    letter turns one into the other.  Columns: ``word``; ``form``, its near word
    that occurs most (the first in code-point order of several), if at least
    twice as often as the word, else null; ``root``, the word that following
    forms leads to, itself if it has none; ``n``, its occurrences; ``n_near``,
    its near words; ``form_n``, the occurrences of its form.  Null and empty
    texts have no words; an empty table gives an empty result.
    """
    counts = word_counts(docs, text_col)
    words = stored(counts.where((F.col("n") >= least_count) & (F.char_length("word") >= least_letters)), "spelling-words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("near"))).alias("best")
    found = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    common = -F.col("best.less") >= 2 * F.col("n")
    tied = stored(
        words.join(found, "word", "left").select(
            "word",
            F.when(common, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(common, -F.col("best.less")).alias("form_n"),
        ),
        "spelling-forms",
    )
    roots = follow_forms(tied.where("form is not null"))
    return tied.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
