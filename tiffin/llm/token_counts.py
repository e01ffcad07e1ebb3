"""Token counts of a byte-level BPE vocabulary, merged as ragged numpy arrays.

Texts are split into pre-tokens.  Those not seen lately are held as one flat
array of symbols; in each round every pre-token merges all occurrences of its
own lowest-rank pair at once, until no pair is left.  The symbols that survive
are its tokens.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm.text import text_or_empty

#: How byte-level vocabularies split a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NONE = np.int32(2**31 - 1)
#: Characters split at a time, and pre-tokens remembered: both only bound a worker's memory.
CHUNK_CHARS = 1_000_000
REMEMBERED = 400_000


def byte_characters() -> list[str]:
    """The character that stands for each byte in the vocabulary: itself if printable, else 256 upwards."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class BytePairCounter:
    """Counts tokens as the ``tokenizers`` library does for a byte-level BPE file."""

    def __init__(self, spec: dict):
        model, split = spec["model"], spec["pre_tokenizer"]
        plain = spec["normalizer"] is None and model["type"] == "BPE" and not model.get("ignore_merges")
        if not plain or split["type"] != "ByteLevel" or split["add_prefix_space"] or not split["use_regex"]:
            raise ValueError("only plain byte-level BPE files are supported")
        added = spec["added_tokens"]
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added):
            raise ValueError("added tokens that take in their surroundings are not supported")
        self.split = regex.compile(SPLIT)
        contents = sorted((t["content"] for t in added), key=len, reverse=True)
        self.added = regex.compile("|".join(map(regex.escape, contents))) if contents else None

        vocab = model["vocab"]
        self.first = np.array([vocab[c] for c in byte_characters()], np.int32)
        self.size = np.uint64(max(vocab.values()) + 1)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        left, right, merged = (np.array(x, np.uint64) for x in zip(*((vocab[a], vocab[b], vocab[a + b]) for a, b in pairs)))
        self._fill(left * self.size + right, merged.astype(np.int32))
        self.known: dict[str, int] = {}

    def _fill(self, keys: np.ndarray, merged: np.ndarray) -> None:
        """An open-addressing table from pair to rank, four slots or more for each pair."""
        bits = int(len(keys)).bit_length() + 2
        self.shift, self.mask = np.uint64(64 - bits), np.uint64((1 << bits) - 1)
        self.keys = np.full(1 << bits, np.iinfo(np.uint64).max)
        self.ranks = np.full(1 << bits, NONE, np.int32)
        self.merged = merged
        left, slot = np.arange(len(keys)), self._slot(keys)
        while len(left):
            free = self.keys[slot] == np.iinfo(np.uint64).max
            _, first = np.unique(slot, return_index=True)
            take = np.zeros(len(left), bool)
            take[first] = True
            take &= free
            self.keys[slot[take]], self.ranks[slot[take]] = keys[left[take]], left[take]
            left, slot = left[~take], (slot[~take] + np.uint64(1)) & self.mask

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift

    def _ranks(self, keys: np.ndarray) -> np.ndarray:
        """The rank of each pair, ``NONE`` for those that never merge."""
        ranks = np.full(len(keys), NONE, np.int32)
        todo, slot = np.arange(len(keys)), self._slot(keys)
        while len(todo):
            found = self.keys[slot]
            hit = found == keys[todo]
            ranks[todo[hit]] = self.ranks[slot[hit]]
            on = ~hit & (found != np.iinfo(np.uint64).max)
            todo, slot = todo[on], (slot[on] + np.uint64(1)) & self.mask
        return ranks

    def merge(self, words: list[str]) -> np.ndarray:
        """The number of tokens of each pre-token; none may be empty."""
        data = [w.encode() for w in words]
        length = np.array([len(d) for d in data])
        symbols = self.first[np.frombuffer(b"".join(data), np.uint8)]
        counts, which = length.copy(), np.arange(len(words))
        while len(which):
            ends = np.cumsum(length)
            starts = ends - length
            ranks = np.full(len(symbols), NONE, np.int32)
            ranks[:-1] = self._ranks(symbols[:-1].astype(np.uint64) * self.size + symbols[1:].astype(np.uint64))
            ranks[ends - 1] = NONE  # a pair never reaches into the next pre-token
            lowest = np.minimum.reduceat(ranks, starts)
            at = np.flatnonzero((ranks == np.repeat(lowest, length)) & (ranks != NONE))
            # Of overlapping pairs, as in "aaa", every other one merges, from the left.
            run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run) % 2 == 0]
            symbols[at] = self.merged[ranks[at]]
            stay = np.ones(len(symbols), bool)
            stay[at + 1] = False
            live = lowest != NONE
            length = np.add.reduceat(stay, starts, dtype=np.int64)
            counts[which] = length
            symbols = symbols[stay & np.repeat(live, ends - starts)]
            length, which = length[live], which[live]
        return counts

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text; strings of added tokens inside a text count as one token each."""
        pieces, extra = [], []
        for text in texts:
            parts = self.added.split(text) if self.added else [text]
            extra.append(len(parts) - 1)
            pieces.append([w for part in parts for w in self.split.findall(part)] if len(parts) > 1 else self.split.findall(text))
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list(set().union(*pieces).difference(self.known))
        if new:
            self.known.update(zip(new, self.merge(new).tolist()))
        known = self.known
        return [n + sum(map(known.__getitem__, words)) for n, words in zip(extra, pieces)]


def token_counts(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's id, ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``tokenizer_file`` is a byte-level BPE file of the ``tokenizers`` library,
    read once by the caller's process.  No begin, end or padding tokens are
    counted and nothing is cut off.  A null text counts as empty: no tokens.
    Other columns of ``docs`` are ignored.  An empty table gives an empty
    result.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(json.load(file))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = BytePairCounter(spec.value)
        for batch in batches:
            ids, sizes, texts = batch.columns
            counts: list[int] = []
            chunk, chars = [], 0
            for text in texts:
                chunk.append(text.as_py())
                chars += len(chunk[-1])
                if chars >= CHUNK_CHARS:
                    counts += counter.count(chunk)
                    chunk, chars = [], 0
            counts += counter.count(chunk)
            yield pa.RecordBatch.from_arrays([ids, sizes, pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    text = text_or_empty(text_col)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    return rows.mapInArrow(counted, "doc_id long, n_bytes long, n_tokens long")
