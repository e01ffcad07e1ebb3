"""Language identification with a bit-sliced Bloom filter over character trigrams.

One filter holds all languages: each slot is a bitmask with one bit per
language, so a single look-up returns every language that uses a trigram.  A
text's trigrams are looked up, the bits counted per language, and the counts
corrected for the filter's false positives; the largest count decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.llm.text import text_or_empty

UNKNOWN = "und"
#: Odd multipliers: one hash function each.
HASHES = tuple(np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))


@cache
def letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def trigrams(text: str) -> np.ndarray:
    """Trigrams of the lower-cased letters, runs of anything else being one space; none without a letter."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    is_letter = letters()[points]
    if not is_letter.any():
        return np.empty(0, np.uint64)
    points = np.where(is_letter, points, 32)
    keep = is_letter.copy()
    keep[1:] |= is_letter[:-1]  # the first other character after a letter ends its word
    padded = np.concatenate(([32], points[keep], [32])).astype(np.uint64)
    return (padded[:-2] << np.uint64(42)) | (padded[1:-1] << np.uint64(21)) | padded[2:]


@dataclass(frozen=True)
class LanguageFilter:
    """``slots`` holds a bitmask of languages per slot, a row for every 64 languages; ``noise`` the false-positive rate per language."""

    languages: list[str]
    slots: np.ndarray
    noise: np.ndarray

    @classmethod
    def build(cls, grams: dict[str, np.ndarray], bits: int = 20) -> LanguageFilter:
        languages = list(grams)
        slots = np.zeros((max(1, -(-len(languages) // 64)), 1 << bits), np.uint8 if len(languages) <= 8 else np.uint64)
        for i, language in enumerate(languages):
            for multiplier in HASHES:
                slots[i // 64, cls._slot(grams[language], multiplier, bits)] |= slots.dtype.type(1 << i % 64)
        filled = np.array([cls._holding(slots, i) / (1 << bits) for i in range(len(languages))])
        return cls(languages, slots, filled ** len(HASHES))

    @staticmethod
    def _holding(masks: np.ndarray, language: int) -> int:
        """How many of the masks name the language."""
        return np.count_nonzero(masks[language // 64] & masks.dtype.type(1 << language % 64))

    @staticmethod
    def _slot(grams: np.ndarray, multiplier: np.uint64, bits: int) -> np.ndarray:
        return (grams * multiplier) >> np.uint64(64 - bits)

    def predict(self, text: str) -> tuple[str, float]:
        """The language, and the share of the text's trigrams that it uses."""
        grams = trigrams(text)
        if not len(grams) or not self.languages:
            return UNKNOWN, 0.0
        bits = self.slots.shape[1].bit_length() - 1
        found = self.slots.take(self._slot(grams, HASHES[0], bits).astype(np.intp), axis=1)
        for multiplier in HASHES[1:]:
            found &= self.slots.take(self._slot(grams, multiplier, bits).astype(np.intp), axis=1)
        hits = np.array([self._holding(found, i) for i in range(len(self.languages))])
        share = np.clip((hits / len(grams) - self.noise) / (1 - self.noise), 0, 1)
        best = int(share.argmax())
        return self.languages[best], float(share[best])


def learn_languages(
    labelled: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    id_col: str = "doc_id",
    docs_per_language: int = 10_000,
    grams_per_language: int = 20_000,
    least_share: float = 0.25,
) -> LanguageFilter:
    """Fit the filter on labelled documents, whole texts: about ``docs_per_language`` of each language, or all it has.

    A language uses a trigram when its relative frequency there is at least
    ``least_share`` of that in the language that uses it most; each keeps its
    ``grams_per_language`` most frequent ones, which bounds the filter.  Rows
    without text or language are left out.  Languages are ordered by how much
    text they have, so the more common one wins a tie.
    """
    named = labelled.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    rows = named.where("text is not null and lang is not null")
    share = F.lit(docs_per_language) / F.count("*")
    # The id counts too, so that copies of one text aren't taken all or none.
    place = F.pmod(F.xxhash64("text", "doc_id"), F.lit(1 << 30)) / float(1 << 30)
    sample = rows.join(F.broadcast(rows.groupBy("lang").agg(share.alias("share"))), "lang").where(place < F.col("share")).select("text", "lang")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_language: dict[str, list[np.ndarray]] = {}
            for text, lang in zip(*(c.to_pylist() for c in batch.columns)):
                by_language.setdefault(lang, []).append(trigrams(text))
            for lang, grams in by_language.items():
                values, counts = np.unique(np.concatenate(grams), return_counts=True)
                yield pa.RecordBatch.from_pydict({"lang": [lang] * len(values), "gram": values.astype(np.int64), "n": counts})

    counts = sample.mapInArrow(counted, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    total = F.sum("n").over(Window.partitionBy("lang"))
    rate = counts.select("lang", "gram", total.alias("total"), (F.col("n") / total).alias("rate"))
    used = rate.withColumn("most", F.max("rate").over(Window.partitionBy("gram"))).where(F.col("rate") >= least_share * F.col("most"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("rate"), "gram"))
    chosen = used.withColumn("rank", rank).where(F.col("rank") <= grams_per_language)
    lists = chosen.groupBy("lang").agg(F.max("total").alias("total"), F.collect_list("gram").alias("grams"))
    found = sorted(lists.collect(), key=lambda r: (-r.total, r.lang))
    return LanguageFilter.build({r.lang: np.array(r.grams, np.int64).astype(np.uint64) for r in found})


def identify_languages(docs: DataFrame, languages: LanguageFilter, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's id, ``lang_pred`` and ``score`` (0 to 1), from its text alone.

    ``und`` with score 0 stands for a null text and for one without any letter,
    and for every text when no language was learned.  Other columns of ``docs``
    are ignored.  An empty table gives an empty result.
    """
    model = docs.sparkSession.sparkContext.broadcast(languages)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.columns
            langs, scores = zip(*(model.value.predict(t.as_py()) for t in texts)) if len(texts) else ((), ())
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"]
            )

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_or_empty(text_col).alias("text"))
    return rows.mapInArrow(predicted, "doc_id long, lang_pred string, score double")
