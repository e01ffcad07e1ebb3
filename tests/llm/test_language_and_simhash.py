"""Languages on held-out texts, and near-duplicate groups against brute force."""

from __future__ import annotations

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from tiffin.llm import simhash
from tiffin.llm.language_id import LanguageFilter, identify_languages, learn_languages, trigrams


def test_held_out_languages(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    learned = learn_languages(docs.where("doc_id % 3 != 1"))
    held = docs.where("doc_id % 3 = 1 and lang is not null and text is not null")
    got = identify_languages(held, learned).join(held.select("doc_id", "lang"), "doc_id")
    right, scores = got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.min("score")).first()
    assert right > 0.97
    assert 0 <= scores <= 1


def test_rare_language_is_learned(spark):
    rows = [(i, f"the cat sat on mat {i}", "en") for i in range(5000)] + [(-1, "ĉiuj homoj estas denaske liberaj", "eo")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert learn_languages(docs, docs_per_language=50).languages == ["en", "eo"]
    copies = docs.where("lang = 'en'").withColumn("text", F.lit("one text in many copies"))
    assert learn_languages(copies, docs_per_language=50).languages == ["en"]


def test_texts_without_letters_and_odd_rows(spark):
    texts = [None, "", "12 + 3!", "the", "a", "THE cat", "é" * 200_000, "漢字"]
    docs = spark.createDataFrame([(t, i, "zz", 0.5) for i, t in enumerate(texts)], "text string, doc_id long, lang_pred string, score double")
    model = LanguageFilter.build({"en": trigrams("the cat sat a"), "fr": trigrams("é è le été éé éééé")})
    got = {r.doc_id: (r.lang_pred, r.score) for r in identify_languages(docs, model).collect()}
    assert [got[i][0] for i in range(7)] == ["und", "und", "und", "en", "en", "en", "fr"]
    assert got[7] == ("en", 0.0)  # letters of no learned language: the first one, without support
    assert identify_languages(docs.limit(0), model).count() == 0
    assert identify_languages(docs, learn_languages(docs.limit(0), lang_col="lang_pred")).where("lang_pred != 'und'").count() == 0


def plain_fingerprint(text, k):
    words = bytes(text or "", "utf-8").lower().split()
    shingles = [b" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints(spark):
    texts = [None, "", " \n", "one", "One two", "a b c d", "a b c d e", "A  b\x0bc\td e é É", "x y " * 70_000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, fingerprint int")
    got = {r.doc_id: r.fingerprint % 2**64 for r in simhash.fingerprints(docs, 4).collect()}
    assert got == {i: plain_fingerprint(t, 4) for i, t in enumerate(texts)}


def components(prints, bits):
    label = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i in range(len(prints)):
            for j in range(i):
                if label[i] != label[j] and (prints[i] ^ prints[j]).bit_count() <= bits:
                    label[i] = label[j] = min(label[i], label[j])
                    changed = True
    return label


def test_close_fingerprints_in_split_cells(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 7)
    rng = random.Random(6)
    prints = {0, 2**64 - 1, 0b1111, 0b11111}
    for _ in range(12):
        seed = rng.getrandbits(64)
        for _ in range(12):
            near = seed
            for _ in range(rng.randrange(7)):
                near ^= 1 << rng.randrange(64)
            prints.add(near)
    prints = sorted(prints)
    rows = [(i, p - 2**64 * (p >> 63)) for i, p in enumerate(prints)]
    nodes = spark.createDataFrame(rows, "node long, fingerprint long")
    labels = {r.node: r.label for r in simhash.connected_components(simhash.close_links(nodes, 4)).collect()}
    assert [labels.get(i, i) for i in range(len(prints))] == components(prints, 4)


def test_near_duplicate_groups(spark):
    base = " ".join(f"word{i}" for i in range(400))
    texts = [base, base.upper(), base + " tail", "other text entirely here", None, "", "other text entirely here"]
    docs = spark.createDataFrame([(i + 10, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, node int")
    got = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(docs).collect()}
    assert [got[i + 10] for i in range(7)] == [10, 10, 10, 13, 14, 14, 13]
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_more_languages_than_one_mask_holds():
    # Made up: every language has a letter of its own.
    words = {f"l{i}": chr(0x4E00 + i) * 3 + " " + chr(0x4E00 + i) * 5 for i in range(150)}
    known = LanguageFilter.build({name: np.unique(trigrams(word)) for name, word in words.items()})
    assert all(known.predict(word) == (name, 1.0) for name, word in words.items())
