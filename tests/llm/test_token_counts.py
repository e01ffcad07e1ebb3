"""Token counts against the tokenizer library itself."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from tiffin.llm.token_counts import token_counts


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_counts_equal_the_library(spark, data_dir, tokenizer_file):
    rng = random.Random(4)
    odd = ["aaa", "a", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", " ", "​", "é", "é", "漢字", "𝄞", "'s", "'LL", "½", "Ⅷ", "١٢", "_", "<|endoftext|>",
           "!!", "0", "the", "The", "\x00", "\r\n", "ǅ", "﻿", "🏳️‍🌈"]
    texts = [None, "", "a" * 30_000, " " * 5_000, "ab" * 5_000, "".join(rng.choice("abcdefgh") for _ in range(5_000)), "x  <|endoftext|>  y"]
    texts += ["".join(rng.choice(odd) for _ in range(rng.randrange(25))) for _ in range(1500)]
    texts += [r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("text").collect()]
    docs = spark.createDataFrame([(t, i, "x") for i, t in enumerate(texts)], "text string, doc_id long, n_tokens string")
    library = Tokenizer.from_file(tokenizer_file)
    want = [len(e.ids) for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    got = {r.doc_id: r for r in token_counts(docs, tokenizer_file).collect()}
    assert [got[i].n_tokens for i in range(len(texts))] == want
    assert [got[i].n_bytes for i in range(len(texts))] == [len((t or "").encode()) for t in texts]
    assert token_counts(docs.limit(0), tokenizer_file).count() == 0
