"""The corpus queries against plain-Python answers over whole tables, nulls and repeats included."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash

from tiffin.llm import queries

SPACES = " \t\n\x0b\f\r"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, spark, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path, {r.doc_id: r.text for r in spark.read.parquet(f"{path}/documents.parquet").collect()}


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def collected(df, types):
    assert dict(df.dtypes) == types
    rows = df.collect()
    found = {r.doc_id: tuple(r)[1:] for r in rows}
    assert len(found) == len(rows)
    return found


def test_exact_duplicates(spark, tables):
    path, texts = tables
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(i)
    want = {i: (min(ids), len(ids), i == min(ids), sha(k)) for k, ids in groups.items() for i in ids}
    types = {"doc_id": "bigint", "keep_id": "bigint", "group_size": "bigint", "kept": "boolean", "text_sha256": "string"}
    assert collected(queries.exact_duplicates(spark, path), types) == want


def test_repeated_lines(spark, tables):
    path, texts = tables
    lines = {i: (t or "").split("\n") for i, t in texts.items()}

    def key(line):
        return re.sub("[A-Z]+", lambda m: m.group().lower(), line.strip(SPACES))

    holders = defaultdict(set)
    for i, parts in lines.items():
        for part in parts:
            if len(k := key(part)) >= 20:
                holders[k].add(i)
    want = {}
    for i, parts in lines.items():
        kept = [p for p in parts if len(h := holders.get(key(p), ())) < 3 or max(h) == i]
        want[i] = (len(parts), len(parts) - len(kept), sha("\n".join(kept)))
    types = {"doc_id": "bigint", "n_lines": "bigint", "n_dropped": "bigint", "kept_sha256": "string"}
    assert collected(queries.repeated_lines(spark, path), types) == want


def test_repeated_passages(spark, tables):
    path, texts = tables
    data = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(hash(d[i : i + 200]) for d in data.values() for i in range(len(d) - 199))
    want = {}
    for doc, d in data.items():
        kept, end, removed, runs = [], 0, 0, 0
        for i in range(len(d) - 199):
            if seen[hash(d[i : i + 200])] > 1:
                if i > end or not runs:
                    kept.append(d[end:i])
                    runs, end = runs + 1, i
                removed, end = removed + i + 200 - end, i + 200
        want[doc] = (len(d), removed, runs, sha(b"".join([*kept, d[end:]])))
    types = {"doc_id": "bigint", "n_bytes": "bigint", "n_removed": "bigint", "n_spans": "bigint", "kept_sha256": "string"}
    assert collected(queries.repeated_passages(spark, path), types) == want


def test_near_duplicates(spark, tables):
    path, texts = tables
    prints = {}
    for i, t in texts.items():
        words = (t or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[j : j + 4]), 42) for j in range(max(1, len(words) - 3))] if words else []
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    label, todo = {}, sorted(prints)
    for first in todo:
        if first not in label:
            label[first], stack = first, [first]
            while stack:
                p = prints[stack.pop()]
                near = [j for j in todo if j not in label and (prints[j] ^ p).bit_count() <= 4]
                label |= dict.fromkeys(near, first)
                stack += near
    got = collected(queries.near_duplicates(spark, path), {"doc_id": "bigint", "fingerprint": "string", "component_id": "bigint"})
    assert got == {i: (f"{p:016x}", label[i]) for i, p in prints.items()}


def test_languages_and_shards_cover_every_document(spark, tables):
    path, texts = tables
    types = {"doc_id": "bigint", "held_out": "boolean", "lang_pred": "string", "score": "double"}
    got = collected(queries.document_languages(spark, path), types)
    assert {i: r[0] for i, r in got.items()} == {i: zlib.crc32(str(i).encode()) % 3 == 1 for i in texts}
    assert {i for i, r in got.items() if r[1] == "und"} == {i for i, t in texts.items() if not any(map(str.isalpha, t or ""))}
    shards = queries.sharded_documents(spark, path).collect()
    assert sorted(r.doc_id for r in shards) == sorted(texts)
    assert all(0 <= r.shard < 24 and r.law == "bytes" and r.grown_shard is None for r in shards)


def test_personal_data_columns(spark, tables):
    path, texts = tables
    for r in queries.personal_data_spans(spark, path).collect():
        text, spans = texts[r.doc_id] or "", [s.split(":") for s in r.spans.split(",") if s]
        emails = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        assert [(int(a), int(b)) for k, a, b in spans if k == "email"] == emails and r.n_email == len(emails)
        base = [":".join(s) for s in spans if s[0] in ("email", "ip", "card", "phone")]
        assert r.base_sha256 == sha(",".join(base)) and len(base) == r.n_email + r.n_ip + r.n_card + r.n_phone
