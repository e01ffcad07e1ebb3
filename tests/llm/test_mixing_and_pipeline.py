"""Mixes meet their targets, and the pipeline keeps clean documents and its promises."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tiffin.llm.mixing import DOMAINS, domain_posteriors, domain_totals, mix_to_targets, with_toxic_apart


def test_domains_of_held_out_documents(spark, data_dir):
    path = f"{data_dir}/sf0.1"
    docs, labels = (spark.read.parquet(f"{path}/{t}.parquet") for t in ("documents", "labels"))
    got = domain_posteriors(docs, labels.where("doc_id % 3 != 1")).join(labels.where("doc_id % 3 = 1"), "doc_id")
    toxic, clean = (got.where(f"toxic = {t}").agg(F.avg((F.col("posterior")[2] > 0.5).cast("int"))).first()[0] for t in (1, 0))
    assert toxic > 0.65 and clean < 0.01


def test_rates_meet_targets(spark):
    rows = [(i, 50 + i % 90, [0.9, 0.05, 0.05] if i % 3 else [0.1, 0.2, 0.7]) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, tokens long, posterior array<double>")
    total = sum(domain_totals(docs))
    targets = {"good": 0.8 * total, "poor": 0.08 * total, "toxic": 0.12 * total}
    mixed = mix_to_targets(docs, targets)
    got = dict(zip(DOMAINS, domain_totals(mixed, F.col("rate"))))
    # Two kinds of documents can't meet three targets exactly; no other nonnegative rates come closer.
    good, bad = (np.array(p) * sum(n for _, n, q in rows if q == p) for p in (rows[1][2], rows[0][2]))
    rates = np.linspace(0, 1.5, 301)
    totals = rates[:, None, None] * good + rates[None, :, None] * bad
    best = ((totals - [targets[d] for d in DOMAINS]) ** 2).sum(axis=2).min()
    assert sum((got[d] - targets[d]) ** 2 for d in DOMAINS) <= best * 1.05
    assert mixed.where("rate < 0 or copies < 0").count() == 0
    assert mix_to_targets(docs.limit(0), targets).count() == 0


def test_copies_meet_targets(spark):
    rows = [(i, 50 + i % 90, [0.0, 0.0, 1.0] if i % 3 == 0 else [1.0, 0.0, 0.0]) for i in range(30_000)]
    docs = spark.createDataFrame(rows, "doc_id long, tokens long, posterior array<double>")
    good, _, toxic = domain_totals(docs)
    taken = domain_totals(mix_to_targets(docs, {"good": 1.09 * good, "toxic": 0.08 * toxic}), F.col("copies"))
    assert taken[0] == pytest.approx(1.09 * good, rel=0.01)
    assert taken[2] == pytest.approx(0.08 * toxic, rel=0.15)


def test_toxic_documents_leave_the_mix_and_others_are_taken_once(spark):
    rows = [(i, 10 + i % 50, [0.7, 0.2, 0.1] if i % 5 else [0.1, 0.1, 0.8]) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, tokens long, posterior array<double>")
    labels = spark.createDataFrame([(7, 1), (7, 1), (8, 0), (None, 1)], "doc_id long, toxic int")
    apart = with_toxic_apart(docs, labels)
    good, poor, toxic = domain_totals(apart)
    mixed = mix_to_targets(apart, {"good": good, "poor": poor})
    assert {r.doc_id: r.copies for r in mixed.collect()} == {i: int(i % 5 > 0 and i != 7) for i in range(2000)}
    assert toxic > 0 and domain_totals(mixed, F.col("copies")) == pytest.approx([good, poor, 0.0])


def test_unmeetable_targets_end(spark):
    docs = spark.createDataFrame([(1, 10, [1.0, 0.0, 0.0])], "doc_id long, tokens long, posterior array<double>")
    assert mix_to_targets(docs, {"toxic": 100.0}).first().rate == pytest.approx(0.0, abs=1e-9)


def test_pipeline(spark, data_dir):
    path = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{path}/documents.parquet")
    toxic = {r.doc_id for r in spark.read.parquet(f"{path}/labels.parquet").where("toxic = 1").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stored(stage(spark, docs, path), f"test-{name}")
        assert kept.columns == docs.columns
        if name == "language":
            assert kept.count() == docs.where("text rlike '\\\\p{L}'").count()
        if name == "mixing":
            gone = {r.doc_id for r in docs.join(kept, "doc_id", "left_anti").collect()}
            labelled = {r.doc_id for r in spark.read.parquet(f"{path}/labels.parquet").collect()}
            assert len((gone & labelled) - toxic) <= 0.03 * kept.count()
            assert toxic and not toxic & {r.doc_id for r in kept.collect()}
        docs = kept
    placed = corpus_pipeline.run(spark, path)
    assert sorted(r.doc_id for r in placed.collect()) == sorted(r.doc_id for r in docs.collect())


def test_stages_take_odd_rows_and_empty_tables(spark, data_dir):
    path = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{path}/documents.parquet")
    odd = spark.createDataFrame([(None, "no id", "en", "s", 5), (-5, None, None, None, None), (-6, "", "en", "s", 0)], docs.schema)
    for rows in (docs.unionByName(odd).unionByName(docs.limit(3)), docs.limit(0)):
        rows = rows.withColumns({"score": F.lit("x"), "node": F.lit(1), "start": F.lit(None).cast("int")})
        for _, stage in corpus_pipeline.STAGES:
            assert stage(spark, rows, path).count() <= rows.count()
