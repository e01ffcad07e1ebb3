"""Mixing a corpus to target weights per domain, with soft domain membership.

A classifier learned from the labelled documents gives every document the
probability of each domain.  Documents then get nonnegative rates, so that the
expected tokens per domain match the targets.  The rates are found by projected
gradient steps on the squared miss of the totals: one small aggregation over
the cluster per step, after which each document's rate moves by the dot product
of its probabilities and one vector with an entry per domain.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.llm.text import text_or_empty
from tiffin.session import stored

#: What the labels tell apart: well written, badly written, and toxic text of either kind.
DOMAINS = ["good", "poor", "toxic"]
#: How often a step that brings the totals no closer is halved before the rates count as settled.
HALVINGS = 4


def label_domain() -> Column:
    """The number of a label row's domain in ``DOMAINS``; null without a quality and a toxic mark."""
    return F.when(F.col("toxic") == 1, 2.0).when(F.col("quality") == 1, 0.0).when(F.col("quality") == 0, 1.0)


def words_and_symbols(text: Column) -> Column:
    """Lower-cased words, and runs of anything else but white space."""
    low = F.lower(text)
    return F.array_remove(F.concat(F.split(low, r"[^\p{L}]+"), F.regexp_extract_all(low, F.lit(r"[^\p{L}\s]+"), F.lit(0))), "")


def domain_posteriors(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    sample_docs: int = 10_000,
    vocabulary_size: int = 20_000,
) -> DataFrame:
    """Each document's id, ``tokens`` (words and symbol runs) and ``posterior`` (one probability per domain).

    The classifier is fitted on a sample of about ``sample_docs`` labelled
    documents, whole texts, over their ``vocabulary_size`` most frequent words;
    it scores all documents.  Where fewer than two
    domains are labelled there is nothing to tell apart: every document gets
    the labelled domain, or equal probabilities without any label.  A null text
    counts as empty.  Other columns of ``docs`` are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), words_and_symbols(text_or_empty(text_col)).alias("words"))
    known = labels.select("doc_id", label_domain().alias("label")).where("doc_id is not null and label is not null")
    found = {r.label for r in known.select("label").distinct().collect()}
    share = min(1.0, sample_docs / max(1, known.count()))
    # The sample's size is bounded, so its ids can go to every task and no text is shuffled.
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    train = stored(rows.join(F.broadcast(sample), "doc_id").select("words", "label"), "mixing-sample")
    if len(found) < 2 or train.select("label").distinct().count() < 2:
        flat = [float(i in found) if found else 1 / len(DOMAINS) for i in range(len(DOMAINS))]
        flat = [p / sum(flat) for p in flat]
        return rows.select("doc_id", F.size("words").cast("long").alias("tokens"), F.array(*map(F.lit, flat)).alias("posterior"))
    vocabulary = CountVectorizer(
        inputCol="words", outputCol="features", vocabSize=vocabulary_size, minDF=5.0 if train.count() >= 1000 else 1.0, binary=True
    ).fit(train)
    learner = LogisticRegression(family="multinomial", maxIter=50, regParam=3e-4, elasticNetParam=1.0, standardization=False)
    model = learner.fit(vocabulary.transform(train).select("features", "label"))
    scored = model.transform(vocabulary.transform(rows)).select(
        "doc_id", F.size("words").cast("long").alias("tokens"), vector_to_array("probability").alias("posterior")
    )
    missing = F.array_repeat(F.lit(0.0), len(DOMAINS) - model.numClasses)
    return scored.withColumn("posterior", F.concat("posterior", missing))


def with_toxic_apart(posteriors: DataFrame, labels: DataFrame) -> DataFrame:
    """Posteriors in which a document is either toxic altogether or not at all.

    Toxic is what is labelled so, or more likely toxic than not.  The small
    chance of toxicity that every clean text carries goes to its other domains.
    """
    marked = labels.where("toxic = 1").select("doc_id", F.lit(True).alias("marked")).distinct()
    good, poor, toxic = (F.col("posterior")[k] for k in range(len(DOMAINS)))
    apart = F.when(F.col("marked") | (toxic > 0.5), F.array(F.lit(0.0), F.lit(0.0), F.lit(1.0))).otherwise(
        F.array(good / (good + poor), poor / (good + poor), F.lit(0.0))
    )
    return posteriors.join(marked, "doc_id", "left").withColumn("posterior", apart).drop("marked")


def domain_totals(posteriors: DataFrame, rate: Column | None = None) -> list[float]:
    """Expected tokens per domain, each document taken at ``rate`` (1 if not given)."""
    tokens = F.col("tokens") * (F.lit(1.0) if rate is None else rate)
    sums = [F.sum(tokens * F.col("posterior")[k]) for k in range(len(DOMAINS))]
    return [x or 0.0 for x in posteriors.agg(*sums).first()]


def _rate(steps: list[np.ndarray]) -> Column:
    """A document's rate after the steps: from 1, each time moved along its probabilities and cut off at 0."""
    rate = F.lit(1.0)
    for step in steps:
        move = sum((F.col("posterior")[k] * float(x) for k, x in enumerate(step)), F.lit(0.0))
        rate = F.greatest(F.lit(0.0), rate - move)
    return rate


def mix_to_targets(posteriors: DataFrame, targets: dict[str, float], tolerance: float = 1e-4) -> DataFrame:
    """``posteriors`` with each document's ``rate`` and how many ``copies`` of it the mix takes.

    ``targets`` gives the wanted tokens per domain; domains left out are wanted
    without any.  Steps are scaled by the inverse Gram matrix of the documents
    still taken, and go on until the totals miss the targets by less than
    ``tolerance`` of all tokens or come no closer: targets that no nonnegative
    rates can meet are met as nearly as possible.  ``copies`` rounds the rate
    up or down by a hash of the id, so their totals meet the targets too and a
    rerun takes the same documents.
    An empty table gives an empty result.
    """
    wanted = np.array([float(targets.get(name, 0.0)) for name in DOMAINS])
    steps: list[np.ndarray] = []
    miss, halved = np.inf, 0
    pairs = [(i, j) for i in range(len(DOMAINS)) for j in range(len(DOMAINS))]
    posterior = F.col("posterior")
    while True:
        rate = _rate(steps)
        taken = F.when(rate > 0, F.col("tokens")).otherwise(0)
        row = posteriors.agg(
            *[F.sum(F.col("tokens") * rate * posterior[k]) for k in range(len(DOMAINS))],
            *[F.sum(taken * posterior[i] * posterior[j]) for i, j in pairs],
        ).first()
        sums = np.array([x or 0.0 for x in row], float)
        gap = sums[: len(DOMAINS)] - wanted
        if np.abs(gap).max() <= tolerance * wanted.sum():
            break
        if gap @ gap > (1 - tolerance) * miss:  # no closer: a shorter step, or none
            if halved == HALVINGS:
                steps.pop()
                break
            steps[-1], halved = steps[-1] / 2, halved + 1
            continue
        miss, halved = gap @ gap, 0
        steps.append(np.linalg.pinv(sums[len(DOMAINS) :].reshape(len(DOMAINS), -1), rcond=1e-9) @ gap)
    chance = F.pmod(F.xxhash64(F.lit("mix"), "doc_id"), F.lit(1 << 30)) / float(1 << 30)
    copies = F.floor(F.col("rate") + chance)
    return posteriors.withColumn("rate", _rate(steps)).withColumn("copies", copies.cast("int"))


def stored_posteriors(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``domain_posteriors``, computed once: the steps read them again and again."""
    return stored(domain_posteriors(docs, labels), "mixing-posteriors")
