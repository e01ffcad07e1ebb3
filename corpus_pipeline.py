"""A training corpus from raw documents, in five stages.

``STAGES`` lists (name, function); each function takes (spark, docs, tables_dir)
and returns the documents that go on.  All stages but the last return the
columns of ``documents``.  ``run`` writes every stage's result as Parquet in the
shared folder and hands the files to the next stage, so a lost executor or a
restart costs one stage at most.

Rows with a null id can't be told apart by the stages and don't go on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm.decontaminate import find_benchmark_items
from tiffin.llm.language_id import UNKNOWN, identify_languages, learn_languages
from tiffin.llm.mixing import domain_totals, mix_to_targets, stored_posteriors, with_toxic_apart
from tiffin.llm.sharding import balanced_shards
from tiffin.llm.simhash import near_duplicate_groups
from tiffin.session import stored
from tiffin.sources.tables import read_table

#: A text must use at least this share of its language's trigrams.
LEAST_SCORE = 0.2
SHARDS = 24
#: Texts that Spark hands to a Python worker at a time.  Workers of several stages live side by side on an executor.
BATCH_TEXTS = 1000


def language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones know; texts without letters and gibberish go."""
    _hand_out_few_texts(spark)
    found = identify_languages(docs, learn_languages(docs))
    rejected = found.where((F.col("lang_pred") == UNKNOWN) | (F.col("score") < LEAST_SCORE)).select("doc_id")
    return _without(docs, rejected)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    _hand_out_few_texts(spark)
    groups = near_duplicate_groups(docs, shingle_words=4, max_bits=4)
    return _without(docs, groups.where("doc_id != component_id").select("doc_id"))


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, edited or not."""
    _hand_out_few_texts(spark)
    found = find_benchmark_items(docs, read_table(spark, tables_dir, "benchmark"))
    return _without(docs, found.select("doc_id").distinct())


def mixing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The mix of all clean tokens and no toxic ones.

    Toxic is what is labelled so or more likely toxic than not.  The targets of
    the other domains are what the clean documents hold of them, so each of
    these is taken once.
    """
    labels = read_table(spark, tables_dir, "labels")
    posteriors = stored(with_toxic_apart(stored_posteriors(docs, labels), labels), "mixing-domains")
    good, poor, _ = domain_totals(posteriors)
    mixed = mix_to_targets(posteriors, {"good": good, "poor": poor, "toxic": 0.0})
    return _without(docs, mixed.where("copies < 1").select("doc_id"))


def sharding(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The shard and the place in it of every document; equal texts share a shard."""
    return balanced_shards(docs, SHARDS)


STAGES = [
    ("language", language),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("sharding", sharding),
]


def _hand_out_few_texts(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_TEXTS))


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    # Written out, so that adaptive execution knows its size: a short list is sent to all tasks instead of moving texts.
    return docs.where("doc_id is not null").join(stored(dropped, "dropped-documents"), "doc_id", "left_anti").select(docs.columns)


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table; returns the last one's result."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
