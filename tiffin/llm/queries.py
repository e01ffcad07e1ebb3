"""Corpus queries: each applies one operator of this package to the whole ``documents`` table.

Every function takes the session and the folder that holds the tables and
returns one row per document unless its docstring says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm.decontaminate import find_benchmark_items
from tiffin.llm.exact_dedup import exact_groups
from tiffin.llm.filter_audit import audit_orders, failed_filters, with_labels
from tiffin.llm.language_id import identify_languages, learn_languages
from tiffin.llm.line_dedup import drop_repeated_lines
from tiffin.llm.mixing import DOMAINS, domain_totals, mix_to_targets, stored_posteriors
from tiffin.llm.nearest import nearest_neighbours
from tiffin.llm.pii import BASE_KINDS, personal_data
from tiffin.llm.sharding import balanced_shards
from tiffin.llm.simhash import near_duplicate_groups
from tiffin.llm.suffix_dedup import remove_repeats
from tiffin.llm.token_counts import token_counts
from tiffin.sources.tables import read_table


#: The mix wanted for training, as shares of all tokens.
WEIGHTS = {"good": 0.85, "poor": 0.10, "toxic": 0.05}
SHARDS = 24
#: A document with more tokens than this doesn't fit one training sequence.
SEQUENCE_TOKENS = 512


def held_out() -> Column:
    """Whether a document is kept from training, decided by its id alone: one third of all."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Domain probabilities of every document, and the rate and copies that bring the corpus to ``WEIGHTS``."""
    posteriors = stored_posteriors(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    total = sum(domain_totals(posteriors))
    mixed = mix_to_targets(posteriors, {name: share * total for name, share in WEIGHTS.items()})
    return mixed.select(
        "doc_id", "tokens", *[F.col("posterior")[k].alias(f"p_{name}") for k, name in enumerate(DOMAINS)], "rate", "copies"
    )


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's shard and place in it; shards are near equal in bytes and equal texts share one."""
    placed = balanced_shards(read_table(spark, tables_dir, "documents"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per document and benchmark item found in it, with their edit distance; clean documents have none."""
    return find_benchmark_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every text, learned from the labelled documents that aren't held out."""
    docs = read_table(spark, tables_dir, "documents")
    found = identify_languages(docs, learn_languages(docs.where(~held_out()).select("doc_id", "text", "lang")))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash in hex, and the group of near duplicates it belongs to."""
    found = near_duplicate_groups(read_table(spark, tables_dir, "documents"), shingle_words=4, max_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every text, and whether it is longer than one training sequence."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = token_counts(read_table(spark, tables_dir, "documents"), file)
    return counts.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes removed because they lie in a 200-byte string found elsewhere too, and the digest of what stays."""
    return remove_repeats(read_table(spark, tables_dir, "documents"), length=200).drop("kept")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays for each text, the size of its group, and the digest of its normalised text."""
    return exact_groups(read_table(spark, tables_dir, "documents"))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines before dropping, lines dropped as repeated, and the digest of the text that stays."""
    return drop_repeated_lines(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts per kind of personal data, a digest of these spans, and all spans found."""

    def number_of(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans: Column) -> Column:
        text = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
        return F.array_join(text, ",")

    base = [kind.name for kind in BASE_KINDS]
    found = personal_data(read_table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id",
        *[number_of(kind) for kind in base],
        F.sha2(joined(F.filter("spans", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )


def audited_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every source and every order of the five cleaning filters, what each step keeps, removes and finds gone already."""
    failed = failed_filters(read_table(spark, tables_dir, "documents"))
    return audit_orders(with_labels(failed, read_table(spark, tables_dir, "labels")))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, found in the lists of an index over the whole table."""
    return nearest_neighbours(read_table(spark, tables_dir, "embeddings"), lambda vec_id: vec_id % 100 == 0, k=10)
