"""A dimension that keeps its earlier versions, brought up to date from full extracts.

A history table has the extract's columns and ``valid_from`` and ``valid_to``:
the time of the first extract that holds a row with these values, and of the
first later one that doesn't (null while it is current).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def start_history(extract: DataFrame, taken_at: datetime) -> DataFrame:
    """The history after its first extract."""
    return extract.distinct().withColumns(
        {"valid_from": F.lit(taken_at).cast("timestamp"), "valid_to": F.lit(None).cast("timestamp")}
    )


def apply_extract(history: DataFrame, extract: DataFrame, key: str, taken_at: datetime) -> DataFrame:
    """The history after one more full extract, later than all before it.

    Rows that changed or are missing are closed, new and changed ones opened.
    Values are compared exactly, null equals null.  Applying the latest extract
    again changes nothing.  ``key`` is unique in an extract; exact repeats count once.
    """
    fresh = start_history(extract, taken_at)
    columns = fresh.columns
    old = history.where("valid_to is null").select(key, F.struct(*columns).alias("old"))
    new = fresh.select(key, F.struct(*columns).alias("new"))
    same = F.lit(True)
    for name in extract.columns:
        same = same & F.col("old")[name].eqNullSafe(F.col("new")[name])
    closed = F.when(F.col("old").isNotNull(), F.col("old").withField("valid_to", F.lit(taken_at).cast("timestamp")))
    versions = F.when(F.col("old").isNotNull() & F.col("new").isNotNull() & same, F.array("old")).otherwise(
        F.filter(F.array(closed, "new"), lambda row: row.isNotNull())
    )
    current = old.join(new, key, "full_outer").select(F.explode(versions).alias("row")).select("row.*")
    return history.where("valid_to is not null").select(*columns).unionByName(current)


def count_while_valid(history: DataFrame, events: DataFrame, key: str, at: str, name: str) -> DataFrame:
    """``history`` with the number of ``events`` that fall into each version's time, as column ``name``."""
    version = history.select(F.col(key).alias("_key"), "valid_from", "valid_to")
    during = (F.col(at) >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col(at) < F.col("valid_to")))
    # Events of one key and time are counted before they meet the versions.
    counted = events.groupBy(key, at).agg(F.count("*").alias("_n"))
    totals = (
        counted.join(version, (F.col(key) == F.col("_key")) & during)
        .groupBy("_key", "valid_from")
        .agg(F.sum("_n").alias(name))
        .withColumnRenamed("_key", key)
    )
    return history.join(totals, [key, "valid_from"], "left").fillna(0, [name])
