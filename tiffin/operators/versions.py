"""What changed between two versions of a table, repeats counted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def version_changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Rows that the versions hold a different number of times: ``change``, ``copies`` and the columns of ``old``.

    ``copies`` is that difference.  ``change`` is ``insert`` or ``delete`` when
    the other version has no row of that ``key`` at all, else ``update_after``
    (more in the new version) or ``update_before`` (more in the old one).  Taking
    the delete and update_before rows out of the old version and adding the
    others gives the new one.  Nulls equal each other.  Repeats are counted
    before they move, so a key with many rows is no burden.
    """
    columns = old.columns
    both = old.select(*columns, F.lit(1).alias("_old"), F.lit(0).alias("_new")).unionByName(
        new.select(*columns, F.lit(0).alias("_old"), F.lit(1).alias("_new"))
    )
    counted = both.groupBy(*columns).agg(F.sum("_old").alias("_old"), F.sum("_new").alias("_new"))
    more = F.col("_new") > F.col("_old")
    changed = counted.where("_old != _new").withColumn("copies", F.abs(F.col("_new") - F.col("_old")))
    held = both.groupBy(F.col(key).alias("_key")).agg(F.max("_old").alias("_in_old"), F.max("_new").alias("_in_new"))
    change = (
        F.when(more & (F.col("_in_old") == 0), "insert")
        .when(more, "update_after")
        .when(F.col("_in_new") == 0, "delete")
        .otherwise("update_before")
    )
    return changed.join(held, F.col(key).eqNullSafe(F.col("_key"))).select(change.alias("change"), "copies", *columns)
