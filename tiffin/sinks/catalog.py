"""Append to a catalog table without adding a row twice."""

from __future__ import annotations

from pyspark.sql import DataFrame


def append_new(df: DataFrame, table: str, key: str = "order_id") -> None:
    """Append the rows whose key the table does not hold yet.

    An append appears as a whole or not at all, so a batch that comes again
    after a failure finds either nothing or all of its rows, and adds the rest.
    """
    spark = df.sparkSession
    spark.catalog.refreshTable(table)  # another session may have written to it
    held = spark.table(table)
    df.join(held.select(key), key, "left_anti").select(*held.columns).write.insertInto(table)
