"""The star-schema mart: tables, loads, refreshes and file layout.

Table definitions come from ``tiffin.schema``; DDL runs through ``spark.sql``
against the session catalog.  Loads hold extracts to the declared types and
send the rows that do not fit to a quarantine table with a reason.  Whole-table
rewrites go through ``commit_version`` so readers never see a partial table.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tiffin.operators.dedup import keep_first, keep_last
from tiffin.operators.quality import CONFORM
from tiffin.schema import DIMENSIONS, FACT_ORDERS, LOG_ORDER, MART_TABLES
from tiffin.session import join_path
from tiffin.sinks.files import commit_version, read_current
from tiffin.sinks.upsert import read_if_exists

DEFAULT_NAMESPACE = "food_delivery_mart"
#: Fact table property with the checkpoint location of the stream that fills it.
CHECKPOINT_PROPERTY = "stream.checkpointLocation"


# --- dimension loads -------------------------------------------------------


def load_dimension(
    spark: SparkSession, name: str, extract: DataFrame, table_dir: str, quarantine_dir: str
) -> DataFrame:
    """Replace a dimension with the typed rows of its extract; quarantine the rest.

    Returns the loaded table as read back.
    """
    accepted, rejected = CONFORM[name](extract)
    commit_version(spark, quarantine_dir, rejected.withColumn("loaded_at", F.current_timestamp()))
    commit_version(spark, table_dir, accepted)
    return read_current(spark, table_dir)


# --- full refresh ----------------------------------------------------------


def refresh_mart(
    spark: SparkSession,
    extracts: dict[str, DataFrame],
    location: str,
    namespace: str = DEFAULT_NAMESPACE,
) -> DataFrame:
    """Recreate the namespace and four typed tables, load dimensions, empty fact.

    Steps run in order: namespace, drops, dimension tables, fact table (with a
    fresh stream checkpoint location recorded as a table property), then the
    dimension loads with rejects quarantined beside the mart.  Returns one row
    per table with its row count after the refresh.
    """
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION '{location}'")
    for table in MART_TABLES:
        spark.sql(f"DROP TABLE IF EXISTS {namespace}.{table.name}")
    for table in DIMENSIONS:
        spark.sql(f"CREATE TABLE {namespace}.{table.name} ({table.ddl_columns()}) USING parquet")
    checkpoint = join_path(location, "_checkpoints", f"fact_orders-{uuid.uuid4().hex}")
    spark.sql(
        f"CREATE TABLE {namespace}.{FACT_ORDERS.name} ({FACT_ORDERS.ddl_columns()}) USING parquet "
        f"TBLPROPERTIES ('{CHECKPOINT_PROPERTY}' = '{checkpoint}')"
    )
    for table in DIMENSIONS:
        accepted, rejected = CONFORM[table.name](extracts[table.name])
        accepted.write.insertInto(f"{namespace}.{table.name}", overwrite=True)
        rejected.write.mode("overwrite").parquet(join_path(location, "_quarantine", table.name))
    counts = [
        spark.table(f"{namespace}.{t.name}").select(F.lit(t.name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
        for t in MART_TABLES
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# --- text round trip -------------------------------------------------------

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str) -> None:
    """UTF-8 comma-separated text with a header; quotes doubled; null as an empty field."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).option("nullValue", "").csv(path)


def read_csv(spark: SparkSession, path: str, schema: str | StructType, line_breaks: bool = False) -> DataFrame:
    """Read comma-separated text by position; fail on bad lines.

    ``line_breaks`` allows them inside quotes.  Each file is then read by one
    task; without them large files are split.
    """
    return (
        spark.read.options(**CSV_OPTIONS)
        .option("multiLine", line_breaks)
        .option("mode", "FAILFAST")
        .schema(schema)
        .csv(path)
    )


# --- file layout -----------------------------------------------------------


def compact(spark: SparkSession, source: str, table_dir: str, target_bytes: int = 128 * 1024 * 1024) -> DataFrame:
    """Rewrite a Parquet table into files of about ``target_bytes``, atomically.

    No shuffle: the scan packs input files into splits of ``target_bytes``
    and each split becomes one output file.  The new files are committed as a
    new version; readers switch only once all of them exist.
    """
    # No cost per opened file: else many small files fill a split before their bytes do.
    packing = {
        "spark.sql.files.maxPartitionBytes": str(target_bytes),
        "spark.sql.files.minPartitionNum": "1",
        "spark.sql.files.openCostInBytes": "0",
    }
    saved = {k: spark.conf.get(k, None) for k in packing}
    for k, v in packing.items():
        spark.conf.set(k, v)
    try:
        commit_version(spark, table_dir, spark.read.parquet(source))
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    return read_current(spark, table_dir)


def write_by_day(fact: DataFrame, path: str, max_records_per_file: int = 5_000_000) -> None:
    """Write the fact into one folder per UTC order day (null dates in a folder of their own).

    Dynamic partition overwrite: writing some days again replaces exactly
    those days' folders.  Rows are rebalanced by day before the write, so
    each task writes few day folders; adaptive execution splits a very busy
    day over several tasks (files) and packs quiet days together, sized by
    ``spark.sql.adaptive.advisoryPartitionSizeInBytes``.
    """
    day = F.to_date("order_date").alias("order_day")
    (
        fact.select("*", day)
        .hint("rebalance", "order_day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy("order_day")
        .parquet(path)
    )


# --- merges and backfills --------------------------------------------------


def merge_latest(fact: DataFrame, accepted: DataFrame) -> DataFrame:
    """The fact table after upserting each order's latest accepted log record.

    The latest record replaces every fact row of its order; other orders keep
    their distinct rows.  Applying the merge to its own result changes nothing.
    """
    latest = keep_last(accepted, ["order_id"], LOG_ORDER).select(*FACT_ORDERS.names)
    kept = fact.select(*FACT_ORDERS.names).distinct().join(latest.select("order_id"), "order_id", "left_anti")
    return latest.unionByName(kept)


def backfill_rows(
    accepted: DataFrame, existing_fact: DataFrame, start: datetime | str, end: datetime | str
) -> DataFrame:
    """Orders first seen in [start, end) of arrival time that the fact does not hold yet."""
    in_range = accepted.where(
        (F.col("arrival_ts") >= F.lit(start).cast("timestamp")) & (F.col("arrival_ts") < F.lit(end).cast("timestamp"))
    )
    first = keep_first(in_range, ["order_id"], LOG_ORDER).select(*FACT_ORDERS.names)
    return first.join(existing_fact.select("order_id"), "order_id", "left_anti")


def append_backfill(
    spark: SparkSession, fact: DataFrame, accepted: DataFrame, segments_dir: str, start: datetime | str, end: datetime | str
) -> DataFrame:
    """Append an arrival range's new orders to the fact table's segments; returns all segments.

    Orders that the fact table or an earlier segment holds are left out, so
    running a range again appends nothing.  A write that breaks is
    cleared by Spark's commit protocol before readers see it.
    """
    held, earlier = fact.select("order_id"), read_if_exists(spark, segments_dir)
    if earlier is not None:
        held = held.unionByName(earlier.select("order_id"))
    backfill_rows(accepted, held, start, end).write.mode("append").parquet(segments_dir)
    return spark.read.parquet(segments_dir)
