"""Keep an order status table current from the log stream.

Each micro-batch reduces its accepted records to one row per order (latest
record, record count) and merges it into the table: the later record by
(arrival, shard, sequence) wins, so a late batch never brings back an older
status, and counts add up.  Every row remembers the last batch that changed
it, so a retried batch, whose orders all carry its id or a later one, is not
counted twice.  The table is partitioned by a hash bucket of the order id;
the number of buckets is the stream's shuffle partition count, which the
checkpoint records and restores on every restart, so the layout of an
existing table never changes under it.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tiffin.functions.text import status_key
from tiffin.schema import LOG_ORDER
from tiffin.session import stored
from tiffin.sinks.files import write_batch
from tiffin.sinks.upsert import read_upserted, upsert
from tiffin.streaming.ingest import accepted_stream
from tiffin.streaming.once import first_deliveries

STATUS_COLUMNS = ["order_id", "status", "updated_at", "updates"]


def batch_latest(batch: DataFrame, batch_id: int, buckets: int) -> DataFrame:
    per_order = batch.groupBy("order_id").agg(
        F.max(F.struct(*LOG_ORDER, status_key().alias("status"))).alias("_pos"),
        F.count(F.lit(1)).alias("updates"),
    )
    return per_order.select(
        "order_id",
        F.col("_pos.status").alias("status"),
        F.col("_pos.arrival_ts").alias("updated_at"),
        "updates",
        F.struct(*[F.col(f"_pos.{c}").alias(c) for c in LOG_ORDER]).alias("position"),
        F.lit(batch_id).cast("bigint").alias("last_batch"),
        F.pmod(F.xxhash64("order_id"), F.lit(buckets)).alias("bucket"),
    )


def combine(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge each order's current row with its batch row (later position wins, counts add)."""
    cur = current.select([F.col(c).alias(f"c_{c}") for c in current.columns])
    j = updates.join(cur, updates["order_id"] == cur["c_order_id"], "left")
    applied = F.col("c_last_batch").isNotNull() & (F.col("c_last_batch") >= F.col("last_batch"))
    newer = F.col("c_position").isNull() | (F.col("position") > F.col("c_position"))

    def pick(name: str):
        return F.when(applied, F.col(f"c_{name}")).when(newer, F.col(name)).otherwise(F.col(f"c_{name}"))

    return j.select(
        "order_id",
        pick("status").alias("status"),
        pick("updated_at").alias("updated_at"),
        F.when(applied, F.col("c_updates")).otherwise(F.coalesce(F.col("c_updates"), F.lit(0)) + F.col("updates")).alias(
            "updates"
        ),
        pick("position").alias("position"),
        F.when(applied, F.col("c_last_batch")).otherwise(F.col("last_batch")).alias("last_batch"),
        "bucket",
    )


def start_status_updates(
    spark: SparkSession,
    source: DataFrame,
    table_dir: str,
    checkpoint: str,
    trigger: dict[str, Any] | None = None,
    buckets: int | None = None,
) -> StreamingQuery:
    """Upsert each batch's latest status per order into the status table.

    The keys of counted records are kept beside the table, so that a copy in a
    later batch isn't counted again.
    """
    records, counted = accepted_stream(source), table_dir.rstrip("/") + "_records"

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = stored(first_deliveries(batch, batch_id, counted), "status-records")
        write_batch(batch.select(*LOG_ORDER), counted, batch_id)
        n = buckets or int(batch.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        upsert(batch_latest(batch, batch_id, n), table_dir, ["order_id"], "bucket", combine)

    return (
        records.writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "5 seconds"}))
        .start()
    )


def read_status(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_upserted(spark, table_dir).select(*STATUS_COLUMNS)
