"""Match the rows of two streams that belong together and follow each other within a set time.

Both streams are kept in state for as long as a match can still come.  A row of
the first stream that finds none comes out alone once the watermark says that
none can come any more.

``start_cancellations`` and ``start_reorders`` use it for the question which
cancellations lose the customer: an order's first record is matched to the
record that cancels it, and the cancellation to the customer's next orders.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tiffin.functions.text import is_cancelled
from tiffin.operators.dedup import keep_first
from tiffin.session import join_path, use_rocksdb_state
from tiffin.streaming.aggregates import read_kept_stream
from tiffin.streaming.ingest import accepted_stream, keep_first_per_order
from tiffin.streaming.latest import start_delivery

CANCELLED = "order_id long, customer_id long, cancelled_at timestamp"


def match_within(
    first: DataFrame, second: DataFrame, key: str, second_key: str, first_time: str, second_time: str, minutes: int, delay: str, also: Column
) -> DataFrame:
    """Rows of ``first`` with each row of ``second`` of the same key, at most ``minutes`` later, for which ``also`` holds.

    The streams share no column names.  Time is cut into blocks as long as the
    match may take, and a row of ``first`` looks into its own block and the
    next, so that a busy key doesn't keep all its state in one task.  A row may
    therefore come out alone for one block and matched for the other; among the
    rows of one ``first`` row, a match counts before none.
    """
    seconds = minutes * 60

    def block(time: str) -> Column:
        return F.floor(F.unix_micros(time) / (seconds * 1_000_000))

    left = first.withWatermark(first_time, delay).withColumn("_first_block", F.explode(F.array(block(first_time), block(first_time) + 1)))
    right = second.withWatermark(second_time, delay).withColumn("_second_block", block(second_time))
    in_time = (F.col(second_time) >= F.col(first_time)) & (F.col(second_time) <= F.col(first_time) + F.expr(f"INTERVAL {seconds} SECONDS"))
    same = (F.col(key) == F.col(second_key)) & (F.col("_first_block") == F.col("_second_block"))
    return left.join(right, same & in_time & also, "left_outer").drop("_first_block", "_second_block")


def start_first_cancellations(source: DataFrame, out_dir: str, checkpoint: str, delay: str, trigger: dict[str, Any]) -> StreamingQuery:
    """Write each order's first record with status cancelled, from a stream of raw log records."""
    use_rocksdb_state(source.sparkSession)
    cancelled = keep_first_per_order(accepted_stream(source).where(is_cancelled()), delay)
    return start_delivery(cancelled, out_dir, checkpoint, trigger)


def start_cancellations(
    spark: SparkSession, kept_dir: str, cancelled_dir: str, out_dir: str, checkpoint: str, delay: str, trigger: dict[str, Any], days: int = 14
) -> StreamingQuery:
    """Write every cancelled order with the customer of its first record, if it was cancelled within ``days``."""
    orders = read_kept_stream(spark, kept_dir).select("order_id", "customer_id", F.col("arrival_ts").alias("placed_at"))
    closing = read_kept_stream(spark, cancelled_dir).select(F.col("order_id").alias("closed_id"), F.col("arrival_ts").alias("cancelled_at"))
    matched = match_within(orders, closing, "order_id", "closed_id", "placed_at", "cancelled_at", days * 1440, delay, F.lit(True))
    return start_delivery(matched.where("closed_id is not null").select("order_id", "customer_id", "cancelled_at"), out_dir, checkpoint, trigger)


def start_reorders(
    spark: SparkSession, cancellations_dir: str, kept_dir: str, out_dir: str, checkpoint: str, delay: str, trigger: dict[str, Any], minutes: int = 60
) -> StreamingQuery:
    """Write every cancellation with the customer's other orders of the next ``minutes``, or alone once none can come."""
    spark.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", "true")  # rows without a match come out without new ones
    cancelled = spark.readStream.schema(CANCELLED).parquet(join_path(cancellations_dir, "batch_id=*"))
    orders = read_kept_stream(spark, kept_dir).select(
        F.col("order_id").alias("reorder_id"), F.col("customer_id").alias("reorder_customer"), F.col("order_date").alias("reordered_at")
    )
    another = (F.col("reorder_id") != F.col("order_id")) & (F.col("reordered_at") > F.col("cancelled_at"))
    matched = match_within(cancelled, orders, "customer_id", "reorder_customer", "cancelled_at", "reordered_at", minutes, delay, another)
    return start_delivery(matched.drop("reorder_customer"), out_dir, checkpoint, trigger)


def read_reorders(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each cancelled order with the customer's next order, the one with the smaller id of several; null if there was none."""
    rows = spark.read.parquet(out_dir).where("customer_id is not null")
    return keep_first(rows, ["order_id"], ["reordered_at", "reorder_id"]).select("order_id", "customer_id", "cancelled_at", "reorder_id", "reordered_at")
