"""Open the log as a stream that starts at the newest record.

A file-source stream reads a folder from its oldest file, so "start at the
newest record" is kept as a start position: the arrival time at which the job
was first started.  It is saved beside the checkpoint the first time and read
back on every restart, so a restarted job resumes from its checkpointed
offsets and never delivers records that arrived at or before the original
start, whatever time it is restarted at.  Copies of a record (equal shard and
sequence number, same arrival time) are delivered once.
"""

from __future__ import annotations

from datetime import datetime, timezone
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tiffin.sinks.files import write_batch
from tiffin.streaming.once import first_deliveries

START_SCHEMA = "start_position timestamp"


def start_position_path(checkpoint: str) -> str:
    return checkpoint.rstrip("/") + "_start_position"


def saved_start(spark: SparkSession, checkpoint: str, start: datetime | str | None = None) -> datetime:
    """The saved start position, saving ``start`` (or now) the first time."""
    path = start_position_path(checkpoint)
    try:
        saved = spark.read.schema(START_SCHEMA).json(path).first()
    except Exception:
        saved = None
    if saved is not None:
        return saved["start_position"]
    first = start or datetime.now(timezone.utc).replace(tzinfo=None)
    row = spark.createDataFrame([(str(first),)], "s string").select(F.col("s").cast("timestamp").alias("start_position"))
    row.coalesce(1).write.mode("errorifexists").json(path)
    return spark.read.schema(START_SCHEMA).json(path).first()["start_position"]


def records_after(log: DataFrame, start: datetime) -> DataFrame:
    """Log records that arrived strictly after ``start``."""
    return log.where(F.col("arrival_ts") > F.lit(start).cast("timestamp")).select(
        "shard_id", "sequence_number", "partition_key", "arrival_ts", "data"
    )


def start_from_latest(
    spark: SparkSession,
    log: DataFrame,
    out_dir: str,
    checkpoint: str,
    start: datetime | str | None = None,
    trigger: dict[str, Any] | None = None,
) -> StreamingQuery:
    """Deliver records arriving after the job's first start, each once, per batch."""
    position = saved_start(spark, checkpoint, start)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(first_deliveries(batch, batch_id, out_dir), out_dir, batch_id)

    return (
        records_after(log, position)
        .writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "5 seconds"}))
        .start()
    )


def start_delivery(log: DataFrame, out_dir: str, checkpoint: str, trigger: dict[str, Any] | None = None) -> StreamingQuery:
    """Write every batch of a stream to a folder of its own; a batch that comes again replaces its folder."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out_dir, batch_id)

    return (
        log.writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "5 seconds"}))
        .start()
    )
