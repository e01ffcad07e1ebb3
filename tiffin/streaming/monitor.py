"""What happened to the records of every micro-batch of the ingest."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tiffin.operators.records import POSITION, parse_log
from tiffin.schema import RECORD_KEY
from tiffin.sinks.files import write_batch
from tiffin.sinks.upsert import read_if_exists


def start_batch_counts(
    spark: SparkSession,
    source: DataFrame,
    counts_dir: str,
    checkpoint: str,
    trigger: dict[str, Any] | None = None,
    delay_minutes: int = 10,
) -> StreamingQuery:
    """Count each batch's records, rejects and late records, one small folder per batch.

    Give it the source and trigger of the ingest, so that both cut the log into
    the same batches.  The watermark follows from the greatest order times
    stored for the batches two or more before; a batch that comes again
    replaces its counts, and none is ever forgotten.
    """
    parsed = parse_log(source).select(*POSITION, "reason", F.col("typed.OrderDate").alias("order_date"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        earlier = read_if_exists(spark, counts_dir)
        seen = None if earlier is None else earlier.where(F.col("batch_id") <= batch_id - 2).agg(F.max("latest_order")).first()[0]
        delay = F.expr(f"INTERVAL {delay_minutes} MINUTES")
        mark = F.date_trunc("millisecond", F.lit(seen).cast("timestamp")) - delay
        accepted = F.col("reason").isNull()
        counts = batch.dropDuplicates(RECORD_KEY).agg(
            F.min(F.to_date("arrival_ts")).alias("arrival_day"),
            F.count(F.lit(1)).alias("records"),
            F.count_if(~accepted).alias("rejected"),
            F.count_if(accepted & (F.col("order_date") <= mark)).alias("late"),
            F.max(F.when(accepted, F.col("order_date"))).alias("latest_order"),
        )
        write_batch(counts.withColumn("watermark", mark), counts_dir, batch_id)

    return (
        parsed.writeStream.queryName("ingest_batch_counts")
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "5 seconds"}))
        .start()
    )


def batch_report(spark: SparkSession, counts_dir: str, fact_dir: str) -> DataFrame:
    """One row per batch: its records, split into rejected, late, repeated and appended ones."""
    appended = spark.read.parquet(fact_dir).groupBy("batch_id").agg(F.count(F.lit(1)).alias("appended"))
    counts = spark.read.parquet(counts_dir).join(appended, "batch_id", "left").na.fill(0, ["appended"])
    repeated = F.col("records") - F.col("rejected") - F.col("late") - F.col("appended")
    return counts.select(
        F.col("batch_id").cast("long"), "arrival_day", "watermark", "records", "rejected", "late", repeated.alias("repeated"), "appended"
    )
