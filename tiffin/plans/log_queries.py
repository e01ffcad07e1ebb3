"""Queries over the raw order log.

Each function takes a session and the folder holding the tables, and returns
a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiffin.operators import log_reports as L
from tiffin.operators import records as R
from tiffin.session import join_path, run_dir
from tiffin.sinks.files import write_batch
from tiffin.sources import tables

REPLAY_START = "2026-11-28 12:00:00"
PAGE_START = "2026-11-26 00:00:00"


def decode_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct record's payload as UTF-8 text (bad bytes become U+FFFD)."""
    return R.decoded_payloads(tables.order_log(spark, tables_dir))


def parse_order_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct record parsed against the order schema, flagged when malformed."""
    return R.parse_report(tables.order_log(spark, tables_dir))


def conform_fact_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted records, typed to the fact table, with their log position."""
    return R.accepted_records(tables.order_log(spark, tables_dir))


def corrupt_record_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that cannot become fact rows, written to a quarantine table and read back."""
    path = join_path(run_dir(spark, "quarantine"), "order_quarantine")
    write_batch(R.rejected_records(tables.order_log(spark, tables_dir)), path, 0)
    return spark.read.parquet(path).drop("batch_id")


def dedup_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order once, from its first accepted record in log order (no watermark)."""
    return L.first_accepted(R.accepted_records(tables.order_log(spark, tables_dir), distinct=False))


def late_order_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted records the ingest's ten-minute watermark drops, with that watermark."""
    log = tables.order_log(spark, tables_dir)
    return L.late_records(R.accepted_records(log), log)


def replay_from_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records from a point in arrival time, all shards."""
    return L.replay_from(tables.order_log(spark, tables_dir), REPLAY_START)


def replay_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First page of 100 records per shard from a point in arrival time, with cursors."""
    return L.replay_page(tables.order_log(spark, tables_dir), PAGE_START, 100)


def replay_all_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page of 100 records per shard from a point in arrival time to the end of the log."""
    return L.replay_pages(tables.order_log(spark, tables_dir), PAGE_START, 100)


def producer_retry_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads the producer sent more than once."""
    return L.producer_retries(tables.order_log(spark, tables_dir))


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per field name: objects with names outside the order schema or lacking one of it."""
    return L.schema_drift(tables.order_log(spark, tables_dir))


def shard_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and bytes per shard per minute of arrival."""
    return L.shard_throughput(tables.order_log(spark, tables_dir))


def stream_arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival hour: lag percentiles and the share later than ten minutes."""
    return L.arrival_lag(R.accepted_records(tables.order_log(spark, tables_dir)))


def order_status_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current status of every order the log carries."""
    return L.order_status_latest(R.accepted_records(tables.order_log(spark, tables_dir)))


def order_lifecycle_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes from an order's first record to the record that delivers or cancels it."""
    return L.order_lifecycle(R.accepted_records(tables.order_log(spark, tables_dir)))


def fact_stream_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order in the log: accepted records, statuses and rows in the fact table."""
    accepted = R.accepted_records(tables.order_log(spark, tables_dir))
    return L.reconcile_with_fact(accepted, tables.fact_orders(spark, tables_dir))


def status_transition_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of consecutive status pairs over each order's accepted records, in log order."""
    return L.status_transitions(R.accepted_records(tables.order_log(spark, tables_dir)))
