"""The stream into the mart's own fact table, tied to the refresh that made the table."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tiffin.operators.mart import CHECKPOINT_PROPERTY
from tiffin.schema import FACT_ORDERS
from tiffin.sinks.catalog import append_new
from tiffin.streaming.ingest import start_ingest


def start_mart_ingest(
    spark: SparkSession, source: DataFrame, namespace: str, trigger: dict[str, Any] | None = None
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the ingest on the checkpoint location that the last refresh gave the fact table.

    A refresh empties the table and names a fresh location, so the stream then
    begins at the start of the log; without one it goes on where it stopped.
    Rejected records are kept beside the checkpoint.
    """
    table = f"{namespace}.{FACT_ORDERS.name}"
    properties = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    checkpoint = properties[CHECKPOINT_PROPERTY]
    return start_ingest(
        spark, source, "", f"{checkpoint}-rejects", checkpoint, trigger, sink=lambda batch, _: append_new(batch, table)
    )
