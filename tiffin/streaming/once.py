"""Deliver each log record once, however late its copy or its shard is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.schema import RECORD_KEY
from tiffin.session import stored
from tiffin.sinks.upsert import read_if_exists


def first_deliveries(batch: DataFrame, batch_id: int, delivered_dir: str) -> DataFrame:
    """The records of a batch that no earlier batch delivered, one row each.

    ``delivered_dir`` holds what earlier batches delivered, a folder per batch.
    Copies of a record share its arrival time, so only stored records from the
    batch's span of arrival times are read.  This needs no watermark: a shard
    that lags by days loses nothing, and no state grows with the log.
    """
    records = stored(batch.dropDuplicates(RECORD_KEY), "batch-records")
    earlier = read_if_exists(batch.sparkSession, delivered_dir)
    if earlier is None:
        return records
    first, last = records.agg(F.min("arrival_ts"), F.max("arrival_ts")).first()
    known = earlier.where((F.col("batch_id") < batch_id) & F.col("arrival_ts").between(F.lit(first), F.lit(last)))
    return records.join(known.select(*RECORD_KEY), RECORD_KEY, "left_anti")
