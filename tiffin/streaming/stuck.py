"""Alerts for orders that stay in one open status for too long.

Every batch continues the stays that were open before it.  A stay that ended too
late, or that has no end yet and is too old for the newest record, gives an
alert, so an alert needs no further record of the order.  Orders that were closed
or alerted are settled and remembered, so none is alerted twice, also after a
restart.  Only stays younger than the limit remain open, which keeps the part
that passes from batch to batch small.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tiffin.functions.json_codec import order_columns
from tiffin.functions.text import status_key
from tiffin.operators.records import POSITION, parse_log
from tiffin.schema import LOG_ORDER
from tiffin.session import stored
from tiffin.sinks.files import write_batch
from tiffin.sinks.upsert import read_if_exists

CLOSING = ("delivered", "cancelled")
STAY = ["order_id", *LOG_ORDER, "status"]


def deciding_stays(records: DataFrame, newest: int, minutes: int) -> DataFrame:
    """One row per order: the first stay that closes it or lasts too long, else the one that it is in.

    ``records`` are an order's records with a status; the one that began the
    stay known so far is marked as ``known``, and older ones are ignored.
    ``newest`` is the time, in microseconds, up to which a stay without an end
    has lasted.  A stay is given by its first record; ``stuck`` and ``settled``
    tell what it means for the order.
    """
    order = Window.partitionBy("order_id")
    in_time = order.orderBy(*LOG_ORDER)
    place = F.struct(*LOG_ORDER)
    begin = F.max(F.when(F.col("known"), place)).over(order)
    current = records.withColumn("_begin", begin).where(F.col("_begin").isNull() | (place >= F.col("_begin")))
    stays = current.withColumn("_before", F.lag("status").over(in_time)).where(~F.col("_before").eqNullSafe(F.col("status")))
    end = F.coalesce(F.unix_micros(F.lead("arrival_ts").over(in_time)), F.lit(newest))
    closed = F.col("status").isin(*CLOSING)
    too_long = end - F.unix_micros("arrival_ts") > minutes * 60_000_000
    judged = stays.withColumn("stuck", ~closed & too_long).withColumn("settled", closed | F.col("stuck"))
    stay = F.struct(*LOG_ORDER, "status", "stuck", "settled")
    decided = F.coalesce(F.min(F.when(F.col("settled"), stay)), F.max(stay))
    return judged.groupBy("order_id").agg(decided.alias("stay")).select("order_id", "stay.*")


def start_stuck_order_alerts(
    log: DataFrame, out_dir: str, checkpoint: str, minutes: int = 80, trigger: dict[str, Any] | None = None
) -> StreamingQuery:
    """One alert per order that stays in one status other than delivered or cancelled for more than ``minutes``.

    ``log`` is a stream of raw records in order of arrival.  Time is the arrival
    time of the records, so alerts come as soon as the stream has passed them.
    Records without a status are left out.  Every batch writes its alerts to a
    folder of its own, and the stays that it settled or left open to another one
    beside ``out_dir``; a batch that comes again replaces both.
    """
    stays_dir = out_dir.rstrip("/") + "_stays"
    accepted = F.when(F.col("reason").isNull(), F.col("typed")).alias("typed")
    orders = parse_log(log).select(*POSITION, accepted).select(*POSITION, *order_columns(F.col("typed")))
    records = orders.select("order_id", *LOG_ORDER, status_key().alias("status"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        # Rejected records are kept so far, because time passes with them too.
        batch = stored(batch, "stuck-records")
        newest = batch.agg(F.max(F.unix_micros("arrival_ts"))).first()[0]
        fresh = batch.where("order_id is not null and status is not null").withColumn("known", F.lit(False))
        stays = read_if_exists(batch.sparkSession, stays_dir)
        if stays is not None:
            earlier = stays.where(F.col("batch_id") < batch_id)
            newest = max(filter(None, [newest, earlier.agg(F.max("newest")).first()[0]]), default=None)
            still_open = earlier.where((F.col("batch_id") == batch_id - 1) & ~F.col("settled"))
            fresh = fresh.join(earlier.where("settled").select("order_id"), "order_id", "left_anti")
            fresh = fresh.unionByName(still_open.select(*STAY, F.lit(True).alias("known")))
        decided = deciding_stays(fresh, newest, minutes).withColumn("newest", F.lit(newest).cast("long"))
        written = write_batch(decided, stays_dir, batch_id)
        since = F.unix_micros("arrival_ts")
        alerts = batch.sparkSession.read.schema(decided.schema).parquet(written).where("stuck").select(
            "order_id", "status", F.col("arrival_ts").alias("since"), F.timestamp_micros(since + minutes * 60_000_000).alias("alert_at")
        )
        write_batch(alerts, out_dir, batch_id)

    return (
        records.writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "5 seconds"}))
        .start()
    )
