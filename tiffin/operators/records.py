"""From raw log rows to parsed, classified order records.

``parse_log`` is the single place a payload is decoded and parsed; the accepted
records, the rejects and the parse report are all projections of it.  The log
may hold the same record twice (equal shard and sequence number); those copies
count once.  Copies are removed after parsing, on the narrow typed rows, so the
shuffle carries a few fixed-width columns instead of JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions import json_codec as J
from tiffin.schema import FACT_ORDERS, RECORD_KEY

POSITION = ["shard_id", "sequence_number", "arrival_ts"]


def _computed_once(df: DataFrame, kept: list[str], **columns: Column) -> DataFrame:
    """``df`` with new columns from a generator of one row.

    Filters can't be pushed below a generator, so Catalyst computes the columns
    once per row instead of putting their expressions into every later use.
    """
    return df.select(*kept, F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def parse_log(log: DataFrame) -> DataFrame:
    """Each log row with its payload text, typed order and reject reason.

    Columns: shard_id, sequence_number, arrival_ts, partition_key, payload,
    typed (struct of the ten order fields, nulls where a value does not fit),
    reason (null when the record is accepted), malformed (not one JSON object,
    or some value does not fit its field).
    """
    kept = [*POSITION, "partition_key"]
    decoded = log.select(*kept, J.payload_text(F.col("data")).alias("payload"))
    payload, types, typed = F.col("payload"), F.col("types"), F.col("typed")
    parsed = _computed_once(decoded, kept, payload=payload, types=J.field_types(payload), typed=J.typed_order(payload))
    one_object = types.isNotNull() & typed.isNotNull()
    kept = [*kept, "payload"]
    fitted = _computed_once(parsed, kept, types=F.when(one_object, types), typed=J.fitting(F.when(one_object, types), typed))
    return _computed_once(
        fitted, kept, typed=typed, reason=J.reject_reason(types, typed), malformed=types.isNull() | J.bad_value(types, typed)
    )


def accepted_records(log: DataFrame, distinct: bool = True) -> DataFrame:
    """Log records that can become fact rows, typed, with their log position.

    Accepted: one JSON object, non-null OrderID, every present non-null field
    fits its type, status at most 50 characters.  Values as parsed, status
    text unchanged.  With ``distinct`` there is one row per distinct
    (shard_id, sequence_number).  Without it, copies of a record stay; a
    caller that keeps one record per order by log position leaves them in,
    because copies tie on that position and the pick removes them anyway,
    which saves a shuffle of the whole log.
    """
    parsed = parse_log(log)
    accepted = (
        parsed.where(F.col("reason").isNull())
        .select(*POSITION, *J.order_columns(F.col("typed")))
        .select(*POSITION, *FACT_ORDERS.names)
    )
    return accepted.distinct() if distinct else accepted


def rejected_records(log: DataFrame) -> DataFrame:
    """Distinct log records that cannot become fact rows, with text and first reason."""
    parsed = parse_log(log)
    return (
        parsed.where(F.col("reason").isNotNull())
        .select(*POSITION, "payload", "reason")
        .distinct()
    )


def parse_report(log: DataFrame) -> DataFrame:
    """Every distinct record parsed against the order schema, with a malformed flag.

    malformed is true when the payload is not one JSON object, or when some
    present non-null field was turned to null because it did not fit its type.
    """
    parsed = parse_log(log)
    return (
        parsed.select(*RECORD_KEY, *J.order_columns(F.col("typed")), "malformed")
        .distinct()
    )


def decoded_payloads(log: DataFrame) -> DataFrame:
    """One row per distinct record with its payload decoded as UTF-8 text."""
    return log.select(*RECORD_KEY, J.payload_text(F.col("data")).alias("payload")).distinct()
