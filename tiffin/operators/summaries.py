"""Stored daily summaries that answer questions about any range of days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: 2^14 registers: a standard error of 0.8 %.
PRECISION = 14


def store_daily_visitors(rows: DataFrame, summary_dir: str, who: str, when: str) -> None:
    """Store a sketch of the distinct ``who`` of every UTC day in ``rows``; days stored before are replaced.

    Give it whole days.  Rows without ``who`` or ``when`` don't count.
    """
    known = rows.where(F.col(who).isNotNull() & F.col(when).isNotNull())
    days = known.groupBy(F.to_date(when).alias("day")).agg(F.hll_sketch_agg(who, PRECISION).alias("visitors"))
    days.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(summary_dir)


def rolling_visitors(spark: SparkSession, summary_dir: str, ranges: dict[str, int]) -> DataFrame:
    """Per stored day, the estimated distinct visitors of the last so many days, one column for each of ``ranges``."""
    days = spark.read.parquet(summary_dir).select(F.col("day").cast("date").alias("day"), "visitors")
    ago = F.explode(F.sequence(F.lit(0), F.lit(max(ranges.values()) - 1))).alias("ago")
    counted = days.select("day", "visitors", ago).select(F.date_add("day", F.col("ago")).alias("day"), "ago", "visitors")
    merged = counted.groupBy("day").agg(
        *[
            F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("ago") < n, F.col("visitors")))).cast("double").alias(name)
            for name, n in ranges.items()
        ]
    )
    return merged.join(days.select("day"), "day", "left_semi")
