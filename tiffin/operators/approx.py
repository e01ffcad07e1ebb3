"""Approximate aggregates with bounded error, and reproducible sampling.

Sketches keep a fixed-size summary per group (HyperLogLog++ for distinct
counts, a quantile summary for percentiles), merged across partitions, so a
group's cost does not grow with its row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.text import is_delivered, status_key
from tiffin.operators.analytics import distinct_orders


def approx_distinct_customers_daily(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: exact distinct rows and an HLL++ estimate of distinct customers.

    ``rsd`` is the sketch's relative standard deviation; 0.01 puts a 5% error
    five standard deviations away.
    """
    rows = distinct_orders(fact).where(F.col("order_date").isNotNull())
    return rows.groupBy(F.to_date("order_date").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers"),
    )


def approx_delivery_percentiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per restaurant over delivered orders: exact count, approximate median and p90.

    The quantile summary guarantees a rank error of at most n / ``accuracy``.
    """
    rows = distinct_orders(fact).where(
        F.col("restaurant_id").isNotNull() & F.col("delivery_time").isNotNull() & is_delivered()
    )
    q = F.percentile_approx("delivery_time", [0.5, 0.9], accuracy)
    return rows.groupBy("restaurant_id").agg(F.count(F.lit(1)).alias("deliveries"), q.alias("_q")).select(
        "restaurant_id",
        "deliveries",
        F.col("_q")[0].cast("int").alias("p50_minutes"),
        F.col("_q")[1].cast("int").alias("p90_minutes"),
    )


def heavy_hitter_restaurants(fact: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Restaurants with at least ``threshold`` of all orders, with their share.

    Counting per restaurant is one partial aggregation, so the exact shares
    cost no more than a sketch would; the total is a scalar subquery.
    """
    rows = distinct_orders(fact).where(F.col("restaurant_id").isNotNull())
    per_restaurant = rows.groupBy("restaurant_id").agg(F.count(F.lit(1)).alias("n"))
    total = rows.select(F.count(F.lit(1))).scalar()
    share = F.col("n") / total
    return per_restaurant.where(share >= threshold).select("restaurant_id", share.cast("double").alias("share"))


def stratified_sample(fact: DataFrame, fraction: float = 0.01, seed: int = 11) -> DataFrame:
    """Each distinct row kept with probability ``fraction`` within its status stratum.

    The draw is a seeded hash of the row's own values, so it does not depend on
    partitioning or cluster size, and the same seed gives the same sample.
    """
    rows = distinct_orders(fact)
    scale = 1 << 53
    u = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in fact.columns]), F.lit(scale)) / F.lit(float(scale))
    return rows.where(u < fraction).select(status_key().alias("stratum"), *fact.columns)
