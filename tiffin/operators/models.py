"""Learned views of the order data: segments, predictions and a forecast.

All training statistics are Spark aggregations over the fact table; only a
handful of numbers (feature means, cluster centres) ever reach the driver.
"""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions.text import is_cancelled, is_delivered, not_cancelled, status_key
from tiffin.operators.analytics import distinct_orders
from tiffin.operators.star import restaurant_cuisines
from tiffin.operators.stats import exact_percentiles

RFM = ["recency_days", "frequency", "monetary"]


def rfm_features(fact: DataFrame, as_of: datetime | str) -> DataFrame:
    """Per customer (orders not cancelled): days since last order, orders, spend."""
    rows = distinct_orders(fact).where(
        F.col("customer_id").isNotNull() & F.col("order_date").isNotNull() & not_cancelled()
    )
    per = rows.groupBy("customer_id").agg(
        F.max("order_date").alias("_last"),
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum("order_value"), F.lit(0)).cast("double").alias("monetary"),
    )
    recency = (F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros("_last")) / 86_400e6
    return per.select("customer_id", recency.cast("double").alias("recency_days"), "frequency", "monetary")


def _nearest(z: list[Column], centres: list[list[float]]) -> Column:
    dists = [sum((zi - F.lit(ci)) ** 2 for zi, ci in zip(z, c)) for c in centres]
    best = F.least(*dists)
    out = F.when(dists[0] == best, F.lit(0))
    for j in range(1, len(dists)):
        out = out.when(dists[j] == best, F.lit(j))
    return out


def rfm_segments(
    fact: DataFrame,
    as_of: datetime | str,
    k: int = 4,
    seed: int = 17,
    rows_per_partition: int = 1_000_000,
) -> DataFrame:
    """Customers in k segments by standardised recency, frequency and spend.

    k-means (k-means|| start) followed by Lloyd rounds until the assignment has
    settled: no customer changes segment, each being nearest to the mean of
    its own.
    The standardised features (one narrow row per customer) are cached in
    partitions of about ``rows_per_partition`` customers, since every k-means
    iteration and every Lloyd round scans them.
    """
    feats = rfm_features(fact, as_of)
    stats = feats.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.avg(c).alias(f"m_{c}") for c in RFM],
        *[F.stddev_pop(c).alias(f"s_{c}") for c in RFM],
    ).first()
    partitions = max(1, math.ceil(stats["_n"] / rows_per_partition))
    z = []
    for c in RFM:
        s = stats[f"s_{c}"] or 1.0
        z.append(((F.col(c) - F.lit(stats[f"m_{c}"])) / F.lit(s if s > 0 else 1.0)).alias(f"z_{c}"))
    scaled = feats.select("*", *z).repartition(partitions).cache()
    zcols = [F.col(f"z_{c}") for c in RFM]
    vec = VectorAssembler(inputCols=[f"z_{c}" for c in RFM], outputCol="features").transform(scaled)
    # k-means gives the start; the Lloyd rounds below refine it to an exact fixpoint.
    model = KMeans(k=k, seed=seed, maxIter=20, tol=1e-4, featuresCol="features").fit(vec)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    while True:
        assigned = scaled.withColumn("segment", _nearest(zcols, centres))
        means = assigned.groupBy("segment").agg(*[F.avg(f"z_{c}").alias(c) for c in RFM]).collect()
        new = [list(c) for c in centres]
        for row in means:
            new[row["segment"]] = [float(row[c]) for c in RFM]
        # Sums of doubles differ in the last bit from run to run, so assignments are compared, not centres.
        if scaled.where(_nearest(zcols, centres) != _nearest(zcols, new)).isEmpty():
            break
        centres = new
    return assigned.select("customer_id", "recency_days", "frequency", "monetary", F.col("segment").cast("int"))


def delivery_time_model(
    fact: DataFrame, restaurants: DataFrame, cutoff: datetime | str, prior_weight: float = 200.0
) -> DataFrame:
    """Predict delivery minutes of orders from ``cutoff`` on, learned from earlier ones.

    The median delivery time of the restaurant's earlier delivered orders is
    blended with that of its cuisine, and this with that of all orders, each
    median counting by its number of orders against ``prior_weight`` of the
    wider one.  Medians minimise absolute error and ignore the rare extreme
    recorded times that pull a mean away.
    """
    rows = distinct_orders(fact).where(
        is_delivered() & F.col("delivery_time").isNotNull() & F.col("order_date").isNotNull()
    )
    cut = F.lit(cutoff).cast("timestamp")
    rows = rows.join(restaurant_cuisines(restaurants), "restaurant_id", "left")
    train = rows.where(F.col("order_date") < cut)
    test = rows.where(F.col("order_date") >= cut)
    med = {"median": 0.5}
    by_restaurant = exact_percentiles(train, ["restaurant_id"], "delivery_time", med)
    by_cuisine = exact_percentiles(train, ["cuisine"], "delivery_time", med)
    overall = exact_percentiles(train.withColumn("_all", F.lit(1)), ["_all"], "delivery_time", med)
    scored = test.join(
        by_restaurant.select("restaurant_id", F.col("median").alias("_r"), F.col("n").alias("_rn")), "restaurant_id", "left"
    ).join(by_cuisine.select("cuisine", F.col("median").alias("_c"), F.col("n").alias("_cn")), "cuisine", "left")

    def blend(median: str, n: str, wider: Column) -> Column:
        return F.coalesce((F.col(median) * F.col(n) + wider * prior_weight) / (F.col(n) + prior_weight), wider)

    pred = blend("_r", "_rn", blend("_c", "_cn", overall.select("median").scalar()))
    return scored.select("order_id", "order_date", F.least(F.greatest(pred, F.lit(0.0)), F.lit(1440.0)).alias("predicted_minutes"))


def cancellation_model(
    fact: DataFrame, restaurants: DataFrame, cutoff: datetime | str, prior_weight: float = 200.0
) -> DataFrame:
    """Probability that an order from ``cutoff`` on is cancelled, learned from earlier ones.

    Each restaurant's earlier cancellation rate, shrunk towards the overall
    rate with ``prior_weight`` pseudo-orders (empirical Bayes), so a restaurant
    with few orders scores close to the overall rate.
    """
    rows = distinct_orders(fact).where(F.col("order_date").isNotNull() & status_key().isin("delivered", "cancelled"))
    cut = F.lit(cutoff).cast("timestamp")
    label = F.when(is_cancelled(), 1.0).otherwise(0.0)
    train = rows.where(F.col("order_date") < cut).select("restaurant_id", label.alias("y"))
    test = rows.where(F.col("order_date") >= cut)
    overall = train.agg(F.avg("y").alias("p0")).scalar()
    per_restaurant = train.groupBy("restaurant_id").agg(F.sum("y").alias("_c"), F.count(F.lit(1)).alias("_n"))
    scored = test.join(per_restaurant, "restaurant_id", "left")
    w = F.lit(prior_weight)
    p = (F.coalesce("_c", F.lit(0.0)) + w * overall) / (F.coalesce("_n", F.lit(0)) + w)
    return scored.select("order_id", "order_date", p.cast("double").alias("p_cancel"))


def daily_order_forecast(fact: DataFrame, restaurants: DataFrame, horizon_days: int = 7, weeks: int = 4) -> DataFrame:
    """Orders per cuisine for each of the ``horizon_days`` after the last order day.

    Seasonal average: the forecast for a day is the mean count of the same
    weekday over the last ``weeks`` weeks of data (days without orders count
    as zero), so the weekly demand pattern of each cuisine carries forward.
    """
    rows = distinct_orders(fact).where(F.col("order_date").isNotNull())
    per_restaurant = rows.groupBy(F.to_date("order_date").alias("day"), "restaurant_id").agg(F.count(F.lit(1)).alias("n"))
    daily = (
        per_restaurant.join(restaurant_cuisines(restaurants), "restaurant_id", "left")
        .groupBy("day", "cuisine")
        .agg(F.sum("n").alias("orders"))
    )
    last_day = daily.agg(F.max("day")).scalar()
    recent = daily.withColumn("last_day", last_day).where(F.col("day") > F.date_sub("last_day", 7 * weeks))
    per_weekday = recent.groupBy("cuisine", F.weekday("day").alias("_wd"), "last_day").agg(
        (F.sum("orders") / F.lit(weeks)).alias("forecast_orders")
    )
    cuisines = recent.select("cuisine", "last_day").distinct()
    future = cuisines.select(
        "cuisine", F.explode(F.sequence(F.date_add("last_day", 1), F.date_add("last_day", horizon_days))).alias("day")
    )
    known = per_weekday.select(F.col("cuisine").alias("_cuisine"), "_wd", "forecast_orders")
    # Restaurants without a known cuisine are a group like any other.
    same = F.col("cuisine").eqNullSafe(F.col("_cuisine")) & (F.weekday("day") == F.col("_wd"))
    return (
        future.join(known, same, "left")
        .select("cuisine", "day", F.coalesce("forecast_orders", F.lit(0.0)).cast("double").alias("forecast_orders"))
    )


__all__ = [
    "cancellation_model",
    "daily_order_forecast",
    "delivery_time_model",
    "rfm_features",
    "rfm_segments",
]
