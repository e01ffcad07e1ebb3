"""Joins of the order fact to its dimensions.

The fact's foreign keys point at dimension ids that are unique, so each join
is many-to-one and never multiplies a fact row.  No join strategy is forced:
Spark broadcasts a dimension only while its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and otherwise sort-merges, where
adaptive execution splits the partition of a very busy key.  Where a question
only needs per-key totals, callers aggregate the fact by key first and join
the much smaller result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tiffin.functions.text import norm_key


def restaurant_cuisines(restaurants: DataFrame) -> DataFrame:
    """restaurant_id -> cuisine (trimmed, lower-cased; empty or null gives null)."""
    return restaurants.select("restaurant_id", norm_key("cuisine_type").alias("cuisine"))


def rider_vehicles(riders: DataFrame) -> DataFrame:
    """rider_id -> vehicle_type (trimmed, lower-cased; empty or null gives null)."""
    return riders.select("rider_id", norm_key("rider_vehicle_type").alias("vehicle_type"))


def star_join(fact: DataFrame, customers: DataFrame, restaurants: DataFrame, riders: DataFrame) -> DataFrame:
    """Each fact row with customer, restaurant and rider attributes (nulls when absent)."""
    c = customers.select("customer_id", "customer_name")
    r = restaurants.select("restaurant_id", "restaurant_name", "cuisine_type")
    d = riders.select("rider_id", "rider_name", "rider_vehicle_type")
    return (
        fact.join(c, "customer_id", "left")
        .join(r, "restaurant_id", "left")
        .join(d, "rider_id", "left")
        .select(*fact.columns, "customer_name", "restaurant_name", "cuisine_type", "rider_name", "rider_vehicle_type")
    )


def with_cuisine(per_restaurant: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Add ``cuisine`` to rows keyed by restaurant_id (null when the id has no row)."""
    return per_restaurant.join(restaurant_cuisines(restaurants), "restaurant_id", "left")


def with_vehicle(per_rider: DataFrame, riders: DataFrame) -> DataFrame:
    """Add ``vehicle_type`` to rows keyed by rider_id (null when the id has no row)."""
    return per_rider.join(rider_vehicles(riders), "rider_id", "left")
