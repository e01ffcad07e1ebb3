"""Dashboard analytics over the order fact table.

Every function takes the fact rows as stored and works over distinct rows, so
a replayed load (an exact repeat of a row) counts once.  Grouped totals are
computed on the fact first and joined to a dimension only after aggregation,
so the join sees one row per key instead of one per order, and a restaurant
that takes a large share of all orders is reduced by the partial aggregation
before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.operators.skyline import skyline
from tiffin.operators.time_joins import latest_before, overlapping_pairs
from tiffin.functions.text import is_cancelled, is_delivered, not_cancelled, parse_rating, status_key
from tiffin.operators.star import restaurant_cuisines, rider_vehicles, with_cuisine, with_vehicle
from tiffin.operators.stats import exact_percentiles

MONEY_SUM = "decimal(18,2)"


def distinct_orders(fact: DataFrame) -> DataFrame:
    """Fact rows with exact repeats removed."""
    return fact.distinct()


def order_trends(fact: DataFrame, grain: str = "day") -> DataFrame:
    """Order count and money totals per UTC time bucket (all statuses)."""
    rows = distinct_orders(fact).where(F.col("order_date").isNotNull())
    return (
        rows.groupBy(F.date_trunc(grain, "order_date").alias("period"))
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.sum("order_value").alias("order_value"),
            F.sum("delivery_fee").alias("delivery_fees"),
            F.sum("tip_amount").alias("tips"),
        )
    )


def daily_orders_by_cuisine(fact: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Orders and order value per UTC day and cuisine; unknown cuisine is its own group."""
    rows = distinct_orders(fact).where(F.col("order_date").isNotNull())
    per_restaurant = rows.groupBy(F.to_date("order_date").alias("day"), "restaurant_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("order_value").alias("v")
    )
    return (
        with_cuisine(per_restaurant, restaurants)
        .groupBy("day", "cuisine")
        .agg(F.sum("n").alias("order_count"), F.sum("v").cast(MONEY_SUM).alias("order_value"))
    )


def popular_restaurants(fact: DataFrame, restaurants: DataFrame, k: int = 10) -> DataFrame:
    """The k restaurants with most orders not cancelled, ranked 1..k without ties."""
    rows = distinct_orders(fact).where(F.col("restaurant_id").isNotNull() & not_cancelled())
    per_restaurant = rows.groupBy("restaurant_id").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("order_value").alias("order_value")
    )
    top = per_restaurant.orderBy(F.desc("order_count"), F.asc("restaurant_id")).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("order_count"), F.asc("restaurant_id")))
    )
    names = restaurants.select("restaurant_id", "restaurant_name")
    return ranked.join(names, "restaurant_id", "left").select(
        "rank", "restaurant_id", "restaurant_name", "order_count", "order_value"
    )


def popular_items(
    fact: DataFrame, item: str = "restaurant_id", k: int = 10, within: Sequence[str] = ()
) -> DataFrame:
    """The ``k`` most-ordered values of ``item`` (within each group of ``within``).

    Cancelled orders are left out; rows with a null item are not ranked.
    Order is by order count descending, then item ascending, and ``rank`` is
    1..k without ties.  ``item`` may be any column of the rows, so item-level
    data ranks unchanged.  Orders are counted per (group, item) before the
    ranking window, so the window sees one row per item, never raw orders.
    """
    rows = distinct_orders(fact).where(F.col(item).isNotNull() & not_cancelled())
    per_item = rows.groupBy(*within, item).agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("order_value").cast(MONEY_SUM).alias("order_value")
    )
    w = Window.partitionBy(*within).orderBy(F.desc("order_count"), F.asc(item))
    return (
        per_item.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(*within, item, "order_count", "order_value", "rank")
    )


def popular_cuisines(fact: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Orders and value per cuisine (not cancelled), ranked by count then name, nulls last."""
    rows = distinct_orders(fact).where(not_cancelled())
    per_restaurant = rows.groupBy("restaurant_id").agg(F.count(F.lit(1)).alias("n"), F.sum("order_value").alias("v"))
    per_cuisine = (
        with_cuisine(per_restaurant, restaurants)
        .groupBy("cuisine")
        .agg(F.sum("n").alias("order_count"), F.sum("v").cast(MONEY_SUM).alias("order_value"))
    )
    # One row per cuisine: the ranking window sees a handful of rows.
    w = Window.orderBy(F.desc("order_count"), F.asc_nulls_last("cuisine"))
    return per_cuisine.select("cuisine", "order_count", "order_value", F.row_number().over(w).alias("rank"))


def top_restaurants_per_cuisine(fact: DataFrame, restaurants: DataFrame, k: int = 3) -> DataFrame:
    """The k most-ordered restaurants (not cancelled) within each known cuisine."""
    rows = distinct_orders(fact).where(F.col("restaurant_id").isNotNull() & not_cancelled())
    per_restaurant = rows.groupBy("restaurant_id").agg(F.count(F.lit(1)).alias("order_count"))
    known = restaurant_cuisines(restaurants).where(F.col("cuisine").isNotNull())
    joined = per_restaurant.join(known, "restaurant_id", "inner")
    w = Window.partitionBy("cuisine").orderBy(F.desc("order_count"), F.asc("restaurant_id"))
    return (
        joined.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("cuisine", "rank", "restaurant_id", "order_count")
    )


def delivery_times(fact: DataFrame, riders: DataFrame) -> DataFrame:
    """Delivery time distribution per rider vehicle type over delivered orders."""
    rows = distinct_orders(fact).where(is_delivered() & F.col("delivery_time").isNotNull())
    per_rider_value = rows.groupBy("rider_id", "delivery_time").agg(F.count(F.lit(1)).alias("k"))
    typed = with_vehicle(per_rider_value, riders)
    summary = typed.groupBy("vehicle_type").agg(
        F.sum("k").alias("deliveries"),
        (F.sum(F.col("delivery_time") * F.col("k")) / F.sum("k")).cast("double").alias("avg_minutes"),
        F.min("delivery_time").alias("min_minutes"),
        F.max("delivery_time").alias("max_minutes"),
    )
    # The percentile walk takes the (value, count) rows as they are.
    pct = exact_percentiles(
        typed, ["vehicle_type"], "delivery_time", {"p50_minutes": 0.5, "p90_minutes": 0.9}, weight="k"
    ).drop("n")
    # The unknown vehicle type is a group of its own, so the keys match null-safely.
    pct = pct.withColumnRenamed("vehicle_type", "_vt")
    return summary.join(pct, summary["vehicle_type"].eqNullSafe(pct["_vt"]), "left").select(
        "vehicle_type", "deliveries", "avg_minutes", "min_minutes", "max_minutes", "p50_minutes", "p90_minutes"
    )


def order_status_funnel(fact: DataFrame) -> DataFrame:
    """Orders per UTC day of ordering, split by normalised status."""
    rows = distinct_orders(fact).where(F.col("order_date").isNotNull())
    s = status_key()
    known = ["delivered", "cancelled", "on the way", "processing"]

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    return rows.groupBy(F.to_date("order_date").alias("day")).agg(
        F.count(F.lit(1)).alias("total"),
        n(s == "delivered").alias("delivered"),
        n(s == "cancelled").alias("cancelled"),
        n(s == "on the way").alias("on_the_way"),
        n(s == "processing").alias("processing"),
        n(s.isNull() | ~s.isin(*known)).alias("other"),
    )


def customer_order_summary(fact: DataFrame) -> DataFrame:
    """Per customer: orders, cancellations, spend not cancelled, first and last order."""
    rows = distinct_orders(fact).where(F.col("customer_id").isNotNull())
    return rows.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.when(is_cancelled(), 1).otherwise(0)).cast("bigint").alias("cancelled"),
        F.sum(F.when(not_cancelled(), F.col("order_value"))).alias("total_value"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )


def customer_cohort_retention(fact: DataFrame) -> DataFrame:
    """Of the customers first ordering in a month, how many order k months later."""
    rows = distinct_orders(fact).where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    active = rows.select("customer_id", F.trunc(F.to_date("order_date"), "month").alias("month")).distinct()
    by_customer = Window.partitionBy("customer_id")
    active = active.withColumn("cohort_month", F.min("month").over(by_customer))
    cells = active.groupBy(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("month_offset"),
    ).agg(F.count(F.lit(1)).alias("active_customers"))
    sizes = cells.where(F.col("month_offset") == 0).select("cohort_month", F.col("active_customers").alias("cohort_size"))
    return cells.join(sizes, "cohort_month").select("cohort_month", "month_offset", "active_customers", "cohort_size")


def repeat_customer_rate(fact: DataFrame) -> DataFrame:
    """Per UTC month, the share of ordering customers with two or more orders."""
    rows = distinct_orders(fact).where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    month = F.trunc(F.to_date("order_date"), "month").alias("month")
    per_order = rows.select(month, "customer_id", "order_id").distinct()
    per_customer = per_order.groupBy("month", "customer_id").agg(F.count(F.lit(1)).alias("orders"))
    return per_customer.groupBy("month").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum(F.when(F.col("orders") >= 2, 1).otherwise(0)).cast("bigint").alias("repeat_customers"),
    ).withColumn("repeat_rate", F.col("repeat_customers") / F.col("customers"))


def rider_performance(fact: DataFrame, riders: DataFrame) -> DataFrame:
    """Per rider over delivered orders: deliveries, mean minutes, tips and tip share."""
    rows = distinct_orders(fact).where(F.col("rider_id").isNotNull() & is_delivered())
    both = F.col("tip_amount").isNotNull() & F.col("order_value").isNotNull()
    per_rider = rows.groupBy("rider_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.avg("delivery_time").cast("double").alias("avg_delivery_minutes"),
        F.sum("tip_amount").alias("tips"),
        F.sum(F.when(both, F.col("order_value"))).alias("_base"),
    )
    share = F.when(F.col("_base") != 0, F.col("tips").cast("double") / F.col("_base").cast("double"))
    names = riders.select("rider_id", "rider_name")
    return per_rider.join(names, "rider_id", "left").select(
        "rider_id", "rider_name", "deliveries", "avg_delivery_minutes", "tips", share.alias("tip_share")
    )


def restaurant_cancellation_rate(fact: DataFrame) -> DataFrame:
    """Per restaurant, the share of its orders (with a status) that were cancelled."""
    rows = distinct_orders(fact).where(F.col("restaurant_id").isNotNull() & F.col("order_status").isNotNull())
    return rows.groupBy("restaurant_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.when(is_cancelled(), 1).otherwise(0)).cast("bigint").alias("cancelled"),
    ).withColumn("cancellation_rate", F.col("cancelled") / F.col("orders"))


def hourly_order_heatmap(fact: DataFrame) -> DataFrame:
    """Orders by ISO weekday (1 = Monday) and UTC hour."""
    rows = distinct_orders(fact).where(F.col("order_date").isNotNull())
    return rows.groupBy(
        (F.weekday("order_date") + 1).alias("day_of_week"),
        F.hour("order_date").alias("hour"),
    ).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.avg(F.col("order_value").cast("double")).alias("avg_order_value"),
    )


def revenue_rollup_cuisine_restaurant(fact: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Delivered value at restaurant, cuisine and grand-total level."""
    rows = distinct_orders(fact).where(is_delivered())
    per_restaurant = rows.groupBy("restaurant_id").agg(F.count(F.lit(1)).alias("n"), F.sum("order_value").alias("v"))
    joined = with_cuisine(per_restaurant, restaurants)
    rolled = joined.rollup("cuisine", "restaurant_id").agg(
        F.sum("n").alias("orders"),
        F.sum("v").cast(MONEY_SUM).alias("revenue"),
        F.grouping_id().alias("_g"),
    )
    level = F.when(F.col("_g") == 0, "restaurant").when(F.col("_g") == 1, "cuisine").otherwise("total")
    return rolled.select(level.alias("level"), "cuisine", "restaurant_id", "orders", "revenue")


def rolling_7day_restaurant_revenue(fact: DataFrame) -> DataFrame:
    """Per restaurant and day: delivered value that day and over seven calendar days."""
    rows = distinct_orders(fact).where(
        F.col("restaurant_id").isNotNull() & F.col("order_date").isNotNull() & is_delivered()
    )
    daily = rows.groupBy("restaurant_id", F.to_date("order_date").alias("day")).agg(
        F.coalesce(F.sum("order_value"), F.lit(0).cast("decimal(18,2)")).alias("day_value")
    )
    # One row per restaurant and day, so a busy restaurant's window is a few
    # hundred rows however many orders it takes.
    w = Window.partitionBy("restaurant_id").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return daily.select(
        "restaurant_id", "day", "day_value", F.sum("day_value").over(w).cast(MONEY_SUM).alias("rolling_7d_value")
    )


def running_customer_spend(fact: DataFrame, block: str = "hour") -> DataFrame:
    """Each customer's cumulative spend after each order, peers sharing a value.

    A running sum over a customer's whole history would put all of a very
    busy customer's rows into one task.  Instead each customer's orders are
    cut into time blocks (``block``, a ``date_trunc`` unit) and rows are
    partitioned by (customer, block): one pass over that partitioning gives
    the running sum inside each block and each block's total.  A small
    window over one row per block turns the totals into each block's
    starting offset, and only those rows move to be joined back.  Peers
    (equal order time and id) share a block, so they still share a value.
    """
    rows = distinct_orders(fact).where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    rows = rows.select("customer_id", "order_id", "order_date", "order_value", F.date_trunc(block, "order_date").alias("_block"))
    in_block = Window.partitionBy("customer_id", "_block")
    ordered = in_block.orderBy("order_date", "order_id")
    within = rows.select(
        "*",
        F.sum("order_value").over(ordered.rangeBetween(Window.unboundedPreceding, Window.currentRow)).alias("_within"),
        F.sum("order_value").over(in_block).alias("_block_value"),
        F.row_number().over(ordered).alias("_pos"),
    )
    blocks = within.where(F.col("_pos") == 1).select("customer_id", "_block", "_block_value")
    before = Window.partitionBy("customer_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("customer_id", "_block", F.sum("_block_value").over(before).alias("_offset"))
    running = (F.coalesce(F.col("_offset"), F.lit(0)) + F.coalesce(F.col("_within"), F.lit(0))).cast(MONEY_SUM)
    return within.join(offsets, ["customer_id", "_block"], "left").select(
        "customer_id", "order_id", "order_date", "order_value", running.alias("running_value")
    )


def rider_rank_within_vehicle(riders: DataFrame) -> DataFrame:
    """Riders ranked by rating within vehicle type; ties share a rank, nulls last."""
    typed = rider_vehicles(riders).join(
        riders.select("rider_id", parse_rating("rider_rating").alias("rating")), "rider_id"
    ).where(F.col("vehicle_type").isNotNull())
    w = Window.partitionBy("vehicle_type").orderBy(F.desc_nulls_last("rating"))
    return typed.select("vehicle_type", "rider_id", "rating", F.rank().over(w).alias("rank"))


def daily_active_riders(fact: DataFrame) -> DataFrame:
    """Per UTC day: riders with a delivery, deliveries, deliveries per rider."""
    rows = distinct_orders(fact).where(
        F.col("rider_id").isNotNull() & F.col("order_date").isNotNull() & is_delivered()
    )
    per_rider = rows.groupBy(F.to_date("order_date").alias("day"), "rider_id").agg(F.count(F.lit(1)).alias("n"))
    return per_rider.groupBy("day").agg(
        F.count(F.lit(1)).alias("active_riders"),
        F.sum("n").alias("deliveries"),
    ).withColumn("deliveries_per_rider", F.col("deliveries") / F.col("active_riders"))


def order_value_histogram(fact: DataFrame, width: int = 500, cap: int = 10000) -> DataFrame:
    """Order counts in bins of ``width``; values at or above ``cap`` fall in bin ``cap``."""
    rows = distinct_orders(fact).where(F.col("order_value").isNotNull())
    start = F.least(F.floor(F.col("order_value") / width) * width, F.lit(cap)).cast("bigint")
    return rows.groupBy(start.alias("bin_start")).agg(F.count(F.lit(1)).alias("order_count"))


def fee_tip_share_by_cuisine(fact: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Per cuisine, fees and tips as shares of delivered order value."""
    rows = distinct_orders(fact).where(is_delivered() & F.col("order_value").isNotNull())
    per_restaurant = rows.groupBy("restaurant_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("order_value").alias("v"),
        F.sum("delivery_fee").alias("f"),
        F.sum("tip_amount").alias("t"),
    )
    per_cuisine = with_cuisine(per_restaurant, restaurants).groupBy("cuisine").agg(
        F.sum("n").alias("orders"),
        F.sum("v").cast(MONEY_SUM).alias("order_value"),
        F.sum("f").alias("_fees"),
        F.sum("t").alias("_tips"),
    )
    value = F.col("order_value").cast("double")
    ok = F.col("order_value") != 0
    return per_cuisine.select(
        "cuisine",
        "orders",
        "order_value",
        F.when(ok, F.col("_fees").cast("double") / value).alias("fee_share"),
        F.when(ok, F.col("_tips").cast("double") / value).alias("tip_share"),
    )


def delivery_time_outliers(fact: DataFrame, low: int = 20, high: int = 80) -> DataFrame:
    """Distinct fact rows whose delivery time lies outside [low, high] minutes."""
    rows = distinct_orders(fact).where(
        F.col("delivery_time").isNotNull() & ((F.col("delivery_time") < low) | (F.col("delivery_time") > high))
    )
    return rows.select("order_id", "restaurant_id", "rider_id", "delivery_time", "order_status")


def rating_vs_delivery_time(fact: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Pearson correlation of restaurant rating and mean delivery time; null if either is the same everywhere."""
    rows = distinct_orders(fact).where(is_delivered() & F.col("delivery_time").isNotNull())
    per_restaurant = rows.groupBy("restaurant_id").agg(F.avg("delivery_time").cast("double").alias("mean_minutes"))
    rated = restaurants.select("restaurant_id", parse_rating("restaurant_rating").cast("double").alias("rating")).where(
        F.col("rating").isNotNull()
    )
    joined = per_restaurant.join(rated, "restaurant_id")
    spread = (F.max("rating") > F.min("rating")) & (F.max("mean_minutes") > F.min("mean_minutes"))
    return joined.agg(
        F.count(F.lit(1)).alias("restaurants"),
        F.when(spread, F.corr("rating", "mean_minutes")).alias("correlation"),
    )


def first_order_per_customer(fact: DataFrame) -> DataFrame:
    """Each customer's first order time, least order id at that time, and its restaurant."""
    rows = distinct_orders(fact).where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    per_order = rows.groupBy("customer_id", "order_date", "order_id").agg(
        F.min("restaurant_id").alias("first_restaurant_id"),
        F.count(F.lit(1)).alias("orders_at_first"),
    )
    w = Window.partitionBy("customer_id").orderBy("order_date", "order_id")
    return (
        per_order.withColumn("_pick", F.row_number().over(w))
        .where(F.col("_pick") == 1)
        .select(
            "customer_id",
            F.col("order_date").alias("first_order_date"),
            F.col("order_id").alias("first_order_id"),
            "first_restaurant_id",
            "orders_at_first",
        )
    )


def late_delivery_rate_by_restaurant(fact: DataFrame, service_minutes: int = 60) -> DataFrame:
    """Per restaurant and UTC week: delivered orders, those slower than ``service_minutes``, and their share.

    A week starts on Monday.  Only delivered orders with a recorded delivery
    time count; exact repeated fact rows count once.  The rate flags kitchens
    or areas that keep missing the service level.
    """
    rows = distinct_orders(fact).where(
        is_delivered() & F.col("restaurant_id").isNotNull() & F.col("order_date").isNotNull()
        & F.col("delivery_time").isNotNull()
    )
    late = F.when(F.col("delivery_time") > service_minutes, 1).otherwise(0)
    return (
        rows.groupBy("restaurant_id", F.to_date(F.date_trunc("week", "order_date")).alias("week"))
        .agg(F.count(F.lit(1)).alias("deliveries"), F.sum(late).cast("bigint").alias("late_deliveries"))
        .withColumn("late_rate", F.col("late_deliveries") / F.col("deliveries"))
    )


def rider_hourly_utilisation(fact: DataFrame) -> DataFrame:
    """Per rider and UTC hour of ordering: deliveries and delivered minutes.

    Only delivered orders with a rider and an order time count; exact repeated
    rows count once, and a null delivery time adds no minutes.  Idle and
    overloaded hours show where shifts need riders.
    """
    rows = distinct_orders(fact).where(
        is_delivered() & F.col("rider_id").isNotNull() & F.col("order_date").isNotNull()
    )
    return rows.groupBy("rider_id", F.date_trunc("hour", "order_date").alias("hour")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.coalesce(F.sum("delivery_time"), F.lit(0)).cast("bigint").alias("delivered_minutes"),
    )


def _deliveries(fact: DataFrame) -> DataFrame:
    """Distinct delivered orders that took time, with the moment they ``finished``."""
    rows = distinct_orders(fact).where(is_delivered() & F.col("order_date").isNotNull() & (F.col("delivery_time") > 0))
    return rows.withColumn("finished", F.col("order_date") + F.make_dt_interval(mins="delivery_time"))


def promised_times(fact: DataFrame) -> DataFrame:
    """Per order, the minutes of its restaurant's latest delivery finished by then, and how far the order overran them."""
    orders = distinct_orders(fact).where(F.col("restaurant_id").isNotNull() & F.col("order_date").isNotNull())
    finished = _deliveries(fact).where(F.col("restaurant_id").isNotNull())
    found = latest_before(orders, finished, ["restaurant_id"], "order_date", "finished", ["order_id", "delivery_time"])
    promised = F.col("latest.delivery_time")
    own = F.when(is_delivered() & (F.col("delivery_time") > 0), F.col("delivery_time"))
    return found.select(
        "order_id",
        "restaurant_id",
        "order_date",
        F.col("latest.order_id").alias("last_order_id"),
        F.col("latest.finished").alias("finished_at"),
        promised.alias("promised_minutes"),
        (own - promised).alias("overrun_minutes"),
    )


def overlapping_deliveries(fact: DataFrame) -> DataFrame:
    """Pairs of deliveries that one rider had under way at the same time."""
    pairs = overlapping_pairs(_deliveries(fact).where(F.col("rider_id").isNotNull()), "rider_id", "order_date", "finished", "order_id")
    begins = F.greatest("a.order_date", "b.order_date")
    micros = F.unix_micros(F.least("a.finished", "b.finished")) - F.unix_micros(begins)
    return pairs.select(
        F.col("a.rider_id").alias("rider_id"),
        F.col("a.order_id").alias("order_id_a"),
        F.col("b.order_id").alias("order_id_b"),
        begins.alias("overlap_start"),
        (micros / 60_000_000).alias("overlap_minutes"),
        (F.col("a.restaurant_id") == F.col("b.restaurant_id")).alias("same_restaurant"),
    )


def unbeaten_restaurants(fact: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Restaurants that no other beats in rating, mean delivery minutes and deliveries together."""
    rows = distinct_orders(fact).where(is_delivered() & F.col("delivery_time").isNotNull())
    speed = rows.groupBy("restaurant_id").agg(F.avg("delivery_time").alias("avg_minutes"), F.count(F.lit(1)).alias("deliveries"))
    rated = restaurants.select("restaurant_id", "restaurant_name", parse_rating("restaurant_rating").alias("rating")).where("rating is not null")
    best = skyline(rated.join(speed, "restaurant_id"), ["rating", "deliveries"], ["avg_minutes"])
    return best.select("restaurant_id", "restaurant_name", "rating", "avg_minutes", "deliveries")
