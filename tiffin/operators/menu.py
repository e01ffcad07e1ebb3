"""What customers order, how far it travels, and what they may order next."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions.text import is_delivered, not_cancelled
from tiffin.operators.analytics import distinct_orders
from tiffin.operators.numbering import numbered

DAY_MICROS = 86_400_000_000


def item_name() -> Column:
    return F.lower(F.btrim("menu_item"))


def item_totals(items: DataFrame, fact: DataFrame) -> DataFrame:
    """Orders, quantity and value of every menu item, cancelled orders left out.

    An order's lines are brought together and sorted.  Repeated rows and an
    item's further lines in the order are then next to each other, so no task
    keeps the lines it has seen in memory.
    """
    lines = items.withColumn("item", item_name()).where(F.col("item") != "").repartition("order_id")
    rest = [c for c in items.columns if c not in ("order_id", "line_number")]
    alike = Window.partitionBy("order_id", "item", "line_number", *rest).orderBy("order_id")
    in_order = Window.partitionBy("order_id", "item").orderBy("line_number")
    once = lines.withColumn("_copy", F.row_number().over(alike)).where(F.col("_copy") == 1)
    live = fact.where(not_cancelled()).select("order_id")
    return once.withColumn("_line", F.row_number().over(in_order)).join(live, "order_id", "left_semi").groupBy("item").agg(
        F.count_if(F.col("_line") == 1).alias("order_count"),
        F.sum("quantity").alias("quantity"),
        F.sum(F.col("quantity") * F.col("unit_price")).cast("decimal(18,2)").alias("item_value"),
    )


def popular_menu_items(items: DataFrame, fact: DataFrame) -> DataFrame:
    """Every menu item ranked by the orders that name it, cancelled orders left out."""
    totals = item_totals(items, fact).withColumn("_all", F.lit(0)).withColumn("_fewest", -F.col("order_count"))
    ranked = numbered(totals, "_all", ["_fewest", "item"], "place")
    return ranked.select("item", "order_count", "quantity", "item_value", (F.col("place") + 1).cast("int").alias("rank"))


def items_ordered_together(items: DataFrame) -> DataFrame:
    """Pairs of items that orders hold together, with their lift over chance.

    Pairs are formed within an order, so their number is bounded by the length of menus orders name.
    """
    held = items.select("order_id", item_name().alias("item")).where(F.col("item") != "").distinct()
    single = held.groupBy("item").agg(F.count(F.lit(1)).alias("orders"))
    baskets = held.groupBy("order_id").agg(F.sort_array(F.collect_set("item")).alias("items"))
    rest = F.slice("items", F.col("at") + 2, F.size("items"))
    firsts = baskets.select("items", F.posexplode("items").alias("at", "item_a"))
    pairs = firsts.select("item_a", F.explode(rest).alias("item_b")).groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("orders_together"))
    total = held.agg(F.count_distinct("order_id").alias("n"))
    return (
        pairs.join(single.select(F.col("item").alias("item_a"), F.col("orders").alias("orders_a")), "item_a")
        .join(single.select(F.col("item").alias("item_b"), F.col("orders").alias("orders_b")), "item_b")
        .withColumn("lift", F.col("orders_together") * total.scalar().cast("double") / (F.col("orders_a").cast("double") * F.col("orders_b")))
        .select("item_a", "item_b", "orders_together", "orders_a", "orders_b", "lift")
    )


def delivery_time_by_distance(fact: DataFrame, routes: DataFrame) -> DataFrame:
    """Per pickup zone, the least-squares line of delivery minutes on kilometres."""
    rows = distinct_orders(fact).where(is_delivered() & F.col("delivery_time").isNotNull())
    km, minutes = F.col("distance_km").cast("double"), F.col("delivery_time").cast("double")
    spread = F.max("distance_km") > F.min("distance_km")
    return (
        rows.join(routes.where(F.col("distance_km").isNotNull()), "order_id")
        .groupBy("pickup_zone")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.avg(km).alias("avg_km"),
            F.avg(minutes).alias("avg_minutes"),
            F.when(spread, F.regr_slope(minutes, km)).alias("minutes_per_km"),
            F.when(spread, F.regr_intercept(minutes, km)).alias("base_minutes"),
        )
    )


def peak_concurrent_deliveries(fact: DataFrame) -> DataFrame:
    """Per day, the most deliveries under way at once, and when.

    The load at a moment is the running sum of starts and ends.  It is summed
    within hours, on top of what the hours before add up to, so no task sees
    the whole history.
    """
    rows = distinct_orders(fact).where(is_delivered() & F.col("order_date").isNotNull() & (F.col("delivery_time") > 0))
    start = F.unix_micros("order_date")
    end = start + F.col("delivery_time").cast("long") * 60_000_000
    events = rows.select(F.inline(F.array(
        F.struct(start.alias("at"), F.lit(1).alias("change"), F.lit(1).alias("starts")),
        F.struct(end.alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("starts")),
    )))
    moments = events.groupBy("at").agg(F.sum("change").alias("change"), F.sum("starts").alias("starts"))
    moments = moments.withColumn("hour", F.floor(F.col("at") / 3_600_000_000))
    # One row per hour of history.
    hours = moments.groupBy("hour").agg(F.sum("change").alias("_change"))
    before = hours.select("hour", F.coalesce(F.sum("_change").over(Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    within = Window.partitionBy("hour").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    load = moments.withColumn("_sum", F.sum("change").over(within)).join(before, "hour").where(F.col("starts") > 0)
    day = F.to_date(F.timestamp_micros("at")).alias("day")
    peak = F.max(F.struct((F.col("before") + F.col("_sum")).alias("load"), (-F.col("at")).alias("earliest"))).alias("peak")
    return load.groupBy(day).agg(F.sum("starts").alias("deliveries"), peak).select(
        "day", "deliveries", F.col("peak.load").alias("peak_deliveries"), F.timestamp_micros(-F.col("peak.earliest")).alias("peak_at")
    )


def churn_flags(fact: DataFrame, as_of: datetime | str, times_median: float = 3.0) -> DataFrame:
    """Customers silent for more than ``times_median`` times their median gap between orders.

    Gaps are taken within a customer's days, and between one day's last and the
    next day's first order, so a busy customer's history is never sorted as a
    whole.
    """
    rows = distinct_orders(fact).where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    at = rows.select("customer_id", F.unix_micros("order_date").alias("at")).withColumn("day", F.floor(F.col("at") / DAY_MICROS))
    in_day = at.withColumn("gap", F.col("at") - F.lag("at").over(Window.partitionBy("customer_id", "day").orderBy("at")))
    days = at.groupBy("customer_id", "day").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    between = days.withColumn("gap", F.col("first") - F.lag("last").over(Window.partitionBy("customer_id").orderBy("day")))
    gaps = in_day.select("customer_id", "gap").unionByName(between.select("customer_id", "gap")).where(F.col("gap").isNotNull())
    median = gaps.groupBy("customer_id").agg(F.percentile("gap", F.lit(0.5)).alias("median"))
    totals = at.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"), F.max("at").alias("last"))
    silent = F.unix_micros(F.lit(as_of).cast("timestamp")) - F.col("last")
    return totals.join(median, "customer_id").where(silent > times_median * F.col("median")).select(
        "customer_id", "orders", F.timestamp_micros("last").alias("last_order"),
        (F.col("median") / DAY_MICROS).alias("median_gap_days"), (silent / DAY_MICROS).alias("days_since_last"),
    )


def restaurant_recommendations(fact: DataFrame, cutoff: datetime | str, wanted: int = 10) -> DataFrame:
    """For each customer, the most-ordered restaurants before ``cutoff`` that they have not ordered from.

    A customer who knows m restaurants finds ``wanted`` new ones among the
    wanted + m most popular, so only that many are looked at.
    """
    known = F.col("customer_id").isNotNull() & F.col("restaurant_id").isNotNull()
    train = distinct_orders(fact).where(known & (F.col("order_date") < F.lit(cutoff).cast("timestamp")))
    popularity = train.groupBy("restaurant_id").agg((-F.count(F.lit(1))).alias("_fewest")).withColumn("_all", F.lit(0))
    ranked = numbered(popularity, "_all", ["_fewest", "restaurant_id"], "place").select("restaurant_id", "place")
    tried = train.select("customer_id", "restaurant_id").distinct()
    places = tried.groupBy("customer_id").agg(F.count(F.lit(1)).alias("m")).select(
        "customer_id", F.explode(F.sequence(F.lit(0), F.col("m") + wanted - 1)).alias("place")
    )
    fresh = places.join(ranked, "place").join(tried, ["customer_id", "restaurant_id"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("customer_id").orderBy("place"))
    return fresh.select("customer_id", rank.alias("rank"), "restaurant_id").where(F.col("rank") <= wanted)
