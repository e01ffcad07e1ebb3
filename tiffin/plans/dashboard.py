"""Dashboard, customer, rider and model queries over the fact table and dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiffin.operators import analytics as A
from tiffin.operators import approx as X
from tiffin.operators import menu as N
from tiffin.operators import models as M
from tiffin.operators.summaries import rolling_visitors, store_daily_visitors
from tiffin.session import run_dir
from tiffin.sources import tables

# The day the fact table's history ends; recency is measured to it.
RFM_AS_OF = "2026-11-24 00:00:00"
# Orders before this instant train the models; later ones are scored.
MODEL_CUTOFF = "2026-11-01 00:00:00"


def _fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.fact_orders(spark, tables_dir)


def order_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order count and money totals per UTC day."""
    return A.order_trends(_fact(spark, tables_dir), "day")


def daily_orders_by_cuisine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and order value per UTC day and cuisine."""
    return A.daily_orders_by_cuisine(_fact(spark, tables_dir), tables.dim_restaurants(spark, tables_dir))


def popular_restaurants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most-ordered restaurants by orders not cancelled."""
    return A.popular_restaurants(_fact(spark, tables_dir), tables.dim_restaurants(spark, tables_dir), 10)


def popular_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's three favourite restaurants, by orders not cancelled."""
    return A.popular_items(_fact(spark, tables_dir), "restaurant_id", 3, within=["customer_id"])


def popular_cuisines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and order value per cuisine, ranked."""
    return A.popular_cuisines(_fact(spark, tables_dir), tables.dim_restaurants(spark, tables_dir))


def top_restaurants_per_cuisine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three most-ordered restaurants within each cuisine."""
    return A.top_restaurants_per_cuisine(_fact(spark, tables_dir), tables.dim_restaurants(spark, tables_dir), 3)


def delivery_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery time distribution per rider vehicle type."""
    return A.delivery_times(_fact(spark, tables_dir), tables.dim_riders(spark, tables_dir))


def order_status_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per day split by status."""
    return A.order_status_funnel(_fact(spark, tables_dir))


def customer_order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: orders, cancellations, spend, first and last order."""
    return A.customer_order_summary(_fact(spark, tables_dir))


def customer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly cohort retention."""
    return A.customer_cohort_retention(_fact(spark, tables_dir))


def repeat_customer_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, the share of customers ordering more than once."""
    return A.repeat_customer_rate(_fact(spark, tables_dir))


def rider_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rider: deliveries, mean minutes, tips and tip share."""
    return A.rider_performance(_fact(spark, tables_dir), tables.dim_riders(spark, tables_dir))


def restaurant_cancellation_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per restaurant, the share of orders cancelled."""
    return A.restaurant_cancellation_rate(_fact(spark, tables_dir))


def hourly_order_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders by weekday and hour."""
    return A.hourly_order_heatmap(_fact(spark, tables_dir))


def revenue_rollup_cuisine_restaurant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered value rolled up restaurant -> cuisine -> total."""
    return A.revenue_rollup_cuisine_restaurant(_fact(spark, tables_dir), tables.dim_restaurants(spark, tables_dir))


def rolling_7day_restaurant_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per restaurant and day, delivered value for the day and the seven days to it."""
    return A.rolling_7day_restaurant_revenue(_fact(spark, tables_dir))


def running_customer_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's cumulative spend after each order."""
    return A.running_customer_spend(_fact(spark, tables_dir))


def rider_rank_within_vehicle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Riders ranked by rating within vehicle type."""
    return A.rider_rank_within_vehicle(tables.dim_riders(spark, tables_dir))


def daily_active_riders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: active riders, deliveries and deliveries per rider."""
    return A.daily_active_riders(_fact(spark, tables_dir))


def order_value_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order counts in order-value bins of 500."""
    return A.order_value_histogram(_fact(spark, tables_dir))


def fee_tip_share_by_cuisine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cuisine, fees and tips as shares of delivered value."""
    return A.fee_tip_share_by_cuisine(_fact(spark, tables_dir), tables.dim_restaurants(spark, tables_dir))


def delivery_time_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders with delivery times outside 20 to 80 minutes."""
    return A.delivery_time_outliers(_fact(spark, tables_dir))


def rating_vs_delivery_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of restaurant rating and mean delivery time."""
    return A.rating_vs_delivery_time(_fact(spark, tables_dir), tables.dim_restaurants(spark, tables_dir))


def first_order_per_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's first order."""
    return A.first_order_per_customer(_fact(spark, tables_dir))


def approx_distinct_customers_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: distinct rows and an HLL++ estimate of distinct customers."""
    return X.approx_distinct_customers_daily(_fact(spark, tables_dir))


def approx_delivery_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per restaurant: approximate median and 90th percentile delivery time."""
    return X.approx_delivery_percentiles(_fact(spark, tables_dir))


def heavy_hitter_restaurants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restaurants with at least one percent of all orders."""
    return X.heavy_hitter_restaurants(_fact(spark, tables_dir), 0.01)


def stratified_order_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A seeded one-percent sample of orders within each status."""
    return X.stratified_sample(_fact(spark, tables_dir), 0.01, 11)


def customer_rfm_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers in four recency/frequency/spend segments."""
    return M.rfm_segments(_fact(spark, tables_dir), RFM_AS_OF, 4)


def delivery_time_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted delivery minutes for orders after the training cutoff."""
    return M.delivery_time_model(_fact(spark, tables_dir), tables.dim_restaurants(spark, tables_dir), MODEL_CUTOFF)


def cancellation_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancellation probability for orders after the training cutoff."""
    return M.cancellation_model(_fact(spark, tables_dir), tables.dim_restaurants(spark, tables_dir), MODEL_CUTOFF)


def daily_order_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per cuisine for each day of the week after the data ends."""
    return M.daily_order_forecast(_fact(spark, tables_dir), tables.dim_restaurants(spark, tables_dir))


def late_delivery_rate_by_restaurant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly share of each restaurant's deliveries slower than an hour."""
    return A.late_delivery_rate_by_restaurant(_fact(spark, tables_dir), 60)


def rider_hourly_utilisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries and delivered minutes per rider and UTC hour."""
    return A.rider_hourly_utilisation(_fact(spark, tables_dir))


def popular_menu_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Menu items ranked by the orders that name them."""
    return N.popular_menu_items(tables.order_items(spark, tables_dir), _fact(spark, tables_dir))


def items_ordered_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of menu items in the same orders, and their lift over chance."""
    return N.items_ordered_together(tables.order_items(spark, tables_dir))


def delivery_time_by_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes per kilometre and fixed minutes of deliveries, per pickup zone."""
    return N.delivery_time_by_distance(_fact(spark, tables_dir), tables.order_routes(spark, tables_dir))


def peak_concurrent_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most deliveries under way at once, per day."""
    return N.peak_concurrent_deliveries(_fact(spark, tables_dir))


def customer_churn_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers silent for over three times their median gap between orders."""
    return N.churn_flags(_fact(spark, tables_dir), RFM_AS_OF)


def restaurant_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to ten restaurants per customer that they have not ordered from yet."""
    return N.restaurant_recommendations(_fact(spark, tables_dir), MODEL_CUTOFF)


def promised_time_at_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivery time that could be promised as each order was placed, and by how much the order missed it."""
    return A.promised_times(_fact(spark, tables_dir))


def overlapping_rider_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries that one rider had under way at the same time: combined trips or double bookings."""
    return A.overlapping_deliveries(_fact(spark, tables_dir))


def unbeaten_restaurants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restaurants that no other beats in rating, delivery speed and number of deliveries together."""
    return A.unbeaten_restaurants(_fact(spark, tables_dir), tables.dim_restaurants(spark, tables_dir))


def rolling_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate active customers of each day and of the 7 and 28 days ending with it, from stored daily summaries."""
    summaries = run_dir(spark, "daily-customers")
    store_daily_visitors(_fact(spark, tables_dir), summaries, "customer_id", "order_date")
    return rolling_visitors(spark, summaries, {"active_1d": 1, "active_7d": 7, "active_28d": 28})
