"""Changes to customers that reach every table: merging duplicates, and erasure on request."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions.json_codec import STRICT_JSON, field_types, payload_text
from tiffin.functions.text import email_key
from tiffin.schema import ORDER_JSON_FIELDS

#: Taken from the latest record that has them.
DETAILS = ["customer_name", "customer_email", "customer_phone", "customer_address"]


def kept_keys(customers: DataFrame) -> DataFrame:
    """(customer_id, kept_id): each customer and the least id with the same email key; without one, its own id."""
    keyed = customers.select("customer_id", email_key().alias("email"))
    least = keyed.where("email is not null").groupBy("email").agg(F.min("customer_id").alias("kept_id"))
    return keyed.join(least, "email", "left").select("customer_id", F.coalesce("kept_id", "customer_id").alias("kept_id"))


def merge_customers(customers: DataFrame, keys: DataFrame) -> DataFrame:
    """One record per ``kept_id``, with the latest details given, the first valid registration date and how many ``records`` it joins."""
    day = F.when(F.col("registration_date").rlike(r"^\d{4}-\d{2}-\d{2}\z"), F.col("registration_date").try_cast("date"))
    latest = [F.max_by(name, F.when(F.col(name) != "", F.col("customer_id"))).alias(name) for name in DETAILS]
    return (
        customers.join(keys, "customer_id")
        .groupBy("kept_id")
        .agg(*latest, F.min(day).alias("registration_date"), F.count("*").alias("records"))
        .withColumnRenamed("kept_id", "customer_id")
    )


def move_orders(orders: DataFrame, keys: DataFrame) -> DataFrame:
    """``orders`` with the customer keys that stay; unknown and null keys are left as they are."""
    moved = keys.where("customer_id != kept_id")
    return orders.join(moved, "customer_id", "left").withColumn("customer_id", F.coalesce("kept_id", "customer_id")).select(orders.columns)


def without_customer(orders: DataFrame, erased: DataFrame) -> DataFrame:
    """``orders`` in which the key of erased customers is null."""
    marked = erased.select("customer_id", F.lit(True).alias("_erased")).distinct()
    key = F.when(F.col("_erased").isNull(), F.col("customer_id"))
    return orders.join(marked, "customer_id", "left").withColumn("customer_id", key).select(orders.columns)


def _members(data: Column) -> Column:
    return F.from_json(payload_text(data), "map<string,string>", STRICT_JSON)


def with_log_customer(log: DataFrame) -> DataFrame:
    """``log`` with ``log_customer``: the CustomerID of a payload that is one JSON object, given as a number or as text."""
    number = F.try_element_at(_members(F.col("data")), F.lit("CustomerID")).try_cast("decimal(38,9)")
    whole = F.when(number == F.floor(number), number.try_cast("bigint"))
    return log.withColumn("log_customer", F.when(field_types(payload_text("data")).isNotNull(), whole))


def _anonymous(data: Column) -> Column:
    """The payload with CustomerID null and only the fields of an order, with the values they had (12.340 may become 12.34)."""
    types = field_types(payload_text(data))
    texts = F.array(*[F.when(types[name] == "STRING", F.lit(name)) for name in ORDER_JSON_FIELDS])

    def member(entry: Column) -> Column:
        name, value = entry["key"], entry["value"]
        quoted = F.regexp_extract(F.to_json(F.struct(value.alias("v"))), r'(?s)^\{"v":(.*)\}$', 1)
        shown = F.when((name == "CustomerID") | value.isNull(), "null").when(F.array_contains(F.array_compact(texts), name), quoted)
        return F.concat(F.lit('"'), name, F.lit('": '), shown.otherwise(value))

    own = F.filter(F.map_entries(_members(data)), lambda entry: entry["key"].isin(*ORDER_JSON_FIELDS))
    return F.concat(F.lit("{"), F.array_join(F.transform(own, member), ", "), F.lit("}")).cast("binary")


def anonymous_log(log: DataFrame, erased: DataFrame) -> DataFrame:
    """``log`` with the payloads of erased customers stripped of their key and of fields outside the order schema.

    Records stay in place; those of other customers are kept to the byte.
    """
    marked = erased.select(F.col("customer_id").alias("log_customer"), F.lit(True).alias("_erased")).distinct()
    rows = with_log_customer(log).join(marked, "log_customer", "left")
    return rows.withColumn("data", F.when(F.col("_erased"), _anonymous(F.col("data"))).otherwise(F.col("data"))).select(log.columns)


def erasure_counts(erased: DataFrame, orders: DataFrame, log: DataFrame) -> DataFrame:
    """Per erased customer, how many ``fact_rows`` and ``log_rows`` carry its key."""
    fact_rows = orders.groupBy("customer_id").agg(F.count("*").alias("fact_rows"))
    log_rows = with_log_customer(log).groupBy(F.col("log_customer").alias("customer_id")).agg(F.count("*").alias("log_rows"))
    wanted = erased.select("customer_id").distinct()
    return wanted.join(fact_rows, "customer_id", "left").join(log_rows, "customer_id", "left").fillna(0, ["fact_rows", "log_rows"])
