"""Mart jobs: loads, refreshes, integrity checks, rewrites and exports.

Jobs that write put their output in a fresh folder under the session's shared
checkpoint folder (``spark.checkpoint.dir``) and return what they wrote, read
back, so the result reflects the stored table and not the plan that made it.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.operators import customers as C
from tiffin.operators import history as H
from tiffin.operators import identity as I
from tiffin.operators import mart as M
from tiffin.operators import quality as Q
from tiffin.operators import records as R
from tiffin.operators import synth as S
from tiffin.operators.analytics import distinct_orders
from tiffin.operators.log_reports import first_accepted
from tiffin.operators.star import star_join
from tiffin.schema import DIM_CUSTOMERS, DIM_RESTAURANTS, DIM_RIDERS, FACT_ORDERS
from tiffin.session import join_path, run_dir
from tiffin.operators.versions import version_changes
from tiffin.sinks import jdbc
from tiffin.sinks.files import commit_version, read_current
from tiffin.sources import tables

BACKFILL_START = "2026-11-25 00:00:00"
BACKFILL_END = "2026-11-28 00:00:00"
GENERATED_ORDERS = 1_000_000


def _dims(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {
        DIM_CUSTOMERS.name: tables.dim_customers(spark, tables_dir),
        DIM_RESTAURANTS.name: tables.dim_restaurants(spark, tables_dir),
        DIM_RIDERS.name: tables.dim_riders(spark, tables_dir),
    }


def _load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    work = run_dir(spark, f"load-{name}")
    extract = tables.read_table(spark, tables_dir, name)
    return M.load_dimension(spark, name, extract, join_path(work, name), join_path(work, "_quarantine", name))


def load_dim_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed customer dimension (rejects quarantined beside it)."""
    return _load(spark, tables_dir, DIM_CUSTOMERS.name)


def load_dim_restaurants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed restaurant dimension (rejects quarantined beside it)."""
    return _load(spark, tables_dir, DIM_RESTAURANTS.name)


def load_dim_riders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rider dimension (rejects quarantined beside it)."""
    return _load(spark, tables_dir, DIM_RIDERS.name)


def refresh_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recreate the mart's namespace and tables, load dimensions, leave the fact empty."""
    location = run_dir(spark, "mart")
    namespace = f"food_delivery_mart_{uuid.uuid4().hex[:8]}"
    return M.refresh_mart(spark, _dims(spark, tables_dir), location, namespace)


def check_primary_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated or null primary keys in the fact table and the dimensions."""
    named = {FACT_ORDERS.name: tables.fact_orders(spark, tables_dir), **_dims(spark, tables_dir)}
    return Q.primary_key_violations(named)


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact keys without a dimension row."""
    return Q.foreign_key_violations(tables.fact_orders(spark, tables_dir), _dims(spark, tables_dir))


def dimension_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls, blanks, distinct values and longest value of every dimension column."""
    parts = [
        Q.profile_columns(name, df, (df.columns[0],)) for name, df in _dims(spark, tables_dir).items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def order_star_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct fact row with customer, restaurant and rider attributes."""
    dims = _dims(spark, tables_dir)
    return star_join(
        distinct_orders(tables.fact_orders(spark, tables_dir)),
        dims[DIM_CUSTOMERS.name],
        dims[DIM_RESTAURANTS.name],
        dims[DIM_RIDERS.name],
    )


def csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The restaurant extract written as CSV and read back typed."""
    path = join_path(run_dir(spark, "csv"), "dim_restaurants")
    source = tables.dim_restaurants(spark, tables_dir)
    M.write_csv(source, path)
    back = M.read_csv(
        spark,
        path,
        "restaurant_id bigint, restaurant_name string, cuisine_type string, restaurant_address string, "
        "restaurant_rating string",
        line_breaks=True,
    )
    return back.select("restaurant_id", *[F.when(F.col(c) != "", F.col(c)).alias(c) for c in back.columns[1:]])


def compact_fact_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table rewritten into ~128 MB files, read back."""
    return M.compact(spark, tables.table_path(tables_dir, FACT_ORDERS.name), join_path(run_dir(spark, "compact"), "fact_orders"))


def write_fact_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table written one folder per UTC order day; rows per folder."""
    path = join_path(run_dir(spark, "by-day"), "fact_orders")
    M.write_by_day(tables.fact_orders(spark, tables_dir), path)
    return spark.read.parquet(path).groupBy("order_day").agg(F.count(F.lit(1)).alias("row_count"))


def publish_keyed_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fact row as a JSON order keyed by its id, written to a folder and read back."""
    path = join_path(run_dir(spark, "publish"), "orders")
    S.publish_records(tables.fact_orders(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def generate_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One million synthetic orders with keys drawn from the dimensions."""
    dims = _dims(spark, tables_dir)
    return S.generate_orders(
        spark, dims[DIM_CUSTOMERS.name], dims[DIM_RESTAURANTS.name], dims[DIM_RIDERS.name], GENERATED_ORDERS,
        first_id=800, seed=7, end="2026-12-01 00:00:00",
    )


def merge_stream_into_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table after upserting the log's latest record per order (committed atomically)."""
    table_dir = join_path(run_dir(spark, "merge"), "fact_orders")
    accepted = R.accepted_records(tables.order_log(spark, tables_dir), distinct=False)
    merged = M.merge_latest(tables.fact_orders(spark, tables_dir), accepted)
    commit_version(spark, table_dir, merged)
    return read_current(spark, table_dir)


def fact_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What merging the log changes in the fact table, row by row, for copies of the table to follow."""
    return version_changes(tables.fact_orders(spark, tables_dir), merge_stream_into_fact(spark, tables_dir), "order_id")


def backfill_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders of an arrival range that the fact does not hold, appended as a new segment."""
    segments = join_path(run_dir(spark, "backfill"), "fact_orders_backfill")
    accepted = R.accepted_records(tables.order_log(spark, tables_dir), distinct=False)
    return M.append_backfill(spark, tables.fact_orders(spark, tables_dir), accepted, segments, BACKFILL_START, BACKFILL_END)


def jdbc_append_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated orders appended twice to an in-process Derby table, read back.

    The database is embedded in the Spark JVM (no server, no port), so it is
    visible to local-mode tasks only; a cluster passes its warehouse URL to
    ``tiffin.sinks.jdbc`` instead.
    """
    url = f"jdbc:derby:memory:tiffin_{uuid.uuid4().hex[:12]};create=true"
    options = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    rows = first_accepted(R.accepted_records(tables.order_log(spark, tables_dir), distinct=False))
    jdbc.create_empty_table(rows, url, "FACT_ORDERS", options)
    jdbc.append_new(rows, url, "FACT_ORDERS", options)
    # The repeated append reads the keys already present over four connections.
    ranges = {"partitionColumn": "order_id", "lowerBound": "0", "upperBound": "10000000000", "numPartitions": "4"}
    jdbc.append_new(rows, url, "FACT_ORDERS", options, key_read_options=ranges)
    back = jdbc.read_table(spark, url, "FACT_ORDERS", options)
    return back.select(*[F.col(c).cast(t).alias(c) for c, t in zip(FACT_ORDERS.names, _fact_types())])


def _fact_types() -> list[str]:
    return [c.dtype.simpleString() for c in FACT_ORDERS.columns]


def customer_duplicate_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of customers sharing an email or phone key."""
    return I.duplicate_contacts(tables.dim_customers(spark, tables_dir))


def customer_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers grouped into identities by shared email or phone."""
    return I.identity_clusters(tables.dim_customers(spark, tables_dir))


def merge_duplicate_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per person, with the number of orders; customers who share an email key are one person.

    Writes the merged dimension, the table of old and kept keys, and the fact
    table with the keys that stay.
    """
    work = run_dir(spark, "merge-customers")
    customers, orders = tables.dim_customers(spark, tables_dir), tables.fact_orders(spark, tables_dir)

    def written(name: str, df: DataFrame) -> DataFrame:
        commit_version(spark, join_path(work, name), df)
        return read_current(spark, join_path(work, name))

    keys = written("customer_keys", C.kept_keys(customers))
    merged = written(DIM_CUSTOMERS.name, C.merge_customers(customers, keys))
    written(FACT_ORDERS.name, C.move_orders(orders, keys))
    # Rows are told apart by their old keys, so these are counted first.
    counts = orders.distinct().groupBy("customer_id").agg(F.count("*").alias("n"))
    totals = counts.join(keys, "customer_id").groupBy(F.col("kept_id").alias("customer_id")).agg(F.sum("n").alias("orders"))
    return merged.join(totals, "customer_id", "left").fillna(0, ["orders"])


def erase_customers(spark: SparkSession, tables_dir: str, erased: DataFrame) -> DataFrame:
    """Rows changed per customer of ``erased`` (customer_id), in the fact table and the log.

    Writes new versions of the customer dimension, the fact table and the log,
    and fails if one of them still holds an erased key.
    """
    work = run_dir(spark, "erase-customers")
    customers, orders, log = tables.dim_customers(spark, tables_dir), tables.fact_orders(spark, tables_dir), tables.order_log(spark, tables_dir)
    new = {
        DIM_CUSTOMERS.name: customers.join(erased, "customer_id", "left_anti").select(customers.columns),
        FACT_ORDERS.name: C.without_customer(orders, erased),
        "order_log": C.anonymous_log(log, erased),
    }
    for name, df in new.items():
        commit_version(spark, join_path(work, name), df)
        new[name] = read_current(spark, join_path(work, name))
    left = C.erasure_counts(erased, new[FACT_ORDERS.name], new["order_log"]).where("fact_rows + log_rows > 0")
    if not left.isEmpty() or not new[DIM_CUSTOMERS.name].join(erased, "customer_id", "left_semi").isEmpty():
        raise RuntimeError("keys of erased customers are left")
    return C.erasure_counts(erased, orders, log)


def load_restaurant_extract(spark: SparkSession, history_dir: str, extract: DataFrame, taken_at: datetime, first: bool = False) -> None:
    """Bring the stored history of restaurants up to date with a full extract (``first``: start it)."""
    if first:
        history = H.start_history(extract, taken_at)
    else:
        history = H.apply_extract(read_current(spark, history_dir), extract, "restaurant_id", taken_at)
    commit_version(spark, history_dir, history)


def restaurant_versions(spark: SparkSession, history_dir: str, tables_dir: str) -> DataFrame:
    """Every stored version of every restaurant, with the distinct orders placed while it was valid."""
    orders = tables.fact_orders(spark, tables_dir).distinct()
    counted = H.count_while_valid(read_current(spark, history_dir), orders, "restaurant_id", "order_date", "orders")
    return counted.select("restaurant_id", "valid_from", "valid_to", *DIM_RESTAURANTS.names[1:], "orders")
