"""Readers for the stored tables.

Each table is one Parquet dataset named after the table inside a tables
folder.  Readers return lazy DataFrames, so Catalyst prunes columns and pushes
filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiffin.session import join_path, use_utc

ORDER_LOG = "order_log"
FACT_ORDERS = "fact_orders"
DIM_CUSTOMERS = "dim_customers"
DIM_RESTAURANTS = "dim_restaurants"
DIM_RIDERS = "dim_riders"
ORDER_ITEMS = "order_items"
ORDER_ROUTES = "order_routes"


def table_path(tables_dir: str, name: str) -> str:
    return join_path(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def order_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ORDER_LOG)


def fact_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FACT_ORDERS)


def dim_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, DIM_CUSTOMERS)


def dim_restaurants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, DIM_RESTAURANTS)


def dim_riders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, DIM_RIDERS)


def order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ORDER_ITEMS)


def order_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ORDER_ROUTES)
