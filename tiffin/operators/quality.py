"""Hold rows to the declared tables: types, lengths and keys.

``conform_*`` split a dimension extract into typed rows that fit the declared
table and rejected rows with the first reason they do not.  The key checks
report primary-key repeats and foreign keys without a dimension row; both are
aggregations first, so a busy key is counted, never gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions.text import empty_to_null, parse_rating, rating_problem
from tiffin.schema import DIM_CUSTOMERS, DIM_RESTAURANTS, DIM_RIDERS, FACT_ORDERS, TABLES, Table

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _too_long(table: Table) -> list[tuple[Column, str]]:
    checks = []
    for c in table.columns:
        if c.max_length is not None and c.name in _TEXT_COLUMNS.get(table.name, ()):
            checks.append((F.char_length(F.col(c.name)) > c.max_length, f"{c.name} longer than {c.max_length}"))
    return checks


_TEXT_COLUMNS = {
    DIM_CUSTOMERS.name: ("customer_name", "customer_email", "customer_phone", "customer_address"),
    DIM_RESTAURANTS.name: ("restaurant_name", "cuisine_type", "restaurant_address"),
    DIM_RIDERS.name: ("rider_name", "rider_phone", "rider_vehicle_type", "vehicle_id"),
}


def _first_reason(checks: list[tuple[Column, str]]) -> Column:
    out = None
    for cond, reason in checks:
        out = F.when(cond, F.lit(reason)) if out is None else out.when(cond, F.lit(reason))
    return out


def _split(extract: DataFrame, checks: list[tuple[Column, str]], typed: list[Column]) -> tuple[DataFrame, DataFrame]:
    flagged = extract.withColumn("_reason", _first_reason(checks))
    accepted = flagged.where(F.col("_reason").isNull()).select(*typed)
    rejected = flagged.where(F.col("_reason").isNotNull()).select(
        *extract.columns, F.col("_reason").alias("reason")
    )
    return accepted, rejected


def conform_customers(extract: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed customers (accepted) and rejected rows with a reason."""
    raw_date = F.col("registration_date")
    date = F.when(raw_date.rlike(ISO_DATE), F.try_to_date(raw_date, "yyyy-MM-dd"))
    bad_date = raw_date.isNotNull() & (raw_date != "") & date.isNull()
    checks = [(bad_date, "registration_date is not a yyyy-MM-dd date"), *_too_long(DIM_CUSTOMERS)]
    typed = [
        F.col("customer_id").cast("bigint").alias("customer_id"),
        *[empty_to_null(c).alias(c) for c in _TEXT_COLUMNS[DIM_CUSTOMERS.name]],
        date.alias("registration_date"),
    ]
    return _split(extract, checks, typed)


def conform_restaurants(extract: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed restaurants (accepted) and rejected rows with a reason."""
    problem = rating_problem("restaurant_rating")
    checks = [(problem.isNotNull(), "restaurant_rating is not a decimal(3,1) number"), *_too_long(DIM_RESTAURANTS)]
    typed = [
        F.col("restaurant_id").cast("bigint").alias("restaurant_id"),
        *[empty_to_null(c).alias(c) for c in _TEXT_COLUMNS[DIM_RESTAURANTS.name]],
        parse_rating("restaurant_rating").alias("restaurant_rating"),
    ]
    return _split(extract, checks, typed)


def conform_riders(extract: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed riders (accepted) and rejected rows with a reason."""
    problem = rating_problem("rider_rating")
    checks = [(problem.isNotNull(), "rider_rating is not a decimal(3,1) number"), *_too_long(DIM_RIDERS)]
    typed = [
        F.col("rider_id").cast("bigint").alias("rider_id"),
        *[empty_to_null(c).alias(c) for c in _TEXT_COLUMNS[DIM_RIDERS.name]],
        parse_rating("rider_rating").alias("rider_rating"),
    ]
    return _split(extract, checks, typed)


CONFORM = {
    DIM_CUSTOMERS.name: conform_customers,
    DIM_RESTAURANTS.name: conform_restaurants,
    DIM_RIDERS.name: conform_riders,
}


def primary_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Keys that occur in more than one row, and null keys, per table.

    ``tables`` maps a table name to its rows; the key is the table's declared
    primary key.  row_count counts rows with the key, distinct_rows the
    distinct rows among them.
    """
    parts = []
    for name, rows in tables.items():
        key = _table(name).primary_key
        per_row = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_key = per_row.groupBy(F.col(key).alias("key_value")).agg(
            F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows")
        )
        parts.append(
            per_key.where((F.col("row_count") > 1) | F.col("key_value").isNull()).select(
                F.lit(name).alias("table_name"), F.col("key_value").cast("bigint"), "row_count", "distinct_rows"
            )
        )
    return _union(parts)


def foreign_key_violations(fact: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """Non-null fact keys with no row in their dimension, with rows and orders per key."""
    parts = []
    for column, dim_name in FACT_ORDERS.foreign_keys.items():
        dim_key = _table(dim_name).primary_key
        keys = dimensions[dim_name].select(F.col(dim_key).alias(column))
        per_order = fact.where(F.col(column).isNotNull()).groupBy(column, "order_id").agg(F.count(F.lit(1)).alias("_n"))
        orphans = per_order.join(keys, column, "left_anti")
        parts.append(
            orphans.groupBy(column).agg(F.sum("_n").alias("fact_rows"), F.count(F.lit(1)).alias("orders")).select(
                F.lit(column).alias("fk_column"), F.col(column).alias("key_value"), "fact_rows", "orders"
            )
        )
    return _union(parts)


def profile_columns(name: str, rows: DataFrame, id_columns: tuple[str, ...]) -> DataFrame:
    """Per column: rows, nulls, blank text, distinct values and longest text."""
    cols = rows.columns
    cells = rows.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(c).cast("string").alias("value"),
                        F.lit(c not in id_columns).alias("is_text"),
                    )
                    for c in cols
                ]
            )
        )
    )
    per_value = cells.groupBy("column_name", "is_text", "value").agg(F.count(F.lit(1)).alias("_n"))
    blank = F.col("is_text") & F.col("value").isNotNull() & F.col("value").rlike(r"^\s*$")
    out = per_value.groupBy("column_name").agg(
        F.sum("_n").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("_n")).otherwise(0)).cast("bigint").alias("nulls"),
        F.sum(F.when(blank, F.col("_n")).otherwise(0)).cast("bigint").alias("blanks"),
        F.count("value").alias("distinct_values"),
        F.max(F.when(F.col("is_text"), F.char_length("value"))).alias("max_length"),
    )
    return out.select(F.lit(name).alias("table_name"), "column_name", "rows", "nulls", "blanks", "distinct_values", "max_length")


def _table(name: str) -> Table:
    return TABLES[name]


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
