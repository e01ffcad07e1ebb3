"""One declaration per table: columns, types, keys and text length limits.

The reader schemas, the DDL of the mart, the type checks of the loaders and the
key checks are all derived from these declarations, so a column is described in
exactly one place.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(8, 2)
RATING = T.DecimalType(3, 1)

# JSON field names of an order record on the stream, in the producer's order.
ORDER_JSON_FIELDS = [
    "OrderID",
    "CustomerID",
    "RiderID",
    "RestaurantID",
    "OrderDate",
    "DeliveryTime",
    "OrderValue",
    "DeliveryFee",
    "TipAmount",
    "OrderStatus",
]

# JSON field -> (fact column, Spark type).  Ids are 64-bit, the delivery time
# is a 32-bit integer of minutes, money is decimal(8,2).
ORDER_FIELD_TYPES: dict[str, tuple[str, T.DataType]] = {
    "OrderID": ("order_id", T.LongType()),
    "CustomerID": ("customer_id", T.LongType()),
    "RiderID": ("rider_id", T.LongType()),
    "RestaurantID": ("restaurant_id", T.LongType()),
    "OrderDate": ("order_date", T.TimestampType()),
    "DeliveryTime": ("delivery_time", T.IntegerType()),
    "OrderValue": ("order_value", MONEY),
    "DeliveryFee": ("delivery_fee", MONEY),
    "TipAmount": ("tip_amount", MONEY),
    "OrderStatus": ("order_status", T.StringType()),
}

# The longest order status the fact table accepts.
STATUS_MAX_LENGTH = 50

ORDER_STATUSES = ["Delivered", "Cancelled", "On the way", "Processing"]


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    max_length: int | None = None  # characters, for VARCHAR(n) columns
    nullable: bool = True


@dataclass(frozen=True)
class Table:
    name: str
    columns: list[Column]
    primary_key: str
    foreign_keys: dict[str, str] = field(default_factory=dict)  # column -> table

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def struct(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, c.nullable) for c in self.columns])

    def ddl_columns(self) -> str:
        """Column list for CREATE TABLE, with VARCHAR(n) for limited text."""
        parts = []
        for c in self.columns:
            if c.max_length is not None:
                parts.append(f"{c.name} VARCHAR({c.max_length})")
            else:
                parts.append(f"{c.name} {c.dtype.simpleString().upper()}")
        return ", ".join(parts)


FACT_ORDERS = Table(
    "fact_orders",
    [
        Column("order_id", T.LongType()),
        Column("customer_id", T.LongType()),
        Column("restaurant_id", T.LongType()),
        Column("rider_id", T.LongType()),
        Column("order_date", T.TimestampType()),
        Column("delivery_time", T.IntegerType()),
        Column("order_value", MONEY),
        Column("delivery_fee", MONEY),
        Column("tip_amount", MONEY),
        Column("order_status", T.StringType(), STATUS_MAX_LENGTH),
    ],
    primary_key="order_id",
    foreign_keys={
        "customer_id": "dim_customers",
        "restaurant_id": "dim_restaurants",
        "rider_id": "dim_riders",
    },
)

DIM_CUSTOMERS = Table(
    "dim_customers",
    [
        Column("customer_id", T.LongType()),
        Column("customer_name", T.StringType(), 255),
        Column("customer_email", T.StringType(), 255),
        Column("customer_phone", T.StringType(), 50),
        Column("customer_address", T.StringType(), 500),
        Column("registration_date", T.DateType()),
    ],
    primary_key="customer_id",
)

DIM_RESTAURANTS = Table(
    "dim_restaurants",
    [
        Column("restaurant_id", T.LongType()),
        Column("restaurant_name", T.StringType(), 255),
        Column("cuisine_type", T.StringType(), 100),
        Column("restaurant_address", T.StringType(), 500),
        Column("restaurant_rating", RATING),
    ],
    primary_key="restaurant_id",
)

DIM_RIDERS = Table(
    "dim_riders",
    [
        Column("rider_id", T.LongType()),
        Column("rider_name", T.StringType(), 255),
        Column("rider_phone", T.StringType(), 50),
        Column("rider_vehicle_type", T.StringType(), 50),
        Column("vehicle_id", T.StringType(), 50),
        Column("rider_rating", RATING),
    ],
    primary_key="rider_id",
)

DIMENSIONS = [DIM_CUSTOMERS, DIM_RESTAURANTS, DIM_RIDERS]
MART_TABLES = [*DIMENSIONS, FACT_ORDERS]
TABLES = {t.name: t for t in MART_TABLES}

# The raw log as the stream service delivers it.
ORDER_LOG = T.StructType(
    [
        T.StructField("data", T.BinaryType()),
        T.StructField("partition_key", T.StringType()),
        T.StructField("shard_id", T.IntegerType()),
        T.StructField("sequence_number", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
    ]
)

# Position of a record in the log: first by arrival, then shard, then sequence.
LOG_ORDER = ["arrival_ts", "shard_id", "sequence_number"]
RECORD_KEY = ["shard_id", "sequence_number"]
