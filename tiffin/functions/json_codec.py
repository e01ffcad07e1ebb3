"""Column expressions that decode, parse, classify and encode order records.

A record's payload is UTF-8 JSON.  Parsing is strict (no single quotes, no
leading zeros, no NaN, no raw control characters) so that "one JSON object"
means what a standard JSON reader means by it.  Two parses are made of each
payload, both inside the JVM:

* one gives the JSON type of every field of the order schema; other fields are skipped;
* one is typed against the order schema.  It binds names case-sensitively,
  rounds amounts half-up to cents, and turns a value that does not fit its type
  into null.

Spark's parser stops after the first value and ignores what follows.  So each
parse reads the payload inside a wrapper of its own: as the value of a field
that another field follows, and as the only item of a list.  Text that closes or
continues one wrapper breaks the other; both parse only when the payload is one
JSON object.

A field that is present and non-null but whose typed value is null, or whose
JSON type is not the field's, did not fit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tiffin.schema import ORDER_FIELD_TYPES, ORDER_JSON_FIELDS, STATUS_MAX_LENGTH

STRICT_JSON = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNumericLeadingZeros": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedControlChars": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "timeZone": "UTC",
}

#: The order schema as it is read, with times still as text.
ORDER_STRUCT = T.StructType(
    [
        T.StructField(name, T.StringType() if isinstance(ORDER_FIELD_TYPES[name][1], T.TimestampType) else ORDER_FIELD_TYPES[name][1])
        for name in ORDER_JSON_FIELDS
    ]
)
FOLLOWED = f"value struct<{', '.join(f'{name}: variant' for name in ORDER_JSON_FIELDS)}>, end int"

#: A full date and time of ISO-8601, with or without an offset.
DATE_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?$"

# Reject reasons, in the order they are tested.
NOT_JSON = "not_json"
NO_ORDER_ID = "no_order_id"
BAD_VALUE = "bad_value"
TOO_LONG = "too_long"


def payload_text(data: Column | str = "data") -> Column:
    """Payload bytes as text; invalid UTF-8 becomes U+FFFD, empty stays empty."""
    data = F.col(data) if isinstance(data, str) else data
    return F.make_valid_utf8(data.cast("string"))


def field_types(payload: Column) -> Column:
    """The JSON type of each order field of one JSON object, null for an absent one or a JSON null; null if not an object."""
    followed = F.from_json(F.concat(F.lit('{"value":'), payload, F.lit(',"end":1}')), FOLLOWED, STRICT_JSON)

    def types(parse: Column) -> Column:
        values = [(name, parse["value"][name]) for name in ORDER_JSON_FIELDS]
        found = F.struct(*[F.when(~F.is_variant_null(v), F.schema_of_variant(v)).alias(name) for name, v in values])
        return F.when((parse["end"] == 1) & parse["value"].isNotNull(), found)

    # The lambda reads all fields of one parse.
    return F.get(F.transform(F.array(followed), types), F.lit(0))


def order_time(text: Column) -> Column:
    """An ISO-8601 date and time as an instant, zoneless ones read as UTC; null for any other text."""
    zoned = F.when(text.rlike("(Z|[+-]..:..)$"), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(DATE_TIME), zoned.try_cast("timestamp"))


def typed_order(payload: Column) -> Column:
    """The payload parsed against the order schema (a struct of the ten fields)."""
    items = F.from_json(F.concat(F.lit("["), payload, F.lit("]")), T.ArrayType(ORDER_STRUCT), STRICT_JSON)

    def typed(order: Column) -> Column:
        times = {n for n in ORDER_JSON_FIELDS if isinstance(ORDER_FIELD_TYPES[n][1], T.TimestampType)}
        fields = [(order_time(order[n]) if n in times else order[n]).alias(n) for n in ORDER_JSON_FIELDS]
        return F.when(order.isNotNull(), F.struct(*fields))

    return F.get(F.transform(items, typed), F.lit(0))


def fitting(types: Column, typed: Column) -> Column:
    """``typed`` with only those values whose JSON type is the field's: text for text and times, else a number."""
    fields = []
    for name in ORDER_JSON_FIELDS:
        is_text = isinstance(ORDER_FIELD_TYPES[name][1], (T.StringType, T.TimestampType))
        fields.append(F.when((types[name] == "STRING") == F.lit(is_text), typed[name]).alias(name))
    return F.struct(*fields)


def bad_value(types: Column, typed: Column) -> Column:
    """True when some present, non-null field did not fit its type."""
    out = F.lit(False)
    for name in ORDER_JSON_FIELDS:
        out = out | (types[name].isNotNull() & typed[name].isNull())
    return F.coalesce(out, F.lit(False))


def reject_reason(types: Column, typed: Column) -> Column:
    """The first reason a record cannot become a fact row, or null if it can."""
    return (
        F.when(types.isNull(), F.lit(NOT_JSON))
        .when(types["OrderID"].isNull(), F.lit(NO_ORDER_ID))
        .when(bad_value(types, typed), F.lit(BAD_VALUE))
        .when(F.char_length(typed["OrderStatus"]) > STATUS_MAX_LENGTH, F.lit(TOO_LONG))
    )


def order_columns(typed: Column) -> list[Column]:
    """The ten typed fields under their fact column names."""
    return [typed[name].alias(ORDER_FIELD_TYPES[name][0]) for name in ORDER_JSON_FIELDS]


def encode_order(cols: dict[str, Column] | None = None) -> Column:
    """JSON text of an order from fact columns, for publishing to the stream.

    Ids and the delivery time are JSON integers, amounts JSON numbers, the
    order time zoneless ISO-8601 of the UTC instant with all its digits, the
    status its exact text.  Null columns are left out of the object.
    """
    cols = cols or {}
    fields = []
    for name in ORDER_JSON_FIELDS:
        column_name = ORDER_FIELD_TYPES[name][0]
        c = cols.get(column_name, F.col(column_name))
        fields.append(c.alias(name))
    return F.to_json(
        F.struct(*fields),
        {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "timeZone": "UTC", "ignoreNullFields": "true"},
    )
