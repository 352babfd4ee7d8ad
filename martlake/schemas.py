"""Declared schemas of every table the pipeline reads or writes.

Schemas are fixed at ingestion and declared once here, so that a malformed
feed or a drifting file can never change the shape of a derived table.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, F, B = T.StringType(), T.LongType(), T.IntegerType(), T.FloatType(), T.BooleanType()
TS, D, DBL = T.TimestampType(), T.DateType(), T.DoubleType()


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The 15 sales fields in their canonical order.
SALES_FIELDS = [
    "id", "product_id", "customer_id", "branch_id", "quantity", "payment_method",
    "order_date", "order_status", "payment_status", "shipping_status",
    "is_online_transaction", "delivery_fee", "is_free_delivery_fee",
    "created_at", "modified_at",
]
SALES_TIME_FIELDS = ["order_date", "created_at", "modified_at"]

# The common wire row every sales feed normalises to: times as
# yyyy-MM-dd HH:mm:ss text, statuses as floats, the free-delivery flag as text.
WIRE = struct(
    ("id", S), ("product_id", L), ("customer_id", L), ("branch_id", L),
    ("quantity", I), ("payment_method", I), ("order_date", S), ("order_status", I),
    ("payment_status", F), ("shipping_status", F), ("is_online_transaction", B),
    ("delivery_fee", I), ("is_free_delivery_fee", S), ("created_at", S), ("modified_at", S),
)

# The typed landing table of sales.
LANDING = struct(
    ("id", S), ("product_id", L), ("customer_id", L), ("branch_id", L),
    ("quantity", I), ("payment_method", I), ("order_date", TS), ("order_status", I),
    ("payment_status", I), ("shipping_status", I), ("is_online_transaction", B),
    ("delivery_fee", I), ("is_free_delivery_fee", B), ("created_at", TS), ("modified_at", TS),
)

# Flattened document-store sales: object id plus the 15 fields, statuses as text.
DOCUMENT_SALES = struct(
    ("oid", S), ("id", S), ("product_id", L), ("customer_id", L), ("branch_id", L),
    ("quantity", I), ("payment_method", I), ("order_date", S), ("order_status", I),
    ("payment_status", S), ("shipping_status", S), ("is_online_transaction", B),
    ("delivery_fee", I), ("is_free_delivery_fee", S), ("created_at", S), ("modified_at", S),
)

# A dump of the message broker, one row per message.
FEED_MESSAGES = struct(
    ("topic", S), ("msg_partition", I), ("msg_offset", L), ("msg_key", S),
    ("msg_value", S), ("msg_time", TS),
)

CODE_TABLE = struct(("id", L), ("name", S), ("created_time", TS))

DIMENSIONS: dict[str, T.StructType] = {
    "branch": struct(
        ("id", L), ("name", S), ("location", S), ("address", S), ("email", S),
        ("phone", S), ("created_time", TS), ("modified_time", TS),
    ),
    "customers": struct(
        ("id", L), ("name", S), ("address", S), ("phone", S), ("email", S),
        ("created_at", S), ("modified_at", S),
    ),
    "employee": struct(
        ("id", L), ("branch_id", L), ("name", S), ("salary", L), ("active", B),
        ("address", S), ("email", S), ("created_at", TS),
    ),
    "product": struct(
        ("id", L), ("product_name", S), ("category", S), ("sub_category", S),
        ("price", L), ("profit", L), ("stock", I), ("created_time", TS), ("modified_time", S),
    ),
    "promotions": struct(
        ("id", L), ("event_name", S), ("disc", I), ("time", D), ("created_at", TS),
    ),
    "employee_schedule": struct(
        ("id", L), ("branch_id", L), ("employee_id", L), ("day", S), ("date", D),
        ("jam_shift", S), ("created_time", TS),
    ),
    "order_status": CODE_TABLE,
    "payment_method": CODE_TABLE,
    "payment_status": CODE_TABLE,
    "shipping_status": CODE_TABLE,
}

TABLES: dict[str, T.StructType] = {
    "landed_sales": LANDING,
    "feed_messages": FEED_MESSAGES,
    **DIMENSIONS,
}

FACT_SALES = T.StructType(
    LANDING.fields
    + struct(
        ("product_name", S), ("product_category", S), ("sub_category_product", S),
        ("price", L), ("disc", I), ("disc_name", S), ("amount", L),
    ).fields
)

LEDGER = struct(
    ("type", S), ("sales_id", S), ("branch_id", L), ("employee_id", L),
    ("description", S), ("date", TS), ("amount", DBL),
)

# Refresh jobs report one row per table they rebuilt.
TABLE_COUNTS = struct(("table_name", S), ("row_count", L))
