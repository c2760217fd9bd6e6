"""Explicit schemas for ingested messages and files. Payload timestamps arrive as strings."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE, TIMESTAMP = DoubleType(), TimestampType()


def record(**fields: DataType) -> StructType:
    """Build a schema of nullable fields, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def with_fields(schema: StructType, **fields: DataType) -> StructType:
    """Copy a schema, overriding the types of existing fields and appending new ones."""
    return record(**{**{field.name: field.dataType for field in schema}, **fields})


def select_fields(schema: StructType, *field_names: str) -> StructType:
    """Return a schema with only the named fields, in their original order."""
    return StructType([field for field in schema if field.name in field_names])


MESSAGE_SCHEMA = record(
    topic_offset=LONG,
    topic_partition=INT,
    received_at=TIMESTAMP,
    message_key=TEXT,
    message_value=TEXT,
)

USER_EVENT_SCHEMA = record(
    event_id=TEXT,
    session_id=TEXT,
    user_id=TEXT,
    username=TEXT,
    event_timestamp=TEXT,
    event_type=TEXT,
    action=TEXT,
    product_id=TEXT,
    product_name=TEXT,
    category=TEXT,
    price=DOUBLE,
    page_url=TEXT,
    device=TEXT,
    browser=TEXT,
    ip_address=TEXT,
    country=TEXT,
    membership_level=TEXT,
    session_duration_sec=INT,
)

# Export format of the legacy tracker, which has no event ID.
SESSION_EVENT_SCHEMA = select_fields(
    USER_EVENT_SCHEMA,
    "session_id",
    "user_id",
    "event_timestamp",
    "action",
    "product_id",
    "category",
    "page_url",
    "device",
    "browser",
    "ip_address",
    "session_duration_sec",
)

ORDER_LINE_SCHEMA = record(
    product_id=TEXT, product_name=TEXT, price=DOUBLE, quantity=INT
)

ORDER = record(
    order_id=TEXT,
    user_id=TEXT,
    username=TEXT,
    session_id=TEXT,
    order_timestamp=TEXT,
    event_type=TEXT,
    items_count=INT,
    total_amount=DOUBLE,
    discount_applied=DOUBLE,
    shipping_cost=DOUBLE,
    payment_method=TEXT,
    order_status=TEXT,
    country=TEXT,
    items=ArrayType(ORDER_LINE_SCHEMA),
)

METRIC_SCHEMA = record(
    event_type=TEXT, user_id=TEXT, timestamp=TEXT, value=DOUBLE, page=TEXT
)
