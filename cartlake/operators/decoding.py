"""Parse JSON messages into typed rows, in batch or streaming queries.

Every message produces exactly one row. A message that is not a JSON object produces null fields,
so nothing is dropped before validation and malformed input cannot fail a stream.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline
from pyspark.sql.types import StructType

from cartlake.functions.json_text import parse_json_object
from cartlake.functions.numbers import number_from_text, whole_number_from_text
from cartlake.functions.times import with_parsed_timestamp
from cartlake.operators.orders import net_amount
from cartlake.schemas import (
    METRIC_SCHEMA,
    ORDER,
    TEXT,
    USER_EVENT_SCHEMA,
    select_fields,
    with_fields,
)

ORDER_AMOUNT_COLUMNS = ("total_amount", "discount_applied", "shipping_cost")


def decode(
    messages: DataFrame, schema: StructType, json_column: str = "message_value"
) -> DataFrame:
    """Replace the JSON string column with the fields of `schema`.

    Expanding the struct with a generator prevents downstream filters from parsing the JSON again.
    """
    fields = inline(array(parse_json_object(col(json_column), schema)))
    return messages.select("*", fields).drop(json_column)


def decode_events(messages: DataFrame, *fields: str) -> DataFrame:
    """Decode user events and parse their timestamp.

    If `fields` are given, only those and the timestamp are decoded.
    """
    schema = (
        select_fields(USER_EVENT_SCHEMA, "event_timestamp", *fields)
        if fields
        else USER_EVENT_SCHEMA
    )
    return with_parsed_timestamp(
        decode(messages, schema), "event_timestamp", "event_timestamp"
    )


def decode_orders(messages: DataFrame, *fields: str) -> DataFrame:
    """Decode orders, parse their timestamp and add `net_amount`.

    If `fields` are given, only those, the timestamp and the amount columns are decoded.
    """
    schema = (
        select_fields(ORDER, "order_timestamp", *ORDER_AMOUNT_COLUMNS, *fields)
        if fields
        else ORDER
    )
    orders = with_parsed_timestamp(
        decode(messages, schema), "order_timestamp", "order_timestamp"
    )
    return orders.withColumn("net_amount", net_amount())


def decode_metrics(messages: DataFrame) -> DataFrame:
    """Decode metric readings and parse their timestamp into `event_timestamp`."""
    return with_parsed_timestamp(
        decode(messages, METRIC_SCHEMA), "timestamp", "event_timestamp"
    ).drop("timestamp")


def decode_events_lenient(lines: DataFrame, json_column: str = "value") -> DataFrame:
    """Decode user events whose numeric fields may be quoted. The timestamp remains a string."""
    events = decode(
        lines,
        with_fields(USER_EVENT_SCHEMA, price=TEXT, session_duration_sec=TEXT),
        json_column,
    )
    return events.withColumns(
        {
            "price": number_from_text(col("price")),
            "session_duration_sec": whole_number_from_text(col("session_duration_sec")),
        }
    )
