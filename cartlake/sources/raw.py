"""Raw source tables, stored as `<name>.parquet` files or directories in one source directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType

from cartlake import schemas
from cartlake.schemas import (
    DOUBLE,
    INT,
    TEXT,
    TIMESTAMP,
    select_fields,
    record,
    with_fields,
)
from cartlake.session import configure_session
from cartlake.sources.topics import ArchivedTopic

# Explicit schemas avoid schema inference and ensure timezone-naive timestamps are read as UTC.
RAW_SCHEMAS = {
    "user_events": with_fields(
        schemas.USER_EVENT_SCHEMA, ingestion_timestamp=TIMESTAMP
    ),
    "session_events": with_fields(
        schemas.SESSION_EVENT_SCHEMA, ingestion_timestamp=TIMESTAMP
    ),
    "order_events": with_fields(schemas.ORDER, ingestion_timestamp=TIMESTAMP),
    "batch_orders": select_fields(
        schemas.ORDER,
        "order_id",
        "user_id",
        "session_id",
        "order_timestamp",
        "items_count",
        "total_amount",
        "discount_applied",
        "shipping_cost",
        "payment_method",
        "order_status",
    ),
    "page_view_events": record(
        event_id=TEXT,
        session_id=TEXT,
        user_id=TEXT,
        event_timestamp=TEXT,
        event_type=TEXT,
        page_url=TEXT,
        referrer=TEXT,
        device=TEXT,
        browser=TEXT,
        load_time_ms=INT,
        country=TEXT,
    ),
    "user_profiles": record(
        user_id=TEXT,
        username=TEXT,
        email=TEXT,
        registration_date=DateType(),
        country=TEXT,
        city=TEXT,
        age_group=TEXT,
        membership_level=TEXT,
    ),
    "product_catalog": record(
        product_id=TEXT,
        product_name=TEXT,
        category=TEXT,
        subcategory=TEXT,
        price=DOUBLE,
        cost=DOUBLE,
        stock_quantity=INT,
        rating=DOUBLE,
        created_date=DateType(),
    ),
}


def read_raw_table(spark: SparkSession, source_dir: str, table_name: str) -> DataFrame:
    """Read one of the tables in `RAW_SCHEMAS` from the source directory."""
    return (
        configure_session(spark)
        .read.schema(RAW_SCHEMAS[table_name])
        .parquet(f"{source_dir}/{table_name}.parquet")
    )


def get_raw_topic(source_dir: str, topic_name: str) -> ArchivedTopic:
    """Return a table of unparsed messages as a topic that streaming jobs can read."""
    return ArchivedTopic(f"{source_dir}/{topic_name}.parquet")
