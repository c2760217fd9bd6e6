"""Silver events: validated, deduplicated, normalised and enriched.

There are three variants. *Lean* adds only calendar columns. *Wide* adds flags, categories and
defaults. *Batch* handles the legacy tracker's export, whose events have no id.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    dayofweek,
    hour,
    isnotnull,
    lit,
    struct,
    when,
)

from cartlake.functions.text import lower_label, place_name
from cartlake.functions.times import DAY_PARTITION_COLUMNS, calendar_columns
from cartlake.operators.top import greatest_per_key
from cartlake.operators.validation import (
    BATCH_VALIDATION,
    LEAN_VALIDATION,
    WIDE_VALIDATION,
    ValidationRules,
)
from cartlake.schemas import SESSION_EVENT_SCHEMA, USER_EVENT_SCHEMA

Normalisers = Mapping[str, Callable[[str], Column]]

GUEST_USER_ID = "USER_0000000"
INGESTION_TIME_COLUMN = "ingestion_timestamp"
PROCESSING_TIME_COLUMN = "processing_timestamp"
INCREMENT_COLUMN = "increment_no"
BUSINESS_HOURS = (9, 17)
WEEKEND_DAYS = (1, 7)

BATCH_NORMALISERS: Normalisers = {
    "action": lower_label,
    "device": lower_label,
    "browser": lower_label,
}
LEAN_NORMALISERS: Normalisers = {**BATCH_NORMALISERS, "country": place_name}
ARCHIVE_NORMALISERS: Normalisers = {**LEAN_NORMALISERS, "page_url": lower_label}
WIDE_NORMALISERS: Normalisers = {**ARCHIVE_NORMALISERS, "category": lower_label}

# Actions by category; unlisted actions map to "other".
WIDE_ACTION_CATEGORIES = {
    "page_view": ("page_view",),
    "browsing": ("product_view",),
    "cart": ("add_to_cart", "remove_from_cart"),
    "purchase": ("checkout_start", "purchase"),
    "search": ("search",),
    "click": ("click",),
    "engagement": ("review_write",),
}
BATCH_ACTION_CATEGORIES = {
    "browsing": ("page_view", "product_view"),
    "cart": ("add_to_cart", "remove_from_cart"),
    "purchase": ("checkout_start", "purchase"),
    "search": ("search",),
    "engagement": ("review_write",),
}
# Devices by type; unlisted and null devices map to "desktop".
WIDE_DEVICE_TYPES = {
    "mobile": ("mobile", "smartphone", "iphone", "android"),
    "tablet": ("tablet", "ipad"),
}
BATCH_DEVICE_TYPES = {"mobile": ("mobile",), "tablet": ("tablet",)}
# Fill values for nulls in the wide variant.
WIDE_DEFAULTS = {
    "category": "unknown",
    "product_name": "unknown",
    "price": 0.0,
    "session_duration_sec": 0,
}

LEAN_CALENDAR_COLUMNS = ("event_date", "event_hour", "event_month", "event_year")
WIDE_CALENDAR_COLUMNS = (
    "event_date",
    "event_hour",
    "event_minute",
    "event_dayofweek",
    "event_dayname",
    "event_week",
    "event_month",
    "event_year",
    "event_quarter",
)
BATCH_CALENDAR_COLUMNS = (
    "event_date",
    "event_hour",
    "event_dayofweek",
    "event_dayname",
    "event_weekofyear",
    "event_quarter",
)


def lean_events(raw_df: DataFrame, through: str | None = None) -> DataFrame:
    """Return the latest valid version of each event, normalised and with calendar columns.

    Args:
        raw_df: Tracker events whose timestamp column is either a string or a timestamp.
        through: The last event field to select, in schema order. Later fields cannot affect the
            deduplicated values of earlier ones, so they are neither read nor shuffled.
    """
    return enrich_lean(_get_latest_versions(raw_df, LEAN_VALIDATION, through))


def build_lean_event_versions(
    raw_df: DataFrame, through: str | None = None
) -> tuple[DataFrame, list[str]]:
    """Return all valid rows in lean form, and the tie-break columns that `lean_events` uses.

    Timestamp ties are broken on raw values, so `as_sent` keeps the originals of normalised fields.
    """
    fields = get_event_fields(through)
    normalised_fields = [
        name for name in fields if name in ("event_timestamp", *LEAN_NORMALISERS)
    ]
    valid_df = LEAN_VALIDATION.accepted(raw_df).select(
        *fields, "event_time", INGESTION_TIME_COLUMN
    )
    if normalised_fields:
        valid_df = valid_df.withColumn("as_sent", struct(*normalised_fields))
    raw_value_columns = [
        f"as_sent.{name}" if name in normalised_fields else name for name in fields[1:]
    ]
    return enrich_lean(valid_df), [INGESTION_TIME_COLUMN, *raw_value_columns]


def enrich_lean(valid_df: DataFrame) -> DataFrame:
    """Normalise rows accepted by `ValidationRules` and add the lean calendar columns."""
    calendar_exprs = calendar_columns(
        "event_timestamp", LEAN_CALENDAR_COLUMNS + DAY_PARTITION_COLUMNS
    )
    return _normalise_events(valid_df, LEAN_NORMALISERS).withColumns(calendar_exprs)


def wide_events(raw_df: DataFrame) -> DataFrame:
    """Like `lean_events`, but limited to 2020-2030 and with flags, categories and defaults."""
    return enrich_wide(_get_latest_versions(raw_df, WIDE_VALIDATION))


def enrich_wide(valid_df: DataFrame) -> DataFrame:
    """Normalise rows accepted by `ValidationRules` and add the wide columns and defaults."""
    enriched_df = _normalise_events(valid_df, WIDE_NORMALISERS).withColumns(
        {
            **calendar_columns("event_timestamp", WIDE_CALENDAR_COLUMNS),
            "is_weekend": _is_weekend(),
            "is_business_hours": hour("event_timestamp").between(*BUSINESS_HOURS),
            "has_product": isnotnull("product_id"),
            "is_bot": _is_bot(),
            "is_mobile": col("device").eqNullSafe("mobile"),
            "action_category": _map_to_category(
                "action", WIDE_ACTION_CATEGORIES, "other"
            ),
            "device_type": _map_to_category("device", WIDE_DEVICE_TYPES, "desktop"),
            **calendar_columns("event_timestamp", DAY_PARTITION_COLUMNS),
        }
    )
    # Fill nulls last; otherwise a missing duration would become 0 and set `is_bot`.
    return enriched_df.fillna(WIDE_DEFAULTS)


def batch_events(raw_df: DataFrame) -> DataFrame:
    """Deduplicate exported events by session, user, time and action, and add flags and categories.

    Keeps the latest ingested row. Ties go to the greatest raw values, so the result does not
    depend on input order.
    """
    valid_df = BATCH_VALIDATION.accepted(
        raw_df.select(*SESSION_EVENT_SCHEMA.names, INGESTION_TIME_COLUMN)
    )
    latest_df = greatest_per_key(
        valid_df.withColumn("clean_action", lower_label("action")),
        key=("session_id", "user_id", "event_time", "clean_action"),
        by=(INGESTION_TIME_COLUMN, *SESSION_EVENT_SCHEMA.names),
    )
    return _normalise_events(
        latest_df.drop("clean_action"), BATCH_NORMALISERS
    ).withColumns(
        {
            **calendar_columns("event_timestamp", BATCH_CALENDAR_COLUMNS),
            "is_weekend": _is_weekend(),
            "is_bot": _is_bot(),
            "has_product": isnotnull("product_id"),
            "event_category": _map_to_category(
                "action", BATCH_ACTION_CATEGORIES, "other"
            ),
            "device_type": _map_to_category("device", BATCH_DEVICE_TYPES, "desktop"),
            **calendar_columns("event_timestamp", DAY_PARTITION_COLUMNS),
        }
    )


def clean_and_deduplicate_events(raw_df: DataFrame) -> DataFrame:
    """Validate and normalise events, then drop exact duplicates. Distinct versions are all kept."""
    valid_df = WIDE_VALIDATION.accepted(raw_df.select(*USER_EVENT_SCHEMA.names))
    return _normalise_events(valid_df, ARCHIVE_NORMALISERS).distinct()


def get_event_fields(through: str | None = None) -> list[str]:
    """Return the event field names in schema order, up to and including `through` if given."""
    names = list(USER_EVENT_SCHEMA.names)
    return names if through is None else names[: names.index(through) + 1]


def select_valid_versions(
    raw_df: DataFrame, rules: ValidationRules, through: str | None = None
) -> DataFrame:
    """Select the event fields, `event_time` and ingestion time (if present) of each valid row."""
    ingestion_columns = (
        [INGESTION_TIME_COLUMN] if INGESTION_TIME_COLUMN in raw_df.columns else []
    )
    return rules.accepted(raw_df).select(
        *get_event_fields(through), "event_time", *ingestion_columns
    )


def _get_latest_versions(
    raw_df: DataFrame, rules: ValidationRules, through: str | None = None
) -> DataFrame:
    """Return the latest valid row per event id, by event time, ingestion time, then raw values."""
    fields = get_event_fields(through)
    ingestion_columns = (
        [INGESTION_TIME_COLUMN] if INGESTION_TIME_COLUMN in raw_df.columns else []
    )
    valid_df = select_valid_versions(raw_df, rules, through)
    return greatest_per_key(
        valid_df, ["event_id"], ["event_time", *ingestion_columns, *fields[1:]]
    )


def _normalise_events(valid_df: DataFrame, normalisers: Normalisers) -> DataFrame:
    normalised = {
        name: normalise(name)
        for name, normalise in normalisers.items()
        if name in valid_df.columns
    }
    return valid_df.withColumns(
        {"event_timestamp": col("event_time"), **normalised}
    ).drop("event_time")


def _map_to_category(
    column: str, categories: Mapping[str, Sequence[str]], default: str
) -> Column:
    matches = (
        when(col(column).isin(*values), name) for name, values in categories.items()
    )
    return coalesce(*matches, lit(default))


def _is_weekend() -> Column:
    return dayofweek("event_timestamp").isin(*WEEKEND_DAYS)


def _is_bot() -> Column:
    return coalesce(col("session_duration_sec") < 1, lit(False))
