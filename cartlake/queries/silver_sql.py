"""DuckDB SQL equivalents of the Silver tables, querying views named after the raw tables."""

from cartlake.queries.sql_fragments import (
    actions,
    desc_nulls_last,
    instant,
    label,
    place,
    ratio,
    count_where,
    seconds_between,
    year_month,
    year_month_day,
)
from cartlake.schemas import SESSION_EVENT_SCHEMA, USER_EVENT_SCHEMA

EVENTS_WITH_TIME = f"SELECT *, {instant('event_timestamp')} AS t FROM user_events"
HAS_REQUIRED_FIELDS = (
    "user_id IS NOT NULL AND session_id IS NOT NULL AND action IS NOT NULL"
)
IS_VALID = f"event_id IS NOT NULL AND {HAS_REQUIRED_FIELDS} AND t IS NOT NULL"
IS_YEAR_IN_RANGE = "year(t) BETWEEN 2020 AND 2030"

NORMALISED_LABELS = ", ".join(
    f"{label(name)} AS {name}" for name in ("action", "device", "browser")
)
_DEDUP_ORDER = desc_nulls_last(["t", "ingestion_timestamp", *USER_EVENT_SCHEMA.names])
_DURATION_MINUTES = ratio(
    seconds_between("min(event_timestamp)", "max(event_timestamp)"), "60"
)


def lean_events_where(condition: str, source_sql: str = EVENTS_WITH_TIME) -> str:
    """Build the lean events query for raw rows matching `condition`, where `t` is event time."""
    return f"""
    SELECT * EXCLUDE (t) REPLACE (t AS event_timestamp, {NORMALISED_LABELS}, {place('country')} AS country),
        t::DATE AS event_date, hour(t)::INT AS event_hour, month(t)::INT AS event_month,
        year(t)::INT AS event_year, {year_month_day('t')}
    FROM (
        SELECT * FROM ({source_sql}) WHERE {IS_VALID} AND {condition}
        QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY {_DEDUP_ORDER}) = 1
    )
    """


def wide_events_where(condition: str) -> str:
    """Build the wide events query for raw rows matching `condition`, where `t` is event time."""
    return f"""
    SELECT * EXCLUDE (event_month, event_year, year, month, day) REPLACE (
            {label('page_url')} AS page_url,
            coalesce({label('category')}, 'unknown') AS category,
            coalesce(product_name, 'unknown') AS product_name,
            coalesce(price, 0) AS price,
            coalesce(session_duration_sec, 0) AS session_duration_sec
        ),
        minute(event_timestamp)::INT AS event_minute,
        (dayofweek(event_date) + 1)::INT AS event_dayofweek,
        dayname(event_date) AS event_dayname,
        week(event_date)::INT AS event_week,
        event_month, event_year,
        quarter(event_date)::INT AS event_quarter,
        isodow(event_date) >= 6 AS is_weekend,
        event_hour BETWEEN 9 AND 17 AS is_business_hours,
        product_id IS NOT NULL AS has_product,
        (lean.session_duration_sec < 1) IS TRUE AS is_bot,
        (device = 'mobile') IS TRUE AS is_mobile,
        CASE WHEN action IN ('page_view', 'search', 'click') THEN action
            WHEN action = 'product_view' THEN 'browsing'
            WHEN action IN ('add_to_cart', 'remove_from_cart') THEN 'cart'
            WHEN action IN ('checkout_start', 'purchase') THEN 'purchase'
            WHEN action = 'review_write' THEN 'engagement'
            ELSE 'other' END AS action_category,
        CASE WHEN device IN ('mobile', 'smartphone', 'iphone', 'android') THEN 'mobile'
            WHEN device IN ('tablet', 'ipad') THEN 'tablet'
            ELSE 'desktop' END AS device_type,
        year, month, day
    FROM ({lean_events_where(f'{IS_YEAR_IN_RANGE} AND {condition}')}) AS lean
    """


LEAN_EVENTS = lean_events_where("true")

WIDE_EVENTS = wide_events_where("true")

BATCH_EVENTS = f"""
SELECT * EXCLUDE (t) REPLACE (t AS event_timestamp, {NORMALISED_LABELS}),
    t::DATE AS event_date, hour(t)::INT AS event_hour, (dayofweek(t) + 1)::INT AS event_dayofweek,
    dayname(t) AS event_dayname, week(t)::INT AS event_weekofyear, quarter(t)::INT AS event_quarter,
    isodow(t) >= 6 AS is_weekend,
    (session_duration_sec < 1) IS TRUE AS is_bot,
    product_id IS NOT NULL AS has_product,
    CASE WHEN {label('action')} IN ('page_view', 'product_view') THEN 'browsing'
        WHEN {label('action')} IN ('add_to_cart', 'remove_from_cart') THEN 'cart'
        WHEN {label('action')} IN ('checkout_start', 'purchase') THEN 'purchase'
        WHEN {label('action')} = 'search' THEN 'search'
        WHEN {label('action')} = 'review_write' THEN 'engagement'
        ELSE 'other' END AS event_category,
    CASE WHEN {label('device')} IN ('mobile', 'tablet') THEN {label('device')}
        ELSE 'desktop' END AS device_type,
    {year_month_day('t')}
FROM (
    SELECT *, {instant('event_timestamp')} AS t FROM session_events
    WHERE {HAS_REQUIRED_FIELDS} AND year(t) >= 2020
    QUALIFY row_number() OVER (
        PARTITION BY session_id, user_id, t, {label('action')}
        ORDER BY {desc_nulls_last(['ingestion_timestamp', *SESSION_EVENT_SCHEMA.names])}
    ) = 1
)
"""

LEAN_SESSIONS = f"""
SELECT user_id, session_id,
    min(event_timestamp) AS session_start, max(event_timestamp) AS session_end,
    count(*) AS total_events, {year_month('session_start')}
FROM ({LEAN_EVENTS}) GROUP BY user_id, session_id
"""

WIDE_SESSIONS = f"""
SELECT *,
    {ratio('100 * total_events', 'round(session_duration_min * 100) + 10')} AS events_per_minute,
    (page_views + 3 * product_views + 5 * cart_adds - 3 * cart_removes + 0.5 * clicks
        + 2 * searches + 10 * purchases)::DOUBLE AS engagement_score,
    purchases > 0 AS has_purchase,
    cart_adds > 0 AND purchases = 0 AS cart_abandoned,
    {year_month('session_start')}
FROM (
    SELECT user_id, username, session_id,
        first(country ORDER BY event_timestamp, event_id) AS country,
        first(membership_level ORDER BY event_timestamp, event_id) AS membership_level,
        first(device_type ORDER BY event_timestamp, event_id) AS primary_device,
        first(browser ORDER BY event_timestamp, event_id) AS primary_browser,
        min(event_timestamp) AS session_start, max(event_timestamp) AS session_end,
        min(event_date) AS session_date,
        count(*) AS total_events,
        count(DISTINCT action) AS unique_actions, count(DISTINCT product_id) AS unique_products,
        {actions('page_view')} AS page_views, {actions('product_view')} AS product_views,
        {actions('add_to_cart')} AS cart_adds, {actions('remove_from_cart')} AS cart_removes,
        {actions('click')} AS clicks, {actions('search')} AS searches,
        {actions('purchase')} AS purchases,
        count(product_id) AS product_interactions,
        sum(price) AS total_price_viewed, avg(price) AS avg_price_viewed,
        first(session_duration_sec ORDER BY event_timestamp, event_id) AS session_duration_sec,
        avg(session_duration_sec) AS avg_event_interval_sec,
        bool_or(is_weekend) AS is_weekend_session,
        bool_or(is_business_hours) AS during_business_hours,
        bool_or(is_bot) AS is_bot_session, bool_or(is_mobile) AS is_mobile_session,
        {_DURATION_MINUTES} AS session_duration_min
    FROM ({WIDE_EVENTS}) GROUP BY user_id, username, session_id
)
"""

BATCH_SESSIONS = f"""
SELECT user_id, session_id,
    first(device_type ORDER BY event_timestamp, action) AS device,
    first(browser ORDER BY event_timestamp, action) AS browser,
    min(event_timestamp) AS session_start, max(event_timestamp) AS session_end,
    count(*) AS total_events,
    count(DISTINCT action) AS unique_actions, count(DISTINCT product_id) AS unique_products,
    {actions('page_view')} AS page_views, {actions('product_view')} AS product_views,
    {actions('add_to_cart')} AS add_to_cart_count, {actions('purchase')} AS purchases_count,
    {count_where('is_bot')} AS bot_events,
    max(session_duration_sec) AS session_duration_sec,
    {_DURATION_MINUTES} AS session_duration_min,
    purchases_count > 0 AS has_purchase,
    page_views + 2 * product_views + 3 * add_to_cart_count + 5 * purchases_count
        AS engagement_score,
    session_start::DATE AS session_date, {year_month_day('session_start')}
FROM ({BATCH_EVENTS}) GROUP BY user_id, session_id
"""

REJECTED_EVENTS = f"""
SELECT event_id, user_id, session_id, action, event_timestamp, ingestion_timestamp,
    CASE WHEN event_id IS NULL THEN 'missing_event_id'
        WHEN user_id IS NULL THEN 'missing_user_id'
        WHEN event_timestamp IS NULL THEN 'missing_timestamp'
        WHEN action IS NULL THEN 'missing_action'
        WHEN session_id IS NULL THEN 'missing_session_id'
        WHEN t IS NULL THEN 'unreadable_timestamp'
        WHEN NOT {IS_YEAR_IN_RANGE} THEN 'implausible_year' END AS reason
FROM ({EVENTS_WITH_TIME}) WHERE reason IS NOT NULL
"""
