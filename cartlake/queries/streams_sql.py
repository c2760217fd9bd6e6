"""DuckDB SQL for the expected output of the streaming jobs after consuming the archived topics."""

from cartlake.queries.sql_fragments import (
    actions,
    desc_nulls_last,
    instant,
    json_double,
    json_int,
    parse_json_messages,
    json_string_fields,
    label,
    percent,
    place,
    year_month,
    year_month_day,
)

DECODED_EVENTS = f"""
SELECT {json_string_fields('event_id', 'session_id', 'user_id', 'username', 'event_timestamp')},
    {json_string_fields('event_type', 'action', 'product_id', 'product_name', 'category')},
    {json_double('price')} AS price,
    {json_string_fields('page_url', 'device', 'browser', 'ip_address', 'country', 'membership_level')},
    {json_int('session_duration_sec')} AS session_duration_sec,
    {instant("(doc->>'event_timestamp')")} AS t, received_at, topic_partition, topic_offset
FROM ({parse_json_messages('event_messages')})
"""

DECODED_METRICS = f"""
SELECT {json_string_fields('event_type')}, {json_double('value')} AS value,
    {instant("(doc->>'timestamp')")} AS t, received_at
FROM ({parse_json_messages('metric_messages')})
"""

BRONZE_EVENTS = f"""
SELECT * EXCLUDE (t, received_at, topic_partition, topic_offset) REPLACE (t AS event_timestamp),
    {year_month_day('t')}
FROM ({DECODED_EVENTS})
"""

LANDED_PER_DAY = f"""
SELECT t::DATE AS event_date, count(*) AS row_count, count(DISTINCT event_id) AS distinct_event_ids
FROM ({DECODED_EVENTS}) GROUP BY 1
"""

ARCHIVED_PER_PARTITION = f"""
SELECT topic_partition, count(doc) AS landed, count(*) - count(doc) AS quarantined,
    count(DISTINCT (doc->>'event_id')) AS distinct_event_ids
FROM ({parse_json_messages('event_messages')}) GROUP BY 1
"""

BRONZE_ORDERS = f"""
SELECT {json_string_fields('order_id', 'user_id', 'username', 'session_id')},
    {instant("(doc->>'order_timestamp')")} AS order_timestamp, {json_string_fields('event_type')},
    {json_int('items_count')} AS items_count, {json_double('total_amount')} AS total_amount,
    {json_double('discount_applied')} AS discount_applied,
    {json_double('shipping_cost')} AS shipping_cost,
    {json_string_fields('payment_method', 'order_status', 'country')},
    CASE WHEN json_type(doc, '$.items') = 'ARRAY' THEN [
        CASE WHEN json_type(line) = 'OBJECT' THEN struct_pack(
            product_id := (line->>'product_id'), product_name := (line->>'product_name'),
            price := {json_double('price', 'line')}, quantity := {json_int('quantity', 'line')}
        ) END
        FOR line IN json_extract(doc, '$.items[*]')
    ] END AS items,
    total_amount - total_amount * discount_applied + shipping_cost AS net_amount,
    {year_month('order_timestamp')}
FROM ({parse_json_messages('order_messages')})
"""

SILVER_EVENTS = f"""
SELECT event_id, user_id, session_id, t AS event_timestamp, {label('action')} AS action,
    product_id, price, {label('device')} AS device, {label('browser')} AS browser,
    {place('country')} AS country, t::DATE AS event_date
FROM ({DECODED_EVENTS})
WHERE event_id IS NOT NULL AND user_id IS NOT NULL AND session_id IS NOT NULL
    AND action IS NOT NULL AND t IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY {desc_nulls_last(['t', 'received_at', 'topic_partition', 'topic_offset'])}
) = 1
"""


def _window_bounds_sql(window_duration: str) -> str:
    window_start = f"time_bucket(INTERVAL {window_duration}, t)"
    return f"{window_start} AS window_start, {window_start} + INTERVAL {window_duration} AS window_end"


def closed(windows_sql: str, messages_sql: str, watermark_delay: str) -> str:
    """Select windows that end at or before the watermark, `max(t)` minus `watermark_delay`."""
    watermark = f"(SELECT max(t) - INTERVAL {watermark_delay} FROM ({messages_sql}))"
    return f"SELECT * FROM ({windows_sql}) WHERE window_end <= {watermark}"


def metric_windows(metrics_sql: str) -> str:
    """Aggregate a subset of `DECODED_METRICS` into 30-second windows per event type."""
    return f"""
    SELECT {_window_bounds_sql('30 SECONDS')}, event_type, count(*) AS total_events,
        sum(value) AS total_value, avg(value) AS avg_value
    FROM ({metrics_sql}) WHERE t IS NOT NULL GROUP BY 1, 2, 3
    """


def _live_metrics_sql(events_sql: str) -> str:
    return f"""
    SELECT {_window_bounds_sql('2 MINUTES')}, count(*) AS total_events,
        count(DISTINCT user_id) AS active_users, count(DISTINCT session_id) AS active_sessions,
        {actions('add_to_cart')} AS cart_adds, {actions('purchase')} AS purchases,
        {percent('purchases', 'active_sessions')} AS conversion_rate
    FROM ({events_sql}) WHERE t IS NOT NULL GROUP BY 1, 2
    """


ALL_METRIC_WINDOWS = metric_windows(DECODED_METRICS)

CLOSED_METRIC_WINDOWS = closed(ALL_METRIC_WINDOWS, DECODED_METRICS, "1 MINUTE")

MINUTE_ACTIVITY = f"""
SELECT {_window_bounds_sql('1 MINUTE')}, action, device, country, count(*) AS event_count,
    count(DISTINCT user_id) AS unique_users, count(DISTINCT session_id) AS unique_sessions,
    avg(session_duration_sec) AS avg_session_duration, {actions('purchase')} AS purchases
FROM ({DECODED_EVENTS}) WHERE t IS NOT NULL GROUP BY 1, 2, 3, 4, 5
"""

CLOSED_MINUTE_ACTIVITY = closed(MINUTE_ACTIVITY, DECODED_EVENTS, "5 MINUTES")

LIVE_METRICS = closed(_live_metrics_sql(DECODED_EVENTS), DECODED_EVENTS, "5 MINUTES")

_NON_FUTURE_EVENTS = (
    f"SELECT * FROM ({DECODED_EVENTS}) WHERE t <= received_at + INTERVAL 1 HOUR"
)

GUARDED_LIVE_METRICS = closed(
    _live_metrics_sql(_NON_FUTURE_EVENTS), _NON_FUTURE_EVENTS, "5 MINUTES"
)

TRAFFIC_AND_REVENUE = f"""
SELECT window_start, window_end,
    coalesce(total_events, 0) AS total_events, coalesce(purchases, 0) AS purchases,
    coalesce(order_count, 0) AS order_count, coalesce(net_revenue, 0) AS net_revenue
FROM ({_live_metrics_sql(DECODED_EVENTS)})
FULL JOIN (
    SELECT {_window_bounds_sql('2 MINUTES')}, count(*) AS order_count, sum(net_amount) AS net_revenue
    FROM (SELECT DISTINCT order_id, order_timestamp AS t, net_amount FROM ({BRONZE_ORDERS}))
    WHERE order_id IS NOT NULL AND t IS NOT NULL GROUP BY 1, 2
) USING (window_start, window_end)
"""

CHECKOUT_OUTCOMES = f"""
SELECT event_id, checkout.session_id, checkout_time, order_id, order_timestamp AS order_time,
    order_id IS NULL AS abandoned
FROM (
    SELECT DISTINCT event_id, session_id, t AS checkout_time FROM ({DECODED_EVENTS})
    WHERE {label('action')} = 'checkout_start'
        AND event_id IS NOT NULL AND session_id IS NOT NULL AND t IS NOT NULL
) AS checkout
LEFT JOIN ({BRONZE_ORDERS}) AS placed
    ON placed.session_id = checkout.session_id AND order_id IS NOT NULL
    AND order_timestamp BETWEEN checkout_time AND checkout_time + INTERVAL 30 MINUTES
QUALIFY row_number() OVER (
    PARTITION BY event_id, checkout.session_id, checkout_time ORDER BY order_timestamp, order_id
) = 1
"""

SUITE_SINKS = f"""
SELECT 'bronze_events' AS sink, count(*) AS row_count, count(*) AS message_count FROM event_messages
UNION ALL SELECT 'bronze_orders', count(*), count(*) FROM order_messages
UNION ALL SELECT 'minute_activity', count(*), coalesce(sum(event_count), 0)::BIGINT
    FROM ({CLOSED_MINUTE_ACTIVITY})
UNION ALL SELECT 'live_metrics', count(*), coalesce(sum(total_events), 0)::BIGINT
    FROM ({LIVE_METRICS})
"""
