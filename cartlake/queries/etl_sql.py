"""DuckDB SQL for the end-to-end job audits, computed directly from the Silver events."""

from cartlake.queries.silver_sql import (
    EVENTS_WITH_TIME,
    lean_events_where,
    wide_events_where,
)
from cartlake.queries.streams_sql import DECODED_EVENTS

_AFTER_DEFAULT_HIGH_WATER_MARK = "t::DATE > DATE '2024-01-01'"


def audit_row_sql(
    layer: str, dataset: str, group_key: str, source: str = "silver"
) -> str:
    """Build the SQL for the audit row of a dataset with one row per distinct `group_key`."""
    return f"""
    SELECT '{layer}' AS layer, '{dataset}' AS dataset, count(*) AS row_count,
        coalesce(sum(events), 0)::BIGINT AS event_count
    FROM (SELECT count(*) AS events FROM {source} GROUP BY {group_key})
    """


_EVENTS_AUDIT_ROW = audit_row_sql("silver", "events", "event_id")
SESSIONS_AUDIT_ROW = audit_row_sql("silver", "sessions", "user_id, session_id")
HOURLY_AUDIT_ROW = audit_row_sql("gold", "hourly_metrics", "event_date, event_hour")
SILVER_WITH_PRODUCT = "silver WHERE product_id IS NOT NULL"
_PRODUCTS_AUDIT_ROW = audit_row_sql(
    "gold",
    "product_analytics",
    "product_id, product_name, category",
    SILVER_WITH_PRODUCT,
)
_SESSION_STARTS = """
(SELECT min(event_date) OVER (PARTITION BY user_id, session_id) AS started FROM silver)
"""
_FIRST_EVENTS = """(
    SELECT * FROM silver QUALIFY row_number() OVER (
        PARTITION BY user_id, username, session_id ORDER BY event_timestamp, event_id
    ) = 1
)"""
_LEAN_AUDIT_ROWS = f"""
{_EVENTS_AUDIT_ROW} UNION ALL {SESSIONS_AUDIT_ROW} UNION ALL {HOURLY_AUDIT_ROW} UNION ALL {_PRODUCTS_AUDIT_ROW}
UNION ALL {audit_row_sql('gold', 'user_activity', 'user_id')}
UNION ALL {audit_row_sql('gold', 'session_analytics', 'year(started), month(started)', _SESSION_STARTS)}
"""
WIDE_EVENT_MART_AUDIT_ROWS = f"""
{HOURLY_AUDIT_ROW} UNION ALL {_PRODUCTS_AUDIT_ROW}
UNION ALL {audit_row_sql('gold', 'user_activity', 'user_id, username, country, membership_level')}
UNION ALL {audit_row_sql('gold', 'geo_analytics', 'country')}
UNION ALL {audit_row_sql('gold', 'device_analytics', 'device_type, browser')}
UNION ALL {audit_row_sql('gold', 'conversion_funnel', 'event_date')}
"""
_ARCHIVED_EVENTS = (
    f"SELECT *, NULL::TIMESTAMP AS ingestion_timestamp FROM ({DECODED_EVENTS})"
)


def lake_audit_sql(raw_events_sql: str) -> str:
    """Build SQL that counts rows, events and users in Bronze and in a full lean load of it."""
    hourly_users_sql = (
        "SELECT count(DISTINCT (event_date, event_hour, user_id)) FROM silver"
    )
    product_users_select = (
        "SELECT count(DISTINCT (product_id, product_name, category, user_id))"
    )
    return f"""
    WITH silver AS ({lean_events_where('true', raw_events_sql)})
    SELECT *, CASE dataset WHEN 'hourly_metrics' THEN ({hourly_users_sql})
        WHEN 'product_analytics' THEN ({product_users_select} FROM {SILVER_WITH_PRODUCT})
        WHEN 'session_analytics' THEN NULL
        ELSE (SELECT count(DISTINCT user_id) FROM silver) END AS user_count
    FROM ({_LEAN_AUDIT_ROWS})
    UNION ALL SELECT 'bronze', 'events', count(*), count(*), count(DISTINCT user_id) FROM ({raw_events_sql})
    """


def _audit_with_orders_sql(condition: str) -> str:
    return f"""
    FROM ({lake_audit_sql(f'{EVENTS_WITH_TIME} WHERE {condition}')})
    UNION ALL SELECT 'bronze', 'orders', count(*), NULL, count(DISTINCT user_id)
    FROM order_events WHERE {condition}
    """


ERASURE_AUDIT = f"""
SELECT layer, dataset, whole.row_count AS rows_before, rest.row_count AS rows_after,
    rest.event_count, rest.user_count
FROM ({_audit_with_orders_sql('true')}) AS whole
JOIN ({_audit_with_orders_sql('user_id IS NULL OR user_id IN (SELECT user_id FROM user_profiles)')}) AS rest
USING (layer, dataset)
"""

LEAN_PARQUET_AUDIT = f"""
WITH silver AS ({lean_events_where(_AFTER_DEFAULT_HIGH_WATER_MARK)}) {_LEAN_AUDIT_ROWS}
"""

LEAN_JSON_AUDIT = f"""
WITH silver AS ({lean_events_where(_AFTER_DEFAULT_HIGH_WATER_MARK, _ARCHIVED_EVENTS)}) {_LEAN_AUDIT_ROWS}
"""

WIDE_AUDIT = f"""
WITH silver AS ({wide_events_where(_AFTER_DEFAULT_HIGH_WATER_MARK)})
SELECT unnest(['primary', 'secondary']) AS root, layer, dataset, row_count
FROM (
    {_EVENTS_AUDIT_ROW} UNION ALL {WIDE_EVENT_MART_AUDIT_ROWS}
    UNION ALL {audit_row_sql('silver', 'sessions', 'user_id, username, session_id')}
    UNION ALL
    {audit_row_sql('gold', 'session_analytics', 'event_date, country, device_type', _FIRST_EVENTS)}
)
"""
