"""DuckDB SQL equivalents of the incremental loads, using the default dates."""

from cartlake.queries.silver_sql import (
    IS_VALID,
    LEAN_EVENTS,
    EVENTS_WITH_TIME,
    lean_events_where,
    wide_events_where,
)

_IDENTITY_COLUMNS = "event_id, user_id, session_id, event_timestamp"
_HIGH_WATER_MARK = "max(event_date) OVER () AS saved_progress"
_WIDE_OUTPUT_COLUMNS = f"{_IDENTITY_COLUMNS}, action_category, device_type, is_bot, price, {_HIGH_WATER_MARK}"
_DELIVERY_NUMBER = """
CASE WHEN ingestion_timestamp < '2024-12-01' THEN 1
    WHEN ingestion_timestamp < '2024-12-16' THEN 2 ELSE 3 END
"""

NEW_DAYS = f"""
SELECT {_IDENTITY_COLUMNS}, action, event_date, {_HIGH_WATER_MARK}
FROM ({lean_events_where("t::DATE > DATE '2024-12-15'")})
"""

TODAYS_EVENTS = f"""
SELECT {_WIDE_OUTPUT_COLUMNS} FROM ({wide_events_where("t::DATE = DATE '2025-01-02'")})
"""

LAST_HOURS_EVENTS = f"""
SELECT {_WIDE_OUTPUT_COLUMNS} FROM ({wide_events_where("t >= TIMESTAMP '2025-01-02 20:00:00'")})
"""

UPSERTED_EVENTS = f"""
SELECT {_IDENTITY_COLUMNS}, action, event_date, first_delivery, {_DELIVERY_NUMBER} AS winning_delivery
FROM ({LEAN_EVENTS})
JOIN (
    SELECT event_id, min({_DELIVERY_NUMBER}) AS first_delivery
    FROM ({EVENTS_WITH_TIME}) WHERE {IS_VALID} GROUP BY event_id
) USING (event_id)
"""
