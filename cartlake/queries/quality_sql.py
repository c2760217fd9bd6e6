"""DuckDB SQL equivalents of the data quality and reconciliation checks."""

from cartlake.queries.orders_sql import LATEST_ORDERS
from cartlake.queries.silver_sql import (
    BATCH_EVENTS,
    IS_VALID,
    LEAN_EVENTS,
    EVENTS_WITH_TIME,
)
from cartlake.queries.sql_fragments import count_where, seconds_between

LAYER_RECONCILIATION = f"""
SELECT t::DATE AS event_date, count(*) AS bronze_rows,
    {count_where('NOT valid')} AS rejected_rows,
    {count_where('valid AND place > 1')} AS duplicate_rows,
    {count_where('valid AND place = 1')} AS silver_rows, silver_rows AS gold_events
FROM (
    SELECT t, {IS_VALID} AS valid,
        row_number() OVER (PARTITION BY event_id, valid ORDER BY t DESC) AS place
    FROM ({EVENTS_WITH_TIME})
)
GROUP BY 1
"""

LATE_ARRIVALS = f"""
SELECT event_date, count(*) AS events, {count_where('delay > 3600')} AS late_over_hour,
    {count_where('arrival::DATE > event_date')} AS missed_by_nightly_load,
    {count_where('arrival::DATE < event_date')} AS future_dated, max(delay) AS max_delay_sec
FROM (
    SELECT event_date, arrival, {seconds_between('event_timestamp', 'arrival')} AS delay
    FROM ({LEAN_EVENTS})
    JOIN (
        SELECT event_id, min(ingestion_timestamp) AS arrival
        FROM ({EVENTS_WITH_TIME}) WHERE {IS_VALID} GROUP BY 1
    ) USING (event_id)
)
GROUP BY 1
"""

ORDER_PROBLEMS = f"""
WITH placed AS ({LATEST_ORDERS}),
lines AS (SELECT order_id, total_amount, unnest(items) AS line FROM placed),
bad AS (
    SELECT order_id FROM lines
    WHERE line.price IS NULL OR line.quantity IS NULL OR line.quantity < 1
)
SELECT order_id, 'no_lines' AS problem FROM placed WHERE coalesce(len(items), 0) = 0
UNION SELECT order_id, 'missing_amount' FROM placed WHERE net_amount IS NULL
UNION SELECT order_id, 'bad_discount' FROM placed WHERE discount_applied NOT BETWEEN 0 AND 1
UNION SELECT order_id, 'unknown_user' FROM placed ANTI JOIN user_profiles USING (user_id)
UNION SELECT order_id, 'count_mismatch' FROM placed
    WHERE len(items) > 0 AND items_count IS DISTINCT FROM len(items)
UNION SELECT order_id, 'bad_line' FROM bad
UNION SELECT order_id, 'total_mismatch' FROM lines ANTI JOIN bad USING (order_id)
    GROUP BY order_id, total_amount
    HAVING abs(total_amount::DECIMAL(18, 6) - sum(line.price::DECIMAL(24, 6) * line.quantity))
        > 0.005
UNION SELECT order_id, 'unknown_product' FROM lines
    ANTI JOIN product_catalog ON product_catalog.product_id = line.product_id
"""

PURCHASE_RECONCILIATION = f"""
SELECT user_id, session_id, coalesce(tracked, 0) AS purchase_events,
    coalesce(placed, 0) AS order_count,
    CASE WHEN tracked = placed THEN 'matched' WHEN placed IS NULL THEN 'order_missing'
        WHEN tracked IS NULL THEN 'purchase_missing' ELSE 'count_differs' END AS outcome
FROM (
    SELECT user_id, session_id, count(*) AS tracked
    FROM ({BATCH_EVENTS}) WHERE action = 'purchase' GROUP BY 1, 2
)
FULL JOIN (
    SELECT user_id, session_id, count(DISTINCT order_id) AS placed FROM batch_orders
    WHERE order_id IS NOT NULL AND user_id IS NOT NULL AND session_id IS NOT NULL GROUP BY 1, 2
) USING (user_id, session_id)
"""
