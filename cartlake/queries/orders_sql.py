"""DuckDB SQL equivalents of the order tables and marts."""

from cartlake.queries.sql_fragments import desc_nulls_last, instant, label, place
from cartlake.schemas import ORDER, ORDER_LINE_SCHEMA

# DuckDB sorts nested nulls last. Prefix each value with an IS NOT NULL flag so nulls sort lowest.
_LINE_SORT_KEY = ", ".join(
    f"line.{name} IS NOT NULL, line.{name}" for name in ORDER_LINE_SCHEMA.names
)
_ITEMS_SORT_KEY = f"[row(line IS NOT NULL, {_LINE_SORT_KEY}) FOR line IN items]"

LATEST_ORDERS = f"""
SELECT order_id, user_id, session_id, t AS order_timestamp, t::DATE AS order_date, items_count,
    total_amount, discount_applied, shipping_cost,
    total_amount - total_amount * discount_applied + shipping_cost AS net_amount,
    {label('payment_method')} AS payment_method, {label('order_status')} AS order_status,
    {place('country')} AS country, items
FROM (
    SELECT *, {instant('order_timestamp')} AS t FROM order_events
    WHERE order_id IS NOT NULL AND t IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY {desc_nulls_last(['ingestion_timestamp', *ORDER.names[:-1], _ITEMS_SORT_KEY])}
    ) = 1
)
"""

_NON_CANCELLED_ORDERS = (
    f"SELECT * FROM ({LATEST_ORDERS}) WHERE order_status IS DISTINCT FROM 'cancelled'"
)
_ORDER_LINES = f"SELECT order_id, line.* FROM (SELECT order_id, unnest(items) AS line FROM ({_NON_CANCELLED_ORDERS}))"

DAILY_REVENUE = f"""
SELECT order_date, country, payment_method, count(*) AS order_count,
    count(DISTINCT user_id) AS buyers, count(*) - count(net_amount) AS unpriced_orders,
    coalesce(sum(total_amount), 0) AS gross_amount, coalesce(sum(net_amount), 0) AS net_revenue,
    avg(net_amount) AS avg_order_value
FROM ({_NON_CANCELLED_ORDERS}) GROUP BY 1, 2, 3
"""

PRODUCT_MARGINS = f"""
SELECT product_id, category, order_count, units, revenue, units * cost AS total_cost,
    revenue - units * cost AS margin
FROM (
    SELECT product_id, count(DISTINCT order_id) AS order_count, sum(quantity)::BIGINT AS units,
        sum(price * quantity) AS revenue
    FROM ({_ORDER_LINES}) WHERE product_id IS NOT NULL AND price IS NOT NULL AND quantity >= 1 GROUP BY 1
)
LEFT JOIN product_catalog USING (product_id)
"""

BOUGHT_TOGETHER = f"""
WITH basket AS (SELECT DISTINCT order_id, product_id FROM ({_ORDER_LINES}) WHERE product_id IS NOT NULL),
counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM basket)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets_both,
    a.baskets AS baskets_a, b.baskets AS baskets_b, count(*) / a.baskets AS confidence,
    count(*) * (SELECT count(DISTINCT order_id) FROM basket) / (a.baskets * b.baskets) AS lift
FROM counted AS a JOIN counted AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2, 4, 5 HAVING count(*) >= 2
"""

REFERRER_ATTRIBUTION = f"""
SELECT order_id, placed.user_id, coalesce(source, 'direct') AS referrer, touch_time, net_amount
FROM ({_NON_CANCELLED_ORDERS}) AS placed
LEFT JOIN (
    SELECT user_id, {label('referrer')} AS source, {instant('event_timestamp')} AS touch_time
    FROM page_view_events WHERE source NOT IN ('', 'direct')
) AS touch
    ON touch.user_id = placed.user_id
    AND touch_time BETWEEN order_timestamp - INTERVAL 168 HOURS AND order_timestamp
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY touch_time DESC, source) = 1
"""
