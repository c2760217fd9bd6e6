"""Unoptimised DuckDB SQL reference implementations of the exact behavioural analyses."""

from cartlake.queries.silver_sql import LEAN_EVENTS, WIDE_EVENTS
from cartlake.queries.sql_fragments import actions, label


def _funnel_step_sql(previous_step: str, action: str) -> str:
    return f"""
    SELECT user_id, session_id, min(event_timestamp) AS reached
    FROM silver JOIN {previous_step} USING (user_id, session_id)
    WHERE action = '{action}' AND event_timestamp >= {previous_step}.reached GROUP BY 1, 2
    """


ORDERED_FUNNEL = f"""
WITH silver AS ({LEAN_EVENTS}),
opened AS (SELECT user_id, session_id, min(event_timestamp) AS reached FROM silver GROUP BY 1, 2),
seen AS ({_funnel_step_sql('opened', 'product_view')}),
cart AS ({_funnel_step_sql('seen', 'add_to_cart')}),
till AS ({_funnel_step_sql('cart', 'checkout_start')}),
paid AS ({_funnel_step_sql('till', 'purchase')})
SELECT opened.reached::DATE AS session_date, count(*) AS sessions, count(seen.reached) AS viewed,
    count(cart.reached) AS carted, count(till.reached) AS checked_out,
    count(paid.reached) AS purchased
FROM opened
LEFT JOIN seen USING (user_id, session_id) LEFT JOIN cart USING (user_id, session_id)
LEFT JOIN till USING (user_id, session_id) LEFT JOIN paid USING (user_id, session_id)
GROUP BY 1
"""

VISITS = f"""
SELECT user_id, visit_no, min(event_timestamp) AS visit_start, max(event_timestamp) AS visit_end,
    count(*) AS total_events, {actions('purchase')} AS purchases,
    count(DISTINCT session_id) AS tracker_sessions
FROM (
    SELECT *, (sum(opens) OVER (PARTITION BY user_id ORDER BY event_timestamp))::BIGINT AS visit_no
    FROM (
        SELECT *, CASE WHEN event_timestamp - INTERVAL 30 MINUTES
            <= lag(event_timestamp) OVER (PARTITION BY user_id ORDER BY event_timestamp)
            THEN 0 ELSE 1 END AS opens
        FROM ({LEAN_EVENTS})
    )
)
GROUP BY 1, 2
"""

ABANDONED_CART_PRODUCTS = f"""
WITH silver AS ({LEAN_EVENTS})
SELECT added.*, product_name, price, stock_quantity > 0 AS in_stock
FROM (
    SELECT user_id, session_id, product_id, max(event_timestamp) AS last_added,
        count(*) AS cart_adds
    FROM silver WHERE action = 'add_to_cart' AND product_id IS NOT NULL GROUP BY 1, 2, 3
) AS added
LEFT JOIN product_catalog USING (product_id)
WHERE NOT EXISTS (
    SELECT 1 FROM silver AS later
    WHERE later.user_id = added.user_id AND later.session_id = added.session_id
        AND later.product_id = added.product_id AND later.event_timestamp >= last_added
        AND later.action IN ('remove_from_cart', 'purchase')
)
"""

NAVIGATION_RANK = f"""
WITH RECURSIVE seen AS (
    SELECT product_id, lag(product_id) OVER (
        PARTITION BY user_id, session_id ORDER BY event_timestamp, event_id
    ) AS origin
    FROM ({WIDE_EVENTS}) WHERE action = 'product_view' AND has_product AND NOT is_bot
),
edge AS (
    SELECT origin, product_id, count(*) / sum(count(*)) OVER (PARTITION BY origin) AS part
    FROM seen WHERE origin <> product_id GROUP BY 1, 2
),
node AS (
    SELECT product_id, count(*) AS views, count(*) FILTER (origin <> product_id) AS inbound_moves,
        count(*) OVER () AS n, product_id NOT IN (SELECT origin FROM edge) AS dead_end
    FROM seen GROUP BY 1
),
ranked AS (
    SELECT 0 AS step, product_id, dead_end, n, 1 / n AS score FROM node
    UNION ALL
    SELECT step + 1, product_id, dead_end, n,
        0.15 / n + 0.85 * (coalesce(received, 0) + sum(if(dead_end, score, 0)) OVER () / n)
    FROM ranked
    LEFT JOIN (
        SELECT edge.product_id, sum(score * part) AS received
        FROM edge JOIN ranked ON ranked.product_id = origin GROUP BY 1
    ) USING (product_id)
    WHERE step < 20
)
SELECT product_id, views, inbound_moves, score
FROM node JOIN ranked USING (product_id) WHERE step = 20
"""

COHORT_RETENTION = f"""
SELECT cohort_week, ((event_date - cohort_week) // 7)::INT AS weeks_since, cohort_size,
    count(DISTINCT user_id) AS active_users,
    count(DISTINCT user_id) FILTER (action = 'purchase') AS buyers,
    active_users / cohort_size AS retention
FROM ({LEAN_EVENTS})
JOIN (
    SELECT user_id, date_trunc('week', registration_date)::DATE AS cohort_week,
        count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM user_profiles
) USING (user_id)
WHERE event_date >= cohort_week GROUP BY 1, 2, 3
"""

ROLLING_ACTIVE_USERS = f"""
WITH active AS (
    SELECT DISTINCT user_id, event_date AS seen,
        min(event_date) OVER (PARTITION BY user_id) AS since
    FROM ({LEAN_EVENTS})
)
SELECT event_date, count(DISTINCT user_id) FILTER (seen = event_date) AS daily_users,
    count(DISTINCT user_id) FILTER (seen > event_date - 7) AS weekly_users,
    count(DISTINCT user_id) AS monthly_users,
    count(DISTINCT user_id) FILTER (since = event_date) AS new_users,
    daily_users / monthly_users AS stickiness
FROM (SELECT DISTINCT seen AS event_date FROM active)
JOIN active ON seen BETWEEN event_date - 29 AND event_date
GROUP BY 1
"""

LINKED_ACCOUNTS = f"""
WITH RECURSIVE seen AS (
    SELECT DISTINCT user_id, ip_address FROM ({LEAN_EVENTS}) WHERE user_id <> 'USER_0000000'
),
home AS (
    SELECT * FROM seen WHERE ip_address <> '' QUALIFY count(*) OVER (PARTITION BY ip_address) <= 20
),
link AS (SELECT a.user_id AS a, b.user_id AS b FROM home AS a JOIN home AS b USING (ip_address)),
reach AS (
    SELECT user_id, user_id AS other FROM seen
    UNION SELECT user_id, b FROM reach JOIN link ON a = other
)
SELECT user_id, min(other) AS group_id, count(DISTINCT other) AS group_size FROM reach GROUP BY 1
"""

PAGE_FLOW = f"""
WITH views AS (
    SELECT user_id, session_id, page, min(event_date) OVER visit AS session_date,
        lag(page) OVER visit AS earlier, lead(page) OVER visit AS later
    FROM (SELECT *, {label("split_part(page_url, '?', 1)")} AS page FROM ({LEAN_EVENTS}))
    WHERE page != ''
    WINDOW visit AS (PARTITION BY user_id, session_id ORDER BY event_timestamp, event_id)
)
SELECT session_date, from_page, to_page, count(*) AS moves,
    count(DISTINCT (user_id, session_id)) AS sessions,
    count(*) / sum(count(*)) OVER (PARTITION BY session_date, from_page) AS share
FROM (
    SELECT *, earlier AS from_page, page AS to_page FROM views WHERE page IS DISTINCT FROM earlier
    UNION ALL SELECT *, page, NULL FROM views WHERE later IS NULL
)
GROUP BY 1, 2, 3
"""

USER_HISTORY = f"""
WITH known AS (
    SELECT user_id, event_timestamp, count(*) OVER instant AS events, [
        last_value(country IGNORE NULLS) OVER life,
        last_value(membership_level IGNORE NULLS) OVER life
    ] AS state
    FROM ({LEAN_EVENTS})
    WINDOW life AS (PARTITION BY user_id ORDER BY event_timestamp, event_id),
        instant AS (PARTITION BY user_id, event_timestamp)
    QUALIFY event_id = max(event_id) OVER instant
),
marked AS (
    SELECT *, state IS DISTINCT FROM lag(state) OVER (
        PARTITION BY user_id ORDER BY event_timestamp
    ) AS opens FROM known
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (
        PARTITION BY user_id ORDER BY event_timestamp
    ) AS version_no FROM marked
)
SELECT user_id, version_no, state[1] AS country, state[2] AS membership_level,
    min(event_timestamp) AS valid_from,
    lead(min(event_timestamp)) OVER (PARTITION BY user_id ORDER BY version_no) AS valid_to,
    sum(events)::BIGINT AS total_events
FROM numbered GROUP BY 1, 2, 3, 4
"""
