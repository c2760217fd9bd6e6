"""DuckDB SQL equivalents of the Gold marts and their reports, using the default dates."""

from cartlake.queries.silver_sql import (
    BATCH_EVENTS,
    BATCH_SESSIONS,
    LEAN_EVENTS,
    LEAN_SESSIONS,
    WIDE_EVENTS,
    WIDE_SESSIONS,
)
from cartlake.queries.sql_fragments import (
    actions,
    category,
    decimal_ratio,
    decimal_sum,
    percent,
    ratio,
    count_where,
    year_month,
)

_USER_COUNT = "count(DISTINCT user_id)"
_SESSION_COUNT = "count(DISTINCT session_id)"
_ACTION_CATEGORY_COUNTS = ", ".join(
    f"{category(name)} AS {name}_events"
    for name in ("browsing", "cart", "purchase", "search", "click")
)


def _decimal_avg(column: str) -> str:
    return decimal_ratio(decimal_sum(column), f"count({column})")


LEAN_HOURLY = f"""
SELECT event_year, event_month, event_date, event_hour, count(*) AS total_events,
    {_USER_COUNT} AS unique_users, {_SESSION_COUNT} AS unique_sessions,
    {ratio('total_events', 'unique_users')} AS avg_events_per_user
FROM ({LEAN_EVENTS}) GROUP BY 1, 2, 3, 4
"""

LEAN_USERS = f"""
SELECT user_id, {_SESSION_COUNT} AS sessions, count(*) AS events,
    min(event_timestamp) AS first_seen, max(event_timestamp) AS last_seen,
    (max(event_date) - min(event_date))::INT AS active_days
FROM ({LEAN_EVENTS}) GROUP BY 1
"""

LEAN_PRODUCTS = f"""
SELECT product_id, product_name, category, count(*) AS interactions, {_USER_COUNT} AS unique_users,
    avg(price) AS avg_price
FROM ({LEAN_EVENTS}) WHERE product_id IS NOT NULL GROUP BY 1, 2, 3
"""

MONTHLY_SESSIONS = f"""
SELECT year, month, count(*) AS sessions, avg(total_events) AS avg_events_per_session
FROM ({LEAN_SESSIONS}) GROUP BY 1, 2
"""

WIDE_HOURLY = f"""
SELECT event_year, event_month, event_date, event_hour,
    {_USER_COUNT} AS unique_users, {_SESSION_COUNT} AS unique_sessions, count(*) AS total_events, {_ACTION_CATEGORY_COUNTS},
    count(product_id) AS product_interactions,
    sum(price) AS total_price_exposure, avg(price) AS avg_price,
    {count_where('is_bot')} AS bot_events, {count_where('is_weekend')} AS weekend_events,
    {count_where('is_mobile')} AS mobile_events,
    count(DISTINCT country) AS unique_countries,
    avg(session_duration_sec) AS avg_session_duration_sec,
    {percent('purchase_events', 'unique_sessions')} AS conversion_rate,
    {percent('bot_events', 'total_events')} AS bot_percentage,
    {percent('mobile_events', 'total_events')} AS mobile_percentage,
    {ratio('total_events', 'unique_users')} AS avg_events_per_user,
    {ratio('total_events', 'unique_sessions')} AS avg_events_per_session,
    {percent('product_interactions', 'total_events')} AS product_interaction_rate
FROM ({WIDE_EVENTS}) GROUP BY 1, 2, 3, 4
"""

WIDE_USERS = f"""
SELECT user_id, username, country, membership_level,
    {_SESSION_COUNT} AS total_sessions, count(*) AS total_events,
    min(event_timestamp) AS first_activity, max(event_timestamp) AS last_activity,
    count(DISTINCT event_date) AS active_days, {_ACTION_CATEGORY_COUNTS},
    count(product_id) AS product_interactions,
    count(DISTINCT product_id) AS unique_products_viewed,
    {decimal_ratio(decimal_sum('price'), '1')} AS total_price_exposure,
    {_decimal_avg('price')} AS avg_price_viewed, max(price) AS max_price_viewed,
    count(DISTINCT device_type) AS device_diversity, {count_where('is_mobile')} AS mobile_events,
    avg(session_duration_sec) AS avg_session_duration_sec,
    sum(session_duration_sec)::BIGINT AS total_session_duration_sec,
    (max(event_date) - min(event_date))::INT AS active_days_span,
    {ratio('total_events', 'active_days')} AS events_per_day,
    {percent('mobile_events', 'total_events')} AS mobile_ratio
FROM ({WIDE_EVENTS}) GROUP BY 1, 2, 3, 4
"""


def _user_rfm_sql(recency_order: str) -> str:
    return f"""
    SELECT *,
        least(4, 1 + floor(4 * recency_pct))::INT AS recency_score,
        least(4, 1 + floor(4 * frequency_pct))::INT AS frequency_score,
        least(4, 1 + floor(4 * monetary_pct))::INT AS monetary_score,
        CASE WHEN least(recency_score, frequency_score, monetary_score) >= 3 THEN 'Champions 🏆'
            WHEN recency_score >= 3 THEN if(frequency_score >= 2, 'Loyal 💎', 'New 🌱')
            WHEN recency_score = 2
                THEN if(frequency_score >= 2, 'Potential ⭐', 'Needs Attention ⚠️')
            ELSE if(frequency_score >= 2, 'At Risk 🔴', 'Lost 💀') END AS rfm_segment
    FROM (
        SELECT user_id, username, country, membership_level, total_sessions, total_price_exposure,
            (DATE '2025-01-02' - last_activity::DATE)::INT AS recency_days,
            percent_rank() OVER (ORDER BY recency_days {recency_order}) AS recency_pct,
            percent_rank() OVER (ORDER BY total_sessions) AS frequency_pct,
            percent_rank() OVER (ORDER BY total_price_exposure) AS monetary_pct
        FROM ({WIDE_USERS})
    )
    """


USER_RFM = _user_rfm_sql("ASC")

CORRECTED_USER_RFM = _user_rfm_sql("DESC")

WIDE_PRODUCTS = f"""
SELECT product_id, product_name, category, count(*) AS total_interactions,
    {actions('product_view')} AS views, {actions('add_to_cart')} AS cart_adds,
    {actions('remove_from_cart')} AS cart_removes, {actions('click')} AS clicks,
    {actions('purchase')} AS purchases,
    {_USER_COUNT} AS unique_users_interested, {_SESSION_COUNT} AS unique_sessions,
    avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price,
    sum(price) AS total_price_exposure, avg(session_duration_sec) AS avg_session_duration,
    {count_where('is_mobile')} AS mobile_views, {count_where('is_weekend')} AS weekend_views,
    {percent('cart_adds', 'views')} AS view_to_cart_rate,
    {percent('purchases', 'cart_adds')} AS cart_to_purchase_rate,
    {percent('purchases', 'views')} AS view_to_purchase_rate,
    {percent('cart_removes', 'cart_adds')} AS cart_abandonment_rate,
    {percent('mobile_views', 'total_interactions')} AS mobile_view_rate,
    (views + 3 * cart_adds - 2 * cart_removes + 0.5 * clicks + 5 * purchases)::DOUBLE
        AS interest_score
FROM ({WIDE_EVENTS}) WHERE has_product GROUP BY 1, 2, 3
"""

COUNTRIES = f"""
SELECT country, {_USER_COUNT} AS unique_users, {_SESSION_COUNT} AS total_sessions, count(*) AS total_events,
    {category('purchase')} AS purchases, {category('cart')} AS cart_interactions,
    {category('browsing')} AS browsing, count(product_id) AS product_views,
    sum(price) AS total_price_exposure,
    {count_where('is_mobile')} AS mobile_events, {count_where('is_weekend')} AS weekend_events,
    avg(session_duration_sec) AS avg_session_sec,
    count(DISTINCT device_type) AS device_diversity, count(DISTINCT browser) AS browser_diversity,
    {ratio('total_events', 'unique_users')} AS events_per_user,
    {percent('purchases', 'total_events')} AS purchase_rate,
    {percent('mobile_events', 'total_events')} AS mobile_ratio,
    {percent('weekend_events', 'total_events')} AS weekend_ratio,
    {decimal_ratio(decimal_sum('price'), 'unique_users')} AS avg_price_exposure_per_user
FROM ({WIDE_EVENTS}) GROUP BY 1
"""

DEVICES = f"""
SELECT device_type, browser,
    {_USER_COUNT} AS unique_users, {_SESSION_COUNT} AS total_sessions, count(*) AS total_events,
    {category('purchase')} AS purchases, count(product_id) AS product_views,
    {count_where('is_weekend')} AS weekend_events,
    {count_where('is_business_hours')} AS business_hours_events,
    avg(session_duration_sec) AS avg_session_duration, sum(price) AS total_price_exposure,
    count(DISTINCT country) AS unique_countries,
    {percent('purchases', 'total_events')} AS purchase_rate,
    {percent('product_views', 'total_events')} AS product_view_rate,
    {percent('weekend_events', 'total_events')} AS weekend_ratio,
    {percent('business_hours_events', 'total_events')} AS business_hours_ratio,
    {_decimal_avg('price')} AS avg_price_per_event
FROM ({WIDE_EVENTS}) GROUP BY 1, 2
"""

DAILY_SESSIONS = f"""
SELECT session_date, country, primary_device,
    {_SESSION_COUNT} AS total_sessions, {_USER_COUNT} AS unique_users,
    avg(total_events) AS avg_events_per_session, avg(session_duration_min) AS avg_duration_min,
    avg(engagement_score) AS avg_engagement,
    sum(page_views)::BIGINT AS total_page_views, sum(product_views)::BIGINT AS total_product_views,
    sum(cart_adds)::BIGINT AS total_cart_adds, sum(purchases)::BIGINT AS total_purchases,
    {count_where('has_purchase')} AS sessions_with_purchase,
    {count_where('cart_abandoned')} AS abandoned_carts,
    {count_where('is_bot_session')} AS bot_sessions,
    {percent('sessions_with_purchase', 'total_sessions')} AS conversion_rate,
    {percent('100 * abandoned_carts', '100 * total_cart_adds + 1')} AS cart_abandonment_rate,
    {percent('bot_sessions', 'total_sessions')} AS bot_rate,
    {year_month('session_date')}
FROM ({WIDE_SESSIONS}) GROUP BY 1, 2, 3
"""

FUNNEL = f"""
SELECT event_date, {_USER_COUNT} AS visitors, {_SESSION_COUNT} AS sessions,
    {category('browsing')} AS browsing_events, {actions('product_view')} AS product_views,
    {actions('add_to_cart')} AS cart_adds, {actions('remove_from_cart')} AS cart_removes,
    {actions('purchase')} AS purchases,
    {_SESSION_COUNT} FILTER (action = 'purchase') AS purchase_sessions,
    sum(price) AS total_revenue, avg(session_duration_sec) AS avg_session_sec,
    {count_where('is_weekend')} AS weekend_events,
    {percent('sessions', 'visitors')} AS visitor_to_session_rate,
    {percent('product_views', 'sessions')} AS session_to_view_rate,
    {percent('cart_adds', 'product_views')} AS view_to_cart_rate,
    {percent('cart_removes', 'cart_adds')} AS cart_abandonment_rate,
    {percent('purchases', 'cart_adds')} AS cart_to_purchase_rate,
    {percent('purchase_sessions', 'sessions')} AS overall_conversion_rate,
    {decimal_ratio(decimal_sum('price'), 'visitors')} AS avg_revenue_per_visitor,
    {year_month('event_date')}
FROM ({WIDE_EVENTS}) GROUP BY 1
"""

DEVICE_ROLLUP = f"""
SELECT device_type, sum(total_events)::BIGINT AS events,
    {_decimal_avg('purchase_rate')} AS avg_purchase_rate,
    {_decimal_avg('avg_session_duration')} AS avg_session_sec
FROM ({DEVICES}) GROUP BY 1
"""

FUNNEL_OVERVIEW = f"""
SELECT {_decimal_avg('visitor_to_session_rate')} AS avg_visit_to_session,
    {_decimal_avg('view_to_cart_rate')} AS avg_view_to_cart,
    {_decimal_avg('cart_to_purchase_rate')} AS avg_cart_to_purchase,
    {_decimal_avg('overall_conversion_rate')} AS avg_conversion
FROM ({FUNNEL})
"""

TOP_COUNTRIES = f"""
SELECT (row_number() OVER (ORDER BY unique_users DESC, country NULLS FIRST))::INT AS "position",
    country, unique_users, total_events, purchase_rate, mobile_ratio
FROM ({COUNTRIES}) QUALIFY "position" <= 5
"""

BATCH_HOURLY = f"""
SELECT year, month, day, event_hour,
    {_USER_COUNT} AS unique_users, {_SESSION_COUNT} AS unique_sessions, count(*) AS total_events,
    {actions('purchase')} AS purchases, {actions('add_to_cart')} AS add_to_cart,
    {count_where('is_bot')} AS bot_events, {count_where('is_weekend')} AS weekend_events,
    {percent('purchases', 'unique_sessions')} AS conversion_rate,
    {percent('bot_events', 'total_events')} AS bot_percentage,
    {ratio('total_events', 'unique_users')} AS avg_events_per_user
FROM ({BATCH_EVENTS}) GROUP BY 1, 2, 3, 4
"""

BATCH_PRODUCTS = f"""
SELECT mart.*, product_name, price
FROM (
    SELECT product_id, category, count(*) AS total_interactions,
        {actions('product_view')} AS views, {actions('add_to_cart')} AS add_to_cart,
        {actions('purchase')} AS purchases, {actions('remove_from_cart')} AS removed_from_cart,
        {_USER_COUNT} AS unique_users, {_SESSION_COUNT} AS unique_sessions,
        {percent('add_to_cart', 'views')} AS view_to_cart_rate,
        {percent('purchases', 'add_to_cart')} AS cart_to_purchase_rate,
        {percent('purchases', 'views')} AS view_to_purchase_rate,
        {percent('removed_from_cart', 'add_to_cart')} AS abandonment_rate,
        views + 3 * add_to_cart + 5 * purchases - 2 * removed_from_cart AS popularity_score
    FROM ({BATCH_EVENTS}) WHERE has_product GROUP BY 1, 2
) AS mart
LEFT JOIN product_catalog USING (product_id)
"""

TOP_PRODUCTS = f"""
SELECT (row_number() OVER (ORDER BY popularity_score DESC, product_id, category NULLS FIRST))::INT
        AS "position",
    product_id, product_name, category, popularity_score, view_to_purchase_rate
FROM ({BATCH_PRODUCTS}) QUALIFY "position" <= 5
"""


def _user_segments_sql(recency_order: str, value_order: str) -> str:
    return f"""
    SELECT scored.*,
        CASE WHEN least(r_score, f_score, m_score) >= 3 THEN 'Champions'
            WHEN r_score >= 3 THEN if(f_score >= 2, 'Loyal Customers', 'New Customers')
            WHEN r_score = 2 THEN if(f_score >= 2, 'Potential Loyalists', 'Needs Attention')
            ELSE if(f_score >= 2, 'At Risk', 'Lost') END AS segment,
        country, membership_level
    FROM (
        SELECT *,
            (ntile(4) OVER (ORDER BY recency_days {recency_order}, user_id))::INT AS r_score,
            (ntile(4) OVER (ORDER BY frequency {value_order}, user_id))::INT AS f_score,
            (ntile(4) OVER (ORDER BY monetary {value_order}, user_id))::INT AS m_score
        FROM (
            SELECT user_id, max(session_end) AS last_activity, count(*) AS frequency,
                sum(purchases_count)::BIGINT AS monetary, sum(total_events)::BIGINT AS total_events,
                avg(session_duration_min) AS avg_session_duration,
                sum(engagement_score)::BIGINT AS total_engagement,
                (DATE '2024-12-31' - last_activity::DATE)::INT AS recency_days
            FROM ({BATCH_SESSIONS}) GROUP BY 1 HAVING recency_days >= 0
        )
    ) AS scored
    LEFT JOIN user_profiles USING (user_id)
    """


USER_SEGMENTS = _user_segments_sql("ASC", "DESC")

CORRECTED_USER_SEGMENTS = f"""
SELECT user_id, recency_days, frequency, monetary, r_score, f_score, m_score, segment, country,
    membership_level
FROM ({_user_segments_sql('DESC', 'ASC')})
"""

SEGMENT_DISTRIBUTION = f"""
SELECT scheme, segment, members, {percent('members', 'everyone')} AS percentage
FROM (
    SELECT scheme, segment, count(*) AS members, sum(members) OVER (PARTITION BY scheme) AS everyone
    FROM (
        SELECT 'batch' AS scheme, segment FROM ({USER_SEGMENTS})
        UNION ALL SELECT 'wide', rfm_segment FROM ({USER_RFM})
    )
    GROUP BY 1, 2
)
"""
