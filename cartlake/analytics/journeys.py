"""User journey analytics: funnels, sessionization, cart abandonment and navigation paths.

These transformations never collect all events of a session or user in a single task, because
crawlers and the shared guest account make both keys arbitrarily skewed.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    equal_null,
    isnotnull,
    isnull,
    lag,
    lit,
    pmod,
    struct,
    substring_index,
    to_date,
    unix_micros,
    when,
    xxhash64,
)

from cartlake.functions.measures import count_action, aggregate_measures
from cartlake.functions.text import lower_label
from cartlake.operators.graph import page_rank
from cartlake.operators.sessions import SESSION_KEY
from cartlake.operators.timeline import to_microseconds, time_bucket, with_lag
from cartlake.sources.workspace import truncate_lineage

# Number of salted join keys that each session's funnel events are spread across.
NUM_SALT_BUCKETS = 1024


def compute_ordered_funnel(events: DataFrame) -> DataFrame:
    """Count sessions that reach view, cart, checkout and purchase in order, per session start date.

    A session completes the funnel if and only if its first cart add at or after its first view is
    no later than its last checkout at or before its last purchase. The first-view and last-purchase
    bounds are replicated to each of the session's salt buckets, so the join of a skewed session is
    split up even if all its events share a timestamp.
    """
    event_ts = col("event_timestamp")
    is_mid_funnel = col("action").isin("add_to_cart", "checkout_start")
    salt = when(
        is_mid_funnel, pmod(xxhash64("event_id"), lit(NUM_SALT_BUCKETS))
    ).otherwise(0)
    events = events.select(*SESSION_KEY, "action", event_ts, salt.alias("salt"))
    salted_key = [*SESSION_KEY, "salt"]
    session_window = Window.partitionBy(*SESSION_KEY)
    bounds = aggregate_measures(
        events,
        salted_key,
        first_event=F.min(event_ts),
        first_view=F.min(F.min(_action_timestamp("product_view"))).over(session_window),
        last_purchase=F.max(F.max(_action_timestamp("purchase"))).over(session_window),
    )
    sessions = aggregate_measures(
        bounds.join(events.filter(is_mid_funnel), salted_key, "left"),
        SESSION_KEY,
        session_date=to_date(F.min("first_event")),
        viewed=F.min("first_view"),
        carted=F.min(
            when(event_ts >= col("first_view"), _action_timestamp("add_to_cart"))
        ),
        checked_out=F.max(_action_timestamp("checkout_start")),
        paid=F.max(
            when(event_ts <= col("last_purchase"), _action_timestamp("checkout_start"))
        ),
    )
    return aggregate_measures(
        sessions,
        ["session_date"],
        sessions=count("*"),
        viewed=count("viewed"),
        carted=count("carted"),
        checked_out=count_if(col("checked_out") >= col("carted")),
        purchased=count_if(col("paid") >= col("carted")),
    )


def sessionize_by_inactivity(
    events: DataFrame, gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Group each user's events into numbered visits, split by inactivity longer than `gap`.

    A visit cannot end inside a time bucket of width `gap`, so only each user's buckets need to be
    sorted. Their number depends on the time range rather than the event volume.
    """
    partial_aggregates = aggregate_measures(
        events,
        ["user_id", time_bucket("event_timestamp", gap).alias("slice"), "session_id"],
        start=F.min("event_timestamp"),
        end=F.max("event_timestamp"),
        events=count("*"),
        purchases=count_action("purchase"),
    )
    user_window = Window.partitionBy("user_id").orderBy("slice")
    idle_micros = unix_micros("start") - unix_micros(lag("end").over(user_window))
    visit_numbers = (
        aggregate_measures(
            partial_aggregates,
            ["user_id", "slice"],
            start=F.min("start"),
            end=F.max("end"),
        )
        .withColumn("opens", when(idle_micros <= to_microseconds(gap), 0).otherwise(1))
        .select("user_id", "slice", F.sum("opens").over(user_window).alias("visit_no"))
    )
    return aggregate_measures(
        partial_aggregates.join(visit_numbers, ["user_id", "slice"]),
        ["user_id", "visit_no"],
        visit_start=F.min("start"),
        visit_end=F.max("end"),
        total_events=F.sum("events"),
        purchases=F.sum("purchases"),
        tracker_sessions=count_distinct("session_id"),
    )


def find_abandoned_cart_products(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return products added to a session's cart and not subsequently removed or purchased."""
    cart_exit_actions = ("remove_from_cart", "purchase")
    cart_items = aggregate_measures(
        events.filter(
            isnotnull("product_id")
            & col("action").isin("add_to_cart", *cart_exit_actions)
        ),
        (*SESSION_KEY, "product_id"),
        last_added=F.max(_action_timestamp("add_to_cart")),
        cart_adds=count_action("add_to_cart"),
        last_settled=F.max(_action_timestamp(*cart_exit_actions)),
    )
    is_still_in_cart = isnull("last_settled") | (
        col("last_settled") < col("last_added")
    )
    abandoned = cart_items.filter((col("cart_adds") > 0) & is_still_in_cart).drop(
        "last_settled"
    )
    in_stock = (col("stock_quantity") > 0).alias("in_stock")
    enriched = abandoned.join(catalog, "product_id", "left")
    return enriched.select(*abandoned.columns, "product_name", "price", in_stock)


def compute_product_pagerank(events: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute PageRank over transitions between consecutive product views, excluding bots."""
    views = events.filter(
        (col("action") == "product_view") & col("has_product") & ~col("is_bot")
    ).select(
        *SESSION_KEY, "event_timestamp", "event_id", col("product_id").alias("target")
    )
    transitions = with_lag(
        views,
        "target",
        "source",
        key=SESSION_KEY,
        time="event_timestamp",
        tie_break="event_id",
    )
    edges = truncate_lineage(
        aggregate_measures(transitions, ["source", "target"], weight=count("*"))
    )
    is_product_change = col("source") != col("target")
    products = aggregate_measures(
        edges,
        [col("target").alias("node")],
        views=F.sum("weight"),
        inbound_moves=F.sum(when(is_product_change, col("weight")).otherwise(0)),
    )
    scores = page_rank(products, edges.filter(is_product_change), iterations)
    return products.join(scores, "node").withColumnRenamed("node", "product_id")


def compute_page_transitions(events: DataFrame) -> DataFrame:
    """Compute page-to-page transition counts and shares per session start date.

    Session entries have a null `from_page` and exits a null `to_page`. URLs are stripped of their
    query string, trimmed and lowercased before comparison. Self-transitions are excluded.
    """
    page = lower_label(substring_index("page_url", "?", 1)).alias("to_page")
    views = events.select(*SESSION_KEY, "event_timestamp", "event_id", page).filter(
        "to_page != ''"
    )
    lagged_views = with_lag(
        views,
        "to_page",
        "from_page",
        key=SESSION_KEY,
        time="event_timestamp",
        tie_break="event_id",
    )
    transition_key = ["from_page", "to_page"]
    session_transitions = aggregate_measures(
        lagged_views,
        [*SESSION_KEY, *transition_key],
        moves=count("*"),
        first=F.min("event_timestamp"),
        last=F.max(struct("event_timestamp", "event_id", "to_page")),
    )
    session_transitions = truncate_lineage(session_transitions)
    # Materialize both sides of the joins below so Spark can split a skewed key across tasks.
    sessions = aggregate_measures(
        session_transitions,
        SESSION_KEY,
        session_date=to_date(F.min("first")),
        exit=F.max("last")["to_page"],
    )
    sessions = truncate_lineage(sessions)
    exits = sessions.selectExpr("session_date", "exit AS from_page", "1 AS moves")
    page_changes = session_transitions.filter(~equal_null(*transition_key)).join(
        sessions, list(SESSION_KEY)
    )
    transition_counts = aggregate_measures(
        page_changes.unionByName(exits, allowMissingColumns=True),
        [struct("session_date", "from_page").alias("origin"), "to_page"],
        moves=F.sum("moves"),
        sessions=count("*"),
    )
    transition_counts = truncate_lineage(transition_counts)
    outbound_totals = truncate_lineage(
        aggregate_measures(transition_counts, ["origin"], leaving=F.sum("moves"))
    )
    share = (col("moves") / col("leaving")).alias("share")
    return transition_counts.join(outbound_totals, "origin").select(
        "origin.*", "to_page", "moves", "sessions", share
    )


def _action_timestamp(*actions: str) -> Column:
    return when(col("action").isin(*actions), col("event_timestamp"))
