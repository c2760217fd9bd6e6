"""Recommend products that a user has not interacted with yet.

This is a mixture model. Each user's category probabilities are learned from their views, cart
adds and purchases, and smoothed towards the global distribution. Within a category, a product's
probability is proportional to its popularity.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    desc,
    explode,
    lit,
    map_from_arrays,
    sequence,
    struct,
    when,
)

from cartlake.functions.measures import aggregate_measures
from cartlake.operators.events import GUEST_USER_ID
from cartlake.operators.ranking import with_row_numbers
from cartlake.operators.top import top_n_per_key
from cartlake.sources.workspace import truncate_lineage

# Implicit feedback weight per action. Each user-product pair takes its maximum weight.
INTEREST_WEIGHTS = {"product_view": 1.0, "add_to_cart": 1.5, "purchase": 2.0}
# Strength of the global prior, in the same units as the interest weights.
SMOOTHING = 3.0
GLOBAL_SCOPE = "shop"


def interactions(events: DataFrame) -> DataFrame:
    """Filter wide events to product views, cart adds and purchases, excluding bots and guests."""
    return events.filter(
        col("has_product")
        & ~col("is_bot")
        & col("action").isin(*INTEREST_WEIGHTS)
        & (col("user_id") != GUEST_USER_ID)
    )


def recommend(training_events: DataFrame, count: int = 10) -> DataFrame:
    """Return each user's top `count` unseen products, with their `position` and `score`.

    Products are ranked by popularity within each scope (the `shelf` column): one per category and
    one global. If a user has seen `n` products in a scope, its best unseen products are among the
    top `count + n`. Scoring only those gives the exact result without a user-product cross join.
    """
    action_weights = map_from_arrays(
        lit(list(INTEREST_WEIGHTS)), lit(list(INTEREST_WEIGHTS.values()))
    )
    history = truncate_lineage(
        aggregate_measures(
            training_events,
            ["user_id", "product_id"],
            interest=F.max(action_weights[col("action")]),
            category=F.min("category"),
        )
    )
    popularity = truncate_lineage(_product_popularity_by_scope(history))
    ranked_products = with_row_numbers(
        popularity, "shelf", [desc("users"), "product_id"]
    )
    scope_totals = truncate_lineage(
        aggregate_measures(popularity, ["shelf"], shelf_users=F.sum("users"))
    )
    num_user_product_pairs = history.count()

    user_preferences = aggregate_measures(
        history.join(popularity, "product_id"),
        ["user_id", "shelf"],
        seen=F.count("*"),
        interest=F.sum(
            when(col("shelf") != GLOBAL_SCOPE, col("interest")).otherwise(0.0)
        ),
    ).join(scope_totals, "shelf")
    affinity = col("interest") / col("shelf_users") + SMOOTHING / max(
        num_user_product_pairs, 1
    )
    candidate_ranks = sequence(lit(1).cast("long"), col("seen") + count)
    candidates = (
        user_preferences.select(
            "user_id",
            "shelf",
            affinity.alias("pull"),
            explode(candidate_ranks).alias("position"),
        )
        .join(ranked_products, ["shelf", "position"])
        .groupBy("user_id", "product_id")
        .agg(F.max(col("pull") * col("users")).alias("score"))
        .join(history, ["user_id", "product_id"], "left_anti")
    )
    recommendations = top_n_per_key(
        candidates, ["user_id"], [desc("score"), "product_id"], count
    )
    return recommendations.select("user_id", "position", "product_id", "score")


def _product_popularity_by_scope(history: DataFrame) -> DataFrame:
    """Return each product's user count, for the global scope and for its most frequent category."""
    category_counts = history.groupBy("product_id", "category").count()
    products = aggregate_measures(
        category_counts,
        ["product_id"],
        users=F.sum("count"),
        category=F.max(struct("count", "category"))["category"],
    )
    scopes = array(lit(GLOBAL_SCOPE), concat(lit("category:"), "category"))
    return products.select("product_id", "users", explode(scopes).alias("shelf"))
