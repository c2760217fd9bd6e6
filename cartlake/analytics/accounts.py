"""Detect households and multi-account abuse by linking accounts that share IP addresses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    size,
)

from cartlake.functions.measures import aggregate_measures
from cartlake.operators.events import GUEST_USER_ID
from cartlake.operators.graph import connected_components
from cartlake.operators.top import top_n_per_key
from cartlake.sources.workspace import truncate_lineage


def find_linked_accounts(
    events: DataFrame, max_users_per_address: int = 20
) -> DataFrame:
    """Return each user's group ID (the smallest user ID in the group) and group size.

    An IP address with more than `max_users_per_address` users is treated as a shared gateway and
    creates no links. The guest account is excluded.
    """
    registered_events = events.filter(col("user_id") != GUEST_USER_ID)
    user_ips = truncate_lineage(
        registered_events.select("user_id", "ip_address").distinct()
    )

    # One user over the limit is enough to detect a gateway, so the rest need not be shuffled.
    non_empty_ips = user_ips.filter(col("ip_address") != "")
    capped_users = top_n_per_key(
        non_empty_ips, ["ip_address"], ["user_id"], max_users_per_address + 1
    )
    edges = (
        aggregate_measures(capped_users, ["ip_address"], users=collect_list("user_id"))
        .filter(size("users") <= max_users_per_address)
        .select(array_min("users").alias("a"), explode("users").alias("b"))
    )
    components = truncate_lineage(connected_components(edges))
    # Materialize both sides so Spark can split the skewed join partition of a very large group.
    component_stats = truncate_lineage(
        aggregate_measures(
            components, ["component"], least=F.min("node"), size=count("*")
        )
    )
    user_groups = components.join(component_stats, "component").withColumnRenamed(
        "node", "user_id"
    )
    return (
        user_ips.select("user_id")
        .distinct()
        .join(user_groups, "user_id", "left")
        .select(
            "user_id",
            coalesce("least", "user_id").alias("group_id"),
            coalesce("size", lit(1)).alias("group_size"),
        )
    )
