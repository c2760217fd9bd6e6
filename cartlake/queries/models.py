"""Model training and inference queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cartlake.functions.times import as_utc
from cartlake.models import clusters, propensity, recommendations
from cartlake.operators.events import lean_events, wide_events
from cartlake.queries.defaults import TRAINING_CUTOFF
from cartlake.sources.lake import Lake
from cartlake.sources.raw import read_raw_table


def purchase_propensity(
    spark: SparkSession,
    source_dir: str,
    lake_root: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict purchase probability for sessions from `cutoff` on, using their first three events."""
    events_df = wide_events(read_raw_table(spark, source_dir, "user_events"))
    model_path = Lake.at(spark, lake_root).model_path("purchase_propensity")
    return propensity.predict_later_sessions(events_df, cutoff, model_path)


def behaviour_clusters(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Assign each user to one of five behavioural clusters and include their activity counts."""
    events_df = lean_events(
        read_raw_table(spark, source_dir, "user_events"), through="action"
    )
    model_path = Lake.at(spark, lake_root).model_path("behaviour_clusters")
    return clusters.cluster_users(events_df, model_path)


def product_recommendations(
    spark: SparkSession,
    source_dir: str,
    lake_root: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train on interactions before `cutoff` and write ten new product recommendations per user."""
    interactions_df = recommendations.interactions(
        wide_events(read_raw_table(spark, source_dir, "user_events"))
    )
    recommendations_df = recommendations.recommend(
        interactions_df.filter(col("event_timestamp") < as_utc(cutoff))
    )
    return Lake.at(spark, lake_root).gold("recommendations").replace(recommendations_df)
