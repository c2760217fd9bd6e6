"""Behavioural customer segmentation using k-means, as an alternative to rule-based RFM labels."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    log1p,
    stddev_pop,
    when,
)

from cartlake.functions.measures import count_action, aggregate_measures
from cartlake.operators.events import GUEST_USER_ID
from cartlake.sources.local import create_small_df
from cartlake.sources.workspace import truncate_lineage

FEATURE_COLUMNS = ("sessions", "events", "product_views", "cart_adds", "purchases")
NUM_CLUSTERS = 5
SEEDS = range(1, 6)
MODEL_SCHEMA = "means array<double>, scales array<double>, centres array<array<double>>"


@dataclass(frozen=True)
class BehaviourModel:
    """Scaling parameters for the `log1p` of `FEATURE_COLUMNS`, and centroids in the scaled space."""

    means: Sequence[float]
    scales: Sequence[float]
    centres: Sequence[Sequence[float]] = ()

    def point(self) -> list[Column]:
        """Return the log-transformed, standardized feature columns."""
        return [
            (log1p(name) - mean) * scale
            for name, mean, scale in zip(FEATURE_COLUMNS, self.means, self.scales)
        ]

    def assign(self, user_features: DataFrame) -> DataFrame:
        """Add `cluster_id`, the index of the nearest centroid."""
        point = col("_point")

        def squared_distance(centroid: Sequence[float]) -> Column:
            squared_diffs = (
                (point[axis] - value) ** 2 for axis, value in enumerate(centroid)
            )
            return sum(squared_diffs, lit(0.0))

        distances = array(*map(squared_distance, self.centres)).cast("array<double>")
        nearest_index = array_position("_distances", array_min("_distances")) - 1
        scaled = user_features.withColumn("_point", array(*self.point()))
        return scaled.withColumn("_distances", distances).select(
            *user_features.columns, nearest_index.cast("int").alias("cluster_id")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single-row Parquet table."""
        row = self.means, self.scales, self.centres
        create_small_df(spark, [row], MODEL_SCHEMA).write.parquet(
            path, mode="overwrite"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BehaviourModel":
        """Load a saved model."""
        return cls(*spark.read.schema(MODEL_SCHEMA).parquet(path).first())


def build_user_features(events: DataFrame) -> DataFrame:
    """Compute `FEATURE_COLUMNS` per user, excluding the guest account."""
    return aggregate_measures(
        events.filter(col("user_id") != GUEST_USER_ID),
        ["user_id"],
        sessions=count_distinct("session_id"),
        events=count("*"),
        product_views=count_action("product_view"),
        cart_adds=count_action("add_to_cart"),
        purchases=count_action("purchase"),
    )


def train(user_features: DataFrame, num_clusters: int = NUM_CLUSTERS) -> BehaviourModel:
    """Standardize the log-transformed features to zero mean and unit variance, and fit k-means.

    Users with identical features are collapsed into one weighted point, so each iteration scans
    far fewer rows. If a fit produces an empty cluster, it is retried with the next seed.
    """
    log_features = [log1p(name) for name in FEATURE_COLUMNS]
    means, scales = user_features.agg(
        array(*(coalesce(avg(feature), lit(0.0)) for feature in log_features)),
        array(*(_scale(feature) for feature in log_features)),
    ).first()
    scaler = BehaviourModel(means, scales)
    features = array_to_vector(array(*scaler.point())).alias("features")
    weighted_points = truncate_lineage(
        user_features.groupBy(*FEATURE_COLUMNS).count().select(features, "count")
    )

    sample_rows = weighted_points.take(num_clusters + 1)
    if len(sample_rows) <= num_clusters:
        return BehaviourModel(
            means, scales, sorted(row["features"].tolist() for row in sample_rows)
        )
    for seed in SEEDS:
        kmeans = KMeans(
            k=num_clusters, seed=seed, weightCol="count", maxIter=50, tol=0.005
        )
        kmeans_model = kmeans.fit(weighted_points)
        if sum(size > 0 for size in kmeans_model.summary.clusterSizes) == num_clusters:
            break
    centroids = sorted(centroid.tolist() for centroid in kmeans_model.clusterCenters())
    return BehaviourModel(means, scales, centroids)


def cluster_users(
    events: DataFrame, path: str, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Train and save the model, and return each user's features and `cluster_id`."""
    user_features = truncate_lineage(build_user_features(events))
    model = train(user_features, num_clusters)
    model.save(events.sparkSession, path)
    return model.assign(user_features)


def _scale(feature: Column) -> Column:
    return when(F.min(feature) < F.max(feature), 1 / stddev_pop(feature)).otherwise(0.0)
