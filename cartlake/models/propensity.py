"""Predict whether a session will end in a purchase from its first three events."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_list,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
)

from cartlake.functions.measures import aggregate_measures
from cartlake.functions.times import as_utc
from cartlake.operators.sessions import SESSION_KEY
from cartlake.operators.top import top_n_per_key
from cartlake.sources.workspace import truncate_lineage

NUM_OPENING_EVENTS = 3
DEFAULT_PROBABILITY = 0.5
REGULARISATION = 0.001

# Values to one-hot encode; any other value falls into the baseline category.
ACTIONS = (
    "product_view",
    "search",
    "click",
    "add_to_cart",
    "remove_from_cart",
    "checkout_start",
)
CATEGORICAL_FEATURES = {
    "device_type": ("mobile", "tablet"),
    "membership_level": ("basic", "premium", "vip"),
    "is_bot": (True,),
}


def build_session_examples(events: DataFrame) -> DataFrame:
    """Build one labelled example per session from wide events.

    Only sessions with at least three events and no purchase among the first three are included.
    Each example has a `started` timestamp, `indicators` features and a `purchased` label.
    """
    first_events = top_n_per_key(
        events, SESSION_KEY, ["event_timestamp", "event_id"], NUM_OPENING_EVENTS
    )
    step = struct("position", "event_timestamp", "action", *CATEGORICAL_FEATURES)
    eligible_sessions = aggregate_measures(
        first_events, SESSION_KEY, steps=sort_array(collect_list(step))
    ).filter(
        (size("steps") == NUM_OPENING_EVENTS)
        & ~array_contains("steps.action", "purchase")
    )
    purchase_counts = (
        events.filter(col("action") == "purchase").groupBy(*SESSION_KEY).count()
    )
    return eligible_sessions.join(purchase_counts, list(SESSION_KEY), "left").select(
        *SESSION_KEY,
        col("steps")[0]["event_timestamp"].alias("started"),
        _build_indicators(col("steps")).alias("indicators"),
        isnotnull("count").alias("purchased"),
    )


def train(examples: DataFrame, model_path: str) -> bool:
    """Fit and save a logistic regression. Return False without saving if there are no examples.

    Identical examples are aggregated into one weighted row first, so the cost of each optimiser
    iteration does not grow with the number of sessions.
    """
    weighted_examples = truncate_lineage(
        examples.groupBy("indicators", "purchased").count()
    )
    if weighted_examples.isEmpty():
        return False
    estimator = LogisticRegression(
        family="binomial", weightCol="count", regParam=REGULARISATION, tol=1e-4
    )
    labelled = _with_features(weighted_examples).withColumn(
        "label", col("purchased").cast("double")
    )
    estimator.fit(labelled).write().overwrite().save(model_path)
    return True


def score(examples: DataFrame, model_path: str) -> DataFrame:
    """Add the purchase `probability` predicted by the saved model."""
    scored = LogisticRegressionModel.load(model_path).transform(
        _with_features(examples)
    )
    return scored.select(
        *examples.columns, vector_to_array("probability")[1].alias("probability")
    )


def predict_later_sessions(
    events: DataFrame, cutoff: datetime, model_path: str
) -> DataFrame:
    """Train on the sessions that start before the cutoff, and score the remaining sessions."""
    examples = truncate_lineage(build_session_examples(events))
    is_before_cutoff = col("started") < as_utc(cutoff)
    holdout = examples.filter(~is_before_cutoff)
    if train(examples.filter(is_before_cutoff), model_path):
        scored = score(holdout, model_path)
    else:
        scored = holdout.withColumn("probability", lit(DEFAULT_PROBABILITY))
    return scored.select(*SESSION_KEY, "purchased", "probability")


def _build_indicators(steps: Column) -> Column:
    action_indicators = [
        steps[index]["action"] == action
        for index in range(NUM_OPENING_EVENTS)
        for action in ACTIONS
    ]
    categorical_indicators = [
        steps[0][feature].eqNullSafe(value)
        for feature, values in CATEGORICAL_FEATURES.items()
        for value in values
    ]
    return array(*action_indicators, *categorical_indicators)


def _with_features(examples: DataFrame) -> DataFrame:
    features = array_to_vector(col("indicators").cast("array<double>"))
    return examples.withColumn("features", features)
