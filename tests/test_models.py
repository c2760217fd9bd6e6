"""Tests for the ML models against simple baselines on holdout data, and on tiny or empty inputs."""

from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pandas as pd
import pytest

from cartlake.models import clusters
from cartlake.operators.events import GUEST_USER_ID
from cartlake.queries import models, silver_sql
from cartlake.queries.defaults import TRAINING_CUTOFF
from tests.support import (
    assert_tables_equal,
    event,
    run_sql,
    get_sample_dir,
    to_sorted_tuples,
    write_tables,
)

CUTOFF = TRAINING_CUTOFF.replace(tzinfo=None)
EARLIER, LATER = "2024-12-01", "2024-12-21"
INTENT_ACTIONS = ("add_to_cart", "checkout_start")


@pytest.fixture(scope="module")
def sample():
    return get_sample_dir("sf0.1")


@pytest.fixture(scope="module")
def events(sample):
    events_pdf = run_sql(sample, silver_sql.WIDE_EVENTS).to_pandas()
    return events_pdf.sort_values(["event_timestamp", "event_id"])


def make_session_events(session_id, day, *actions):
    return [
        event(f"{session_id}-{step}", day, session_id=session_id, action=action)
        for step, action in enumerate(actions)
    ]


def compute_roc_auc(scores, labels):
    ranks = scores.rank()[labels]
    num_positives = labels.sum()
    return (ranks.sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (~labels).sum()
    )


def test_propensity_is_calibrated_and_meets_intent_count_baseline_auc(
    spark, sample, events
):
    sessions_pdf = events.groupby(["user_id", "session_id"]).agg(
        actions=("action", list), started=("event_timestamp", "min")
    )
    expected = {
        key: (
            "purchase" in actions,
            sum(action in INTENT_ACTIONS for action in actions[:3]),
        )
        for key, actions in sessions_pdf[sessions_pdf.started >= CUTOFF].actions.items()
        if len(actions) >= 3 and "purchase" not in actions[:3]
    }
    scored_pdf = models.purchase_propensity(spark, sample).toArrow().to_pandas()
    purchased, intent_counts = zip(
        *(expected[key] for key in zip(scored_pdf.user_id, scored_pdf.session_id))
    )
    assert len(scored_pdf) == len(expected)
    assert tuple(scored_pdf.purchased) == purchased
    assert scored_pdf.probability.mean() == pytest.approx(
        scored_pdf.purchased.mean(), abs=0.05
    )
    baseline_auc = compute_roc_auc(pd.Series(intent_counts), scored_pdf.purchased)
    assert compute_roc_auc(scored_pdf.probability, scored_pdf.purchased) >= baseline_auc


@pytest.mark.parametrize(
    "training, probability",
    [([], 0.5), (make_session_events("old", EARLIER, "click", "click", "click"), 0.0)],
)
def test_propensity_handles_empty_or_single_class_training_data(
    spark, tmp_path, training, probability
):
    holdout = [
        *make_session_events("buyer", LATER, "click", "", "search", "purchase"),
        *make_session_events("hasty", LATER, "click", "purchase", "click"),
        *make_session_events("short", LATER, "click", "click"),
    ]
    scored_df = models.purchase_propensity(
        spark, write_tables(tmp_path, user_events=training + holdout)
    )
    assert to_sorted_tuples(scored_df) == [("u1", "buyer", True, probability)]


def test_clusters_have_lower_inertia_than_activity_quintiles_and_model_reloads(
    spark, sample, lake
):
    clustered_df = models.behaviour_clusters(spark, sample, lake.root)
    users_pdf = clustered_df.toArrow().to_pandas().sort_values(["events", "user_id"])
    log_features = np.log1p(users_pdf[list(clusters.FEATURE_COLUMNS)].to_numpy())
    points = (log_features - log_features.mean(0)) / log_features.std(0)
    labels = users_pdf.cluster_id.to_numpy()

    def compute_centroids(assignments):
        return np.array(
            [points[assignments == cluster_id].mean(0) for cluster_id in range(5)]
        )

    def compute_inertia(assignments):
        return ((points - compute_centroids(assignments)[assignments]) ** 2).sum()

    assert GUEST_USER_ID not in set(users_pdf.user_id)
    assert set(labels) == set(range(5))
    assert compute_inertia(labels) < compute_inertia(
        np.arange(len(users_pdf)) * 5 // len(users_pdf)
    )
    nearest_cluster = (
        ((points[:, None] - compute_centroids(labels)) ** 2).sum(2).argmin(1)
    )
    assert (nearest_cluster == labels).mean() >= 0.95
    loaded_model = clusters.BehaviourModel.load(
        spark, lake.model_path("behaviour_clusters")
    )
    assert_tables_equal(
        loaded_model.assign(clustered_df.drop("cluster_id")), clustered_df
    )


def test_each_distinct_feature_vector_gets_own_cluster_when_fewer_than_k(
    spark, tmp_path
):
    rows = [
        event(f"e{n}", EARLIER, user_id=user)
        for n, user in enumerate(["a", "", "b", "b"])
    ]
    clustered_df = models.behaviour_clusters(
        spark, write_tables(tmp_path, user_events=rows)
    )
    assert to_sorted_tuples(clustered_df, "user_id", "cluster_id") == [
        ("", 0),
        ("a", 0),
        ("b", 1),
    ]


def test_recommendations_are_unseen_personalised_and_close_to_popularity_baseline(
    spark, sample, events
):
    interactions = events[
        events.has_product & ~events.is_bot & (events.user_id != GUEST_USER_ID)
    ]
    interactions = interactions[
        interactions.action.isin(["product_view", "add_to_cart", "purchase"])
    ]
    seen, holdout = (
        split_pdf.groupby("user_id").product_id.agg(set).to_dict()
        for _, split_pdf in interactions.groupby(interactions.event_timestamp >= CUTOFF)
    )
    popularity = Counter(product for products in seen.values() for product in products)
    ranked_products = sorted(
        popularity, key=lambda product: (-popularity[product], product)
    )
    baseline = {
        user: set(
            islice(
                (
                    product
                    for product in ranked_products
                    if product not in seen_products
                ),
                10,
            )
        )
        for user, seen_products in seen.items()
    }
    recommended = defaultdict(set)
    scores = defaultdict(list)
    for user, position, product, score in to_sorted_tuples(
        models.product_recommendations(spark, sample)
    ):
        recommended[user].add(product)
        scores[user].append(score)
        assert position == len(recommended[user])

    def count_hits(products_by_user):
        return sum(
            bool(products & holdout.get(user, set()))
            for user, products in products_by_user.items()
        )

    assert recommended.keys() == seen.keys()
    assert all(
        len(recommended[user]) == len(recommended[user] - seen[user]) == 10
        for user in seen
    )
    assert all(
        user_scores == sorted(user_scores, reverse=True)
        for user_scores in scores.values()
    )
    assert count_hits(recommended) >= 0.9 * count_hits(baseline)
    assert sum(recommended[user] != baseline[user] for user in seen) >= len(seen) / 2


def test_recommends_all_unseen_products_for_small_catalogue(spark, tmp_path):
    views = [
        ("a", "p1", EARLIER),
        ("b", "", EARLIER),
        ("b", "p2", EARLIER),
        ("c", "p3", LATER),
    ]
    rows = [
        event(f"e{n}", day, user_id=user, product_id=product, action="product_view")
        for n, (user, product, day) in enumerate(views)
    ]
    recommendations_df = models.product_recommendations(
        spark, write_tables(tmp_path, user_events=rows)
    )
    assert to_sorted_tuples(recommendations_df, "user_id", "product_id") == [
        ("a", ""),
        ("a", "p2"),
        ("b", "p1"),
    ]


@pytest.mark.parametrize(
    "query",
    [
        models.purchase_propensity,
        models.behaviour_clusters,
        models.product_recommendations,
    ],
)
def test_empty_input_returns_no_predictions(spark, empty_shop, query):
    assert query(spark, empty_shop).isEmpty()
