"""Customer segments from recency, frequency and monetary (RFM) scores of 1 to 4.

With `best_is_four` (the default), 4 means most recent, most frequent or highest value, and the
segment names match user behaviour. Otherwise, scores follow the legacy direction that existing
reports rely on, where the longest-inactive users score highest on recency.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    lit,
    percentile_approx,
    when,
)

from cartlake.functions.measures import count_action, aggregate_measures
from cartlake.functions.numbers import percentage
from cartlake.operators.ranking import with_ntiles, with_percent_ranks
from cartlake.sources.workspace import truncate_lineage

QUARTILES = (0.25, 0.5, 0.75)
QUANTILE_ERROR = 0.001

# Maps each segment to its minimum (recency, frequency, monetary) scores. Order matters: a user is
# assigned to the first segment whose thresholds they meet.
BATCH_SEGMENTS = {
    "Champions": (3, 3, 3),
    "Loyal Customers": (3, 2, 1),
    "New Customers": (3, 1, 1),
    "Potential Loyalists": (2, 2, 1),
    "Needs Attention": (2, 1, 1),
    "At Risk": (1, 2, 1),
    "Lost": (1, 1, 1),
}
WIDE_SEGMENTS = {
    "Champions 🏆": (3, 3, 3),
    "Loyal 💎": (3, 2, 1),
    "New 🌱": (3, 1, 1),
    "Potential ⭐": (2, 2, 1),
    "Needs Attention ⚠️": (2, 1, 1),
    "At Risk 🔴": (1, 2, 1),
    "Lost 💀": (1, 1, 1),
}


def batch_user_segments(
    sessions: DataFrame,
    as_of: date,
    profiles: DataFrame | None = None,
    best_is_four: bool = True,
) -> DataFrame:
    """Segment users by exact, equal-sized quartiles, breaking ties by user id.

    Users last seen after `as_of` are excluded. Country and membership level are joined from
    `profiles`, if given.
    """
    users = aggregate_measures(
        sessions,
        ["user_id"],
        last_activity=F.max("session_end"),
        frequency=count("*"),
        monetary=F.sum("purchases_count"),
        total_events=F.sum("total_events"),
        avg_session_duration=avg("session_duration_min"),
        total_engagement=F.sum("engagement_score"),
        recency_days=datediff(lit(as_of), F.max("session_end")),
    )
    sign = 1 if best_is_four else -1
    measures = {name: measure * sign for name, measure in _rfm_measures().items()}
    scored = with_ntiles(
        truncate_lineage(users.filter(col("recency_days") >= 0)), measures, "user_id"
    )
    segmented = scored.withColumn(
        "segment", _assign_segment(list(measures), BATCH_SEGMENTS)
    )
    if profiles is None:
        return segmented
    user_attributes = profiles.select("user_id", "country", "membership_level")
    return segmented.join(user_attributes, "user_id", "left")


def wide_user_rfm(
    activity: DataFrame, today: date, best_is_four: bool = True
) -> DataFrame:
    """Add exact percent ranks, RFM scores and a segment to `wide_user_activity`.

    Ties share a rank, so the four score buckets may differ in size.
    """
    users = truncate_lineage(
        activity.withColumn("recency_days", datediff(lit(today), "last_activity"))
    )
    measures = {
        "recency": col("recency_days") * (-1 if best_is_four else 1),
        "frequency": col("total_sessions"),
        "monetary": col("total_price_exposure"),
    }
    ranked = with_percent_ranks(
        users, {f"{name}_pct": measure for name, measure in measures.items()}
    )
    scores = {
        f"{name}_score": _score_from_conditions(
            [col(f"{name}_pct") >= cutoff for cutoff in QUARTILES]
        )
        for name in measures
    }
    scored = ranked.withColumns(scores)
    return scored.withColumn(
        "rfm_segment", _assign_segment(list(scores), WIDE_SEGMENTS)
    )


def approximate_rfm_scores(events: DataFrame, today: date) -> DataFrame:
    """Score users against approximate quartile boundaries (4 is best), avoiding a global sort."""
    users = truncate_lineage(
        aggregate_measures(
            events,
            ["user_id"],
            recency_days=datediff(lit(today), F.max("event_date")),
            frequency=count_distinct("session_id"),
            monetary=count_action("purchase"),
        )
    )
    measures = _rfm_measures()
    accuracy = int(1 / QUANTILE_ERROR)
    quartile_exprs = {
        name: percentile_approx(measure, QUARTILES, accuracy)
        for name, measure in measures.items()
    }
    cutoffs = aggregate_measures(users, [], **quartile_exprs).first()
    scores = {
        name: _score_from_conditions(
            [measure > cutoff for cutoff in cutoffs[name] or []]
        )
        for name, measure in measures.items()
    }
    return users.withColumns(scores)


def segment_shares(users: DataFrame, segment: str = "segment") -> DataFrame:
    """Compute the user count and percentage per segment.

    The unpartitioned window is cheap because it runs over just one row per segment.
    """
    segment_counts = aggregate_measures(
        users, [col(segment).alias("segment")], members=count("*")
    )
    total_members = F.sum("members").over(Window.partitionBy())
    return segment_counts.withColumn("percentage", percentage("members", total_members))


def _rfm_measures() -> dict[str, Column]:
    """Return the measure for each score, with recency negated so that higher is always better."""
    return {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }


def _score_from_conditions(conditions: Sequence[Column]) -> Column:
    return sum((condition.cast("int") for condition in conditions), lit(1))


def _assign_segment(
    score_columns: Sequence[str], segments: Mapping[str, Sequence[int]]
) -> Column:
    def meets_thresholds(thresholds: Sequence[int]) -> Column:
        return reduce(
            and_,
            (
                col(column) >= threshold
                for column, threshold in zip(score_columns, thresholds)
            ),
        )

    return coalesce(
        *(
            when(meets_thresholds(thresholds), name)
            for name, thresholds in segments.items()
        )
    )
