"""Cohort retention and rolling active-user metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    lead,
    least,
    lit,
    row_number,
    sequence,
    trunc,
    when,
)

from cartlake.functions.measures import aggregate_measures, total

DAYS_PER_WEEK = 7
DAYS_PER_MONTH = 30


def compute_cohort_retention(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """Count active users and buyers by signup cohort and week offset. Weeks start on Monday."""
    user_cohorts = profiles.select(
        "user_id", trunc("registration_date", "week").alias("cohort_week")
    )
    weekly_activity = aggregate_measures(
        events,
        ["user_id", trunc("event_date", "week").alias("week")],
        bought=bool_or(col("action") == "purchase"),
    )
    weeks_since = (datediff("week", "cohort_week") / DAYS_PER_WEEK).cast("int")
    cohort_activity = aggregate_measures(
        weekly_activity.join(user_cohorts, "user_id").filter(weeks_since >= 0),
        ["cohort_week", weeks_since.alias("weeks_since")],
        active_users=count("*"),
        buyers=count_if("bought"),
    )
    cohort_sizes = aggregate_measures(
        user_cohorts, ["cohort_week"], cohort_size=count("*")
    )
    return cohort_activity.join(cohort_sizes, "cohort_week").select(
        "cohort_week",
        "weeks_since",
        "cohort_size",
        "active_users",
        "buyers",
        (col("active_users") / col("cohort_size")).alias("retention"),
    )


def compute_rolling_active_users(events: DataFrame) -> DataFrame:
    """Compute exact daily, 7-day and 30-day active users and new users for each date with events.

    On any date, a user is counted only via their most recent active day, so each active day applies
    until the user's next one. This turns the rolling distinct counts into sums over a histogram of
    at most 30 rows per date, and avoids exploding per-user rows by the window length.
    """
    user_window = Window.partitionBy("user_id").orderBy("event_date")
    days_until_next = datediff(lead("event_date").over(user_window), "event_date")
    active_days = (
        events.select("user_id", "event_date")
        .distinct()
        .select(
            "event_date",
            least(days_until_next, lit(DAYS_PER_MONTH)).alias("counts_for"),
            (row_number().over(user_window) == 1).alias("is_new"),
        )
    )
    histogram = aggregate_measures(
        active_days,
        ["event_date", "counts_for"],
        users=count("*"),
        new=count_if("is_new"),
    )
    exploded = histogram.withColumn(
        "age", explode(sequence(lit(0), col("counts_for") - 1))
    )

    def rolling_sum(days: int, column: str = "users") -> Column:
        return total(when(col("age") < days, col(column)))

    daily_metrics = aggregate_measures(
        exploded,
        [date_add("event_date", "age").alias("event_date")],
        daily_users=rolling_sum(1),
        weekly_users=rolling_sum(DAYS_PER_WEEK),
        monthly_users=rolling_sum(DAYS_PER_MONTH),
        new_users=rolling_sum(1, "new"),
    )
    stickiness = col("daily_users") / col("monthly_users")
    return daily_metrics.filter(col("daily_users") > 0).withColumn(
        "stickiness", stickiness
    )
