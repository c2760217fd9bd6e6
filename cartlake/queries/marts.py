"""Individual Gold marts built directly from raw events, and their summary reports.

The RFM marts use the legacy scoring direction unless their name includes `corrected`; see
`cartlake.marts.rfm`.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cartlake.marts import audience, conversion, products, rfm, users
from cartlake.operators.events import batch_events, lean_events, wide_events
from cartlake.operators.sessions import batch_sessions, lean_sessions, wide_sessions
from cartlake.plans.gold import BATCH_MARTS, LEAN_MARTS, WIDE_MARTS, MartInputs, publish
from cartlake.queries.defaults import TODAY, YEAR_END
from cartlake.session import run_concurrently
from cartlake.sources.lake import Lake
from cartlake.sources.raw import read_raw_table

RFM_COLUMNS = (
    *users.WIDE_USER_KEY,
    "total_sessions",
    "total_price_exposure",
    "recency_days",
    "recency_pct",
    "frequency_pct",
    "monetary_pct",
    "recency_score",
    "frequency_score",
    "monetary_score",
    "rfm_segment",
)


def lean_hourly(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write event, user and session counts per hour."""
    inputs = MartInputs(_read_lean_events(spark, source_dir, "user_id"))
    return publish(Lake.at(spark, lake_root), LEAN_MARTS["hourly_metrics"], inputs)


def lean_users(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write the session count, event count and activity span per user."""
    inputs = MartInputs(_read_lean_events(spark, source_dir, "user_id"))
    return publish(Lake.at(spark, lake_root), LEAN_MARTS["user_activity"], inputs)


def lean_products(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write the interaction count, unique users and average price per product."""
    inputs = MartInputs(_read_lean_events(spark, source_dir, "price"))
    return publish(Lake.at(spark, lake_root), LEAN_MARTS["product_analytics"], inputs)


def monthly_sessions(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write the session count and average events per session, grouped by session start month."""
    events_df = _read_lean_events(spark, source_dir, "user_id")
    inputs = MartInputs(events_df, lean_sessions(events_df))
    return publish(Lake.at(spark, lake_root), LEAN_MARTS["session_analytics"], inputs)


def wide_hourly(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write audience, activity, price, bot and conversion metrics per hour."""
    inputs = MartInputs(_read_wide_events(spark, source_dir))
    return publish(Lake.at(spark, lake_root), WIDE_MARTS["hourly_metrics"], inputs)


def wide_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return detailed activity metrics per user, used as input to RFM scoring."""
    return users.wide_user_activity(_read_wide_events(spark, source_dir))


def user_rfm(
    spark: SparkSession,
    source_dir: str,
    lake_root: str | None = None,
    today: date = TODAY,
    best_is_four: bool = False,
) -> DataFrame:
    """Write the wide user mart and return each user's exact percent ranks, scores and segment."""
    inputs = MartInputs(
        _read_wide_events(spark, source_dir), today=today, best_is_four=best_is_four
    )
    mart_df = publish(Lake.at(spark, lake_root), WIDE_MARTS["user_activity"], inputs)
    return mart_df.select(*RFM_COLUMNS)


def corrected_user_rfm(
    spark: SparkSession,
    source_dir: str,
    lake_root: str | None = None,
    today: date = TODAY,
) -> DataFrame:
    """Run `user_rfm` with the most recently active users scoring highest on recency."""
    return user_rfm(spark, source_dir, lake_root, today, best_is_four=True)


def wide_products(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write funnel counts, price statistics, rates and an interest score per product."""
    inputs = MartInputs(_read_wide_events(spark, source_dir))
    return publish(Lake.at(spark, lake_root), WIDE_MARTS["product_analytics"], inputs)


def countries(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write audience, activity and device metrics per country."""
    inputs = MartInputs(_read_wide_events(spark, source_dir))
    return publish(Lake.at(spark, lake_root), WIDE_MARTS["geo_analytics"], inputs)


def devices(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write usage metrics per device type and browser."""
    inputs = MartInputs(_read_wide_events(spark, source_dir))
    return publish(Lake.at(spark, lake_root), WIDE_MARTS["device_analytics"], inputs)


def daily_sessions(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write session conversion, cart abandonment and bot rates per day, country and device."""
    events_df = _read_wide_events(spark, source_dir)
    inputs = MartInputs(events_df, wide_sessions(events_df))
    return publish(Lake.at(spark, lake_root), WIDE_MARTS["session_analytics"], inputs)


def funnel(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write the daily conversion funnel from visit to purchase."""
    inputs = MartInputs(_read_wide_events(spark, source_dir))
    return publish(Lake.at(spark, lake_root), WIDE_MARTS["conversion_funnel"], inputs)


def device_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate the device mart by device type."""
    return audience.device_rollup(
        audience.device_analytics(_read_wide_events(spark, source_dir))
    )


def funnel_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise the daily funnel as four average conversion rates."""
    return conversion.funnel_overview(
        conversion.conversion_funnel(_read_wide_events(spark, source_dir))
    )


def top_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top five countries by unique users."""
    return audience.largest_countries(
        audience.geo_analytics(_read_wide_events(spark, source_dir))
    )


def batch_hourly(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write hourly conversion and bot rates for the batch export to both lake roots."""
    inputs = MartInputs(_read_batch_events(spark, source_dir))
    return publish(
        Lake.mirrored_at(spark, lake_root), BATCH_MARTS["hourly_metrics"], inputs
    )


def batch_products(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write the batch export's product funnel with catalog names and prices to both lake roots."""
    catalog_df = read_raw_table(spark, source_dir, "product_catalog")
    inputs = MartInputs(_read_batch_events(spark, source_dir), catalog=catalog_df)
    return publish(
        Lake.mirrored_at(spark, lake_root), BATCH_MARTS["product_analytics"], inputs
    )


def top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top five products in the batch export by popularity score."""
    catalog_df = read_raw_table(spark, source_dir, "product_catalog")
    mart_df = products.batch_product_analytics(
        _read_batch_events(spark, source_dir), catalog_df
    )
    return products.most_popular(mart_df)


def user_segments(
    spark: SparkSession,
    source_dir: str,
    lake_root: str | None = None,
    as_of: date = YEAR_END,
) -> DataFrame:
    """Write the batch export's RFM segments (exact quartiles, 1 is best) to both lake roots."""
    events_df = _read_batch_events(spark, source_dir)
    profiles_df = read_raw_table(spark, source_dir, "user_profiles")
    inputs = MartInputs(
        events_df,
        batch_sessions(events_df),
        profiles=profiles_df,
        today=as_of,
        best_is_four=False,
    )
    return publish(
        Lake.mirrored_at(spark, lake_root), BATCH_MARTS["user_segments"], inputs
    )


def corrected_user_segments(
    spark: SparkSession, source_dir: str, as_of: date = YEAR_END
) -> DataFrame:
    """Return `user_segments` scored with 4 as best, so Champions are recent, frequent buyers."""
    sessions_df = batch_sessions(_read_batch_events(spark, source_dir))
    profiles_df = read_raw_table(spark, source_dir, "user_profiles")
    segments_df = rfm.batch_user_segments(sessions_df, as_of, profiles_df)
    score_columns = (
        "recency_days",
        "frequency",
        "monetary",
        "r_score",
        "f_score",
        "m_score",
        "segment",
    )
    return segments_df.select("user_id", *score_columns, "country", "membership_level")


def segment_distribution(
    spark: SparkSession, source_dir: str, as_of: date = YEAR_END, today: date = TODAY
) -> DataFrame:
    """Return the size and share of each segment in `user_segments` (batch) and `user_rfm` (wide)."""

    def build_batch_distribution() -> DataFrame:
        sessions_df = batch_sessions(_read_batch_events(spark, source_dir))
        shares_df = rfm.segment_shares(
            rfm.batch_user_segments(sessions_df, as_of, best_is_four=False)
        )
        return shares_df.select(lit("batch").alias("scheme"), "*")

    def build_wide_distribution() -> DataFrame:
        rfm_df = rfm.wide_user_rfm(
            wide_users(spark, source_dir), today, best_is_four=False
        )
        return rfm.segment_shares(rfm_df, "rfm_segment").select(
            lit("wide").alias("scheme"), "*"
        )

    batch_df, wide_df = run_concurrently(
        spark,
        lambda build: build(),
        [build_batch_distribution, build_wide_distribution],
    )
    return batch_df.union(wide_df)


def _read_lean_events(spark: SparkSession, source_dir: str, through: str) -> DataFrame:
    return lean_events(read_raw_table(spark, source_dir, "user_events"), through)


def _read_wide_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return wide_events(read_raw_table(spark, source_dir, "user_events"))


def _read_batch_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return batch_events(read_raw_table(spark, source_dir, "session_events"))
