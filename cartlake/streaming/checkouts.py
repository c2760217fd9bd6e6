"""Match streaming checkouts to subsequent orders to detect abandoned checkouts."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, to_date

from cartlake.functions.text import lower_label
from cartlake.functions.times import epoch_day
from cartlake.operators.decoding import decode_events, decode_orders
from cartlake.operators.timeline import as_of_join
from cartlake.sources.local import create_empty_df
from cartlake.sources.table import Table, filter_by_keys
from cartlake.sources.workspace import snapshots
from cartlake.streaming.realtime import TRIGGER_SECONDS
from cartlake.streaming.sinks import OutputTable
from cartlake.streaming.supervisor import Streams

CHECKOUT_TIMEOUT = timedelta(minutes=30)
OUTCOME_KEY = ("checkout_date", "event_id", "session_id", "checkout_time")


def checkout_signals(
    event_messages_df: DataFrame, order_messages_df: DataFrame
) -> DataFrame:
    """Union checkout starts and orders as `is_order`, `id`, `session_id` and `time`.

    Drops rows with nulls and adds `signal_date`.
    """
    checkout_starts_df = (
        decode_events(event_messages_df, "event_id", "session_id", "action")
        .filter(lower_label("action") == "checkout_start")
        .select(lit(False), "event_id", "session_id", "event_timestamp")
    )
    orders_df = decode_orders(order_messages_df, "order_id", "session_id").select(
        lit(True), "order_id", "session_id", "order_timestamp"
    )
    signals_df = (
        checkout_starts_df.union(orders_df)
        .toDF("is_order", "id", "session_id", "time")
        .dropna()
    )
    return signals_df.withColumn("signal_date", to_date("time"))


def checkout_outcomes(
    signals_df: DataFrame, timeout: timedelta = CHECKOUT_TIMEOUT
) -> DataFrame:
    """Match each distinct checkout to its session's first order within `timeout`, if any."""

    def select_signals(is_order: bool, *column_names: str) -> DataFrame:
        df = signals_df.filter(col("is_order") == is_order).select(
            "id", "session_id", "time"
        )
        return df.distinct().toDF(*column_names)

    matched_df = as_of_join(
        select_signals(False, "event_id", "session_id", "checkout_time"),
        select_signals(True, "order_id", "session_id", "order_time"),
        key="session_id",
        probe_time="checkout_time",
        candidate_time="order_time",
        within=timeout,
        forward=True,
    )
    return matched_df.withColumns(
        {"abandoned": isnull("order_id"), "checkout_date": to_date("checkout_time")}
    )


@dataclass(frozen=True)
class CheckoutMatcher:
    """A `foreachBatch` handler that logs signals and recomputes the affected checkout outcomes.

    A stream-stream join would have to drop late messages in order to emit abandoned checkouts.
    Here a late order simply updates the stored outcome. A replayed batch only appends duplicates
    to the signal log, which do not affect any outcome.
    """

    signals: Table
    outcomes: Table
    patience: timedelta = CHECKOUT_TIMEOUT

    def __call__(self, batch: DataFrame, _: int) -> None:
        with snapshots(self.signals.spark) as snapshot:
            new_signals_df = snapshot(batch.distinct())
            batch_days = {
                day
                for (day,) in new_signals_df.select(epoch_day("signal_date"))
                .distinct()
                .collect()
            }
            if not batch_days:
                return
            self.signals.append(new_signals_df)

            day_offsets = range(self.patience.days + 2)
            checkout_days = {
                day - offset for day in batch_days for offset in day_offsets
            }
            order_days = {
                day + offset for day in checkout_days for offset in day_offsets
            }
            all_signals_df = self.signals.read(new_signals_df.schema)
            signals_in_range_df = all_signals_df.filter(
                epoch_day("signal_date").isin(order_days)
            )
            session_ids_df = new_signals_df.select("session_id").distinct()
            session_signals_df = filter_by_keys(
                signals_in_range_df, session_ids_df, ["session_id"], "left_semi"
            )
            outcomes_df = checkout_outcomes(session_signals_df, self.patience)
            affected_outcomes_df = outcomes_df.filter(
                epoch_day("checkout_date").isin(checkout_days)
            )
            self.outcomes.upsert(affected_outcomes_df, OUTCOME_KEY)


def track_checkouts(
    streams: Streams,
    event_messages_df: DataFrame,
    order_messages_df: DataFrame,
    timeout: timedelta = CHECKOUT_TIMEOUT,
) -> OutputTable:
    """Maintain one outcome row per checkout, marked as abandoned until its order arrives."""
    matcher = CheckoutMatcher(
        streams.lake.silver("checkout_signals", ["signal_date"]),
        streams.lake.gold("checkout_outcomes", ["checkout_date"]),
        timeout,
    )
    signals_df = checkout_signals(event_messages_df, order_messages_df)
    streams.start(
        "checkout_outcomes",
        signals_df.writeStream.foreachBatch(matcher),
        TRIGGER_SECONDS,
    )
    schema = checkout_outcomes(create_empty_df(streams.spark, signals_df.schema)).schema
    return OutputTable(matcher.outcomes, schema, matcher.outcomes.partition_by)
