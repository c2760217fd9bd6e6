"""Data quality and reconciliation checks across the layers, tracked events and order data."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    datediff,
    exists,
    explode,
    explode_outer,
    isnotnull,
    isnull,
    length,
    lit,
    map_from_arrays,
    size,
    to_date,
    try_subtract,
    unix_seconds,
    when,
)

from cartlake.functions.measures import (
    fingerprint,
    alias_columns,
    aggregate_measures,
    total,
)
from cartlake.operators.sessions import SESSION_KEY
from cartlake.operators.validation import LEAN_VALIDATION, with_event_time

SECONDS_PER_HOUR = 3600
TOTAL_TOLERANCE = 0.005


def layer_reconciliation(
    bronze: DataFrame, silver: DataFrame, hourly: DataFrame
) -> DataFrame:
    """Reconcile daily row counts across the lean Bronze, Silver and Gold tables.

    Rejected and duplicate counts are derived from Bronze alone, so the layers reconcile exactly when
    `bronze_rows = rejected_rows + duplicate_rows + silver_rows` and `gold_events = silver_rows`.
    """
    dated_bronze = with_event_time(bronze).withColumn(
        "event_date", to_date("event_time")
    )
    is_valid = LEAN_VALIDATION.passes()
    deduplicated = aggregate_measures(
        dated_bronze.filter(is_valid), ["event_id"], event_date=F.max("event_date")
    )
    daily_counts = _sum_measures_by_key(
        ["event_date"],
        (dated_bronze, {"bronze_rows": lit(1), "valid_rows": is_valid.cast("int")}),
        (deduplicated, {"winners": lit(1)}),
        (silver, {"silver_rows": lit(1)}),
        (hourly, {"gold_events": col("total_events")}),
    )
    return daily_counts.select(
        "event_date",
        "bronze_rows",
        (col("bronze_rows") - col("valid_rows")).alias("rejected_rows"),
        (col("valid_rows") - col("winners")).alias("duplicate_rows"),
        "silver_rows",
        "gold_events",
    )


def late_arrivals(raw_events: DataFrame) -> DataFrame:
    """Report daily first-ingestion delays and how many events a nightly load by date would miss."""
    events = aggregate_measures(
        LEAN_VALIDATION.accepted(raw_events),
        ["event_id"],
        happened=F.max("event_time"),
        arrived=F.min("ingestion_timestamp"),
    )
    delay_seconds = unix_seconds("arrived") - unix_seconds("happened")
    days_late = datediff("arrived", "happened")
    return aggregate_measures(
        events,
        [to_date("happened").alias("event_date")],
        events=count("*"),
        late_over_hour=count_if(delay_seconds > SECONDS_PER_HOUR),
        missed_by_nightly_load=count_if(days_late > 0),
        future_dated=count_if(days_late < 0),
        max_delay_sec=F.max(delay_seconds),
    )


def find_order_inconsistencies(
    orders: DataFrame, catalog: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return one row per current order and failed check on its header, line items or dimensions."""
    items = col("items")
    has_lines = coalesce(size(items) > 0, lit(False))
    has_invalid_line = exists(
        items,
        lambda item: item["price"].isNull() | (coalesce(item["quantity"], lit(0)) < 1),
    )
    # Precision 27 leaves room for any quantity, so price * quantity is never rounded.
    decimal_type = "decimal(27, 12)"
    total_diff = aggregate(
        items,
        col("total_amount").try_cast(decimal_type),
        lambda acc, item: try_subtract(
            acc, item["price"].try_cast(decimal_type) * item["quantity"]
        ).try_cast(decimal_type),
    )
    exceeds_tolerance = coalesce(
        F.abs(total_diff) > TOTAL_TOLERANCE, isnotnull("total_amount")
    )
    order_problems = _matching_condition_names(
        no_lines=~has_lines,
        missing_amount=isnull("net_amount"),
        bad_discount=~col("discount_applied").between(0, 1),
        unknown_user=isnull("known_user"),
        count_mismatch=has_lines & ~col("items_count").eqNullSafe(size(items)),
        bad_line=has_invalid_line,
        total_mismatch=has_lines & ~has_invalid_line & exceeds_tolerance,
    )
    users = profiles.select("user_id", lit(True).alias("known_user"))
    products = catalog.select("product_id", lit(True).alias("known_product"))
    order_lines = (
        orders.join(users, "user_id", "left")
        .withColumns({"problems": order_problems, "has_lines": has_lines})
        .withColumn("product_id", explode_outer(array_distinct("items.product_id")))
        .join(products, "product_id", "left")
    )
    line_problems = _matching_condition_names(
        unknown_product=col("has_lines") & isnull("known_product")
    )
    problem = explode(concat("problems", line_problems))
    return order_lines.select("order_id", problem.alias("problem")).distinct()


def reconcile_purchases_with_orders(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Compare the counts of tracked purchase events and exported orders for each session."""
    purchase_count = col("purchase_events")
    order_count = col("order_count")
    sessions = _sum_measures_by_key(
        SESSION_KEY,
        (events.filter(col("action") == "purchase"), {"purchase_events": lit(1)}),
        (
            orders.select("order_id", *SESSION_KEY).dropna().distinct(),
            {"order_count": lit(1)},
        ),
    )
    outcome = (
        when(purchase_count == order_count, "matched")
        .when(order_count == 0, "order_missing")
        .when(purchase_count == 0, "purchase_missing")
        .otherwise("count_differs")
    )
    return sessions.withColumn("outcome", outcome)


def compare_copies(original: DataFrame, copies: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each named copy of the raw events and count the rows that differ from the original.

    `changed_rows` counts missing and extra rows, including duplicates. Each table is scanned once,
    and rows are matched by fingerprint to avoid shuffling their string columns.
    """
    profile_columns = {
        "fingerprint": fingerprint(original.columns),
        "null_user": isnull("user_id").cast("int"),
        "empty_user": col("user_id").eqNullSafe("").cast("int"),
        "name_length": length("product_name"),
        "price": col("price"),
    }
    tables = {"original": original, **{f"in_{name}": df for name, df in copies.items()}}
    row_counts = _sum_measures_by_key(
        list(profile_columns),
        *(
            (df.select(*alias_columns(profile_columns)), {name: lit(1)})
            for name, df in tables.items()
        ),
    )
    counts_by_copy = map_from_arrays(lit(list(copies)), array(*list(tables)[1:]))
    # Add an all-null row so every copy appears in the result even when all inputs are empty.
    row_counts = row_counts.unionByName(
        original.sparkSession.range(1).select(), allowMissingColumns=True
    )
    occurrences = col("found")
    return aggregate_measures(
        row_counts.select("*", explode(counts_by_copy).alias("copy", "found")),
        ["copy"],
        row_count=total(occurrences),
        null_user_ids=total(occurrences * col("null_user")),
        empty_user_ids=total(occurrences * col("empty_user")),
        name_characters=total(occurrences * col("name_length")),
        price_sum=F.sum(when(occurrences > 0, occurrences * col("price"))),
        changed_rows=total(F.abs(occurrences - col("original"))),
    )


def _sum_measures_by_key(
    key: Sequence[str], *inputs: tuple[DataFrame, Mapping[str, Column]]
) -> DataFrame:
    """Sum each input's measures by key in a single shuffle, filling missing values with 0."""
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        (df.select(*key, *alias_columns(measures)) for df, measures in inputs),
    )
    return aggregate_measures(
        unioned,
        key,
        **{name: total(name) for _, measures in inputs for name in measures},
    )


def _matching_condition_names(**conditions: Column) -> Column:
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )
