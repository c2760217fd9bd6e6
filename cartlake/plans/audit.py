"""Row count audits of stored datasets. A missing dataset reports 0 rows instead of failing."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull

from cartlake.functions.measures import aggregate_measures, total
from cartlake.schemas import DOUBLE, LONG, TEXT, record
from cartlake.sources.lake import Lake
from cartlake.sources.table import Table

# Maps (layer, dataset) to a SQL expression for the events per row, or None if not applicable.
DatasetSpecs = Mapping[tuple[str, str], str | None]

_SILVER_DATASETS: DatasetSpecs = {
    ("silver", "events"): "1",
    ("silver", "sessions"): "total_events",
}
LEAN_DATASETS: DatasetSpecs = {
    **_SILVER_DATASETS,
    ("gold", "hourly_metrics"): "total_events",
    ("gold", "user_activity"): "events",
    ("gold", "product_analytics"): "interactions",
    ("gold", "session_analytics"): "round(sessions * avg_events_per_session)",
}
WIDE_DATASETS: DatasetSpecs = {
    **_SILVER_DATASETS,
    ("gold", "hourly_metrics"): "total_events",
    ("gold", "user_activity"): "total_events",
    ("gold", "product_analytics"): "total_interactions",
    ("gold", "session_analytics"): None,
    ("gold", "geo_analytics"): "total_events",
    ("gold", "device_analytics"): "total_events",
    ("gold", "conversion_funnel"): None,
}
BATCH_DATASETS: DatasetSpecs = {
    ("bronze", "events"): "1",
    ("bronze", "products"): None,
    ("bronze", "users"): None,
    **_SILVER_DATASETS,
    ("gold", "hourly_metrics"): "total_events",
    ("gold", "product_analytics"): "total_interactions",
    ("gold", "user_segments"): "total_events",
}
BRONZE_EVENT_DATASETS: DatasetSpecs = {("bronze", "events"): "1"}
BRONZE_ORDER_DATASETS: DatasetSpecs = {("bronze", "orders"): None}

# An additional audit measure: maps each dataset to a SQL aggregate expression.
MeasureExprs = Mapping[str, str]

LEAN_USER_COUNT_EXPRS: MeasureExprs = {
    **dict.fromkeys(
        ("events", "orders", "sessions", "user_activity"), "count(DISTINCT user_id)"
    ),
    **dict.fromkeys(("hourly_metrics", "product_analytics"), "sum(unique_users)"),
}
WIDE_PURCHASE_COUNT_EXPRS: MeasureExprs = {
    **{dataset: "sum(purchases)" for _, dataset in WIDE_DATASETS},
    **dict.fromkeys(("hourly_metrics", "user_activity"), "sum(purchase_events)"),
    "events": "count_if(action = 'purchase')",
    "session_analytics": "sum(total_purchases)",
}
WIDE_SESSION_COUNT_EXPRS: MeasureExprs = {
    **{dataset: "sum(total_sessions)" for _, dataset in WIDE_DATASETS},
    **dict.fromkeys(("events", "sessions"), "count(DISTINCT session_id)"),
    **dict.fromkeys(("hourly_metrics", "product_analytics"), "sum(unique_sessions)"),
    "conversion_funnel": "sum(sessions)",
}
_COUNT_COLUMN_NAMES = (
    "events total_events interactions total_interactions unique_users sessions total_sessions"
    " unique_sessions purchases total_purchases purchase_events"
)
_AUDIT_INPUT_SCHEMA = record(
    **dict.fromkeys(_COUNT_COLUMN_NAMES.split(), LONG),
    **dict.fromkeys(("user_id", "session_id", "action"), TEXT),
    avg_events_per_session=DOUBLE,
)


def audit(
    lake: Lake,
    datasets: DatasetSpecs,
    root: str | None = None,
    **measures: MeasureExprs,
) -> DataFrame:
    """Return `layer`, `dataset`, `row_count` and `event_count` for each dataset under a lake root.

    Each additional measure adds a column, which is null for datasets it has no expression for.
    """

    def audit_dataset(
        layer: str, dataset: str, events_per_row: str | None
    ) -> DataFrame:
        df = Table(lake.spark, f"{root or lake.root}/{layer}/{dataset}").read(
            _AUDIT_INPUT_SCHEMA
        )
        agg_exprs = {
            "event_count": (
                total(F.expr(events_per_row)) if events_per_row else lit(None)
            )
        }
        for name, measure in measures.items():
            has_expr = dataset in measure
            agg_exprs[name] = (
                zeroifnull(F.expr(measure[dataset])) if has_expr else lit(None)
            )
        return aggregate_measures(
            df,
            [],
            layer=lit(layer),
            dataset=lit(dataset),
            row_count=count("*"),
            **{name: expr.cast("long") for name, expr in agg_exprs.items()},
        )

    return reduce(
        DataFrame.union, (audit_dataset(*key, expr) for key, expr in datasets.items())
    )


def materialise_audit(audit_df: DataFrame) -> DataFrame:
    """Eagerly collect the small audit result so that later table writes cannot change it."""
    return audit_df.sparkSession.createDataFrame(audit_df.toArrow())
