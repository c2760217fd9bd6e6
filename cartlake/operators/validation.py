"""Validation rules that raw events must pass before they are loaded into Silver."""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnull, lit, when

from cartlake.functions.times import with_parsed_timestamp

# Maps each required field to its rejection reason when null, in validation order.
MISSING_FIELD_REASONS = {
    "event_id": "missing_event_id",
    "user_id": "missing_user_id",
    "event_timestamp": "missing_timestamp",
    "action": "missing_action",
    "session_id": "missing_session_id",
}


def with_event_time(raw_df: DataFrame) -> DataFrame:
    """Add `event_time`, parsed from `event_timestamp`, or null if parsing fails."""
    return with_parsed_timestamp(raw_df, "event_timestamp", "event_time")


@dataclass(frozen=True)
class ValidationRules:
    """Checks for required fields, a parseable timestamp and an optional year range.

    Empty strings do not count as missing. The column expressions require the `event_time` column
    added by `with_event_time`.
    """

    required: tuple[str, ...] = tuple(MISSING_FIELD_REASONS)
    first_year: int | None = None
    last_year: int | None = None

    def passes(self) -> Column:
        """Return a boolean column that is true for valid rows and is never null."""
        return ~reduce(or_, self._problems().values())

    def reason(self) -> Column:
        """Return the rejection reason of the first failed check, or null for valid rows."""
        return coalesce(
            *(when(condition, name) for name, condition in self._problems().items())
        )

    def accepted(self, raw_df: DataFrame) -> DataFrame:
        """Return the valid rows with `event_time` added."""
        return with_event_time(raw_df).filter(self.passes())

    def rejected(self, raw_df: DataFrame) -> DataFrame:
        """Return the invalid rows with their original columns and a `reason` column."""
        invalid_df = with_event_time(raw_df).filter(~self.passes())
        return invalid_df.withColumn("reason", self.reason()).drop("event_time")

    def _problems(self) -> dict[str, Column]:
        year = F.year("event_time")
        too_early = lit(False) if self.first_year is None else year < self.first_year
        too_late = lit(False) if self.last_year is None else year > self.last_year
        return {
            **{MISSING_FIELD_REASONS[name]: isnull(name) for name in self.required},
            "unreadable_timestamp": isnull("event_time"),
            "implausible_year": too_early | too_late,
        }


LEAN_VALIDATION = ValidationRules()
WIDE_VALIDATION = ValidationRules(first_year=2020, last_year=2030)
BATCH_VALIDATION = ValidationRules(
    required=("user_id", "event_timestamp", "action", "session_id"), first_year=2020
)
