"""High-water mark for incremental Bronze-to-Silver loads."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession

from cartlake.sources import files


@dataclass(frozen=True)
class Progress:
    """The last processed date, stored as `yyyy-MM-dd`. A missing or blank file means no progress."""

    spark: SparkSession
    path: str

    def read(self) -> date | None:
        """Return the stored date. A corrupt file raises rather than silently forcing a full reload."""
        line = files.read_line(self.spark, self.path)
        return date.fromisoformat(line) if line else None

    def save(self, last_processed_date: date) -> None:
        """Record that all dates up to and including this one have been loaded."""
        files.write_line(self.spark, self.path, last_processed_date.isoformat())

    def reset(self) -> bool:
        """Clear the file and return whether it held any progress."""
        had_progress = bool(files.read_line(self.spark, self.path))
        if had_progress:
            files.write_line(self.spark, self.path, "")
        return had_progress
