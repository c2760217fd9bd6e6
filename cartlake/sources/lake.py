"""Data lake layout: table locations and partitioning."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from cartlake.functions.times import DAY_PARTITION_COLUMNS, MONTH_PARTITION_COLUMNS
from cartlake.session import configure_session
from cartlake.sources.progress import Progress
from cartlake.sources.table import Table
from cartlake.sources.workspace import new_scratch_path


class Lake:
    """Bronze, Silver and Gold tables under a root such as `s3a://shop/lake`.

    Silver and Gold are replicated to any mirror roots. Bronze and job state are stored only
    under the primary root.
    """

    def __init__(self, spark: SparkSession, root: str, *mirror_roots: str) -> None:
        self.spark = configure_session(spark)
        self.roots = tuple(path.rstrip("/") for path in (root, *mirror_roots))
        self.root = self.roots[0]

        self.bronze_events = self.bronze("events", DAY_PARTITION_COLUMNS)
        self.bronze_orders = self.bronze("orders", MONTH_PARTITION_COLUMNS)
        self.bronze_products = self.bronze("products")
        self.bronze_users = self.bronze("users")
        self.silver_events = self.silver("events", DAY_PARTITION_COLUMNS)
        self.silver_sessions = self.silver("sessions", MONTH_PARTITION_COLUMNS)

        self.json_archive = f"{self.root}/bronze/json_archive"
        self.state = f"{self.root}/state"
        self.checkpoints = f"{self.state}/checkpoints"
        self.segments = f"{self.state}/segments"
        self.progress = Progress(spark, f"{self.state}/last_processed_date.txt")

    @classmethod
    def at(cls, spark: SparkSession, root: str | None = None) -> "Lake":
        """Return the lake at `root`, or a new one in the cluster's shared scratch directory."""
        return cls(spark, root or new_scratch_path(spark, "lake"))

    @classmethod
    def mirrored_at(cls, spark: SparkSession, root: str | None = None) -> "Lake":
        """Like `at`, but use the `primary` and `secondary` subdirectories as mirrored roots."""
        root = root or new_scratch_path(spark, "lake")
        return cls(spark, f"{root}/primary", f"{root}/secondary")

    def bronze(self, name: str, partition_by: Sequence[str] = ()) -> Table:
        """Return a Bronze table of raw data."""
        return Table(self.spark, f"{self.root}/bronze/{name}", tuple(partition_by))

    def silver(self, name: str, partition_by: Sequence[str] = ()) -> Table:
        """Return a Silver table of cleaned data."""
        return self._mirrored(f"silver/{name}", partition_by)

    def gold(self, name: str, partition_by: Sequence[str] = ()) -> Table:
        """Return a Gold data mart table."""
        return self._mirrored(f"gold/{name}", partition_by)

    def quarantine(self, name: str) -> Table:
        """Return a quarantine table for rejected records."""
        return Table(self.spark, f"{self.root}/quarantine/{name}")

    def export_path(self, name: str) -> str:
        """Return the path for files exchanged with external systems."""
        return f"{self.root}/exports/{name}"

    def model_path(self, name: str) -> str:
        """Return the path where a trained model is saved."""
        return f"{self.root}/models/{name}"

    def _mirrored(self, relative_path: str, partition_by: Sequence[str]) -> Table:
        primary_path, *mirror_paths = (f"{root}/{relative_path}" for root in self.roots)
        return Table(self.spark, primary_path, tuple(partition_by), tuple(mirror_paths))
