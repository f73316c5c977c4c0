"""Text sinks for the monitoring system."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterline.functions.exposition import sample_line
from musterline.sources.files import Location


class Publisher:
    """Publishes document versions as numbered directories under `path`; the highest is current.

    Each version is staged and renamed into place only once complete. The document is its part files
    concatenated in name order. A publisher retains the last `keep` of the versions it wrote itself.
    """

    def __init__(self, spark: SparkSession, path: str, keep: int = 10):
        self._root = Location(spark, path)
        self._keep = keep
        self._made: list[Location] = []

    def latest(self) -> str | None:
        """Return the path of the current version, or None if nothing has been published."""
        version = self._root.last_number()
        return self._edition(version).uri if version else None

    def publish(
        self, document_df: DataFrame, order_by: Sequence[str] = ("line_no",)
    ) -> str:
        """Write the `line` column, sorted by `order_by`, as a new version and return its path."""
        lines_df = document_df.orderBy(*order_by).select("line")
        return self.publish_with(lambda path: lines_df.write.text(path, lineSep="\n"))

    def publish_with(self, write_fn: Callable[[str], None]) -> str:
        """Call `write_fn` on a staging path, publish it as a new version and return its path."""
        staging_dir = self._root / f"_draft-{uuid.uuid4().hex}"
        write_fn(staging_dir.uri)
        version_dir = self._edition(self._root.last_number() + 1)
        staging_dir.rename(version_dir)
        self._made.append(version_dir)
        while len(self._made) > self._keep:
            self._made.pop(0).remove()
        return version_dir.uri

    def _edition(self, version: int) -> Location:
        return self._root / f"{version:010d}"


def write_backfill(runs_df: DataFrame, path: str) -> None:
    """Write `build_backfill_lines` output to a new directory at `path`, partitioned by UTC day.

    Each series is written to a single file per day in timestamp order, as importers require. The
    text is much larger than the sample runs it expands from, so it is rendered only after sorting.
    """
    (
        runs_df.repartitionByRange("day", "series")
        .sortWithinPartitions("day", "series", F.col("times")[0])
        .select("day", F.array_join(F.transform("times", sample_line), "\n"))
        .write.partitionBy("day")
        .text(Location(runs_df.sparkSession, path).uri, lineSep="\n")
    )
