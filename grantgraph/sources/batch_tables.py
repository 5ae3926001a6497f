"""Parquet tables written in numbered batches with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from grantgraph.sources.folders import VersionedOutput


@dataclass(frozen=True)
class AppendOnlyTable:
    """An append-only table with idempotent writes. Replaying a batch, such as after a stream restart, is a no-op."""

    spark: SparkSession
    root: str
    schema: StructType | str

    def add(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write ``df`` unless the batch is already committed, and return the stored batch."""
        path = self._batches.finished([batch_id]).get(batch_id)
        if path is None:
            with self._batches.publish(batch_id) as path:
                df.write.parquet(path)
        return self._scan([path])

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those with an ID below ``before``."""
        batches = self._batches.finished()
        return self._scan(
            [
                path
                for batch_id, path in batches.items()
                if before is None or batch_id < before
            ]
        )

    def batch_numbers(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return list(self._batches.finished())

    @property
    def _batches(self) -> VersionedOutput:
        return VersionedOutput(self.spark, f"{self.root}/batches")

    def _scan(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*paths)


@dataclass(frozen=True)
class UpsertTable(AppendOnlyTable):
    """A keyed, merge-on-read table whose upsert cost scales with batch size rather than table size.

    ``merge`` reduces rows to one per key and must be associative and commutative, like sums and
    ``max_by``. Reads merge the latest snapshot with subsequent batches, and every ``compact_every``
    batches that result is compacted into a new snapshot. Batch IDs must be increasing.
    """

    merge: Callable[[DataFrame], DataFrame]
    compact_every: int = 32

    def add(self, df: DataFrame, batch_id: int) -> DataFrame:
        return self.add_merged(self.merge(df), batch_id)

    def add_merged(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Add a batch that already has one row per key, avoiding the shuffle in ``add``."""
        batch_df = super().add(df, batch_id)
        if len(self._live_folders(batch_id + 1)) > self.compact_every:
            with self._snapshots.publish(batch_id) as path:
                self.read(batch_id + 1).write.parquet(path)
        return batch_df

    def read(self, before: int | None = None) -> DataFrame:
        paths = self._live_folders(before)
        return self.merge(self._scan(paths)) if len(paths) > 1 else self._scan(paths)

    @property
    def _snapshots(self) -> VersionedOutput:
        return VersionedOutput(self.spark, f"{self.root}/snapshots")

    def _live_folders(self, before: int | None) -> list[str]:
        snapshots = {
            n: path
            for n, path in self._snapshots.finished().items()
            if before is None or n < before
        }
        if not snapshots:
            return [
                path
                for n, path in self._batches.finished().items()
                if before is None or n < before
            ]
        latest = max(snapshots)
        # Streaming batch IDs are contiguous, so a stream never has to open the batches that precede the snapshot.
        is_recent = before is not None and before - latest <= 2 * self.compact_every
        batches = self._batches.finished(
            range(latest + 1, before) if is_recent else None
        )
        return [
            snapshots[latest],
            *(
                p
                for n, p in batches.items()
                if latest < n and (before is None or n < before)
            ),
        ]
