"""A merge-on-read table for streaming upserts by key."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermowatch.sources.files import Location
from thermowatch.sources.scratch import cached
from thermowatch.sources.stored import MergeFunction, StoredTable

BATCHES_PER_MERGE = 30


@dataclass(frozen=True)
class LiveTable:
    """A base table whose recent upserts are stored as separate deltas and periodically compacted.

    Late data and clock skew make every micro-batch affect hours of history, and rewriting all of it for
    a minute's changes would fall behind the stream. Each batch therefore writes only its changed rows, and
    `read` merges them with the base table. `keys` must include the partition column.
    """

    table: StoredTable
    keys: Sequence[str]

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        last_merged = self.table.last_batch()
        return self._overlaid(
            self.table.read(),
            self._recent(last_merged, last_merged + BATCHES_PER_MERGE),
        )

    def before(self, batch: int) -> DataFrame:
        """Return the table snapshot preceding `batch`, even when the batch is replayed after a restart."""
        delta_df = self._recent(self._make_room(batch), batch - 1)
        return self._overlaid(self.table.read(), delta_df)

    def upsert(self, updates_df: DataFrame, batch: int) -> None:
        """Upsert `updates_df`, which must have one row per key. Idempotent for a given batch ID."""
        if batch <= self._make_room(batch):
            # A streaming aggregation commits its state only when its batch is consumed.
            updates_df.write.format("noop").mode("append").save()
            return
        delta_df = updates_df.select(
            *self.table.columns, F.lit(batch).cast("long").alias("batch")
        )
        delta_df.write.mode("overwrite").parquet(self._folder(batch))
        self._last_written.write(str(batch))

    def update(
        self, changes_df: DataFrame, merge_fn: MergeFunction, batch: int
    ) -> None:
        """Apply `merge_fn` to the affected partitions' pre-batch snapshot and the changes, then upsert the result."""
        with cached(changes_df):
            self.upsert(
                merge_fn(
                    self.table.touched(self.before(batch), changes_df), changes_df
                ),
                batch,
            )

    def settle(self) -> None:
        """Compact all completed batches so the base table contains every row. Call after the stream has stopped."""
        last_merged = self.table.recover()
        last_written = int(self._last_written.read() or -1)
        if last_written > last_merged:
            self.table.merge(
                self._recent(last_merged, last_written), self._overlaid, last_written
            )

    @property
    def _last_written(self) -> Location:
        return Location(self.table.spark, f"{self.table.path}.work/written")

    def _make_room(self, batch: int) -> int:
        """Compact earlier batches if all delta directories are in use, and return the last merged batch ID."""
        last_merged = self.table.recover()
        if batch - last_merged > BATCHES_PER_MERGE:
            self.table.merge(
                self._recent(last_merged, batch - 1), self._overlaid, batch - 1
            )
            return batch - 1
        return last_merged

    def _folder(self, batch: int) -> str:
        """Return the batch's delta directory. Directories are assigned round-robin and compacted before reuse."""
        return f"{self.table.path}.work/recent/{batch % BATCHES_PER_MERGE}"

    def _recent(self, last_merged: int, until: int) -> DataFrame:
        """Return the latest row per key from the batches after `last_merged`, up to and including `until`."""
        spark = self.table.spark
        delta_paths = map(
            self._folder,
            range(last_merged + 1, min(until, last_merged + BATCHES_PER_MERGE) + 1),
        )
        existing_paths = [
            path for path in delta_paths if Location(spark, path).exists()
        ]
        if not existing_paths:
            return self.table.read().limit(0)
        delta_df = (
            spark.read.schema(f"{self.table.schema}, batch bigint")
            .parquet(*existing_paths)
            .filter(F.col("batch") > last_merged)
        )
        if len(existing_paths) == 1:
            return delta_df.select(self.table.columns)
        recency_rank = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(F.desc("batch"))
        )
        return (
            delta_df.withColumn("age", recency_rank)
            .filter(F.col("age") == 1)
            .select(self.table.columns)
        )

    def _overlaid(self, base_df: DataFrame, delta_df: DataFrame) -> DataFrame:
        return delta_df.unionByName(
            base_df.join(delta_df, list(self.keys), "left_anti")
        )
