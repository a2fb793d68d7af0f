"""Output tables: plain Parquet folders that jobs overwrite or merge into."""

import json
import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from thermowatch.operators.joins import lookup
from thermowatch.sources.files import Location
from thermowatch.sources.scratch import cached, create_scratch_folder

log = logging.getLogger(__name__)

# Takes the existing rows of the affected partitions and the incoming changes, and returns the rows to store.
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

MAX_NAMED_PARTITIONS = 2000
_MIN_WRITERS_PER_PARTITION = 4


def hash_bucket(key: str, num_buckets: int) -> Column:
    """Hash `key` into one of `num_buckets` buckets, to distribute rows that have no time column to partition by."""
    return F.pmod(F.xxhash64(key), F.lit(num_buckets)).cast("int")


def claim_output_path(spark: SparkSession, path: str) -> str:
    """Mark `path` as job output that later runs may overwrite, and return it.

    An existing path without the marker file was not written by thermowatch and is rejected, so that
    a mistyped output folder cannot destroy data.
    """
    folder, _, name = path.rpartition("/")
    marker = Location(spark, f"{folder}/.{name}.thermowatch")
    if not marker.exists():
        if Location(spark, path).exists():
            raise FileExistsError(
                f"{path} was not written by thermowatch; choose another output folder"
            )
        marker.write("")
    return path


def pin_settings(spark: SparkSession, path: str, settings: Mapping) -> None:
    """Save the settings that stored rows depend on to the file `path`, and raise if they differ on a later call."""
    settings_file = Location(spark, path)
    if not settings_file.exists():
        settings_file.publish(json.dumps(settings))
    if mismatches := [
        f"{name} was {pinned}"
        for name, pinned in json.loads(settings_file.read()).items()
        if pinned != settings[name]
    ]:
        raise ValueError(
            f"by {path}, {' and '.join(mismatches)}; go on like that, or begin anew in another folder"
        )


def _build_writer(
    df: DataFrame, partition: str | None, rebalance: bool = True
) -> DataFrameWriter:
    if partition is None:
        return df.write.mode("overwrite")
    if not rebalance:
        return df.write.mode("overwrite").partitionBy(partition)
    # Rebalancing keeps each partition's file count low and splits a skewed partition across many tasks.
    salted_df = df.withColumn(
        "writer", hash_bucket(df.columns[0], _MIN_WRITERS_PER_PARTITION)
    )
    return (
        salted_df.hint("rebalance", partition, "writer")
        .drop("writer")
        .write.mode("overwrite")
        .partitionBy(partition)
    )


def write_table(
    df: DataFrame, output_dir: str | None, name: str, partition: str | None = None
) -> DataFrame:
    """Overwrite the table `name` in `output_dir` and return a DataFrame that reads it back.

    Without `output_dir`, the table is written to a scratch folder that is deleted when the application exits.
    """
    spark = df.sparkSession
    path = claim_output_path(
        spark, f"{output_dir or create_scratch_folder(spark)}/{name}"
    )
    _build_writer(df, partition).option("partitionOverwriteMode", "static").parquet(
        path
    )
    return spark.read.schema(df.schema).parquet(path).select(df.columns)


def write_metrics(
    spark: SparkSession, metrics: Mapping, output_dir: str, name: str
) -> None:
    """Log a run's summary metrics and save them next to its tables as `<name>.json`."""
    metrics_json = json.dumps(metrics)
    log.info("%s: %s", name, metrics_json)
    Location(spark, f"{output_dir}/{name}.json").write(metrics_json)


@dataclass(frozen=True)
class StoredTable:
    """A partitioned Parquet table that one job at a time merges changes into.

    A merge rewrites only the affected partitions. Their new contents are first staged in full
    in `<path>.work`, and a marker is set there while they are copied into the table. A merge that
    finds the marker set finishes that copy first, so a failure at any point loses no data.

    The copy shuffles the rows to keep each partition's file count low. If merges affect only a few
    large partitions, `rebalance` can be disabled.
    """

    spark: SparkSession
    path: str
    schema: str
    partition: str
    rebalance: bool = True

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet."""
        if not Location(self.spark, self.path).exists():
            return self.spark.createDataFrame([], self.schema).limit(0)
        return (
            self.spark.read.schema(self.schema).parquet(self.path).select(self.columns)
        )

    def seed(self, df: DataFrame) -> None:
        """Write the table's initial contents, unless it has already been seeded or merged into."""
        if not self._note("copying").exists():
            _build_writer(df, self.partition).parquet(
                claim_output_path(self.spark, self.path)
            )
            self._note("copying").write("")

    def append(self, df: DataFrame) -> None:
        """Append rows as new files, leaving existing files unchanged."""
        _build_writer(df.select(self.columns), self.partition).mode("append").parquet(
            claim_output_path(self.spark, self.path)
        )

    def touched(self, df: DataFrame, changes: DataFrame) -> DataFrame:
        """Filter `df` to the partitions affected by `changes`.

        An IN filter enables partition pruning. Incorrect clocks can affect any number of partitions,
        so above `MAX_NAMED_PARTITIONS` this falls back to a join.
        """
        partition_col = F.col(self.partition).cast("string")
        partition_values = [
            value
            for (value,) in changes.select(partition_col)
            .distinct()
            .take(MAX_NAMED_PARTITIONS + 1)
        ]
        if len(partition_values) <= MAX_NAMED_PARTITIONS:
            return df.filter(partition_col.isin(partition_values))
        affected_partitions = changes.select(
            self.partition, F.lit(True).alias("touched")
        ).distinct()
        return (
            lookup(df, affected_partitions, self.partition)
            .filter("touched")
            .select(df.columns)
        )

    def merge(
        self, changes: DataFrame, merge_fn: MergeFunction, batch: int | None = None
    ) -> None:
        """Overwrite the partitions affected by `changes` with the result of `merge_fn`.

        Pass the stream's `batch` ID to make the merge idempotent.
        """
        last_batch_id = self.recover()
        if batch is not None and batch <= last_batch_id:
            return
        with cached(changes):
            merged_df = merge_fn(self.touched(self.read(), changes), changes)
            merged_df.select(self.columns).write.mode("overwrite").parquet(self._staged)
        self._note("copying").write(str(last_batch_id if batch is None else batch))
        self.recover()

    def recover(self) -> int:
        """Prepare the table for writing by finishing any pending copy from staging, and return `last_batch`."""
        claim_output_path(self.spark, self.path)
        if pending_batch_id := self._note("copying").read():
            staged_df = self.spark.read.schema(self.schema).parquet(self._staged)
            writer = _build_writer(staged_df, self.partition, self.rebalance)
            writer.option("partitionOverwriteMode", "dynamic").parquet(self.path)
            self._note("merged").write(pending_batch_id)
            self._note("copying").write("")
        return self.last_batch()

    def last_batch(self) -> int:
        """Return the ID of the last merged batch, or -1 if there is none."""
        return int(self._note("merged").read() or -1)

    @property
    def _staged(self) -> str:
        return f"{self.path}.work/staged"

    def _note(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}.work/{name}")
