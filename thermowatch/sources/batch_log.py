"""An append-only log of a stream's micro-batches, stored in a folder, with small-file compaction.

    part-<day>-<batch>-...                    batch files that subscribers read; each is published once, atomically
    _merged/<day>_<batch>/utc_day=<day>/...   compacted files for the days before the first <day>, up to <batch>

Subscribers ignore names that start with an underscore, so compaction exposes no new files to them. A batch or a
compaction is committed by a single rename, like the stream's own checkpoint. A log has a single writer, and is
compacted by one job at a time.
"""

import json
import math
import re
import time
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from thermowatch.functions.clock import HOUR, utc_day
from thermowatch.sources.files import Location, JsonStateStore

ROWS_PER_FILE = 1_000_000

_DAY = r"(\d{4}-\d\d-\d\d)"
_BATCH_FILE = rf"^part-{_DAY}-(\d+)-"


def partition_day(epoch_seconds: Column | str) -> Column:
    """Convert epoch seconds to a UTC date, clamped to the range of four-digit years."""
    return F.least(
        F.greatest(utc_day(epoch_seconds), F.lit(str(date.min)).cast("date")),
        F.lit(str(date.max)).cast("date"),
    )


class _CompactionProgress(NamedTuple):
    """Compaction high-water mark: days earlier than `before` are compacted up to and including `batch`."""

    before: str = str(date.min)
    batch: int = -1

    def covers(self, file_name: str) -> bool:
        match = re.match(_BATCH_FILE, file_name)
        return bool(match) and match[1] < self.before and int(match[2]) <= self.batch


@dataclass(frozen=True)
class BatchLog:
    """A batch log stored in the folder `path`.

    Attributes:
        subscriber_seconds: grace period for subscribers to read a day's batches once the next day's have started. The
            first batch after it expires triggers compaction of that day.
        options: options passed to Spark's file readers and writers.
    """

    spark: SparkSession
    path: str
    subscriber_seconds: float = HOUR
    options: Mapping[str, str] = field(default_factory=dict)

    def exists(self) -> bool:
        return (self._folder / "_header").exists()

    def create(
        self, schema: str, writer_id: str, file_format: str = "parquet"
    ) -> "BatchLog":
        """Create or resume the log. Reject a different writer, whose batches would be mistaken for duplicates."""
        header = {"schema": schema, "writer": writer_id, "format": file_format}
        if not self.exists() and not self._folder.names():
            (self._folder / "_header").publish(json.dumps(header))
        if not self.exists() or self.header != header:
            raise FileExistsError(
                f"{self.path} belongs to another job or checkpoint; choose another folder"
            )
        return self

    @cached_property
    def header(self) -> dict[str, str]:
        if not self.exists():
            raise FileNotFoundError(f"{self.path} is no log of a live job")
        return json.loads((self._folder / "_header").read())

    @property
    def columns(self) -> list[str]:
        return self._schema.names

    def append(
        self,
        df: DataFrame,
        batch_id: int,
        epoch_seconds: Column | str,
        own_batch: Column | None = None,
    ) -> None:
        """Append a batch, partitioned by the UTC day of `epoch_seconds`. An empty or duplicate batch adds no files.

        Batches must arrive in ID order. To append several at once, pass each row's batch ID as `own_batch` and the
        last ID as `batch_id`. A retry after an interruption publishes the files that were originally staged.
        """
        state = self._last.read()
        if batch_id <= state.get("batch", -1):
            return
        staging_dir = self._folder / f"_batch-{batch_id}"
        if not staging_dir.exists():
            day = partition_day(epoch_seconds).cast("string")
            row_batch_id = F.lit(batch_id) if own_batch is None else own_batch
            prefix = F.format_string(
                "part-%s-%010d", day, row_batch_id.cast("long")
            ).alias("prefix")
            self._write(
                df.select(*self.columns, prefix).write.partitionBy("prefix"),
                staging_dir,
            )
        if prefixes := self._publish(staging_dir):
            if (earliest_day := re.search(_DAY, prefixes[0])[0]) != state.get("day"):
                state |= {
                    "day": earliest_day,
                    "compact_at": time.time() + self.subscriber_seconds,
                }
            self._last.write(state := state | {"batch": batch_id})
        staging_dir.discard()
        if time.time() >= state.pop("compact_at", math.inf):
            self.compact(date.fromisoformat(state["day"]))
            self._last.write(state)

    def read(self) -> DataFrame:
        """Read every row exactly once, whether compacted or not."""
        return self.located().select(self.columns)

    def located(self) -> DataFrame:
        """Read every row exactly once, with the metadata columns `utc_day`, `file_path` and `compacted`.

        Filtering on these columns prunes files from the scan.
        """
        reader = (
            self.spark.read.schema(self._schema)
            .format(self.header["format"])
            .options(**self.options)
        )
        file_path = F.col("_metadata.file_path")
        file_name = F.col("_metadata.file_name")

        def with_file_metadata(
            df: DataFrame, day: Column, is_compacted: bool
        ) -> DataFrame:
            metadata = (
                day.try_cast("date").alias("utc_day"),
                F.lit(is_compacted).alias("compacted"),
                file_path.alias("file_path"),
            )
            return df.select(*self.columns, *metadata)

        # List batch files before compacted folders, so that a compaction in between causes no missed rows.
        batches_df, (progress, day_folders) = reader.load(self.path), self._merges()
        day, batch_id = (
            F.regexp_extract(file_name, _BATCH_FILE, group) for group in (1, 2)
        )
        uncompacted_df = with_file_metadata(
            batches_df.filter(
                (day >= progress.before) | (batch_id.try_cast("long") > progress.batch)
            ),
            day,
            False,
        )
        if not day_folders:
            return uncompacted_df
        compacted_df = reader.load(
            [versions[-1].path for versions in day_folders.values()]
        )
        return uncompacted_df.union(
            with_file_metadata(
                compacted_df, F.regexp_extract(file_path, f"{_DAY}/[^/]*$", 1), True
            )
        )

    def compact(
        self, cutoff_day: date, rows_per_file: int = ROWS_PER_FILE
    ) -> list[str]:
        """Compact the batches of each day before `cutoff_day` into at most twice the minimum number of files.

        An already compacted day is rewritten only if it has new batches. Superseded files are deleted if this run
        wrote them. Those from other runs are left in place and their paths are returned; no reader needs them.
        """
        if rows_per_file < 1:
            raise ValueError(f"rows_per_file must be positive, not {rows_per_file}")
        progress = self._merges()[0]
        target = _CompactionProgress(
            max(str(cutoff_day), progress.before), self._last.read().get("batch", -1)
        )
        pending_files = [
            name
            for name in self._folder.names()
            if target.covers(name) and not progress.covers(name)
        ]
        if pending_files:
            self._merge(
                sorted({re.search(_DAY, name)[0] for name in pending_files}),
                target,
                rows_per_file,
            )
        progress, day_folders = self._merges()
        superseded = [
            self._folder / name
            for name in self._folder.names()
            if progress.covers(name)
        ]
        superseded += [
            folder for versions in day_folders.values() for folder in versions[:-1]
        ]
        return [location.path for location in superseded if not location.discard()]

    @cached_property
    def _folder(self) -> Location:
        return Location(self.spark, self.path)

    @cached_property
    def _last(self) -> JsonStateStore:
        return JsonStateStore(self._folder / "_last")

    @cached_property
    def _schema(self) -> StructType:
        return StructType.fromDDL(self.header["schema"])

    def _publish(self, staging_dir: Location) -> list[str]:
        """Move a fully staged batch's files into the folder that subscribers read, and return their name prefixes."""
        prefixes = [name.removeprefix("prefix=") for name in staging_dir.names()]
        for prefix in prefixes:
            for file_name in (
                partition_dir := staging_dir / f"prefix={prefix}"
            ).names():
                (partition_dir / file_name).move_to(
                    self._folder / file_name.replace("part", prefix, 1)
                )
        return prefixes

    def _merges(self) -> tuple[_CompactionProgress, dict[str, list[Location]]]:
        """Return the compaction progress and each compacted day's folders, of which the last is the current version."""
        progress, day_folders = _CompactionProgress(), {}
        for name in (self._folder / "_merged").names():
            cutoff_day, batch_id = name.split("_")
            progress = _CompactionProgress(cutoff_day, int(batch_id))
            folder = self._folder / f"_merged/{name}"
            for day in folder.names():
                day_folders.setdefault(day, []).append(folder / day)
        return progress, day_folders

    def _merge(
        self, days: list[str], target: _CompactionProgress, rows_per_file: int
    ) -> None:
        batch_id = F.regexp_extract(
            F.substring_index("file_path", "/", -1), _BATCH_FILE, 2
        ).try_cast("long")
        is_committed = F.col("compacted") | (batch_id <= target.batch)
        df = self.located().filter(
            F.col("utc_day").cast("string").isin(days) & is_committed
        )
        # One row per day, so safe to broadcast. Regardless of skew, each bucket writes at most one undersized file.
        buckets_per_day = df.groupBy("utc_day").agg(
            F.ceil(F.count("*") / rows_per_file).alias("shares")
        )
        bucket = F.pmod(F.xxhash64(*self.columns), F.col("shares")).alias("share")
        bucketed_df = df.join(F.broadcast(buckets_per_day), "utc_day").select(
            *self.columns, "utc_day", bucket
        )
        writer = (
            bucketed_df.repartition("utc_day", "share")
            .drop("share")
            .write.option("maxRecordsPerFile", rows_per_file)
        )
        (self._folder / "_merged").make_folder()
        self._write(
            writer.partitionBy("utc_day"),
            self._folder / f"_merged/{target.before}_{target.batch:010}",
        )

    def _write(self, writer: DataFrameWriter, target: Location) -> None:
        temp_dir = (self._folder / f"_draft-{uuid.uuid4().hex}").make_own_folder()
        try:
            writer.format(self.header["format"]).options(**self.options).mode(
                "append"
            ).save(temp_dir.path)
            temp_dir.move_to(target)
        finally:
            temp_dir.discard()
