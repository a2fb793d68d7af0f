"""Incrementally discover the arrival days in a growing input table without rescanning old files.

The ledger has one entry per file, keyed by path, size and modification time, with the file's row count for each day.
It is append-only and each entry is self-contained, so an interrupted run only leaves some files to be counted again.
"""

from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermowatch.functions.clock import utc_day
from thermowatch.sources.files import Location
from thermowatch.sources.stored import claim_output_path
from thermowatch.sources.tables import read_table, table_path

_FILE_KEYS = ["path", "bytes", "written"]
_SCHEMA = "path string, bytes bigint, written bigint, days array<struct<day date, rows bigint>>"


class ArrivalDay(NamedTuple):
    """A UTC day, its row count, and the earliest and latest modification times of its files, in epoch microseconds."""

    day: date
    rows: int
    first_written: int
    last_written: int


def _file_modification_time() -> Column:
    """Return the modification time of each row's source file. Filtering on it prunes files from the scan."""
    return F.unix_micros("_metadata.file_modification_time")


def _file() -> list[Column]:
    key_columns = (
        F.col("_metadata.file_path"),
        F.col("_metadata.file_size"),
        _file_modification_time(),
    )
    return [column.alias(name) for column, name in zip(key_columns, _FILE_KEYS)]


@dataclass(frozen=True)
class ArrivalLedger:
    """The file ledger of an input `table`, stored in `folder`. `clock` names the table's arrival time column."""

    spark: SparkSession
    data_dir: str
    table: str
    clock: str
    folder: str

    def days(self) -> list[ArrivalDay]:
        """Update the ledger and return the table's arrival days, oldest first. Null arrival times are ignored.

        Files may be added with any modification time, replaced or removed. Those older than all new files are not read.
        """
        current_files = self.spark.read.load(
            table_path(self.data_dir, self.table), format="binaryFile"
        ).select(_file())
        self._enter(current_files.join(self._entries(), _FILE_KEYS, "left_anti"))
        row_counts = (
            self._entries()
            .join(current_files, _FILE_KEYS, "left_semi")
            .select("written", F.inline("days"))
        )
        daily_stats = row_counts.groupBy("day").agg(
            F.sum("rows"), F.min("written"), F.max("written")
        )
        return sorted(
            ArrivalDay(*row)
            for row in daily_stats.filter(F.col("day").isNotNull()).collect()
        )

    def files_of(self, day: ArrivalDay) -> DataFrame:
        """Read the table, pruned to the modification time range of that day's files."""
        return self._rows().filter(
            _file_modification_time().between(day.first_written, day.last_written)
        )

    def _rows(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, self.table)

    def _entries(self) -> DataFrame:
        if not Location(self.spark, self.folder).exists():
            return self.spark.createDataFrame([], _SCHEMA).limit(0)
        return self.spark.read.schema(_SCHEMA).parquet(
            claim_output_path(self.spark, self.folder)
        )

    def _enter(self, new_files: DataFrame) -> None:
        (min_mtime,) = new_files.agg(F.min("written")).first()
        if min_mtime is None:
            return
        day = utc_day(F.unix_seconds(self.clock)).alias("day")
        row_counts = (
            self._rows()
            .filter(_file_modification_time() >= min_mtime)
            .groupBy(*_file(), day)
            .agg(F.count("*").alias("rows"))
        )
        counts_by_file = row_counts.groupBy(_FILE_KEYS).agg(
            F.collect_list(F.struct("day", "rows")).alias("days")
        )
        entries = new_files.join(counts_by_file, _FILE_KEYS, "left").hint("rebalance")
        entries.write.mode("append").parquet(claim_output_path(self.spark, self.folder))
