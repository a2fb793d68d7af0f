"""Maintain the stored verdict table with incremental daily loads.

Each window is stored as one row of partial aggregates per arrival day, even if it has too few
readings to be classified. A load replaces its own day's rows, so late-arriving readings never
require rereading older ones, and a partially loaded day can safely be reloaded. A ledger of
input files tracks which days have changed, so a run does not rescan the full history.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermowatch.functions.clock import DAY, HOUR, period_index, utc_day
from thermowatch.functions.detector import Detector
from thermowatch.functions.values import alias_columns
from thermowatch.operators.blocks import BLOCK, cumulative_rows
from thermowatch.operators.joins import lookup
from thermowatch.operators.readings import filter_measured
from thermowatch.operators.windows import (
    WINDOW_KEYS,
    assign_windows_in_blocks,
    get_sum_parameters,
    merge_sum_aggs,
    reading_sum_aggs,
    status_from_sums,
    repartition_by_window_block,
    with_status,
)
from thermowatch.settings import DEFAULTS, Settings
from thermowatch.sources.arrivals import ArrivalLedger
from thermowatch.sources.files import Location
from thermowatch.sources.scratch import materialize, create_scratch_folder
from thermowatch.sources.stored import StoredTable, pin_settings

_SCHEMA = (
    "device_id string, window_start bigint, load date, added struct<t0 bigint, n bigint, sum_temp double, "
    "sum_excess_sq double, sum_heat double, sum_heat_sq double, sum_excess_heat double>, "
    "n bigint, status string, first_load date, first_status string, is_current boolean, utc_day date"
)


class VerdictStore:
    """Manages the verdict table and its record of completed loads in the `output` folder."""

    def __init__(self, spark: SparkSession, output: str, settings: Settings = DEFAULTS):
        pin_settings(
            spark, f"{output}/finished_loads/_basis", get_sum_parameters(settings)
        )
        self._spark = spark
        self._output = output
        self._settings = settings
        self._table = StoredTable(
            spark, f"{output}/stored_verdicts", _SCHEMA, "utc_day", rebalance=False
        )
        self._detector = Detector.fixed(settings)
        self._sums = F.struct(
            *alias_columns(reading_sum_aggs(self._detector, settings))
        )
        self._status = status_from_sums(self._detector, settings)

    def catch_up(self, data_dir: str, before: date) -> None:
        """Load each UTC arrival day earlier than `before`, oldest first, skipping days already fully loaded."""
        ledger = ArrivalLedger(
            self._spark,
            data_dir,
            "readings",
            "received_at",
            f"{self._output}/counted_files",
        )
        for arrival in ledger.days():
            load_marker = Location(
                self._spark, f"{self._output}/finished_loads/{arrival.day}"
            )
            if arrival.day < before and load_marker.read() != str(arrival.rows):
                self.load(ledger.files_of(arrival), arrival.day)
                load_marker.write(str(arrival.rows))

    def load(self, readings: DataFrame, day: date) -> None:
        """Aggregate and upsert the readings that arrived on `day`, replacing any previous load of that day."""
        midnight = (day - date(1970, 1, 1)).days * DAY
        start, end = (
            F.timestamp_seconds(F.lit(second)) for second in (midnight, midnight + DAY)
        )
        batch = filter_measured(
            readings.filter(
                (F.col("received_at") >= start) & (F.col("received_at") < end)
            )
        )
        windowed = assign_windows_in_blocks(
            repartition_by_window_block(batch, self._settings), self._settings
        )
        window_sums = (
            windowed.groupBy(*WINDOW_KEYS, BLOCK)
            .agg(self._sums.alias("added"))
            .drop(BLOCK)
        )
        incoming = window_sums.withColumns(
            {"load": F.lit(day), "utc_day": utc_day("window_start")}
        )
        self._table.merge(
            incoming, lambda existing, new: self._upserted(existing, new, day)
        )

    def _upserted(
        self, existing: DataFrame, incoming: DataFrame, day: date
    ) -> DataFrame:
        """Return the rows after upserting a load. Only device-hours that overlap another load are shuffled."""
        keys = ["device_id", "hour"]
        columns = self._table.columns
        has_overlap = F.col("shared").isNotNull()
        existing, incoming = (
            df.withColumn("hour", period_index("window_start", HOUR))
            for df in (existing, incoming)
        )
        retained = existing.filter(F.col("load") != day)
        replaced = existing.filter(F.col("load") == day)
        changed_keys = incoming.select(keys).union(replaced.select(keys)).distinct()
        overlap = materialize(
            retained.select(keys)
            .distinct()
            .join(changed_keys, keys)
            .withColumn("shared", F.lit(True))
        )
        rows = lookup(
            retained.unionByName(incoming, allowMissingColumns=True), overlap, *keys
        )

        is_new = F.col("load") == day
        unchanged = rows.filter(~has_overlap & ~is_new)
        inserted = self._begun(rows.filter(~has_overlap & is_new))
        updated = self._top_up(rows.filter(has_overlap))
        return (
            unchanged.select(columns)
            .union(inserted.select(columns))
            .union(updated.select(columns))
        )

    def _begun(self, incoming: DataFrame) -> DataFrame:
        """Initialise the state of windows that have only one load."""
        classified = with_status(
            incoming.drop("n").select("*", "added.*"), self._detector, self._settings
        )
        first_load = F.when(F.col("status").isNotNull(), F.col("load"))
        state = {
            "first_load": first_load,
            "first_status": F.col("status"),
            "is_current": F.lit(True),
        }
        return classified.withColumns(state)

    def _top_up(self, rows: DataFrame) -> DataFrame:
        """Compute each window's cumulative state after each load, reclassifying only from its first new row onwards."""
        load_window = Window.partitionBy(*WINDOW_KEYS).orderBy("load")
        status = F.col("status")
        is_affected = F.max(F.col("is_current").isNull()).over(
            cumulative_rows(load_window)
        )
        totals = {
            name: total.over(cumulative_rows(load_window))
            for name, total in merge_sum_aggs().items()
        }
        first_verdict = F.min(
            F.when(status.isNotNull(), F.struct("load", status))
        ).over(cumulative_rows(load_window))
        return (
            rows.select(*rows.drop("n").columns, "added.*")
            .withColumns(
                {
                    **totals,
                    "is_touched": is_affected,
                    "is_current": F.lead("load").over(load_window).isNull(),
                }
            )
            .withColumn(
                "status", F.when(F.col("is_touched"), self._status).otherwise(status)
            )
            .withColumns(
                {
                    "first_load": first_verdict["load"],
                    "first_status": first_verdict["status"],
                }
            )
        )

    def verdicts(self) -> DataFrame:
        """Return each classified window with the load and status of its first verdict and its latest load."""
        classified = self._table.read().filter(
            F.col("is_current") & F.col("status").isNotNull()
        )
        last_load = F.col("load").alias("last_load")
        return classified.select(
            *WINDOW_KEYS, "n", "status", "first_load", "first_status", last_load
        )


def refresh_verdicts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
    before_day: str = "9999-12-31",
) -> DataFrame:
    """Refresh the stored verdict table one day at a time, updating windows affected by late-arriving readings.

    A day is reloaded whenever it has new readings. Days on or after `before_day` are left for a later run.
    """
    store = VerdictStore(spark, output or create_scratch_folder(spark), settings)
    store.catch_up(data_dir, date.fromisoformat(before_day))
    return store.verdicts()
