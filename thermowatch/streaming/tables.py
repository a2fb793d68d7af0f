"""Tables updated incrementally from the stream of stored readings, with corrections for late data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermowatch.functions.clock import HOUR, period_index, period_start
from thermowatch.functions.detector import Detector
from thermowatch.functions.values import alias_columns
from thermowatch.operators.blocks import BLOCK, task_count
from thermowatch.operators.joins import lookup
from thermowatch.operators.readings import filter_measured, filter_plausible
from thermowatch.operators.windows import (
    WINDOW_KEYS,
    assign_windows_in_blocks,
    reading_sum_aggs,
    status_from_sums,
    repartition_by_window_block,
    with_status,
)
from thermowatch.settings import DEFAULTS, Settings
from thermowatch.sources.files import Location
from thermowatch.sources.stored import StoredTable, hash_bucket
from thermowatch.sources.tables import INCUBATOR, ROOM_SENSOR
from thermowatch.streaming.held_rows import ExpiringRowBuffer
from thermowatch.streaming.job import StreamJob
from thermowatch.streaming.live_table import LiveTable

SLOT_SECONDS = 300

_SLOT_KEYS = ["hour_start", "room", "slot_start"]


def _get_verdicts_table(job: StreamJob) -> LiveTable:
    schema = (
        "device_id string, window_start bigint, n bigint, late_readings bigint, on_time_status string, "
        "status string, hour_start bigint"
    )
    base_table = StoredTable(
        job.spark, job.path("revised_verdicts"), schema, "hour_start"
    )
    return LiveTable(base_table, ["hour_start", *WINDOW_KEYS])


def _filter_overlapping_readings(
    buffered_df: DataFrame, new: DataFrame, settings: Settings
) -> DataFrame:
    """Return buffered readings close enough in time to share a window with a new reading from the same device."""
    join_keys = ["cell", "device_id"]
    time_bin = period_index("t", settings.window_seconds)
    bins_df = new.withColumn("cell", time_bin).select(join_keys).distinct()
    nearby_bins_df = bins_df.withColumn(
        "cell", F.explode(F.sequence(F.col("cell") - 1, F.col("cell") + 1))
    )
    return (
        buffered_df.withColumn("cell", time_bin)
        .join(nearby_bins_df, join_keys, "left_semi")
        .select(buffered_df.columns)
    )


def _revise_verdicts(
    new: DataFrame,
    buffered_df: DataFrame,
    watermark: int,
    settings: Settings,
    grace_seconds: int,
) -> DataFrame:
    """Recompute verdicts for windows with accepted new readings, skipping those closed at the pre-batch `watermark`."""
    detector = Detector.fixed(settings)
    received = F.col("received")
    window_end = F.col("window_end")
    prior_df = _filter_overlapping_readings(buffered_df, new, settings).withColumn(
        "is_new", F.lit(False)
    )
    partitioned_df = repartition_by_window_block(
        new.withColumn("is_new", F.lit(True)).union(prior_df),
        settings,
        task_count(new.union(buffered_df)),
    )
    accepted_df = assign_windows_in_blocks(partitioned_df, settings).filter(
        F.greatest(received, F.lit(watermark)) < window_end + grace_seconds
    )
    sums_df = accepted_df.groupBy(*WINDOW_KEYS, BLOCK).agg(
        F.max("is_new").alias("is_touched"),
        F.struct(*alias_columns(reading_sum_aggs(detector, settings))).alias("counted"),
        *alias_columns(
            reading_sum_aggs(detector, settings, only=received < window_end)
        ),
    )
    eligible_df = sums_df.filter(
        F.col("is_touched") & (F.col("counted.n") >= settings.min_readings)
    )
    on_time_status_df = with_status(eligible_df, detector, settings, "on_time_status")
    return on_time_status_df.select(
        *WINDOW_KEYS, "counted.*", F.zeroifnull("n").alias("on_time"), "on_time_status"
    ).select(
        *WINDOW_KEYS,
        "n",
        (F.col("n") - F.col("on_time")).alias("late_readings"),
        "on_time_status",
        status_from_sums(detector, settings).alias("status"),
        period_start("window_start", HOUR).alias("hour_start"),
    )


def run_revised_verdicts(
    job: StreamJob, settings: Settings = DEFAULTS, grace_seconds: int = HOUR
) -> None:
    """Maintain a verdict table that late readings can update until `grace_seconds` after a window ends.

    Each window has a current status and a status based only on on-time readings. A reading is buffered in the
    checkpoint only while one of its windows can still be updated.
    """
    if Location(job.spark, f"{job.checkpoint}/revised_verdicts/state").exists():
        raise ValueError(
            f"{job.checkpoint} keeps its open windows in a state store; begin anew in another folder"
        )
    table = _get_verdicts_table(job)
    received = F.unix_seconds("received_at").alias("received")
    readings_df = (
        filter_measured(job.readings())
        .select("device_id", "t", "temperature", received)
        .dropna(subset="received")
    )

    def upsert_verdicts(
        new: DataFrame, buffered_df: DataFrame, watermark: int, batch_id: int
    ) -> None:
        table.upsert(
            _revise_verdicts(new, buffered_df, watermark, settings, grace_seconds),
            batch_id,
        )

    expires_at = (
        period_start("t", settings.slide_seconds)
        + settings.window_seconds
        + grace_seconds
    )
    with job.running() as queries:
        queries.each_batch(
            "revised_verdicts",
            readings_df,
            ExpiringRowBuffer(job, F.col("received"), expires_at, upsert_verdicts).take,
        )
    table.settle()


def read_revised_verdicts(job: StreamJob) -> DataFrame:
    """Read the table maintained by `run_revised_verdicts`."""
    return _get_verdicts_table(job).read().drop("hour_start")


def _latest(job: StreamJob) -> LiveTable:
    schema = (
        "device_id string, t bigint, reading_id bigint, temperature double, min_temp double, max_temp double, "
        "bucket int"
    )
    return LiveTable(
        StoredTable(job.spark, job.path("latest_readings"), schema, "bucket"),
        ["bucket", "device_id"],
    )


def run_latest_readings(job: StreamJob, buckets: int = 8) -> None:
    """Maintain a table of each device's latest plausible reading and running minimum and maximum temperatures.

    Each micro-batch upserts only the devices that have readings in that batch.
    """
    table = _latest(job)
    by_device = filter_plausible(job.readings()).groupBy("device_id")
    device_stats_df = by_device.agg(
        F.max(F.struct("t", "reading_id", "temperature")).alias("latest"),
        F.min("temperature").alias("min_temp"),
        F.max("temperature").alias("max_temp"),
    ).select(
        "device_id",
        "latest.*",
        "min_temp",
        "max_temp",
        hash_bucket("device_id", buckets).alias("bucket"),
    )
    with job.running() as queries:
        queries.each_batch("latest_readings", device_stats_df, table.upsert)
    table.settle()


def read_latest_readings(job: StreamJob) -> DataFrame:
    """Read the table maintained by `run_latest_readings`."""
    return _latest(job).read().drop("bucket")


def _slots(job: StreamJob) -> LiveTable:
    """Return the per-room slot table: one row per incubator, and one with an empty `device_id` for all room sensors."""
    schema = (
        "device_id string, kind string, room string, slot_start bigint, n bigint, total double, ambient_temp double, "
        "hour_start bigint"
    )
    base_table = StoredTable(job.spark, job.path("ambient_slots"), schema, "hour_start")
    return LiveTable(base_table, [*_SLOT_KEYS, "kind", "device_id"])


def _aggregate_slot_sums(partial_sums_df: DataFrame, *extra_keys: str) -> DataFrame:
    return partial_sums_df.groupBy(*_SLOT_KEYS, "kind", "device_id", *extra_keys).agg(
        F.sum("n").alias("n"), F.sum("total").alias("total")
    )


def _recompute_updated_slots(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Return all rows for each room and slot with new readings, with updated sums and ambient temperature."""
    partial_sums_df = stored.drop("ambient_temp").unionByName(new)
    ambient_temp = (F.sum("total") / F.sum("n")).alias("ambient_temp")
    ambient_df = (
        partial_sums_df.filter(F.col("kind") == ROOM_SENSOR)
        .groupBy(_SLOT_KEYS)
        .agg(ambient_temp)
    )
    updated_slots_df = (
        new.select(*_SLOT_KEYS, F.lit(True).alias("touched"))
        .distinct()
        .join(ambient_df, _SLOT_KEYS, "left")
    )
    return _aggregate_slot_sums(
        lookup(partial_sums_df, updated_slots_df, *_SLOT_KEYS).filter("touched"),
        "ambient_temp",
    )


def run_ambient_gap(job: StreamJob, devices: DataFrame) -> None:
    """Maintain a table of each incubator's mean temperature per slot, joined with its room's ambient temperature.

    Allowed lateness is unbounded, so a stream-stream join could never evict state. Instead, the sums for
    both sides are stored, and each micro-batch adds to them and recomputes the join for the affected slots.
    """
    kind = F.col("kind")
    readings_df = lookup(
        filter_plausible(job.readings()),
        devices.select("device_id", "kind", "room"),
        "device_id",
    )
    partial_sums_df = readings_df.filter(
        F.col("room").isNotNull() & kind.isin(INCUBATOR, ROOM_SENSOR)
    ).select(
        period_start("t", HOUR).alias("hour_start"),
        "room",
        period_start("t", SLOT_SECONDS).alias("slot_start"),
        "kind",
        F.when(kind == INCUBATOR, F.col("device_id")).otherwise("").alias("device_id"),
        F.lit(1).alias("n"),
        F.col("temperature").alias("total"),
    )
    table = _slots(job)
    with job.running() as queries:
        queries.each_batch(
            "ambient_slots",
            partial_sums_df,
            lambda batch_df, batch_id: table.update(
                _aggregate_slot_sums(batch_df), _recompute_updated_slots, batch_id
            ),
        )
    table.settle()


def read_ambient_gap(job: StreamJob) -> DataFrame:
    """Return each incubator's mean temperature above ambient, from the table maintained by `run_ambient_gap`."""
    incubators_df = _slots(job).read().filter(F.col("kind") == INCUBATOR)
    mean_temp = (F.col("total") / F.col("n")).alias("mean_temp")
    slot_means_df = incubators_df.select(
        "device_id", "slot_start", "room", mean_temp, "ambient_temp"
    )
    return slot_means_df.withColumn(
        "above_ambient", F.col("mean_temp") - F.col("ambient_temp")
    )
