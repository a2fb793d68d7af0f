"""Detection delays and recovery times for logged incidents, and switch-offs missing from the logbook."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermowatch.functions.clock import HOUR
from thermowatch.functions.detector import Detector
from thermowatch.functions.values import coalesce_unknown
from thermowatch.operators.blocks import OWN_ROW, assign_axis_blocks, block_window
from thermowatch.operators.joins import interval_join, lookup
from thermowatch.operators.windows import is_alert
from thermowatch.plans.inputs import load_history_with_bands, load_classified_windows
from thermowatch.plans.verdicts.episodes import summarise_episodes
from thermowatch.settings import DEFAULTS, Settings
from thermowatch.sources.scratch import materialize
from thermowatch.sources.tables import read_table

ASSUMED_DURATION = HOUR
MAX_RECOVERY = 2 * HOUR
# Staff log times from memory or a wall clock, so they may be off by this many seconds.
LOGBOOK_TOLERANCE = 300


def _load_incident_spans(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Load incident notes with their `start` and `end`, and the `first_end` to `last_end` range of overlapping windows.

    A note with a missing or invalid end time is assumed to last one hour.
    """
    start = F.unix_seconds("started_at")
    end = F.unix_seconds("ended_at")
    end = F.when(end >= start, end).otherwise(start + ASSUMED_DURATION)
    return (
        read_table(spark, data_dir, "incident_notes")
        .dropna(subset=["device_id", "started_at"])
        .withColumns(
            {
                "start": start,
                "end": end,
                "first_end": start + 1,
                "last_end": end + settings.window_seconds,
            }
        )
    )


def unlogged_switch_offs(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    min_windows: int = 10,
) -> DataFrame:
    """Return sustained switch-offs with no matching logbook incident, for staff to follow up.

    A switch-off is sustained if it followed the cooling curve for at least `min_windows` windows. It counts
    as logged if a note overlaps the interval from `onset` to `cooled_until`, within `LOGBOOK_TOLERANCE`.
    """
    join_keys = ["device_id", "detected_at"]
    episodes = summarise_episodes(
        load_classified_windows(spark, data_dir, settings), settings
    )
    sustained = materialize(episodes.filter(F.col("unstable_windows") >= min_windows))
    intervals = sustained.select(*join_keys, "onset", "cooled_until")
    padded_bounds = (F.col("start") - LOGBOOK_TOLERANCE).alias("earliest"), (
        F.col("end") + LOGBOOK_TOLERANCE
    ).alias("latest")
    notes = (
        _load_incident_spans(spark, data_dir, settings)
        .select("device_id", *padded_bounds)
        .distinct()
    )
    # Two intervals overlap if either starts inside the other.
    onsets_in_note = interval_join(
        intervals, notes, "device_id", "onset", "earliest", "latest"
    )
    notes_in_episode = interval_join(
        notes, intervals, "device_id", "earliest", "onset", "cooled_until"
    )
    return sustained.join(
        onsets_in_note.select(join_keys).union(notes_in_episode.select(join_keys)),
        join_keys,
        "left_anti",
    )


def detection_delay(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report whether each logged incident raised an alert, and the delay to the first alert in seconds."""
    notes = _load_incident_spans(spark, data_dir, settings)
    span_keys = ["device_id", "first_end", "last_end"]
    windows = load_classified_windows(spark, data_dir, settings).select(
        "device_id", "window_end", "status"
    )
    span_stats = (
        interval_join(
            windows,
            notes.select(span_keys).distinct(),
            "device_id",
            "window_end",
            "first_end",
            "last_end",
        )
        .groupBy(span_keys)
        .agg(
            F.count("*").alias("judged_windows"),
            F.count_if(is_alert()).alias("alert_windows"),
            F.min(F.when(is_alert(), F.struct("window_end", "status"))).alias(
                "first_alert"
            ),
        )
    )
    return notes.join(span_stats, span_keys, "left").select(
        "note_id",
        "cause",
        *(
            F.zeroifnull(name).alias(name)
            for name in ("judged_windows", "alert_windows")
        ),
        (F.col("first_alert.window_end") - F.col("start")).alias("delay_s"),
        F.col("first_alert.status").alias("first_status"),
    )


def recovery_times(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the median and p90 time to return to the temperature band, per model and incident cause.

    Incident ends are unioned with the in-band readings so that a window function can find the next
    in-band reading, which avoids joining each incident to all later readings.
    """
    incident_ends = (
        read_table(spark, data_dir, "incident_notes")
        .dropna(subset=["device_id", "cause", "ended_at"])
        .groupBy("device_id", F.unix_seconds("ended_at").alias("t"), "cause")
        .agg(F.count("*").alias("notes"))
    )
    in_band = load_history_with_bands(spark, data_dir, settings).filter(
        Detector.per_row().in_band(F.col("temperature"))
    )
    timeline = incident_ends.unionByName(
        in_band.select("device_id", "t"), allowMissingColumns=True
    )

    is_note = F.col("notes").isNotNull()
    # The default RANGE frame includes all rows with the same `t`, so a reading exactly at the incident end counts.
    recovery_seconds = F.min(F.when(~is_note, F.col("t"))).over(
        block_window(["device_id"], F.desc("t"))
    ) - F.col("t")
    recoveries = (
        assign_axis_blocks(timeline, "t", after=MAX_RECOVERY)
        .withColumn(
            "recovery", F.when(recovery_seconds <= MAX_RECOVERY, recovery_seconds)
        )
        .filter(is_note & F.col(OWN_ROW))
    )
    models = read_table(spark, data_dir, "devices").select("device_id", "model")
    # Each (model, cause) group is bounded to one row per second of MAX_RECOVERY.
    histogram = (
        lookup(recoveries, models, "device_id", one_pass=True)
        .groupBy(coalesce_unknown("model"), "cause", "recovery")
        .agg(F.sum("notes").alias("notes"))
    )
    window_spec = Window.partitionBy("model", "cause")
    recovered_count = F.sum(
        F.when(F.col("recovery").isNotNull(), F.col("notes")).otherwise(0)
    )
    cumulative_counts = histogram.withColumns(
        {
            "reached": recovered_count.over(window_spec.orderBy("recovery")),
            "total": recovered_count.over(window_spec),
        }
    )
    return cumulative_counts.groupBy("model", "cause").agg(
        F.sum("notes").alias("notes"),
        recovered_count.alias("recovered"),
        *(
            F.min(
                F.when(
                    F.col("reached") * 100 >= F.col("total") * percentile,
                    F.col("recovery"),
                )
            ).alias(name)
            for name, percentile in (("median_s", 50), ("p90_s", 90))
        ),
    )
