"""Stateful streaming jobs that track per-device state across windows.

Each batch of closed windows is unioned with one state row per device, representing the window in
which its state last changed. Only devices whose state changes again are upserted.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermowatch.functions.detector import STABLE, UNSTABLE, Detector
from thermowatch.operators.alerts import ALERT, MessageFormat, build_alerts
from thermowatch.operators.episodes import track_episodes
from thermowatch.operators.windows import WINDOW_KEYS, classify_aggregated_windows
from thermowatch.settings import DEFAULTS, Settings
from thermowatch.sources.scratch import cached
from thermowatch.sources.stored import StoredTable, hash_bucket
from thermowatch.streaming.alerts import ALERTS, classify_closed_windows
from thermowatch.streaming.intake import Intake
from thermowatch.streaming.job import StreamJob, side_by_side
from thermowatch.streaming.live_table import LiveTable

VERDICTS = "verdicts"
STATUS_CHANGES = "status_changes"

STATUS_CHANGE = MessageFormat(
    "device_id string, window_start bigint",
    "device_id string, window_start bigint, previous_status string, status string, previous_change bigint",
)

_BUCKETS = 8
_VERDICT_SCHEMA = "device_id string, window_start bigint, window_end bigint, n bigint, status string, onset bigint"


def _get_state_table(job: StreamJob, name: str, value_ddl: str) -> LiveTable:
    schema = f"device_id string, window_start bigint, {value_ddl}, bucket int"
    return LiveTable(
        StoredTable(job.spark, f"{job.checkpoint}/{name}", schema, "bucket"),
        ["bucket", "device_id"],
    )


def _get_latest_per_device(changes_df: DataFrame, value_col: str) -> DataFrame:
    latest_df = changes_df.groupBy("device_id").agg(
        F.max(F.struct("window_start", value_col)).alias("last")
    )
    return latest_df.select(
        "device_id", "last.*", hash_bucket("device_id", _BUCKETS).alias("bucket")
    )


def continue_episodes(
    windows_df: DataFrame, onsets_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run `track_episodes`, seeding each device with the `onset` stored at an earlier `window_start`."""
    open_episodes_df = onsets_df.filter(F.col("onset").isNotNull())
    seed_df = open_episodes_df.select(
        *WINDOW_KEYS, F.col("onset").alias("t0"), F.lit(UNSTABLE).alias("status")
    )
    verdicts_df = track_episodes(
        windows_df.unionByName(seed_df, allowMissingColumns=True), settings
    )
    return verdicts_df.filter(F.col("n").isNotNull())


def run_live_episodes(job: StreamJob, settings: Settings = DEFAULTS) -> None:
    """Classify windows with each switch-off's onset kept as state, store all verdicts and publish the alerts."""
    onset_table = _get_state_table(job, "onsets", "onset bigint")
    verdict_log = job.log(VERDICTS, _VERDICT_SCHEMA)
    publish = job.publisher(ALERTS, ALERT)

    def process_batch(seconds_df: DataFrame, batch_id: int) -> None:
        windows_df = classify_aggregated_windows(
            classify_closed_windows(seconds_df, settings),
            Detector.fixed(settings),
            settings,
        )
        verdicts_df = continue_episodes(
            windows_df, onset_table.before(batch_id), settings
        ).select(*verdict_log.columns, "carried_onset")
        with cached(windows_df), cached(verdicts_df), side_by_side(
            seconds_df.sparkSession
        ) as submit:
            publish(build_alerts(verdicts_df), batch_id)
            submit(verdict_log.append, verdicts_df, batch_id, "window_end")
            changes_df = verdicts_df.filter(
                ~F.col("onset").eqNullSafe(F.col("carried_onset"))
            )
            onset_table.upsert(_get_latest_per_device(changes_df, "onset"), batch_id)

    Intake(job, settings, process_batch).run()


def detect_status_changes(
    windows_df: DataFrame, last_changes_df: DataFrame
) -> DataFrame:
    """Return windows whose `status` differs from the previous one, starting from each device's last known change."""
    window_spec = Window.partitionBy("device_id").orderBy("window_start")
    is_new = F.col("is_new")
    return (
        windows_df.select(*WINDOW_KEYS, "status", F.lit(True).alias("is_new"))
        .union(last_changes_df.select(*WINDOW_KEYS, "status", F.lit(False)))
        .withColumn(
            "previous_status", F.lag("status", default=STABLE).over(window_spec)
        )
        .filter(~is_new | (F.col("status") != F.col("previous_status")))
        .withColumn("previous_change", F.lag("window_start").over(window_spec))
        .filter(is_new)
    )


def run_status_changes(job: StreamJob, settings: Settings = DEFAULTS) -> None:
    """Publish a message only when a device's status changes, including recoveries. The initial status is Stable."""
    status_table = _get_state_table(job, "statuses", "status string")
    publish = job.publisher(STATUS_CHANGES, STATUS_CHANGE)

    def process_batch(seconds_df: DataFrame, batch_id: int) -> None:
        windows_df = classify_closed_windows(seconds_df, settings).filter(
            F.col("n") >= settings.min_readings
        )
        with cached(
            detect_status_changes(windows_df, status_table.before(batch_id))
        ) as changes_df:
            publish(
                changes_df.withColumn(
                    "window_end", F.col("window_start") + settings.window_seconds
                ),
                batch_id,
            )
            status_table.upsert(_get_latest_per_device(changes_df, "status"), batch_id)

    Intake(job, settings, process_batch).run()
