"""Streaming alert jobs over the raw sensor stream.

A window closes when the watermark (source time) reaches its end, and a reading counts only towards the
windows that were still open when it was published. Both depend on the message alone, so verdicts are
unaffected by batch boundaries, restarts or another device's clock skew.
"""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermowatch.functions.detector import Detector
from thermowatch.functions.values import alias_columns
from thermowatch.operators.alerts import ALERT, MessageFormat, build_alerts
from thermowatch.operators.joins import lookup
from thermowatch.operators.profiles import WINDOW_SETTINGS, with_profiles
from thermowatch.operators.windows import (
    WINDOW_KEYS,
    get_sum_parameters,
    collect_window_seconds,
    is_alert,
    classify_aggregated_windows,
    second_sum_aggs,
    status_from_sums,
    finalise_window_sums,
)
from thermowatch.settings import DEFAULTS, Settings
from thermowatch.sources.files import Location, JsonStateStore
from thermowatch.sources.scratch import cached
from thermowatch.sources.stored import pin_settings
from thermowatch.streaming.intake import Intake
from thermowatch.streaming.job import StreamJob

ALERTS = "alerts"
LIVE_VERDICTS = "live_verdicts"

# A window with too few readings has a null status. It is still stored, since late readings may bring it to the minimum.
VERDICT_SCHEMA = (
    "device_id string, window_start bigint, window_end bigint, t0 bigint, n bigint, sum_temp double, "
    "sum_excess_sq double, sum_heat double, sum_heat_sq double, sum_excess_heat double, status string"
)

ADDRESSED_ALERT = MessageFormat(
    "device_id string, window_start bigint",
    "device_id string, n bigint, setpoint double, status string, site string, room string",
)


def classify_closed_windows(
    seconds_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate the windows emitted by `Intake` and add their `status`, which is null with too few readings."""
    detector = Detector.fixed(settings)
    window_start = F.col("window_start")
    sums_df = seconds_df.groupBy(*WINDOW_KEYS).agg(
        *alias_columns(second_sum_aggs(detector, settings))
    )
    bounds = {
        "anchor": window_start,
        "window_end": window_start + settings.window_seconds,
    }
    return sums_df.withColumns(
        {**bounds, "status": status_from_sums(detector, settings)}
    )


def get_progress_store(spark: SparkSession, output_path: str) -> JsonStateStore:
    """Return the store that tracks how far a streaming job's verdicts and late readings have been fully written."""
    return JsonStateStore(Location(spark, f"{output_path}/{LIVE_VERDICTS}/_progress"))


def pin_sum_parameters(
    spark: SparkSession, output_path: str, settings: Settings
) -> None:
    """Pin the aggregation parameters, rejecting settings whose sums are incompatible with the stored verdicts."""
    pin_settings(
        spark, f"{output_path}/{LIVE_VERDICTS}/_basis", get_sum_parameters(settings)
    )


def run_live_alerts(
    job: StreamJob, settings: Settings = DEFAULTS, keep_verdicts: bool = False
) -> None:
    """Publish an alert for every window in which a device looks switched off or otherwise abnormal.

    With `keep_verdicts`, all closed windows are also persisted so that late readings can be
    backfilled. It must be enabled on the first run and is then fixed for all later runs, as are the
    rounded setpoint and the cooling rate. Other settings may change between runs, except window size and slide.
    """
    publish = job.publisher(ALERTS, ALERT)

    def publish_alerts(seconds_df: DataFrame, batch_id: int) -> None:
        publish(build_alerts(classify_closed_windows(seconds_df, settings)), batch_id)

    def publish_and_store(seconds_df: DataFrame, batch_id: int) -> None:
        with cached(classify_closed_windows(seconds_df, settings)) as windows_df:
            publish(build_alerts(windows_df), batch_id)
            verdict_log.append(windows_df, batch_id, "window_end")

    if not Location(job.spark, job.path(LIVE_VERDICTS)).exists():
        if not keep_verdicts:
            return Intake(job, settings, publish_alerts).run()
        if Intake(job, settings).has_begun():
            raise ValueError(
                f"the windows that {job.checkpoint} has closed so far were not stored"
            )
    verdict_log = job.log(LIVE_VERDICTS, VERDICT_SCHEMA)
    progress_store = get_progress_store(job.spark, job.output)
    pin_sum_parameters(job.spark, job.output, settings)
    Intake(
        job,
        settings,
        publish_and_store,
        on_progress=lambda progress: progress_store.write(asdict(progress)),
    ).run()


def run_quiet_topic(job: StreamJob, settings: Settings = DEFAULTS) -> None:
    """Flush the pending alerts of an idle topic without waiting for another message.

    Run this on the output and checkpoint of a stopped live alerts job. It closes the windows that end
    by the job's `source_time`, or as `idle_seconds` elapse. If neither is set, it treats the source
    as finished and closes all windows.
    """
    run_live_alerts(
        (
            job.finishing()
            if job.source_time is None and job.idle_seconds is None
            else job
        ),
        settings,
    )


def run_profiled_alerts(
    job: StreamJob,
    profiles: DataFrame,
    devices: DataFrame,
    settings: Settings = DEFAULTS,
) -> None:
    """Publish alerts using per-device settings, enriched with the site and room of registered devices.

    A profile is applied only when a window closes, so profiles may change between runs.
    """
    publish = job.publisher(ALERTS, ADDRESSED_ALERT)
    detector = Detector.per_row()

    def publish_alerts(seconds_df: DataFrame, batch_id: int) -> None:
        windows = with_profiles(
            collect_window_seconds(seconds_df),
            profiles,
            settings,
            WINDOW_SETTINGS,
            one_pass=True,
        )
        alerts = classify_aggregated_windows(
            finalise_window_sums(windows, detector, settings), detector, settings
        ).filter(is_alert())
        publish(
            lookup(
                alerts,
                devices.select("device_id", "site", "room"),
                "device_id",
                one_pass=True,
            ),
            batch_id,
        )

    Intake(job, settings, publish_alerts).run()


def run_late_readings(job: StreamJob, settings: Settings = DEFAULTS) -> None:
    """Append readings that arrive too late for any of their windows to a table, so that they can be backfilled."""
    Intake(job, settings).run()
