"""Backfill late-arriving readings into the live verdicts.

The streaming job stores partial aggregates for every closed window. A backfill adds the late readings' sums only to the
windows they missed, so on-time readings are never reread. Each backfill is a numbered revision. Corrected windows are
upserted using merge-on-read, so a backfill can run while the streaming job is still writing.
"""

from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermowatch.functions.clock import utc_day
from thermowatch.functions.detector import STABLE, Detector
from thermowatch.functions.values import alias_columns
from thermowatch.operators.alerts import MessageFormat
from thermowatch.operators.joins import prefilter_by_keys
from thermowatch.operators.panes import first_open_window_start
from thermowatch.operators.windows import (
    SUM_COLUMNS,
    WINDOW_KEYS,
    assign_windows,
    reading_sum_aggs,
    status_from_sums,
)
from thermowatch.settings import DEFAULTS, Settings
from thermowatch.sources.batch_log import BatchLog, partition_day
from thermowatch.sources.files import Location, JsonStateStore
from thermowatch.sources.scratch import cached
from thermowatch.sources.stored import MAX_NAMED_PARTITIONS
from thermowatch.streaming.alerts import (
    LIVE_VERDICTS,
    VERDICT_SCHEMA,
    pin_sum_parameters,
    get_progress_store,
)
from thermowatch.streaming.intake import LATE_READINGS, Progress
from thermowatch.streaming.job import Endpoint

ALERT_CHANGES = "alert_changes"

ALERT_CHANGE = MessageFormat(
    "sensor string, window_start bigint, revision bigint",
    "sensor string, window_start bigint, window_end bigint, stable string, was string, change string",
)

_REVISIONS_PATH = f"{LIVE_VERDICTS}/_backfill/revisions"
_REVISION_SCHEMA = (
    f"{VERDICT_SCHEMA}, live_n bigint, live_status string, revision bigint"
)
_WINDOW_COLUMNS = [*WINDOW_KEYS, "window_end"]


def alert_change(before: Column, after: Column) -> Column:
    """Map a status transition to an alert change: raised, withdrawn, relabelled or none. Null means no alert."""
    was_alert, is_alert = (
        F.coalesce(status, F.lit(STABLE)) != STABLE for status in (before, after)
    )
    return (
        F.when(is_alert & ~was_alert, "raised")
        .when(was_alert & ~is_alert, "withdrawn")
        .when(was_alert & (before != after), "relabelled")
        .otherwise("none")
    )


def _overlaid(live: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the latest revision of each window, falling back to its live row."""
    latest = F.max_by(F.struct(revisions.drop(*WINDOW_KEYS).columns), "revision").alias(
        "latest"
    )
    revised_df = (
        revisions.groupBy(*WINDOW_KEYS).agg(latest).select(*WINDOW_KEYS, "latest.*")
    )
    baseline_cols = {
        "live_n": F.col("n"),
        "live_status": F.col("status"),
        "revision": F.lit(0).cast("long"),
    }
    unrevised_df = live.join(revisions, list(WINDOW_KEYS), "left_anti").withColumns(
        baseline_cols
    )
    return revised_df.unionByName(unrevised_df)


def read_live_verdicts(spark: SparkSession, output: str) -> DataFrame:
    """Read the verdicts with all backfills applied. `live_n` and `live_status` hold the values at window close."""
    live_log, revision_log = (
        BatchLog(spark, f"{output}/{name}") for name in (LIVE_VERDICTS, _REVISIONS_PATH)
    )
    revisions_df = (
        revision_log.read()
        if revision_log.exists()
        else spark.createDataFrame([], _REVISION_SCHEMA).limit(0)
    )
    return _overlaid(live_log.read(), revisions_df)


def _aggregate_late_readings(
    late_df: DataFrame, since: Progress, until: Progress, settings: Settings
) -> DataFrame:
    """Sum per window the late readings that became eligible (recorded, and window closed) in (`since`, `until`]."""

    def is_eligible(progress: Progress) -> Column:
        return (F.col("batch") <= progress.batch) & (
            F.col("window_end") <= progress.reached
        )

    # A reading from an earlier batch can still be pending only if it was published after the `since` watermark.
    recent_df = late_df.filter(
        (F.col("batch") > since.batch)
        | (F.col("utc_day") >= utc_day(F.lit(since.reached)))
    )
    missed_df = assign_windows(recent_df, settings).filter(
        F.col("window_start") < first_open_window_start(settings)
    )
    sums = F.struct(
        *alias_columns(reading_sum_aggs(Detector.fixed(settings), settings))
    )
    return (
        missed_df.filter(is_eligible(until) & ~is_eligible(since))
        .groupBy(_WINDOW_COLUMNS)
        .agg(sums.alias("late"))
    )


def _reclassify_windows(
    late_sums_df: DataFrame, logs: list[BatchLog], revision: int, settings: Settings
) -> DataFrame:
    """Merge the late sums into their windows and reclassify them, pruning reads to the affected day partitions.

    Most unaffected windows in those partitions are filtered out before the shuffle.
    """
    affected_days_df = late_sums_df.select(
        partition_day("window_end").cast("string")
    ).distinct()
    days = [day for (day,) in affected_days_df.take(MAX_NAMED_PARTITIONS + 1)]
    partition_filter = (
        F.col("utc_day").cast("string").isin(days)
        if len(days) <= MAX_NAMED_PARTITIONS
        else F.lit(True)
    )
    live, revisions = (
        log.located().filter(partition_filter).select(log.columns) for log in logs
    )
    stored_df = _overlaid(
        prefilter_by_keys(live, late_sums_df, *WINDOW_KEYS),
        revisions.filter(F.col("revision") < revision),
    )
    totals = {"t0": F.least("t0", "late.t0")} | {
        name: F.zeroifnull(name) + F.col("late")[name] for name in SUM_COLUMNS
    }
    audit_cols = {
        "was": F.col("status"),
        "live_n": F.zeroifnull("live_n"),
        "revision": F.lit(revision).cast("long"),
    }
    merged_df = late_sums_df.join(stored_df, _WINDOW_COLUMNS, "left").withColumns(
        totals | audit_cols
    )
    return merged_df.drop("late").withColumn(
        "status", status_from_sums(Detector.fixed(settings), settings)
    )


def backfill_verdicts(
    spark: SparkSession,
    output: str,
    sink: Endpoint | None = None,
    settings: Settings = DEFAULTS,
) -> None:
    """Merge late readings into the stored live verdicts and publish the resulting alert changes.

    `output` is the folder of a live alerts job run with `keep_verdicts` and the same settings. Each raised, withdrawn
    or relabelled alert produces one message to the sink, by default the `alert_changes` table. A revision's range is
    persisted before it starts, so an interrupted backfill resumes with exactly the same plan.
    """
    live_log = BatchLog(spark, f"{output}/{LIVE_VERDICTS}")
    late_log = BatchLog(spark, f"{output}/{LATE_READINGS}")
    writer_id = f"backfill of {live_log.header['writer']}"
    pin_sum_parameters(spark, output, settings)
    revision_log = BatchLog(spark, f"{output}/{_REVISIONS_PATH}").create(
        _REVISION_SCHEMA, writer_id
    )
    publish = (sink or Endpoint.folder(f"{output}/{ALERT_CHANGES}")).publisher(
        spark, ALERT_CHANGE, writer_id
    )
    plan_store = JsonStateStore(
        Location(spark, f"{output}/{LIVE_VERDICTS}/_backfill/plan")
    )

    def execute_plan(plan: dict) -> None:
        revision = plan["revision"]
        since = Progress(**plan["since"])
        until = Progress(**plan["until"])
        with (
            cached(
                _aggregate_late_readings(late_log.located(), since, until, settings)
            ) as late_sums_df,
            cached(
                _reclassify_windows(
                    late_sums_df, [live_log, revision_log], revision, settings
                )
            ) as windows_df,
        ):
            revision_log.append(windows_df, revision, "window_end")
            changes_df = windows_df.withColumn(
                "change", alert_change(F.col("was"), F.col("status"))
            )
            messages_df = changes_df.withColumnsRenamed(
                {"device_id": "sensor", "status": "stable"}
            )
            publish(messages_df.filter(F.col("change") != "none"), revision)
        plan_store.write(plan | {"done": True})

    last_plan = plan_store.read() or {
        "revision": 0,
        "until": asdict(Progress()),
        "done": True,
    }
    if not last_plan["done"]:
        execute_plan(last_plan)
    if (progress := get_progress_store(spark, output).read()) and progress != last_plan[
        "until"
    ]:
        plan_store.write(
            plan := {
                "revision": last_plan["revision"] + 1,
                "since": last_plan["until"],
                "until": progress,
                "done": False,
            }
        )
        execute_plan(plan)


def read_backfilled_windows(
    spark: SparkSession, output: str, sink_folder: str | None = None
) -> DataFrame:
    """Read the backfilled windows, each with its net alert change across all published revisions."""
    messages_df = ALERT_CHANGE.decode(
        BatchLog(spark, sink_folder or f"{output}/{ALERT_CHANGES}").read()
    )
    net_change = alert_change(
        F.min_by("was", "revision"), F.max_by("stable", "revision")
    ).alias("alert_change")
    changes_df = messages_df.groupBy(
        F.col("sensor").alias("device_id"), "window_start"
    ).agg(net_change)
    revised_df = (
        read_live_verdicts(spark, output)
        .filter(F.col("revision") > 0)
        .join(changes_df, list(WINDOW_KEYS), "left")
    )
    late_n = (F.col("n") - F.col("live_n")).alias("late_n")
    windows_df = revised_df.select(
        *WINDOW_KEYS, "live_n", late_n, "live_status", "status", "alert_change"
    )
    return windows_df.fillna("none", "alert_change")
