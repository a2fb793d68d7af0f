"""Detect inactive senders, which the temperature rules do not cover."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermowatch.functions.clock import period_start, utc_day
from thermowatch.operators.blocks import assign_axis_blocks, running
from thermowatch.sources.scratch import cached
from thermowatch.sources.stored import StoredTable
from thermowatch.streaming.job import StreamJob
from thermowatch.streaming.live_table import LiveTable

# Partition for each sender's ongoing silence, however short. Completed long silences are partitioned by end date.
_WATCHED = "watched"


def _get_silences_table(job: StreamJob) -> LiveTable:
    """Return the silences table, where `entry` distinguishes a sender's silences within one partition."""
    schema = "sender string, last_seen timestamp, resumed_at timestamp, too_long boolean, entry bigint, filed_under string"
    base_table = StoredTable(job.spark, job.path("silences"), schema, "filed_under")
    return LiveTable(base_table, ["filed_under", "sender", "entry"])


def _aggregate_activity_by_slot(activity_df: DataFrame, max_silence: int) -> DataFrame:
    """Keep each sender's first and last activity per slot, since no gap within a slot can exceed `max_silence`."""
    slot = period_start(F.unix_seconds("first_seen"), max_silence).alias("slot")
    bounds = F.min("first_seen").alias("first_seen"), F.max("last_seen").alias(
        "last_seen"
    )
    return activity_df.groupBy("sender", slot).agg(*bounds)


def _utc_day_string(timestamp_col: str) -> Column:
    return utc_day(F.unix_seconds(timestamp_col)).cast("string")


def _detect_silence_changes(
    stored_df: DataFrame, slots_df: DataFrame, max_silence: int
) -> DataFrame:
    """Return the silences started or ended by the new slots, and those that have just exceeded `max_silence`."""
    is_ongoing = F.col("filed_under") == _WATCHED
    ongoing_df = stored_df.filter(is_ongoing)
    prior_activity_df = ongoing_df.select(
        "sender", F.col("last_seen").alias("first_seen"), "last_seen"
    )
    activity_df = prior_activity_df.unionByName(
        slots_df.select(prior_activity_df.columns)
    )
    latest_micros = activity_df.agg(F.max(F.unix_micros("last_seen"))).first()[0]

    blocks_df = assign_axis_blocks(
        _aggregate_activity_by_slot(
            activity_df.filter(F.col("sender").isNotNull()), max_silence
        ),
        "slot",
    )
    duration_micros = F.coalesce(
        F.unix_micros("resumed_at"), F.lit(latest_micros)
    ) - F.unix_micros("last_seen")
    silences_df = (
        running(
            blocks_df,
            ["sender"],
            "slot",
            later={"resumed_at": (F.min, F.col("first_seen"))},
        )
        .withColumn("too_long", duration_micros > max_silence * 10**6)
        .withColumn(
            "filed_under", F.coalesce(_utc_day_string("resumed_at"), F.lit(_WATCHED))
        )
        .withColumn("entry", F.zeroifnull(F.unix_micros("resumed_at")))
        .filter(F.col("too_long") | is_ongoing)
    )
    return silences_df.select(stored_df.columns).subtract(ongoing_df)


def run_silent_senders(job: StreamJob, max_silence: int = 300) -> None:
    """Flag a sender as soon as it has been silent for over `max_silence` seconds, and record when it resumes.

    Any message counts as activity. The latest message timestamp across all senders serves as the current time.
    """
    table = _get_silences_table(job)
    published_at = F.col("published_at")
    activity_df = job.messages().select(
        "sender", published_at.alias("first_seen"), published_at.alias("last_seen")
    )

    def upsert_silences(batch_df: DataFrame, batch_id: int) -> None:
        with cached(_aggregate_activity_by_slot(batch_df, max_silence)) as slots_df:
            table.upsert(
                _detect_silence_changes(table.before(batch_id), slots_df, max_silence),
                batch_id,
            )

    with job.running() as queries:
        queries.each_batch("silences", activity_df, upsert_silences)
    table.settle()


def read_silences(job: StreamJob) -> DataFrame:
    """Read the silences flagged by `run_silent_senders`. `resumed_at` is null for ongoing silences."""
    return (
        _get_silences_table(job)
        .read()
        .filter("too_long")
        .select("sender", "last_seen", "resumed_at")
    )
