"""Streaming jobs for monitoring and ingesting the raw topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermowatch.functions.clock import HOUR, period_start
from thermowatch.operators.messages import (
    ACCEPTED,
    NOTICE,
    REJECTED,
    select_accepted,
    parse_messages,
    payload_bytes,
    select_rejected,
    keep_only_rejected_payloads,
)
from thermowatch.sources.scratch import cached
from thermowatch.sources.stored import StoredTable
from thermowatch.streaming.intake import QUARANTINE, QUARANTINE_SCHEMA
from thermowatch.streaming.job import StreamJob
from thermowatch.streaming.live_table import LiveTable

FEED_HEALTH = "feed_health"

_MEASUREMENT_KEYS = ["hour_start", "device_id", "t"]


def run_feed_health(job: StreamJob) -> None:
    """Append the topic's per-minute volume, rejected count and maximum delay to a table."""
    outcome = F.col("outcome")
    delay = F.unix_seconds("published_at") - F.col("t")
    metrics_df = (
        parse_messages(job.clocked_messages())
        .groupBy(F.window("published_at", "1 minute"))
        .agg(
            F.count("*").alias("messages"),
            F.count_if(outcome == ACCEPTED).alias("accepted"),
            F.count_if(outcome == NOTICE).alias("notices"),
            F.count_if(outcome == REJECTED).alias("rejected"),
            F.sum(payload_bytes()).alias("payload_bytes"),
            F.max(F.when(outcome == ACCEPTED, delay)).alias("max_delay_s"),
        )
        .select(F.unix_seconds("window.start").alias("minute_start"), "*")
        .drop("window")
    )
    with job.running() as queries:
        queries.append(FEED_HEALTH, metrics_df)


def _get_measurements_table(job: StreamJob) -> LiveTable:
    schema = (
        "device_id string, t bigint, published_at timestamp, message_id bigint, temperature double, sensor2 double, "
        "hour_start bigint"
    )
    return LiveTable(
        StoredTable(job.spark, job.path("measurements"), schema, "hour_start"),
        _MEASUREMENT_KEYS,
    )


def _deduplicate_measurements(readings_df: DataFrame) -> DataFrame:
    record = F.struct("published_at", "message_id", "temperature", "sensor2")
    keyed_df = readings_df.withColumn("hour_start", period_start("t", HOUR))
    return keyed_df.groupBy(_MEASUREMENT_KEYS).agg(F.min(record).alias("copy"))


def _filter_new_or_earlier(landed: DataFrame, copies: DataFrame) -> DataFrame:
    """Return incoming measurements that are new or were published before the stored record."""
    is_earlier = F.struct("copy.published_at", "copy.message_id") < F.struct(
        "published_at", "message_id"
    )
    upserts_df = copies.join(landed, _MEASUREMENT_KEYS, "left").filter(
        F.col("message_id").isNull() | is_earlier
    )
    return upserts_df.select(*_MEASUREMENT_KEYS, "copy.*")


def run_ingest_once(job: StreamJob) -> None:
    """Ingest measurements, deduplicating redeliveries and resends by keeping the earliest published record.

    Deduplication uses the stored hourly partitions that a batch touches rather than streaming state,
    so duplicates may arrive arbitrarily far apart and no state accumulates.
    """
    table = _get_measurements_table(job)
    quarantine = job.log(QUARANTINE, QUARANTINE_SCHEMA)

    def ingest_batch(parsed_df: DataFrame, batch_id: int) -> None:
        with cached(parsed_df):
            quarantine.append(
                select_rejected(parsed_df), batch_id, F.unix_seconds("published_at")
            )
            table.update(
                _deduplicate_measurements(select_accepted(parsed_df)),
                _filter_new_or_earlier,
                batch_id,
            )

    with job.running() as queries:
        queries.each_batch(
            "measurements",
            keep_only_rejected_payloads(parse_messages(job.messages())),
            ingest_batch,
        )
    table.settle()


def read_measurements(job: StreamJob) -> DataFrame:
    """Read the measurements ingested by `run_ingest_once`."""
    return (
        _get_measurements_table(job)
        .read()
        .select("device_id", "t", "message_id", "temperature", "sensor2")
    )
