"""Batch ingestion of raw sensor messages."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from thermowatch.functions.clock import utc_day
from thermowatch.operators.alerts import ALERT, build_alerts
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
from thermowatch.operators.windows import assign_open_windows, classify_assigned_windows
from thermowatch.plans.inputs import load_parsed_messages
from thermowatch.settings import DEFAULTS, Settings
from thermowatch.sources.scratch import cached, create_scratch_folder
from thermowatch.sources.stored import write_metrics, write_table
from thermowatch.sources.tables import read_table

MESSAGE_READINGS = "message_readings"
MESSAGE_COUNTS = "message_counts"
QUARANTINE = "rejected_messages"


def ingest_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse raw messages into a table of typed readings, partitioned by UTC day.

    Rejected messages are written to a quarantine table, and counts per outcome to `message_counts.json`.
    """
    output = output or create_scratch_folder(spark)
    observation = Observation()
    outcome_counts = (
        F.count_if(F.col("outcome") == outcome).alias(outcome)
        for outcome in (ACCEPTED, NOTICE, REJECTED)
    )
    with cached(
        keep_only_rejected_payloads(load_parsed_messages(spark, data_dir))
    ) as parsed:
        readings = (
            select_accepted(parsed)
            .drop("sender")
            .withColumns({"recovered": F.lit(False), "utc_day": utc_day("t")})
        )
        stored_readings = write_table(
            readings, output, MESSAGE_READINGS, partition="utc_day"
        )
        write_table(
            select_rejected(parsed.observe(observation, *outcome_counts)),
            output,
            QUARANTINE,
        )
    write_metrics(spark, observation.get, output, MESSAGE_COUNTS)
    return stored_readings.drop("recovered", "utc_day")


def ingest_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine every message that is neither a reading nor a notice, with its first validation failure."""
    quarantine = write_table(
        select_rejected(load_parsed_messages(spark, data_dir)), output, QUARANTINE
    )
    return quarantine.select(
        "message_id", "sender", "reason", payload_bytes().alias("payload_bytes")
    )


def alert_messages(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    since: int | None = None,
    until: int | None = None,
) -> DataFrame:
    """Rebuild the alert messages from the stored copy of the topic, to backfill a subscriber after an outage.

    `key` and `value` exactly match the JSON published by the streaming job, so late readings are
    excluded. `since` and `until` are inclusive bounds on each alert's window end, in epoch seconds.
    """
    messages = read_table(spark, data_dir, "sensor_messages", spread_by="message_id")
    in_range = F.lit(True)
    if since is not None:
        in_range &= F.col("window_end") >= since
    if until is not None:
        in_range &= F.col("window_end") <= until
        messages = messages.filter(
            F.col("published_at") < F.timestamp_seconds(F.lit(until))
        )
    windowed = assign_open_windows(
        select_accepted(parse_messages(messages)), settings
    ).filter(in_range)
    encoded = ALERT.encode(build_alerts(classify_assigned_windows(windowed, settings)))
    return encoded.select(F.col("key").cast("string"), F.col("value").cast("string"))
