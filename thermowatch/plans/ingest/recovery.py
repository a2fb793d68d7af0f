"""Reprocess quarantined messages, recovering readings whose missing fields can be filled from broker metadata.

A missing device ID falls back to the sender's connection name, and a missing or unparseable timestamp to the
publish time. Both output tables are append-only and receive only rows they do not already contain, so the job is
idempotent: an interrupted or repeated run neither loses nor duplicates data.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermowatch.functions.clock import utc_day
from thermowatch.operators.joins import lookup
from thermowatch.operators.messages import parse_messages
from thermowatch.plans.ingest.messages import (
    MESSAGE_COUNTS,
    MESSAGE_READINGS,
    QUARANTINE,
    ingest_messages,
)
from thermowatch.sources.files import Location
from thermowatch.sources.scratch import materialize, create_scratch_folder
from thermowatch.sources.stored import StoredTable

OUTCOMES = "recovery_outcomes"
RECOVERED = "recovered"
DUPLICATE = "duplicate"
UNUSABLE = "unusable"

_RECOVERABLE_REASONS = ["bad_timestamp", "no_device"]
_MEASUREMENT_COLUMNS = ["device_id", "t", "temperature"]
_READING_SCHEMA = "message_id bigint, published_at timestamp, device_id string, t bigint, temperature double, sensor2 double"


class Quarantine:
    """Manages recovery for the rejected messages and readings that `ingest_messages` wrote to `output`."""

    def __init__(self, spark: SparkSession, output: str):
        self._rejects = spark.read.parquet(f"{output}/{QUARANTINE}")
        reading_fields = "recovered boolean, utc_day date"
        outcome_fields = "reason string, broker_time boolean, outcome string"
        self._readings = StoredTable(
            spark,
            f"{output}/{MESSAGE_READINGS}",
            f"{_READING_SCHEMA}, {reading_fields}",
            "utc_day",
        )
        self._outcomes = StoredTable(
            spark,
            f"{output}/{OUTCOMES}",
            f"{_READING_SCHEMA}, {outcome_fields}",
            "outcome",
        )

    def work_off(self) -> None:
        """Record an outcome for each unprocessed message, then append the recovered ones to the readings table."""
        pending = self._rejects.join(
            self._outcomes.read(), "message_id", "left_anti"
        ).dropDuplicates(["message_id"])
        self._outcomes.append(self._judged(materialize(_repair_rejects(pending))))
        recovered = self._won().withColumn("recovered", F.lit(True))
        already_appended = self._readings.touched(
            self._readings.read(), recovered
        ).filter("recovered")
        self._readings.append(
            recovered.join(already_appended, "message_id", "left_anti")
        )

    def outcomes(self) -> DataFrame:
        """Return one row per reprocessed message."""
        columns = (
            "message_id",
            "reason",
            "outcome",
            "device_id",
            "t",
            "broker_time",
            "temperature",
        )
        return self._outcomes.read().select(*columns)

    def remaining(self) -> DataFrame:
        """Return the raw rejected messages that are unusable or not yet reprocessed."""
        return self._rejects.join(
            self._outcomes.read().filter(F.col("outcome") != UNUSABLE),
            "message_id",
            "left_anti",
        )

    def _won(self) -> DataFrame:
        return (
            self._outcomes.read()
            .filter(F.col("outcome") == RECOVERED)
            .withColumn("utc_day", utc_day("t"))
        )

    def _judged(self, repaired: DataFrame) -> DataFrame:
        """Assign outcomes, recovering the lowest `message_id` of each measurement not already stored or recovered."""
        usable = repaired.filter(F.col("device_id").isNotNull()).withColumn(
            "utc_day", utc_day("t")
        )
        stored = self._readings.touched(self._readings.read(), usable).select(
            _MEASUREMENT_COLUMNS
        )
        existing = stored.union(self._won().select(_MEASUREMENT_COLUMNS)).distinct()
        deduplicated = usable.groupBy(_MEASUREMENT_COLUMNS).agg(
            F.min("message_id").alias("message_id")
        )
        recovered_ids = deduplicated.join(
            existing, _MEASUREMENT_COLUMNS, "left_anti"
        ).select("message_id", F.lit(True).alias("wins"))
        outcome = (
            F.when(F.col("device_id").isNull(), UNUSABLE)
            .when(F.col("wins"), RECOVERED)
            .otherwise(DUPLICATE)
        )
        return lookup(repaired, materialize(recovered_ids), "message_id").withColumn(
            "outcome", outcome
        )


def _repair_rejects(rejects: DataFrame) -> DataFrame:
    """Convert rejected messages to readings with a `broker_time` flag; these fields are null for unusable messages."""
    parsed = parse_messages(rejects.withColumnRenamed("reason", "first_reason"))
    device_id = F.coalesce("device_id", "sender")
    is_usable = F.col("first_reason").isin(_RECOVERABLE_REASONS) & device_id.isNotNull()
    fields = {
        "device_id": device_id,
        "t": F.coalesce("t", F.unix_seconds("published_at")),
        "broker_time": F.col("t").isNull(),
        "temperature": F.col("temperature"),
        "sensor2": F.col("sensor2"),
    }
    repaired_columns = (
        F.when(is_usable, value).alias(name) for name, value in fields.items()
    )
    return parsed.select(
        "message_id",
        "published_at",
        F.col("first_reason").alias("reason"),
        *repaired_columns,
    )


def recover_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Use broker metadata to recover quarantined readings that lack only a device ID or a valid timestamp.

    They are flagged as `recovered` and appended to the readings that `ingest_messages` wrote to `output`; that job
    runs first if it has not run there yet. Each message's outcome is recovered, duplicate or unusable.
    """
    output = output or create_scratch_folder(spark)
    if not Location(spark, f"{output}/{MESSAGE_COUNTS}.json").exists():
        ingest_messages(spark, data_dir, output)
    quarantine = Quarantine(spark, output)
    quarantine.work_off()
    return quarantine.outcomes()
