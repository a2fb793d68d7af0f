"""Filter and deduplicate stored readings, from all timestamped rows down to one plausible value per second."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermowatch.functions.clock import HOUR
from thermowatch.functions.values import is_plausible
from thermowatch.operators.blocks import (
    BLOCK,
    OWN_ROW,
    assign_axis_blocks,
    repartition_blocks,
    task_count,
)

# Maximum gap between consecutive readings, in seconds. A longer gap is an outage, and no values are inferred within it.
MAX_STEP = 300

_IDS_PER_BLOCK = 2**20


def filter_timestamped(readings: DataFrame) -> DataFrame:
    """Keep rows with a device ID and an event time, adding `t`, the event time floored to epoch seconds."""
    has_device_and_time = (
        F.col("device_id").isNotNull() & F.col("event_time").isNotNull()
    )
    return readings.filter(has_device_and_time).withColumn(
        "t", F.unix_seconds("event_time")
    )


def filter_measured(readings: DataFrame) -> DataFrame:
    """Return the detector input: timestamped rows with a non-null temperature, including duplicates, NaN and probe faults."""
    return filter_timestamped(readings).filter(F.col("temperature").isNotNull())


def filter_plausible(readings: DataFrame) -> DataFrame:
    """Keep timestamped rows whose temperature is within the range of a working probe."""
    return filter_timestamped(readings).filter(is_plausible(F.col("temperature")))


def repartition_by_id_block(readings: DataFrame) -> DataFrame:
    """Repartition a table's readings by device and `block` of IDs, co-locating duplicates in partitions of bounded size."""
    return repartition_blocks(
        assign_axis_blocks(readings, "reading_id", _IDS_PER_BLOCK).drop(OWN_ROW),
        task_count(readings),
    )


def deduplicate_per_second(
    df: DataFrame, version: str = "reading_id", carry: Sequence[str] = ()
) -> DataFrame:
    """Keep the row with the highest `version` per device and second, with the original row count in `copies`."""
    return df.groupBy("device_id", "t", *carry).agg(
        F.max(version).alias(version),
        F.max_by("temperature", version).alias("temperature"),
        F.max_by("sensor2", version).alias("sensor2"),
        F.count("*").alias("copies"),
    )


def deduplicate_in_hour_blocks(readings: DataFrame) -> DataFrame:
    """Apply `deduplicate_per_second` to a table's readings, in bounded partitions that never split a one-hour `block`."""
    return deduplicate_per_second(
        repartition_blocks(
            assign_axis_blocks(readings, "t", HOUR), task_count(readings)
        ),
        carry=[BLOCK, OWN_ROW],
    )


def clean(readings: DataFrame) -> DataFrame:
    """Return the most recently stored plausible reading per device and second.

    The result has at most 86,400 rows per device ID and day, regardless of how many boards share the ID.
    """
    return deduplicate_in_hour_blocks(filter_plausible(readings)).drop(BLOCK, OWN_ROW)
