"""Window verdicts corrected for device clock offsets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermowatch.functions.clock import DAY
from thermowatch.functions.detector import Detector
from thermowatch.functions.values import alias_columns
from thermowatch.operators.blocks import BLOCK, task_count
from thermowatch.operators.joins import lookup
from thermowatch.operators.quantiles import exact_quantiles
from thermowatch.operators.readings import (
    repartition_by_id_block,
    filter_measured,
    filter_timestamped,
)
from thermowatch.operators.windows import (
    WINDOW_KEYS,
    assign_windows_in_blocks,
    classify_aggregated_windows,
    reading_sum_aggs,
    repartition_by_window_block,
    with_status,
)
from thermowatch.settings import DEFAULTS, Settings
from thermowatch.sources.scratch import materialize
from thermowatch.sources.tables import read_table


def estimate_clock_offsets(readings: DataFrame) -> DataFrame:
    """Estimate each device's clock offset, `shift_s`, as the median of ingestion time minus event time."""
    lag = (F.unix_seconds("received_at") - F.col("t")).alias("lag")
    deduplicated = repartition_by_id_block(
        filter_timestamped(readings).select("reading_id", "device_id", lag)
    ).distinct()
    histogram = deduplicated.groupBy("device_id", "lag").count()
    return exact_quantiles(
        histogram, ["device_id"], "lag", {"shift_s": 50}, block_width=DAY
    ).drop("n")


def corrected_clock_verdicts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify every window after correcting each device's timestamps for its constant clock offset.

    `on_time_status` is the status a live job with the same correction would have reported. It uses
    only readings received before the window's end, and is null if there are too few.
    """
    detector = Detector.fixed(settings)
    offsets = materialize(
        estimate_clock_offsets(read_table(spark, data_dir, "readings"))
    )
    history = filter_measured(read_table(spark, data_dir, "readings"))
    corrected = lookup(history, offsets, "device_id").withColumn(
        "t", F.col("t") + F.col("shift_s")
    )
    windowed = assign_windows_in_blocks(
        repartition_by_window_block(corrected, settings, task_count(history)), settings
    )
    on_time_aggs = reading_sum_aggs(
        detector, settings, only=F.unix_seconds("received_at") < F.col("window_end")
    )
    overall_aggs = F.struct(*alias_columns(reading_sum_aggs(detector, settings))).alias(
        "everything"
    )
    aggregated = windowed.groupBy(*WINDOW_KEYS, BLOCK, "shift_s").agg(
        overall_aggs, *alias_columns(on_time_aggs)
    )
    on_time_columns = ["on_time_readings", "on_time_status"]
    sums = (
        with_status(aggregated, detector, settings, "on_time_status")
        .withColumn("on_time_readings", F.zeroifnull("n"))
        .select(
            *WINDOW_KEYS,
            "shift_s",
            "everything.*",
            F.col("window_start").alias("anchor"),
            *on_time_columns
        )
    )
    classified = classify_aggregated_windows(sums, detector, settings)
    return classified.select(
        *WINDOW_KEYS, "shift_s", "n", "mean_temp", "sse", "status", *on_time_columns
    )
