"""Verdicts for individual boards that share a device name."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermowatch.functions.detector import STABLE, Detector
from thermowatch.functions.values import alias_columns
from thermowatch.operators.blocks import BLOCK, key_hash
from thermowatch.operators.windows import (
    WINDOW_KEYS,
    assign_windows_in_blocks,
    is_alert,
    classify_aggregated_windows,
    merge_sum_aggs,
    reading_sum_aggs,
    repartition_by_window_block,
    with_status,
)
from thermowatch.plans.quality.boards import split_shared_names
from thermowatch.settings import DEFAULTS, Settings
from thermowatch.sources.scratch import create_scratch_folder
from thermowatch.sources.stored import write_table

_BOARD_WINDOW_KEYS = ["device_id", "board_no", "window_start"]


def classify_board_windows(
    readings: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify the windows of each board from `split_shared_names`, adding the device-level `name_status`.

    A window is `masked` if the device name is Stable overall but the board is not. Readings are shuffled once, and
    device-level sums are rolled up from board-level sums. Each `reading_ids` array covers only one board's window.
    """
    detector = Detector.fixed(settings)
    keys = [*WINDOW_KEYS, BLOCK]
    sums = reading_sum_aggs(detector, settings)
    ids = F.sort_array(F.collect_list("reading_id")).alias("reading_ids")
    windowed = assign_windows_in_blocks(
        repartition_by_window_block(readings, settings), settings
    )
    board_sums = windowed.groupBy(key_hash(*keys), *keys, "board_no").agg(
        ids, *alias_columns(sums)
    )

    device_sums = {
        name: total.over(Window.partitionBy("key_hash", *keys))
        for name, total in merge_sum_aggs().items()
    }
    combined = board_sums.select(
        *_BOARD_WINDOW_KEYS,
        "reading_ids",
        F.struct(*sums).alias("own"),
        *alias_columns(device_sums)
    )
    board_windows = (
        with_status(combined, detector, settings, "name_status")
        .drop(*sums)
        .select("*", "own.*")
    )
    classified = classify_aggregated_windows(
        board_windows.withColumn("anchor", F.col("window_start")), detector, settings
    )
    masked = ((F.col("name_status") == STABLE) & is_alert()).alias("masked")
    return classified.select(
        *_BOARD_WINDOW_KEYS,
        "reading_ids",
        "n",
        "mean_temp",
        "sse",
        "status",
        "name_status",
        masked
    )


def board_verdicts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Classify each board separately, so that averaging over a shared device name does not mask a failing board."""
    output = output or create_scratch_folder(spark)
    return write_table(
        classify_board_windows(split_shared_names(spark, data_dir, output), settings),
        output,
        "board_verdicts",
    )
