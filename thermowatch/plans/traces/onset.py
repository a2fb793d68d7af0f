"""Estimate the switch-off time from a complete trace.

Every reading's timestamp is a candidate onset. Its SSE differs from that of a flat line only by sums
over later readings, so reverse cumulative sums score all candidates without a self-join.
"""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermowatch.functions.detector import Detector
from thermowatch.operators.blocks import (
    BLOCK,
    OWN_ROW,
    assign_axis_blocks,
    block_window,
    cumulative_rows,
    task_count_for_size,
)
from thermowatch.operators.profiles import with_profiles
from thermowatch.operators.traces import parse_traces, filter_plausible_rows
from thermowatch.settings import DEFAULTS, Settings
from thermowatch.sources.tables import read_table

MIN_READINGS = 5
TIE_TOLERANCE = 1e-6

# In time constants: remaining heat is negligible at 64-bit precision after _MARGIN; nothing underflows within _BLOCK.
_MARGIN, _BLOCK = 40, 200
# In bytes: a timestamp, a comma, one digit and a line terminator.
_MIN_LINE_LENGTH = 23


def _with_candidate_errors(per_second_sums: DataFrame, settings: Settings) -> DataFrame:
    """Add `flat_sse`, and the `sse` of an onset at each second, to a trace's per-second aggregates.

    After the onset the curve is the resting temperature plus `drop * heat`. The error therefore changes
    by `at_rest`, which assumes instant cooling, and by two sums weighted by the remaining heat. Those
    sums are computed per time block, since `heat` would underflow over a trace spanning months.
    """
    detector = Detector.fixed(settings)
    drop, n = detector.full_drop, F.col("n")
    by_trace = Window.partitionBy("trace_id")
    above_rest = F.col("excess") + n * drop
    with_totals = per_second_sums.withColumns(
        {
            "flat_sse": F.sum("excess_sq").over(by_trace),
            "at_rest": F.sum(drop * (F.col("excess") + above_rest)).over(
                cumulative_rows(by_trace.orderBy(F.desc("t")))
            ),
        }
    )

    width, margin = (
        math.ceil(span / settings.cooling_rate) for span in (_BLOCK, _MARGIN)
    )
    with_blocks = assign_axis_blocks(with_totals, "t", width, after=margin)
    first_t = F.min("t").over(Window.partitionBy("trace_id", BLOCK))
    heat = F.col("heat")
    reverse_window = cumulative_rows(block_window(["trace_id"], F.desc("t")))
    cooling_term = (
        drop * drop * F.sum(n * heat * heat).over(reverse_window) / (heat * heat)
        - 2 * drop * F.sum(above_rest * heat).over(reverse_window) / heat
    )
    return (
        with_blocks.withColumn("heat", detector.heat_left(F.col("t") - first_t))
        .withColumn(
            "sse",
            F.greatest(
                F.col("flat_sse") + (F.col("at_rest") + cooling_term), F.lit(0.0)
            ),
        )
        .filter(OWN_ROW)
    )


def best_onset(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the switch-off time that minimises the cooling curve's SSE over each complete trace."""
    files = read_table(spark, data_dir, "trace_files")
    (total_bytes,) = files.agg(F.zeroifnull(F.sum(F.octet_length("csv_text")))).first()
    files = with_profiles(
        files, read_table(spark, data_dir, "device_profiles"), settings, ["setpoint"]
    )
    # All downstream operations are per trace, so this is the only shuffle.
    files = files.repartition(
        task_count_for_size(spark, total_bytes // _MIN_LINE_LENGTH), "trace_id"
    )
    excess = F.col("temperature") - F.col("setpoint")
    per_second_sums = (
        filter_plausible_rows(parse_traces(files))
        .groupBy("trace_id", "t")
        .agg(
            F.count("*").alias("n"),
            F.sum(excess).alias("excess"),
            F.sum(excess * excess).alias("excess_sq"),
        )
    )
    is_best = (
        F.col("sse")
        <= F.min("sse").over(Window.partitionBy("trace_id")) + TIE_TOLERANCE
    )
    return (
        _with_candidate_errors(per_second_sums, settings)
        .withColumn("best_t", F.when(is_best, F.col("t")))
        .groupBy("trace_id")
        .agg(
            F.sum("n").alias("n"),
            F.min("best_t").alias("onset"),
            F.min_by("sse", "best_t").alias("sse"),
            F.max("flat_sse").alias("flat_sse"),
        )
        .filter(F.col("n") >= MIN_READINGS)
    )
