"""Audit and replay the stored trace files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermowatch.functions.detector import (
    INCONCLUSIVE,
    NORMAL,
    TURNED_OFF,
    UNDECIDED,
    Detector,
)
from thermowatch.operators.blocks import preceding_rows, cumulative_rows
from thermowatch.operators.frames import trace_window, replay_trace_frames, trace_frames
from thermowatch.operators.profiles import with_profiles
from thermowatch.operators.traces import (
    BAD_LINE,
    HEADER,
    filter_data_rows,
    is_data_line,
    parse_traces,
)
from thermowatch.plans.inputs import load_trace_lines
from thermowatch.settings import DEFAULTS, Settings
from thermowatch.sources.tables import read_table


def trace_file_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each trace file's data quality metrics and whether it has enough rows, in time order, to replay."""
    previous_t = F.last("t", ignorenulls=True).over(preceding_rows(trace_window()))
    lines = load_trace_lines(spark, data_dir).withColumn(
        "steps_back", F.col("t") < previous_t
    )
    audit = lines.groupBy("trace_id").agg(
        F.max(F.col("kind") == HEADER).alias("header_ok"),
        F.count_if(is_data_line()).alias("accepted_lines"),
        F.count_if(F.col("kind") == BAD_LINE).alias("bad_lines"),
        F.count_if(is_data_line() & F.col("temperature").isNull()).alias(
            "missing_values"
        ),
        F.count_if("steps_back").alias("backward_steps"),
        (F.count("t") - F.count_distinct("t")).alias("repeated_times"),
        F.min("t").alias("min_t"),
        F.max("t").alias("max_t"),
    )
    is_replayable = (F.col("accepted_lines") >= settings.frame_rows) & (
        F.col("backward_steps") == 0
    )
    return audit.withColumn("fit_for_replay", is_replayable)


def cooling_residuals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each reading's residual against the cooling curve, from the onset of each switched-off trace."""
    detector = Detector.fixed(settings)
    frames = trace_frames(
        filter_data_rows(load_trace_lines(spark, data_dir)),
        settings,
        keep_leading_rows=True,
    )
    # A frame is stored on its last row, so look ahead: a row is in the switch-off if the frame it starts has latched.
    lookahead_window = trace_window().rowsBetween(0, settings.frame_rows - 1)
    rows = replay_trace_frames(frames, settings).withColumn(
        "onset", F.max("onset").over(lookahead_window)
    )
    elapsed = F.col("t") - F.col("onset")
    residual = F.col("temperature") - detector.expected(elapsed)
    return rows.filter(F.col("onset").isNotNull()).select(
        "trace_id",
        "line_no",
        elapsed.alias("elapsed"),
        detector.expected(elapsed).alias("expected"),
        residual.alias("residual"),
        F.sum(F.coalesce(residual**2, F.lit(0.0)))
        .over(cumulative_rows(trace_window()))
        .alias("running_sse"),
    )


def replay_profiled_traces(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Replay each trace using its device profile and summarise its verdicts."""
    files = read_table(spark, data_dir, "trace_files", spread_by="trace_id")
    files = with_profiles(
        files, read_table(spark, data_dir, "device_profiles"), settings
    )
    frames = replay_trace_frames(
        trace_frames(filter_data_rows(parse_traces(files)), settings),
        settings,
        Detector.per_row(),
    )
    count_columns = {
        f"{verdict}_frames": verdict
        for verdict in (NORMAL, TURNED_OFF, INCONCLUSIVE, UNDECIDED)
    }
    outcomes = frames.groupBy("trace_id").agg(
        *(
            F.count_if(F.col("verdict") == verdict).alias(name)
            for name, verdict in count_columns.items()
        ),
        F.max("onset").alias("onset"),
        F.max("latch_position").alias("latch_position"),
    )
    return files.join(outcomes, "trace_id", "left").select(
        "trace_id",
        "setpoint",
        *(F.zeroifnull(name).alias(name) for name in count_columns),
        "onset",
        "latch_position",
    )
