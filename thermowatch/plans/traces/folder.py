"""Jobs that process a folder of CSV files, one per trace. Rerunning a job overwrites its previous output."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermowatch.functions.detector import INCONCLUSIVE, NORMAL, TURNED_OFF, Detector
from thermowatch.operators.frames import replay_trace_frames, trace_frames
from thermowatch.operators.profiles import is_valid_setting, with_profiles
from thermowatch.operators.traces import (
    select_bad_lines,
    filter_data_rows,
    parse_traces,
)
from thermowatch.settings import DEFAULTS, Settings
from thermowatch.sources.scratch import cached
from thermowatch.sources.stored import claim_output_path, write_table
from thermowatch.sources.trace_folder import read_trace_folder

OPENING_FRAMES = 60

_FINDINGS = {
    NORMAL: "working normally",
    TURNED_OFF: "seemingly turned off",
    INCONCLUSIVE: "inconclusive, possibly open",
}


@contextmanager
def _read_validated_rows(
    spark: SparkSession, folder: str, output: str
) -> Iterator[DataFrame]:
    """Read the folder once, write invalid lines and files to `rejected_lines`, and yield the valid data rows."""
    with cached(read_trace_folder(spark, folder)) as files:
        lines = parse_traces(files)
        write_table(select_bad_lines(lines), output, "rejected_lines")
        yield filter_data_rows(lines)


def load_trace_folder(
    spark: SparkSession, folder: str, output: str, manifest: DataFrame | None = None
) -> DataFrame:
    """Load the files into the `trace_rows` table. `manifest` maps each `trace_id` to its `device_id`."""
    with _read_validated_rows(spark, folder, output) as rows:
        if manifest is None:
            rows = rows.withColumn("device_id", F.lit(None).cast("string"))
        else:
            rows = rows.join(
                manifest.select(F.col("trace_id").cast("string"), "device_id"),
                "trace_id",
                "left",
            )
        return write_table(
            rows.select("trace_id", "line_no", "device_id", "t", "temperature"),
            output,
            "trace_rows",
        )


def replay_trace_folder(
    spark: SparkSession,
    folder: str,
    output: str,
    settings: Settings = DEFAULTS,
    max_frames: int | None = None,
) -> DataFrame:
    """Replay every file, latching its first switch-off.

    Results are written to `frame_verdicts`, or to `opening_verdicts` if `max_frames` is set.
    """
    with _read_validated_rows(spark, folder, output) as rows:
        frames = replay_trace_frames(trace_frames(rows, settings, max_frames), settings)
        verdicts = frames.select(
            "trace_id", "position", "t0", "mean_temp", "onset", "sse", "verdict"
        )
        return write_table(
            verdicts,
            output,
            "frame_verdicts" if max_frames is None else "opening_verdicts",
        )


def report_trace_folder(
    spark: SparkSession,
    folder: str,
    output: str,
    settings: Settings = DEFAULTS,
    frames: int = OPENING_FRAMES,
) -> DataFrame:
    """Write one text line to `report` for each of the first `frames` frames of every file, in order.

    Undecided frames are skipped. Readings are about a minute apart, so a frame's position is reported as its minute.
    """
    return _write_report(
        replay_trace_folder(spark, folder, output, settings, frames), f"{output}/report"
    )


def _write_report(verdicts: DataFrame, path: str) -> DataFrame:
    findings = F.create_map(
        *(F.lit(text) for pair in _FINDINGS.items() for text in pair)
    )
    line = F.format_string(
        "Trace %s, minute %d: %s", "trace_id", "position", findings[F.col("verdict")]
    )
    report = verdicts.filter(F.col("verdict").isin(*_FINDINGS)).select(
        "trace_id",
        F.col("position").alias("minute_no"),
        "verdict",
        line.alias("report_line"),
    )
    sorted_report = report.repartition("trace_id").sortWithinPartitions(
        "trace_id", "minute_no"
    )
    sorted_report.select("report_line").write.mode("overwrite").text(
        claim_output_path(verdicts.sparkSession, path)
    )
    return report


def replay_folder_by_manifest(
    spark: SparkSession,
    folder: str,
    output: str,
    manifest: DataFrame,
    profiles: DataFrame,
    setpoints: DataFrame | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Replay traces from multiple incubators in one run, using each trace's device profile.

    `manifest` maps each `trace_id` to its `device_id`, and `setpoints` overrides the profile's
    `setpoint` for individual traces. Missing or invalid values fall back to `settings`.
    Writes the `profiled_frame_verdicts` table and the `profiled_report` text report to `output`.
    """
    trace_id = F.col("trace_id").cast("string")
    traces = manifest.select(trace_id, "device_id")
    if setpoints is None:
        traces = traces.withColumn("own_setpoint", F.lit(None).cast("double"))
    else:
        traces = traces.join(
            setpoints.select(trace_id, F.col("setpoint").alias("own_setpoint")),
            "trace_id",
            "full",
        )
    override = F.col("own_setpoint")
    with _read_validated_rows(spark, folder, output) as rows:
        profiled = with_profiles(
            rows.join(traces, "trace_id", "left"), profiles, settings
        )
        rows = profiled.withColumn(
            "setpoint",
            F.when(is_valid_setting("setpoint", override), override).otherwise(
                F.col("setpoint")
            ),
        )
        frames = replay_trace_frames(
            trace_frames(rows, settings), settings, Detector.per_row()
        )
        columns = [
            "trace_id",
            "position",
            "device_id",
            "setpoint",
            "t0",
            "mean_temp",
            "onset",
            "sse",
            "verdict",
        ]
        verdicts = write_table(
            frames.select(columns), output, "profiled_frame_verdicts"
        )
    _write_report(verdicts, f"{output}/profiled_report")
    return verdicts
