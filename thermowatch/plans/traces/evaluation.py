"""Evaluate replay verdicts against staff-labelled scenarios."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermowatch.functions.detector import INCONCLUSIVE, TURNED_OFF, Detector
from thermowatch.functions.values import alias_columns
from thermowatch.operators.frames import frame_sse, replay_trace_frames, trace_frames
from thermowatch.operators.traces import filter_data_rows
from thermowatch.plans.inputs import load_trace_lines
from thermowatch.settings import DEFAULTS, Settings
from thermowatch.sources.tables import SWITCHED_OFF, read_table


def replay_confusion(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a confusion matrix of trace counts by labelled scenario and most severe replay verdict."""
    frames = replay_trace_frames(
        trace_frames(filter_data_rows(load_trace_lines(spark, data_dir)), settings),
        settings,
    )
    worst_verdict = (
        F.when(F.max(F.col("verdict") == TURNED_OFF), TURNED_OFF)
        .when(F.max(F.col("verdict") == INCONCLUSIVE), INCONCLUSIVE)
        .otherwise("quiet")
    )
    counts = (
        read_table(spark, data_dir, "trace_files")
        .select("trace_id")
        .join(
            frames.groupBy("trace_id").agg(worst_verdict.alias("outcome")),
            "trace_id",
            "left",
        )
        .join(read_table(spark, data_dir, "trace_labels"), "trace_id", "left")
        .fillna({"scenario": "(none)", "outcome": "no_frames"})
        .groupBy("scenario", "outcome")
        .agg(F.count("*").alias("traces"))
    )
    return counts.withColumn(
        "scenario_share",
        F.col("traces") / F.sum("traces").over(Window.partitionBy("scenario")),
    )


def tune_fit_threshold(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    max_tenths: int = 50,
) -> DataFrame:
    """Score each fit threshold, in tenths, against the labelled switch-offs and flag the best by F1.

    A trace latches at any threshold above the minimum SSE of its out-of-band frames, so one pass scores them all.
    """
    detector = Detector.fixed(settings)
    min_errors = (
        trace_frames(filter_data_rows(load_trace_lines(spark, data_dir)), settings)
        .filter(~detector.in_band(F.col("mean_temp")))
        .groupBy("trace_id")
        .agg(
            F.min(frame_sse(detector, settings.frame_rows, F.col("t0"))).alias(
                "least_sse"
            )
        )
    )
    labelled = (
        read_table(spark, data_dir, "trace_labels")
        .filter(F.col("scenario").isNotNull())
        .join(read_table(spark, data_dir, "trace_files"), "trace_id", "left_semi")
        .join(min_errors, "trace_id", "left")
    )
    actual = F.col("scenario") == SWITCHED_OFF
    predicted = F.coalesce(
        F.col("least_sse") < F.col("limit_tenths") / 10, F.lit(False)
    )
    tp, fp, fn = map(
        F.count_if, (actual & predicted, ~actual & predicted, actual & ~predicted)
    )
    f1 = F.zeroifnull(F.try_divide(2 * tp, 2 * tp + fp + fn))
    # A placeholder row ensures every threshold is scored even if no trace is labelled. It does not affect the counts.
    scores = (
        labelled.unionByName(spark.range(1), allowMissingColumns=True)
        .withColumn("limit_tenths", F.explode(F.sequence(F.lit(1), F.lit(max_tenths))))
        .groupBy("limit_tenths")
        .agg(*alias_columns({"hits": tp, "false_alarms": fp, "misses": fn, "f1": f1}))
    )
    best_threshold = F.max_by("limit_tenths", F.struct("f1", -F.col("limit_tenths")))
    return (
        scores.agg(
            F.collect_list(F.struct("*")).alias("scores"), best_threshold.alias("best")
        )
        .select(F.inline("scores"), "best")
        .select(
            *scores.columns, (F.col("limit_tenths") == F.col("best")).alias("chosen")
        )
    )
