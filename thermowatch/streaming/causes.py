"""Streaming alerts with a predicted cause, from a model trained on historical readings and the staff logbook.

Features come from the alert's own window only: mean temperature, slope, dispersion, the share of
readings free of probe faults, and the implied heating power. Historical and streaming data use the
same aggregations, which avoids training-serving skew.
"""

import json
from collections.abc import Sequence
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermowatch.functions.clock import MINUTE
from thermowatch.functions.detector import Detector
from thermowatch.functions.values import is_valid_temperature, alias_columns
from thermowatch.learning.classifier import predict, train
from thermowatch.operators.alerts import MessageFormat
from thermowatch.operators.blocks import BLOCK
from thermowatch.operators.joins import interval_join
from thermowatch.operators.readings import filter_measured
from thermowatch.operators.windows import (
    WINDOW_KEYS,
    assign_windows_in_blocks,
    is_alert,
    base_sum_aggs,
    second_sum_aggs,
    repartition_by_window_block,
    with_status,
)
from thermowatch.settings import DEFAULTS, Settings
from thermowatch.sources.files import Location
from thermowatch.sources.scratch import materialize
from thermowatch.sources.stored import write_metrics
from thermowatch.streaming.alerts import ALERTS
from thermowatch.streaming.intake import Intake
from thermowatch.streaming.job import StreamJob

MODEL = "alert_causes_model"
TRAINING = "alert_causes_training"
ACCURACY = "alert_causes_accuracy"

EXPLAINED_ALERT = MessageFormat(
    "sensor string, window_start bigint, window_end bigint",
    "sensor string, stable string, predicted string",
)

# Temperatures are summed as fixed-point integers at this scale, so that features do not depend on row order.
_STEPS_PER_DEGREE = 64


def _plausible_sum_aggs() -> dict[str, Column]:
    """Return per-second aggregate expressions that exclude probe faults."""
    y = F.when(
        is_valid_temperature(F.col("temperature")),
        F.round(F.col("temperature") * _STEPS_PER_DEGREE).cast("long"),
    )
    return {
        "sound": F.count(y),
        "y": F.sum(y),
        "yy": F.sum(y * y),
        "lowest": F.min(y),
        "highest": F.max(y),
    }


def _extract_alert_features(
    seconds_df: DataFrame, settings: Settings, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate per-second sums by window and return the alerts, each with its feature array in `measures`."""
    detector = Detector.fixed(settings)
    x = F.col("t") - F.col("window_start")
    y = F.col("y")
    n_valid = F.col("sound")
    terms = {
        "sound": n_valid,
        "x": n_valid * x,
        "y": y,
        "xx": n_valid * x * x,
        "xy": x * y,
        "yy": F.col("yy"),
    }
    feature_aggs = {name: F.sum(term) for name, term in terms.items()}
    feature_aggs |= {"lowest": F.min("lowest"), "highest": F.max("highest")}
    windows_df = seconds_df.groupBy(*WINDOW_KEYS, *extra_keys).agg(
        *alias_columns(second_sum_aggs(detector, settings) | feature_aggs)
    )

    def mean(name: str) -> Column:
        return F.try_divide(F.col(name), F.col("sound"))

    mean_temp = mean("y") / _STEPS_PER_DEGREE
    covariance = mean("xy") - mean("x") * mean("y")
    scaled_slope = F.try_divide(covariance, mean("xx") - mean("x") ** 2)
    slope = scaled_slope / _STEPS_PER_DEGREE
    features = [
        mean_temp,
        slope * MINUTE,
        1
        + (slope / settings.cooling_rate + mean_temp - detector.setpoint)
        / detector.full_drop,
        F.sqrt(F.abs(mean("yy") - mean("y") ** 2 - scaled_slope * covariance))
        / _STEPS_PER_DEGREE,
        (F.col("highest") - F.col("lowest")) / _STEPS_PER_DEGREE,
        F.col("sound") / F.col("n"),
    ]
    alerts_df = with_status(windows_df, detector, settings).filter(is_alert())
    return alerts_df.select(
        F.col("device_id").alias("sensor"),
        "window_start",
        (F.col("window_start") + settings.window_seconds).alias("window_end"),
        F.col("status").alias("stable"),
        F.array(*map(F.zeroifnull, features)).alias("measures"),
    )


def with_logged_causes(alerts_df: DataFrame, notes: DataFrame) -> DataFrame:
    """Add `logged_cause` from the notes covering each alert's window end; null if none match or they conflict."""
    intervals_df = notes.dropna(subset=["device_id", "cause"]).select(
        F.col("device_id").alias("sensor"),
        (F.unix_seconds("started_at") + 1).alias("first_end"),
        F.unix_seconds("ended_at").alias("last_end"),
        "cause",
    )
    join_keys = ["sensor", "window_end"]
    matched_df = interval_join(
        alerts_df.select(join_keys),
        intervals_df.distinct(),
        "sensor",
        "window_end",
        "first_end",
        "last_end",
    )
    unique_cause = F.when(F.min("cause") == F.max("cause"), F.min("cause")).alias(
        "logged_cause"
    )
    return alerts_df.join(
        matched_df.groupBy(join_keys).agg(unique_cause), join_keys, "left"
    )


def _train_model(
    job: StreamJob,
    history: DataFrame,
    notes: DataFrame,
    cutoff: datetime,
    settings: Settings,
) -> None:
    """Train and save a model if any alerts are labelled, then write the metrics that mark training as complete."""
    cutoff_ts = F.timestamp_seconds(F.lit(cutoff.timestamp()))
    notes = notes.filter((F.col("ended_at") < cutoff_ts) & F.col("cause").isNotNull())
    readings_df = filter_measured(history.filter(F.col("received_at") < cutoff_ts))
    partitioned_df = repartition_by_window_block(readings_df, settings)
    seconds_df = partitioned_df.groupBy("device_id", BLOCK, "t").agg(
        *alias_columns(base_sum_aggs(settings) | _plausible_sum_aggs())
    )
    alerts_df = materialize(
        _extract_alert_features(
            assign_windows_in_blocks(seconds_df, settings), settings, [BLOCK]
        )
    )
    train_df = materialize(
        with_logged_causes(alerts_df, notes).filter(F.col("logged_cause").isNotNull())
    )
    if example_count := train_df.count():
        train(
            train_df.withColumn("key", F.struct("sensor", "window_start")),
            "key",
            "logged_cause",
            job.path(MODEL),
        )
    most_common = (
        notes.groupBy("cause").count().orderBy(F.desc("count"), "cause").first()
    )
    write_metrics(
        job.spark,
        {"examples": example_count, "usual_cause": most_common and most_common.cause},
        job.output,
        TRAINING,
    )


def run_alert_causes(
    job: StreamJob,
    history: DataFrame,
    notes: DataFrame,
    settings: Settings = DEFAULTS,
    learn_before: str = "9999-01-01T00:00:00Z",
) -> None:
    """Publish each live alert with a cause predicted from similar alerts in the logbook.

    The first run trains on readings received, and notes ended, before `learn_before`.
    Later runs load the saved model. Without labelled alerts, predictions fall back to the most common cause.
    """
    metrics_file = Location(job.spark, f"{job.path(TRAINING)}.json")
    if not metrics_file.read():
        _train_model(
            job, history, notes, datetime.fromisoformat(learn_before), settings
        )
    metrics = json.loads(metrics_file.read())
    model = PipelineModel.load(job.path(MODEL)) if metrics["examples"] else None
    publish = job.publisher(ALERTS, EXPLAINED_ALERT)

    def predict_and_publish(seconds_df: DataFrame, batch_id: int) -> None:
        alerts_df = _extract_alert_features(seconds_df, settings)
        fallback_cause = F.lit(metrics["usual_cause"]).cast("string")
        publish(
            (
                predict(alerts_df, model)
                if model
                else alerts_df.withColumn("predicted", fallback_cause)
            ),
            batch_id,
        )

    Intake(job, settings, predict_and_publish, _plausible_sum_aggs()).run()


def evaluate_alert_causes(job: StreamJob, notes: DataFrame) -> DataFrame:
    """Return the alerts stored by `run_alert_causes` with their logged causes, and write accuracy metrics."""
    alerts_df = materialize(
        with_logged_causes(
            EXPLAINED_ALERT.decode(job.table(ALERTS)).drop("payload"), notes
        )
    )
    is_correct = F.col("predicted").eqNullSafe(F.col("logged_cause")).cast("int")
    labelled_df = alerts_df.filter(F.col("logged_cause").isNotNull())
    metrics = labelled_df.agg(
        F.count("*").alias("logged_alerts"), F.avg(is_correct).alias("accuracy")
    ).first()
    write_metrics(job.spark, metrics.asDict(), job.output, ACCURACY)
    return alerts_df.select(
        "sensor", "window_start", "stable", "predicted", "logged_cause"
    )
