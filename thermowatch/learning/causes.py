"""Classify an incident's cause from the readings around its onset."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermowatch.functions.values import is_valid_temperature
from thermowatch.learning.classifier import train_and_predict
from thermowatch.operators.joins import interval_join
from thermowatch.operators.readings import filter_measured
from thermowatch.sources.tables import read_table

LOOKBACK_SECONDS = 600
LOOKAHEAD_SECONDS = 900
STAGE_SECONDS = 150
MIN_READINGS = 4


def extract_onset_features(readings: DataFrame, starts: DataFrame) -> DataFrame:
    """Return the post-onset reading count `n` and the feature array `measures` for each `device_id` and `start`."""
    temperature = F.col("temperature")
    valid_temp = F.when(is_valid_temperature(temperature), temperature)
    per_second = (
        filter_measured(readings)
        .groupBy("device_id", "t")
        .agg(
            F.count("*").alias("n"),
            F.count(valid_temp).alias("sound"),
            F.avg(valid_temp).alias("level"),
        )
    )
    intervals = starts.withColumns(
        {
            "first": F.col("start") - LOOKBACK_SECONDS,
            "last": F.col("start") + LOOKAHEAD_SECONDS - 1,
        }
    )
    elapsed = F.col("t") - F.col("start")
    level = F.col("level")
    is_after = elapsed >= 0

    pre_onset_mean = F.avg(F.when(~is_after, level))
    stage_means = [
        F.avg(
            F.when(elapsed.between(stage_start, stage_start + STAGE_SECONDS - 1), level)
        )
        for stage_start in range(-STAGE_SECONDS, LOOKAHEAD_SECONDS, STAGE_SECONDS)
    ]
    baseline = F.coalesce(pre_onset_mean, *stage_means)
    features = [
        *(stage_mean - baseline for stage_mean in stage_means),
        *(later - earlier for earlier, later in pairwise(stage_means)),
        F.try_divide(stage_means[-1] - stage_means[-4], stage_means[-1] - baseline),
        F.min(F.when(is_after, level)) - baseline,
        F.max(F.when(is_after, level)) - baseline,
        *(F.stddev_pop(F.when(mask, level)) for mask in (~is_after, is_after)),
        *(
            F.sum(F.when(mask, F.col("sound"))) / F.sum(F.when(mask, F.col("n")))
            for mask in (~is_after, is_after)
        ),
    ]
    # Round off floating-point differences from summation order, so the same readings always give the same model.
    rounded_features = F.array(
        *(F.round(F.zeroifnull(feature), 6) for feature in features)
    )
    return (
        interval_join(per_second, intervals, "device_id", "t", "first", "last")
        .groupBy("device_id", "start")
        .agg(
            F.sum(F.when(is_after, F.col("n"))).alias("n"),
            rounded_features.alias("measures"),
        )
    )


def learn_incident_causes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a classifier on the incident notes to predict an incident's cause from its first 15 minutes."""
    notes = read_table(spark, data_dir, "incident_notes").withColumn(
        "start", F.unix_seconds("started_at")
    )
    keys = ["device_id", "start"]
    onsets = extract_onset_features(
        read_table(spark, data_dir, "readings"), notes.select(keys).distinct()
    )
    examples = notes.join(onsets.filter(F.col("n") >= MIN_READINGS), keys).select(
        "note_id", "n", "cause", "measures"
    )
    predictions = train_and_predict(
        examples, "note_id", "cause", output, "incident_causes"
    )
    return predictions.select("note_id", "n", "held_out", "cause", "predicted")
