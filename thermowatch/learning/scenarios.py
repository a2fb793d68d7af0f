"""Classify recorded traces as steady operation, a switch-off, an open door or a door left ajar.

The fixed rules confuse the last three. They differ in how far the temperature drops, how fast, and
whether it levels off, so the features include the maximum drop over several time spans.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermowatch.learning.classifier import train_and_predict
from thermowatch.operators.blocks import cumulative_rows
from thermowatch.operators.traces import filter_plausible_rows
from thermowatch.plans.inputs import load_trace_lines
from thermowatch.sources.tables import read_table

SPANS = (120, 300, 900, 2400)
DEPTHS = (1.5, 3.0, 6.0)


def trace_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feature array `measures` for each trace file. Files without usable rows get all zeros."""
    window = Window.partitionBy("trace_id").orderBy("t", "line_no")
    level, depth = F.col("level"), F.col("depth")
    neighbourhood = F.array_compact(
        F.array(*(F.lag("temperature", offset).over(window) for offset in (-1, 0, 1)))
    )
    # Remove isolated spikes with a three-row median filter, taking the lower value if there are only two rows.
    rolling_median = F.sort_array(neighbourhood)[
        F.floor((F.size(neighbourhood) - 1) / 2)
    ]
    drops = {}
    for span in SPANS:
        lookback = (
            Window.partitionBy("trace_id")
            .orderBy("t")
            .rangeBetween(Window.unboundedPreceding, -span)
        )
        drops[f"fall{span}"] = (
            (F.last(level).over(lookback) - level)
            * span
            / (F.col("t") - F.last("t").over(lookback))
        )
    readings = (
        filter_plausible_rows(load_trace_lines(spark, data_dir))
        .withColumn("level", rolling_median)
        .withColumns(
            {"depth": F.max(level).over(cumulative_rows(window)) - level, **drops}
        )
    )
    features = [
        F.max(depth),
        F.stddev_pop(level),
        *(F.max(name) for name in drops),
        *(F.try_divide(F.max(name), F.max(depth)) for name in drops),
        *(F.avg((depth > threshold).cast("int")) for threshold in DEPTHS),
        F.avg(F.when(depth > DEPTHS[0], (F.col(f"fall{SPANS[1]}") > 0.1).cast("int"))),
    ]
    trace_features = readings.groupBy("trace_id").agg(
        F.array(*map(F.zeroifnull, features)).alias("measures")
    )
    files = read_table(spark, data_dir, "trace_files").join(
        trace_features, "trace_id", "left"
    )
    return files.select(
        "trace_id",
        F.coalesce("measures", F.lit([0.0] * len(features))).alias("measures"),
    )


def learn_trace_scenarios(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a classifier on the labelled traces and predict the scenario of every trace."""
    examples = trace_measures(spark, data_dir).join(
        read_table(spark, data_dir, "trace_labels"), "trace_id", "left"
    )
    predictions = train_and_predict(
        examples, "trace_id", "scenario", output, "trace_scenarios"
    )
    return predictions.select(
        "trace_id", "held_out", "scenario", "predicted", "confidence"
    )
