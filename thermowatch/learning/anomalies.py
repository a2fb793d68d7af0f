"""Score each window by its distance from the device's own baseline, without labels or a setpoint.

The baseline is the median of each feature over the device's windows, and the scale is estimated from
the nearer quartile, so incidents, which skew to one side, barely affect the fit. A stuck probe is
detected by its lack of variance even though its mean is inside the band.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermowatch.functions.clock import MINUTE, utc_day
from thermowatch.functions.detector import Detector
from thermowatch.functions.values import is_plausible
from thermowatch.operators.blocks import BLOCK
from thermowatch.operators.joins import lookup
from thermowatch.operators.readings import filter_measured
from thermowatch.operators.windows import (
    WINDOW_KEYS,
    assign_windows_in_blocks,
    repartition_by_window_block,
)
from thermowatch.settings import DEFAULTS, Settings
from thermowatch.sources.scratch import materialize
from thermowatch.sources.stored import write_table
from thermowatch.sources.tables import read_table

# Window features, each with a minimum baseline deviation that applies even to the most stable device.
# Units, in order: degrees, degrees per minute, log standard deviation, and fraction of readings.
WINDOW_FEATURES = {"level": 0.1, "slope": 0.03, "spread": 0.4, "faults": 0.02}
ANOMALY_THRESHOLD = 4.0

_SPREAD_FLOOR = 0.005
_MAD_TO_STDDEV = 1.4826


def compute_window_features(
    readings: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute `WINDOW_FEATURES` for every window that the detector evaluates."""
    plausible_temp = F.when(is_plausible(F.col("temperature")), F.col("temperature"))
    return (
        assign_windows_in_blocks(
            repartition_by_window_block(readings, settings), settings
        )
        .groupBy(*WINDOW_KEYS, BLOCK)
        .agg(
            F.count("*").alias("n"),
            F.avg("temperature").alias("mean_temp"),
            F.avg(plausible_temp).alias("level"),
            F.regr_slope(
                plausible_temp, (F.col("t") - F.col("window_start")) / MINUTE
            ).alias("slope"),
            F.log(F.stddev_pop(plausible_temp) + _SPREAD_FLOOR).alias("spread"),
            (1 - F.count(plausible_temp) / F.count("*")).alias("faults"),
        )
        .filter(F.col("n") >= settings.min_readings)
        .drop(BLOCK)
    )


def fit_baselines(windows: DataFrame) -> DataFrame:
    """Estimate the median and a robust standard deviation of each feature per device."""
    aggregations = []
    for feature, min_deviation in WINDOW_FEATURES.items():
        q1, median, q3 = (
            F.percentile_approx(feature, [0.25, 0.5, 0.75], 500)[index]
            for index in range(3)
        )
        deviation = F.greatest(
            F.least(median - q1, q3 - median) * _MAD_TO_STDDEV, F.lit(min_deviation)
        )
        aggregations += [
            median.alias(f"usual_{feature}"),
            deviation.alias(f"{feature}_deviation"),
        ]
    # Repartition first so that each device-day produces one percentile sketch instead of one per task.
    return (
        windows.repartition("device_id", utc_day("window_start"))
        .groupBy("device_id")
        .agg(*aggregations)
    )


def score_windows(windows: DataFrame, baselines: DataFrame) -> DataFrame:
    """Add each window's largest absolute robust z-score as `score`, and the feature that produced it as `trait`."""
    z_scores = (
        F.struct(
            (
                F.abs(F.col(feature) - F.col(f"usual_{feature}"))
                / F.col(f"{feature}_deviation")
            ).alias("score"),
            F.lit(feature).alias("trait"),
        )
        for feature in WINDOW_FEATURES
    )
    scored = lookup(windows, baselines, "device_id").withColumn(
        "worst", F.greatest(*z_scores)
    )
    return scored.select(*windows.columns, "worst.*")


def learn_window_anomalies(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Fit and save a baseline for each device, then compute an anomaly score for every window."""
    windows = materialize(
        compute_window_features(
            filter_measured(read_table(spark, data_dir, "readings")), settings
        )
    )
    baselines = write_table(fit_baselines(windows), output, "device_baselines")
    return score_windows(windows, baselines).select(
        *WINDOW_KEYS,
        "n",
        "mean_temp",
        Detector.fixed(settings).in_band(F.col("mean_temp")).alias("in_band"),
        "score",
        "trait",
        (F.col("score") > ANOMALY_THRESHOLD).alias("unusual"),
    )
