"""Cluster the fleet's devices by thermal behaviour."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermowatch.functions.detector import Detector
from thermowatch.operators.blocks import assign_axis_blocks, running
from thermowatch.plans.inputs import load_clean_history
from thermowatch.settings import DEFAULTS, Settings
from thermowatch.sources.scratch import materialize

log = logging.getLogger(__name__)

MIN_READINGS = 30
FEATURES = ["mean_temp", "sd_temp", "mean_step", "in_band_share"]

# k-means can converge to a poor local optimum. Restart while the fraction of unexplained variance exceeds this.
TARGET_SILHOUETTE = 0.4
MAX_STARTS = 5

# Features with a smaller standard deviation are treated as constant, so scaling does not amplify rounding error.
_EPSILON = 1e-12


def _compute_device_features(history: DataFrame, settings: Settings) -> DataFrame:
    temperature = F.col("temperature")
    previous_reading = {"previous": (F.max, F.struct("t", "temperature"))}
    return (
        running(
            assign_axis_blocks(history, "t"),
            ["device_id"],
            "t",
            earlier=previous_reading,
        )
        .groupBy("device_id")
        .agg(
            F.count("*").alias("n"),
            F.avg(temperature).alias("mean_temp"),
            F.stddev_pop(temperature).alias("sd_temp"),
            F.avg(F.abs(temperature - F.col("previous.temperature"))).alias(
                "mean_step"
            ),
            F.avg(Detector.fixed(settings).in_band(temperature).cast("int")).alias(
                "in_band_share"
            ),
        )
        .filter(F.col("n") >= MIN_READINGS)
        .drop("n")
    )


def cluster_devices(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, clusters: int = 4
) -> DataFrame:
    """Cluster devices by mean, spread, mean absolute change and time in band to find which could share a profile."""
    devices = materialize(
        _compute_device_features(load_clean_history(spark, data_dir), settings)
    )
    moments = devices.agg(
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in FEATURES)
    ).first()
    z_scores = [
        (F.col(name) - mean) / sd
        for name, (mean, sd) in zip(FEATURES, moments)
        if sd and sd > _EPSILON
    ]
    if not z_scores:
        return devices.withColumn("cluster_no", F.lit(0))
    scaled = devices.withColumn("features", array_to_vector(F.array(*z_scores)))
    total_sum_squares = devices.count() * len(z_scores)

    models = []
    for seed in range(MAX_STARTS):
        models.append(
            KMeans(
                k=clusters, seed=seed, maxIter=100, tol=1e-6, predictionCol="cluster_no"
            ).fit(scaled)
        )
        if models[-1].summary.trainingCost <= TARGET_SILHOUETTE * total_sum_squares:
            break
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    if (
        unexplained := best_model.summary.trainingCost / total_sum_squares
    ) > TARGET_SILHOUETTE:
        log.warning(
            "the best of %d starts leaves %.0f%% of the variance; try more clusters",
            MAX_STARTS,
            100 * unexplained,
        )
    return best_model.transform(scaled).select(*devices.columns, "cluster_no")
