"""Backtests that evaluate many parameter values in a single pass over historical data."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermowatch.functions.detector import Detector
from thermowatch.operators.blocks import cumulative_rows
from thermowatch.operators.windows import (
    WINDOW_KEYS,
    assign_windows,
    merge_sum_aggs,
    status_from_sums,
    aggregate_windows,
)
from thermowatch.plans.inputs import load_classified_windows, load_measured_history
from thermowatch.settings import DEFAULTS, Settings


def threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    tolerances: Sequence[float] = (0.25, 0.5, 0.75, 1.0),
    fit_limits: Sequence[float] = (0.65, 1.3, 2.0, 2.6),
) -> DataFrame:
    """Count the alerts that each combination of tolerance and fit threshold would have raised over all history."""
    device_aggs = [F.count("*").alias("windows")]
    sweep_aggs = []
    for index, (tolerance, fit_limit) in enumerate(product(tolerances, fit_limits)):
        detector = Detector.fixed(
            replace(settings, tolerance=tolerance, fit_below=fit_limit)
        )
        in_band = detector.in_band(F.col("mean_temp"))
        device_aggs.append(F.count_if(in_band).alias(f"stable{index}"))
        device_aggs.append(
            F.count_if(~in_band & detector.fits(F.col("sse"))).alias(f"unstable{index}")
        )
        stable_count = F.col(f"stable{index}")
        unstable_count = F.col(f"unstable{index}")
        sweep_aggs.append(
            F.struct(
                detector.tolerance.alias("tolerance"),
                detector.fit_below.alias("fit_below"),
                F.zeroifnull(F.sum(stable_count)).alias("stable_windows"),
                F.zeroifnull(F.sum(unstable_count)).alias("unstable_windows"),
                F.zeroifnull(
                    F.sum(F.col("windows") - stable_count - unstable_count)
                ).alias("other_windows"),
                F.count_if(stable_count < F.col("windows")).alias("alerted_devices"),
            )
        )
    device_counts = (
        load_classified_windows(spark, data_dir, settings)
        .groupBy("device_id")
        .agg(*device_aggs)
    )
    return device_counts.agg(F.array(*sweep_aggs).alias("pairs")).select(
        F.inline("pairs")
    )


def lateness_sweep(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    allowances: Sequence[int] = (0, 10, 60, 300, 3600, 86400),
) -> DataFrame:
    """Count the dropped readings and the lost or changed verdicts for each allowed lateness, in seconds.

    Each window's readings are aggregated into tiers by the smallest allowed lateness that accepts them.
    A cumulative sum over the tiers gives the window's aggregates under each allowed lateness.
    """
    allowances = sorted(allowances)
    detector = Detector.fixed(settings)
    lateness = F.unix_seconds("received_at") - F.col("window_end")
    windowed_readings = assign_windows(
        load_measured_history(spark, data_dir), settings
    ).withColumn(
        "tier",
        sum(
            (lateness >= allowed_lateness).cast("int")
            for allowed_lateness in allowances
        ),
    )
    tier_sums = aggregate_windows(
        windowed_readings, detector, settings, carry=["tier"]
    ).withColumn("tier_readings", F.col("n"))

    by_tier = Window.partitionBy(*WINDOW_KEYS).orderBy("tier")
    all_tiers = by_tier.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_sums = tier_sums.withColumns(
        {
            name: agg.over(cumulative_rows(by_tier))
            for name, agg in merge_sum_aggs().items()
        }
    )
    tier_statuses = (
        cumulative_sums.withColumn("status", status_from_sums(detector, settings))
        .withColumns(
            {
                "next_tier": F.lead("tier").over(by_tier),
                "final_status": F.last("status").over(all_tiers),
            }
        )
        .filter(F.col("final_status").isNotNull())
    )

    is_last_tier = F.col("next_tier").isNull()
    sweep_aggs = []
    for tier, allowed_lateness in enumerate(allowances):
        is_classified = (
            (F.col("tier") <= tier)
            & (is_last_tier | (F.col("next_tier") > tier))
            & F.col("status").isNotNull()
        )
        sweep_aggs.append(
            F.struct(
                F.lit(allowed_lateness).cast("long").alias("lateness_s"),
                F.zeroifnull(
                    F.sum(F.when(F.col("tier") > tier, F.col("tier_readings")))
                ).alias("dropped_pairs"),
                (F.count_if(is_last_tier) - F.count_if(is_classified)).alias(
                    "lost_windows"
                ),
                F.count_if(is_classified).alias("judged_windows"),
                F.count_if(
                    is_classified & (F.col("status") != F.col("final_status"))
                ).alias("changed_windows"),
            )
        )
    return tier_statuses.agg(F.array(*sweep_aggs).alias("costs")).select(
        F.inline("costs")
    )
