"""Detect power outages and shared circuits from incubators that switch off at the same time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermowatch.functions.detector import UNSTABLE
from thermowatch.operators.blocks import OWN_ROW, assign_axis_blocks, block_window
from thermowatch.operators.components import connected_components
from thermowatch.operators.episodes import track_episodes
from thermowatch.operators.joins import lookup
from thermowatch.operators.runs import find_runs
from thermowatch.plans.inputs import load_incubator_windows
from thermowatch.settings import DEFAULTS, Settings
from thermowatch.sources.scratch import materialize

MIN_DEVICES_OFF = 2
COINCIDENCE_SECONDS = 120


def _load_switched_off_windows(
    spark: SparkSession, data_dir: str, settings: Settings, place_col: str
) -> DataFrame:
    """Load windows that follow the cooling curve, for incubators with a non-null `place_col` (site or room)."""
    windows = load_incubator_windows(
        spark, data_dir, settings, place_col, known_place=True
    )
    return track_episodes(windows, settings).filter(F.col("status") == UNSTABLE)


def room_outages(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find likely power outages: contiguous periods in which several incubators in a room are cooling at once."""
    off_windows = materialize(
        _load_switched_off_windows(spark, data_dir, settings, "room").select(
            "room", "window_start", "device_id"
        )
    )
    outage_windows = (
        off_windows.groupBy("room", "window_start")
        .count()
        .filter(F.col("count") >= MIN_DEVICES_OFF)
    )
    outages = find_runs(
        assign_axis_blocks(outage_windows, "window_start"),
        ["room"],
        "window_start",
        {"peak_devices": (F.max, F.col("count"))},
        max_gap=settings.slide_seconds,
    )
    window_starts = F.sequence("run_first", "run_last", F.lit(settings.slide_seconds))
    return (
        outages.withColumn("window_start", F.explode(window_starts))
        .join(off_windows, ["room", "window_start"])
        .groupBy(
            "room",
            F.col("run_first").alias("outage_start"),
            (F.col("run_last") + settings.window_seconds).alias("outage_end"),
            "peak_devices",
        )
        .agg(F.count_distinct("device_id").alias("affected_devices"))
    )


def shared_circuits(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group each site's incubators that may share a circuit, using connected components of coincident switch-offs.

    An edge for every pair of close onsets would be quadratic in a site-wide outage. Linking devices through
    one representative per onset second, chained to the previous one if close, gives the same components.
    """
    onset_windows = _load_switched_off_windows(
        spark, data_dir, settings, "site"
    ).filter(F.col("carried_onset").isNull())
    onsets = materialize(onset_windows.select("site", "onset", "device_id"))
    representatives = onsets.groupBy("site", "onset").agg(
        F.min("device_id").alias("delegate")
    )
    window_spec = block_window(["site"], "onset")
    is_coincident = (
        F.col("onset") - F.lag("onset").over(window_spec) <= COINCIDENCE_SECONDS
    )
    onset_links = (
        assign_axis_blocks(representatives, "onset", before=COINCIDENCE_SECONDS)
        .withColumn(
            "partner",
            F.when(is_coincident, F.lag("delegate").over(window_spec)).otherwise(
                F.col("delegate")
            ),
        )
        .filter(OWN_ROW)
    )
    edges = (
        onsets.join(onset_links, ["site", "onset"])
        .select("site", "device_id", "partner")
        .toDF("zone", "a", "b")
    )

    members = connected_components(edges)
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    return lookup(members, groups, "component").select(
        F.col("node").alias("device_id"),
        F.col("zone").alias("site"),
        "group_id",
        "group_size",
    )
