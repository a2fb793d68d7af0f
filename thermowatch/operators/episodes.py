"""Carry a switch-off's onset forward across windows until the device recovers.

When windows are classified independently, a cooling incubator matches the curve for only a few of them,
because the curve restarts from the setpoint in each. Anchoring the curve at the onset keeps it matching.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from thermowatch.functions.detector import STABLE, UNSTABLE, Detector
from thermowatch.functions.values import alias_columns
from thermowatch.operators.blocks import (
    BLOCK,
    assign_axis_blocks,
    block_window,
    preceding_rows,
    cumulative_rows,
    with_block_summaries,
)
from thermowatch.operators.windows import window_sse
from thermowatch.settings import DEFAULTS, Settings


def _preceding_latch(window_spec: WindowSpec) -> Column:
    """Return the latch state over the preceding rows: the latest recovery and the first switch-off after it.

    Each row is tagged with its most recent recovery time. The maximum tag selects the rows since the last
    recovery, and the maximum `earliness` (the negated time) selects the first switch-off among them.
    """
    last_recovery = F.max("recovered").over(cumulative_rows(window_spec))
    return F.max(
        F.struct(last_recovery.alias("recovered"), "earliness", "first_reading")
    ).over(preceding_rows(window_spec))


def _latches_at_day_start(flagged: DataFrame) -> DataFrame:
    """Return the initial latch state, `from_earlier_days`, per device and block. Only end-of-day states matter."""
    recovered_at = F.col("recovered")
    switch_off = F.when(
        F.col("earliness").isNotNull(), F.struct("earliness", "first_reading")
    )
    unrecovered = F.filter(
        "switch_offs",
        lambda event: recovered_at.isNull() | (-event["earliness"] > recovered_at),
    )
    day_window = Window.partitionBy("device_id").orderBy(BLOCK)
    return (
        flagged.groupBy("device_id", BLOCK)
        .agg(
            F.max(recovered_at).alias("recovered"),
            F.collect_list(switch_off).alias("switch_offs"),
        )
        .withColumn("first", F.array_max(unrecovered))
        .select("device_id", BLOCK, "recovered", "first.*")
        .select(
            "device_id", BLOCK, _preceding_latch(day_window).alias("from_earlier_days")
        )
    )


def _carry_onsets(windows: DataFrame) -> DataFrame:
    """Add `carried_onset`, the onset in effect when each window starts, and `carried_from`, the window that set it.

    Until an onset is set, windows are classified independently. The onset therefore comes from the first
    independently Unstable window after the last Stable one, so no sequential scan is needed.
    """
    status = F.col("status")
    start = F.col("window_start")
    flagged = assign_axis_blocks(windows, "window_start").withColumns(
        {
            "recovered": F.when(status == STABLE, start),
            "earliness": F.when(status == UNSTABLE, -start),
            "first_reading": F.when(status == UNSTABLE, F.col("t0")),
        }
    )
    same_day = F.col("from_today")
    prior_days = F.col("from_earlier_days")
    latch = F.when(
        same_day["recovered"].isNull() & prior_days["earliness"].isNotNull(), prior_days
    ).otherwise(same_day)
    onset_columns = {
        "carried_onset": latch["first_reading"],
        "carried_from": -latch["earliness"],
    }
    return (
        with_block_summaries(flagged, _latches_at_day_start(flagged), ["device_id"])
        .withColumn(
            "from_today", _preceding_latch(block_window(["device_id"], "window_start"))
        )
        .select(*windows.columns, *alias_columns(onset_columns))
    )


def _reclassify_from_onset(
    windows: DataFrame, detector: Detector, settings: Settings
) -> DataFrame:
    """Reclassify windows using their `carried_onset`, if any, and add the `onset` in effect after each."""
    origin = F.coalesce("carried_onset", "t0")
    status = F.col("status")
    return (
        windows.withColumn("sse", window_sse(detector, settings, origin))
        .withColumn("status", detector.window_status(F.col("mean_temp"), F.col("sse")))
        .withColumn(
            "onset",
            F.when(status == UNSTABLE, origin).when(
                status != STABLE, F.col("carried_onset")
            ),
        )
    )


def track_episodes(
    windows: DataFrame, settings: Settings = DEFAULTS, detector: Detector | None = None
) -> DataFrame:
    """Reclassify the output of `classify_windows` with onsets carried forward.

    Only a Stable window clears an onset; gaps do not.
    """
    return _reclassify_from_onset(
        _carry_onsets(windows), detector or Detector.fixed(settings), settings
    )
