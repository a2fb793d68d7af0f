"""Downsample history to the readings needed to reconstruct it within an error tolerance.

Each device's days are grouped into blocks by reading count (about six months at one reading per minute),
and each block is simplified to the fewest points. Only the few segments at block boundaries are then
shuffled and merged, so a segment can span any number of blocks without any task holding a long history.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermowatch.functions.clock import DAY, period_index
from thermowatch.operators.blocks import BLOCK, preceding_rows
from thermowatch.operators.joins import lookup
from thermowatch.operators.polylines import (
    KEPT,
    NEGOTIABLE,
    ON_HULL,
    find_boundary_readings,
    simplify_polylines,
    mark_revisable_near_cuts,
    settle,
)
from thermowatch.operators.readings import MAX_STEP, filter_timestamped
from thermowatch.plans.inputs import load_clean_history
from thermowatch.sources.scratch import materialize
from thermowatch.sources.stored import write_table
from thermowatch.sources.tables import read_table

BLOCK_READINGS = 2**18

_READING_COLUMNS = ["device_id", "t", "temperature"]


def _apply_per_series(
    df: DataFrame,
    keys: list[str],
    selector: Callable[..., tuple],
    extra_schema: str = "",
) -> DataFrame:
    """Apply `selector` to each key's time-ordered rows; it returns indices to keep and any `extra_schema` columns."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            series_ids = pc.list_parent_indices(batch["rows"]).to_numpy()
            times, values, *extra_arrays = map(
                np.asarray, pc.list_flatten(batch["rows"]).flatten()
            )
            indices, extra_columns = selector(series_ids, times, values, *extra_arrays)
            fields = {
                name: array[indices]
                for name, array in {
                    "t": times,
                    "temperature": values,
                    **extra_columns,
                }.items()
            }
            yield pa.record_batch(
                {"device_id": batch["device_id"].take(series_ids[indices]), **fields}
            )

    sorted_rows = F.sort_array(
        F.collect_list(F.struct(df.drop("device_id").columns))
    ).alias("rows")
    grouped = (
        df.repartition(*keys)
        .groupBy(*keys)
        .agg(sorted_rows)
        .select("device_id", "rows")
    )
    return grouped.mapInArrow(
        process_batches, f"device_id string, t bigint, temperature double{extra_schema}"
    )


def _load_history_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load clean history with a per-device `block` of at most `BLOCK_READINGS` readings plus one day."""
    day_index = period_index("t", DAY).alias("day_no")
    daily_counts = (
        filter_timestamped(read_table(spark, data_dir, "readings"))
        .groupBy("device_id", day_index)
        .count()
    )
    prior_count = F.sum(F.least("count", F.lit(DAY))).over(
        preceding_rows(Window.partitionBy("device_id").orderBy("day_no"))
    )
    blocks = daily_counts.select(
        "device_id", "day_no", F.floor(prior_count / BLOCK_READINGS).alias(BLOCK)
    )
    history = load_clean_history(spark, data_dir).select("*", day_index)
    later_blocks = materialize(blocks.filter(F.col(BLOCK) > 0))
    history_with_blocks = lookup(
        history, later_blocks, "device_id", "day_no", one_pass=True
    )
    return history_with_blocks.select(
        *_READING_COLUMNS, F.zeroifnull(BLOCK).alias(BLOCK)
    )


def thin_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_error: float = 0.25,
) -> DataFrame:
    """Write a subset of readings from which linear interpolation reconstructs the rest within `max_error` degrees.

    Each device's first and last readings are always kept, as are the readings on either side of an outage.
    """

    def simplify_blocks(
        series_ids: np.ndarray,
        times: np.ndarray,
        values: np.ndarray,
        blocks: np.ndarray,
    ) -> tuple:
        series_changes = np.diff(series_ids) != 0
        second_of_day = times % DAY
        breaks = series_changes | (np.diff(times) > MAX_STEP)
        may_extend_backward = np.r_[True, series_changes] & (second_of_day < MAX_STEP)
        may_extend_forward = np.r_[series_changes, True] & (
            second_of_day >= DAY - MAX_STEP
        )
        is_fixed = (np.r_[True, breaks] & ~may_extend_backward) | (
            np.r_[breaks, True] & ~may_extend_forward
        )
        roles = mark_revisable_near_cuts(
            times,
            values,
            simplify_polylines(series_ids, times, values, max_error),
            is_fixed,
            may_extend_backward | may_extend_forward,
        )
        retained_indices = np.flatnonzero(roles)
        is_revisable = np.isin(roles[retained_indices], (ON_HULL, NEGOTIABLE))
        at_border = np.zeros(len(times), bool)
        at_border[retained_indices] = (
            is_revisable
            | np.r_[False, is_revisable[:-1]]
            | np.r_[is_revisable[1:], False]
        )
        return retained_indices, {BLOCK: blocks, "role": roles, "at_border": at_border}

    def merge_block_boundaries(
        series_ids: np.ndarray,
        times: np.ndarray,
        values: np.ndarray,
        blocks: np.ndarray,
        roles: np.ndarray,
    ) -> tuple:
        is_outage = (np.diff(blocks) != 0) & (np.diff(times) > MAX_STEP)
        roles = np.where(
            find_boundary_readings((np.diff(series_ids) != 0) | is_outage), KEPT, roles
        )
        return settle(times, values, roles, max_error, search_no=2), {}

    extra_schema = f", {BLOCK} bigint, role byte, at_border boolean"
    simplified = materialize(
        _apply_per_series(
            _load_history_blocks(spark, data_dir),
            ["device_id", BLOCK],
            simplify_blocks,
            extra_schema,
        )
    )
    merged = _apply_per_series(
        simplified.filter("at_border").drop("at_border"),
        ["device_id"],
        merge_block_boundaries,
    )
    return write_table(
        simplified.filter(~F.col("at_border")).select(_READING_COLUMNS).union(merged),
        output,
        "thinned_history",
    )
