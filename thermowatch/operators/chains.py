"""Link readings to their successors and label the resulting chains.

Each reading has an outgoing end, matched to a successor, and an incoming end, matched to a predecessor. Ends are
equi-joined on device ID, expected successor time and temperature level. Ends that share a time and level are ranked and
only equal ranks are joined, which avoids a many-to-many join. Unmatched ends are ranked again in the next pass.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermowatch.functions.clock import HOUR, period_index
from thermowatch.operators.blocks import (
    assign_axis_blocks,
    repartition_blocks,
    task_count,
)
from thermowatch.operators.joins import lookup
from thermowatch.operators.rhythms import MAX_CHANGE, MAX_JITTER, MIN_PERIOD
from thermowatch.sources.scratch import materialize

# In the match cost, one degree of temperature change equals this many seconds of timing error.
_SECONDS_PER_DEGREE = 4.0
_REGULAR_PASSES = 6
# The gap passes run next and search up to `_MAX_PERIODS` periods ahead to bridge missing readings and spikes.
_GAP_PASSES = 3
_MAX_PERIODS = 5
_JUMPS_PER_PASS = 3
# Ends are joined on tiles of this many slots and levels, so that an outgoing end is replicated only about twice.
_SLOTS_PER_TILE = 8
_LEVELS_PER_TILE = 4
_MAX_BUFFERED_BATCHES = 100


def _best_pair_per_key(key: str, other: str, pairs: DataFrame) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(key).orderBy("cost", other))
    return pairs.withColumn("place", rank).filter(F.col("place") == 1).drop("place")


def _match_chain_ends(
    ends: DataFrame, slot: Column, min_offset: Column | int, max_offset: Column | int
) -> DataFrame:
    """Pick each outgoing end's lowest-cost match within the slot offsets, then keep the best per incoming end."""
    bucketed = ends.withColumns(
        {"slot": slot, "level": F.floor(F.col("temperature") / MAX_CHANGE)}
    )
    # Time leads every key: sorts compare the first column first, and most ends may share one device ID.
    rank_window = Window.partitionBy(
        "slot", "level", "period", "seeks", "device_id"
    ).orderBy("temperature", "reading_id")
    ranked = bucketed.withColumn("rank", F.row_number().over(rank_window))
    end = F.struct(ends.drop("device_id").columns)
    join_keys = ["slot_tile", "level_tile", "rank", "device_id"]
    a = F.col("a")
    b = F.col("b")
    level = F.col("level")

    def explode_tiles(first: Column, last: Column, width: int) -> Column:
        return F.explode(
            F.sequence(period_index(first, width), period_index(last, width))
        )

    outgoing = (
        ranked.filter("seeks")
        .withColumns(
            {
                "first_slot": F.col("slot") + min_offset,
                "last_slot": F.col("slot") + max_offset,
            }
        )
        .withColumn(
            "slot_tile",
            explode_tiles(F.col("first_slot"), F.col("last_slot"), _SLOTS_PER_TILE),
        )
        .withColumn("level_tile", explode_tiles(level - 1, level + 1, _LEVELS_PER_TILE))
        .select(*join_keys, "first_slot", "last_slot", end.alias("a"))
    )
    own_tile = {
        "slot_tile": period_index("slot", _SLOTS_PER_TILE),
        "level_tile": period_index(level, _LEVELS_PER_TILE),
    }
    incoming = (
        ranked.filter(~F.col("seeks"))
        .withColumns(own_tile)
        .select(*join_keys, "slot", end.alias("b"))
    )
    joined = outgoing.join(incoming, join_keys).filter(
        F.col("slot").between(F.col("first_slot"), F.col("last_slot"))
    )
    elapsed = b["t"] - a["t"]
    change = F.abs(b["temperature"] - a["temperature"])
    num_periods = F.greatest(F.round(elapsed / a["period"]), F.lit(1))
    cost = (
        F.abs(elapsed - num_periods * a["period"])
        + num_periods
        + _SECONDS_PER_DEGREE * change
    )
    candidates = joined.filter(
        (elapsed >= MIN_PERIOD)
        & (change <= MAX_CHANGE)
        & (F.abs(a["period"] - b["period"]) <= 1)
    )
    ids = a["reading_id"].alias("earlier"), b["reading_id"].alias("later")
    pairs = candidates.select(*ids, "device_id", b["t"].alias("t"), cost.alias("cost"))
    return _best_pair_per_key(
        "later", "earlier", _best_pair_per_key("earlier", "later", pairs)
    ).drop("cost")


def link_successors(readings: DataFrame) -> DataFrame:
    """Return the IDs of consecutive readings as `earlier` and `later`, with the latter's `device_id` and `t`.

    The readings must have a `period`.
    """
    ends = readings.withColumn("seeks", F.explode(F.array(F.lit(True), F.lit(False))))
    period, links_by_pass = F.col("period"), []
    for passes, slot, min_offset, max_offset in (
        (_REGULAR_PASSES, F.col("t"), period - MAX_JITTER, period + MAX_JITTER),
        (_GAP_PASSES, period_index("t", period), 1, _MAX_PERIODS),
    ):
        for _ in range(passes):
            links_by_pass.append(
                links := materialize(
                    _match_chain_ends(ends, slot, min_offset, max_offset)
                )
            )
            if links.isEmpty():
                break
            matched = links.select(
                F.stack(F.lit(2), "earlier", F.lit(True), "later", F.lit(False))
            )
            ends = materialize(
                ends.join(
                    matched.toDF("reading_id", "seeks"),
                    ["reading_id", "seeks"],
                    "left_anti",
                )
            )
    return reduce(DataFrame.union, links_by_pass)


def _find_segment_heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Resolve links to the `head` of their chain segment in bounded chunks, and flag each segment's last reading."""
    while chunk := list(islice(batches, _MAX_BUFFERED_BATCHES)):
        earlier, later = (
            pa.concat_arrays([batch[name] for batch in chunk])
            for name in ("earlier", "later")
        )
        prev_index = pc.index_in(earlier, later).fill_null(-1).to_numpy()
        head_index = np.where(prev_index < 0, np.arange(len(prev_index)), prev_index)
        for _ in range(len(head_index).bit_length()):
            head_index = head_index[head_index]
        is_last = pc.invert(pc.is_in(later, earlier))
        yield pa.record_batch(
            {"reading_id": later, "head": earlier.take(head_index), "is_last": is_last}
        )


def find_chain_heads(links: DataFrame) -> DataFrame:
    """Return each linked `reading_id` with the `head` of its chain.

    Links are first resolved within each device ID and hour. Only the last reading of each resulting segment takes
    part in the joins that resolve heads across hours.
    """
    hourly = repartition_blocks(
        assign_axis_blocks(links.filter(F.col("earlier").isNotNull()), "t", HOUR),
        task_count(links),
    )
    ordered = hourly.sortWithinPartitions("t").select("earlier", "later")
    segments = materialize(
        ordered.mapInArrow(
            _find_segment_heads, "reading_id bigint, head bigint, is_last boolean"
        )
    )
    resolved_heads = _resolve_heads(segments.filter("is_last").drop("is_last")).toDF(
        "head", "beyond"
    )
    joined = lookup(segments, resolved_heads, "head")
    return materialize(
        joined.select("reading_id", F.coalesce("beyond", "head").alias("head"))
    )


def _resolve_heads(heads: DataFrame) -> DataFrame:
    """Resolve each `head` to the start of its chain by pointer jumping. Each pass quadruples the distance covered."""
    while True:
        pointers = heads.toDF("head", "beyond")
        updated = heads
        for _ in range(_JUMPS_PER_PASS):
            updated = updated.drop("beyond").join(pointers, "head", "left")
            updated = updated.withColumn("head", F.coalesce("beyond", "head"))
        updated = materialize(updated)
        heads = updated.select("reading_id", "head")
        if updated.dropna().isEmpty():
            return heads
