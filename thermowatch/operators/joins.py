"""Skew-resistant joins for data where a single key accounts for many of the rows."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructType

from thermowatch.functions.clock import DAY, period_index
from thermowatch.operators.blocks import BLOCK, repartition_blocks, with_block_summaries
from thermowatch.sources.scratch import materialize

BROADCAST_BYTES = 64 * 2**20
HEAVY_KEYS = 10_000
_SALT_BUCKETS = 32
_FILTER_WORDS = 2**19

# Interval joins bin time into cells of 1024 seconds, scaled by 64, 64**2, ... for longer intervals.
_MIN_CELL_SECONDS = 1024
_CELLS_PER_INTERVAL = 64


def _size_in_bytes(df: DataFrame) -> int:
    """Estimate a DataFrame's in-memory size. Nested values are measured by their JSON length."""
    row_bytes = F.lit(16 * len(df.columns))
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            row_bytes += F.zeroifnull(F.octet_length(field.name))
        elif isinstance(field.dataType, ArrayType | StructType):
            row_bytes += F.zeroifnull(
                F.octet_length(F.to_json(field.name, {"ignoreNullFields": "false"}))
            )
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def lookup(
    facts: DataFrame, dimension: DataFrame, *keys: str, one_pass: bool = False
) -> DataFrame:
    """Left-join a dimension table with at most one row per key, such as the register or the profiles.

    These tables grow with the fleet, so the dimension is broadcast only if its estimated size is small.
    Otherwise the facts are counted first to find hot keys, which are joined separately. Salting is used instead
    for streams, which cannot be counted up front, and for facts that are expensive to recompute (`one_pass`).
    """
    if _size_in_bytes(dimension) <= BROADCAST_BYTES:
        return facts.join(F.broadcast(dimension), list(keys), "left")
    join_func = _salted_lookup if one_pass or facts.isStreaming else _skew_lookup
    return join_func(facts, dimension, list(keys))


def _skew_lookup(facts: DataFrame, dimension: DataFrame, on: list[str]) -> DataFrame:
    """Broadcast only the dimension rows for hot keys. Any other key holds under 1 / `HEAVY_KEYS` of the facts."""
    hot_keys = materialize(
        facts.groupBy(on).count().orderBy(F.desc("count")).limit(HEAVY_KEYS).select(on)
    )
    flagged = facts.join(
        F.broadcast(hot_keys.withColumn("heavy", F.lit(True))), on, "left"
    )
    # Rows with a null key never match and may be numerous, so they also skip the shuffle.
    skip_shuffle = reduce(
        or_, (F.col(key).isNull() for key in on), F.col("heavy").isNotNull()
    )
    return (
        flagged.filter(skip_shuffle)
        .join(
            F.broadcast(dimension.join(F.broadcast(hot_keys), on, "left_semi")),
            on,
            "left",
        )
        .unionByName(flagged.filter(~skip_shuffle).join(dimension, on, "left"))
        .drop("heavy")
    )


def _salted_lookup(facts: DataFrame, dimension: DataFrame, on: list[str]) -> DataFrame:
    """Salt the join key to spread each key's facts across tasks, replicating the dimension row for every salt."""
    salted = facts.withColumn(
        "salt", F.pmod(F.hash(*facts.columns), F.lit(_SALT_BUCKETS))
    )
    replicated = dimension.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(_SALT_BUCKETS - 1)))
    )
    return salted.join(replicated, [*on, "salt"], "left").drop("salt")


def block_lookup(
    blocks_df: DataFrame, dimension: DataFrame, key: str, tasks: int
) -> DataFrame:
    """Left-join a dimension after `repartition_blocks`, so that its columns are not shuffled with every fact row.

    When shuffling to over 200 partitions, Spark holds all rows of an input split in memory, uncompressed. A dimension
    too large to broadcast has each key's row replicated per block, so the facts are still shuffled only once.
    """
    partitioned = repartition_blocks(blocks_df, tasks, [key])
    if _size_in_bytes(dimension) <= BROADCAST_BYTES:
        return partitioned.join(F.broadcast(dimension), key, "left")
    replicated = blocks_df.select(key, BLOCK).distinct().join(dimension, key)
    return with_block_summaries(partitioned, replicated, [key])


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, *keys: str) -> DataFrame:
    """Keep rows whose keys are in `keys_df`, plus some false positives, to reduce the shuffle of an exact join.

    Only a single-hash Bloom filter is broadcast. Its size is bounded, so more keys mean more false positives.
    """
    bit_index = F.pmod(F.xxhash64(*keys), F.lit(64 * _FILTER_WORDS))
    word = F.shiftright(bit_index, 6).alias("word")
    bit = (bit_index % 64).cast("int")
    bits = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias(
        "bits"
    )
    joined = df.select("*", word).join(
        F.broadcast(keys_df.groupBy(word).agg(bits)), "word"
    )
    return joined.filter(F.bit_get("bits", bit) == 1).select(df.columns)


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    key: str,
    time_col: str,
    first: str,
    last: str,
) -> DataFrame:
    """Join each point to the intervals with the same key where `first` <= `time_col` <= `last`, in seconds.

    Joining on key and time cell spreads a hot key across partitions and compares each point only with
    nearby intervals. A long interval, such as one with a mistyped year, uses coarser cells and so
    is never replicated more than about 64 times.
    """
    intervals = intervals.filter(F.col(first) <= F.col(last))
    base_cell_count = F.greatest(
        (F.col(last) - F.col(first)) / _MIN_CELL_SECONDS, F.lit(1.0)
    )
    cell_level = F.floor(F.log(float(_CELLS_PER_INTERVAL), base_cell_count))
    intervals = intervals.withColumn(
        "cell_width",
        F.pow(_CELLS_PER_INTERVAL, cell_level).cast("long") * _MIN_CELL_SECONDS,
    )
    widths = [
        width for (width,) in intervals.select("cell_width").distinct().collect()
    ] or [_MIN_CELL_SECONDS]

    width = F.col("cell_width")
    interval_cells = intervals.withColumn(
        "cell",
        F.explode(F.sequence(period_index(first, width), period_index(last, width))),
    )
    points_by_width = points.withColumn(
        "cell_width", F.explode(F.lit(widths).cast("array<bigint>"))
    )
    return (
        points_by_width.withColumn("cell", period_index(time_col, width))
        .join(interval_cells, [key, "cell_width", "cell"])
        .filter(F.col(time_col).between(F.col(first), F.col(last)))
        .drop("cell_width", "cell")
    )


def asof_join(
    df: DataFrame, changes: DataFrame, key: str, time_col: str, since: str
) -> DataFrame:
    """Join each row to its key's latest change with `since` <= `time_col`. Unmatched rows get nulls.

    `changes` must have at most one row per key and second. `df` needs no sorting: each row searches an
    array of same-day changes, then falls back to an array of each day's last change.
    """
    value_columns = [
        since,
        *(name for name in changes.columns if name not in (key, since)),
    ]
    daily_changes = changes.groupBy(key, period_index(since, DAY).alias("day_no")).agg(
        F.sort_array(F.collect_list(F.struct(*value_columns))).alias("same_day")
    )
    day_ends = daily_changes.groupBy(key).agg(
        F.sort_array(F.collect_list(F.element_at("same_day", -1))).alias("day_ends")
    )

    def get_latest_change(array_col: str) -> Column:
        return F.try_element_at(
            F.filter(array_col, lambda change: change[since] <= F.col(time_col)),
            F.lit(-1),
        )

    return (
        lookup(df, day_ends, key, one_pass=True)
        .withColumn("day_no", period_index(time_col, DAY))
        .join(daily_changes, [key, "day_no"], "left")
        .withColumn(
            "change",
            F.coalesce(get_latest_change("same_day"), get_latest_change("day_ends")),
        )
        .select(*df.columns, "change.*")
    )
