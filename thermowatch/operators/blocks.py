"""Ordered window operations that avoid moving all of a key's rows into one task.

A window partitioned by device alone sorts that device's whole history in a single task. Here the
history is split into consecutive blocks of bounded size and windows are partitioned by key and
block. Dependencies between blocks are handled in one of two ways:

* overlap rows copied from adjacent blocks, for bounded window frames (`assign_axis_blocks`, `with_lookahead_rows`);
* one summary row per block, accumulated across blocks, for unbounded window frames (`running`).

`repartition_blocks` takes a partition count that scales with the row count, which bounds memory use per task.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from thermowatch.functions.clock import DAY, period_index
from thermowatch.sources.scratch import materialize

BLOCK = "block"
OWN_ROW = "own_row"
SERIAL = "serial"

ROWS_PER_TASK = 400_000
_MIN_ROWS_PER_TASK = 20_000

# The low bits of `serial` hold the row index within the block; the high bits hold the block number.
_ROW_INDEX_BITS = 33

# An aggregate function that can also merge its own partial results, paired with its input column.
Measure = tuple[Callable[[Column], Column], Column]

_COMBINE = {
    F.min: F.least,
    F.max: F.greatest,
    F.sum: lambda left, right: F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0)),
}


def assign_axis_blocks(
    rows: DataFrame, axis: str, width: int = DAY, before: int = 0, after: int = 0
) -> DataFrame:
    """Add a `block` column that buckets the integer `axis` column into ranges of `width` units.

    Expects at most one row per key and axis value, so that `width` bounds the block size.
    Each block also gets copies of the rows up to `before` units before and `after` units after it;
    `own_row` is false for these overlap rows.
    """
    own_block = period_index(axis, width)
    if not before and not after:
        return rows.withColumns({BLOCK: own_block, OWN_ROW: F.lit(True)})
    target_blocks = F.sequence(
        period_index(F.col(axis) - after, width),
        period_index(F.col(axis) + before, width),
    )
    return rows.withColumn(BLOCK, F.explode(target_blocks)).withColumn(
        OWN_ROW, F.col(BLOCK) == own_block
    )


def task_count_for_size(spark: SparkSession, rows: int) -> int:
    """Return a task count that averages at most `ROWS_PER_TASK` rows each and uses all cores given enough rows."""
    parallelism = min(spark.sparkContext.defaultParallelism, rows // _MIN_ROWS_PER_TASK)
    return max(math.ceil(rows / ROWS_PER_TASK), parallelism, 2)


def task_count(rows: DataFrame) -> int:
    """Return `task_count_for_size` for a DataFrame that is cheap to count, such as a table."""
    return task_count_for_size(rows.sparkSession, rows.count())


def repartition_blocks(
    blocks_df: DataFrame, tasks: int, keys: Sequence[str] = ("device_id",)
) -> DataFrame:
    """Repartition by key and block into `tasks` partitions, so per-block aggregations and windows need no shuffle.

    Spark would size partitions by compressed bytes, but a reading is about 30 times larger once it is grouped.
    """
    return blocks_df.repartition(tasks, *keys, BLOCK)


def key_hash(*keys: str) -> Column:
    """Hash the keys. As the leading group or window key, this lets Spark sort on numbers, not same-prefix strings."""
    return F.xxhash64(*keys).alias("key_hash")


def sorted_blocks(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    drop: Sequence[str] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Range-partition the rows by key and sort order into one `block` of roughly equal size per task.

    Intended for raw rows, where any number may share the same second. `serial` increases in sort
    order, consecutively within a block, so columns used only for sorting can be dropped. Range
    boundaries come from a random sample, so the result is materialized to fix them for later steps.
    """
    partitioned = (
        rows.repartitionByRange(tasks, *keys, *order_by)
        if tasks
        else rows.repartitionByRange(*keys, *order_by)
    )
    partitioned = partitioned.sortWithinPartitions(*keys, *order_by)
    numbered = partitioned.withColumns(
        {BLOCK: F.spark_partition_id(), SERIAL: F.monotonically_increasing_id()}
    )
    return materialize(numbered.drop(*drop)).withColumn(OWN_ROW, F.lit(True))


def with_lookahead_rows(blocks_df: DataFrame, count: int) -> DataFrame:
    """Extend each block from `sorted_blocks` with copies of the next `count` rows, with `own_row` set to false.

    A block may hold as few as one row, so its leading rows are copied to the `count` preceding blocks. In
    `serial` order, only a block's first `count` lookahead rows are guaranteed to be contiguous with it.
    """
    own_block = F.shiftright(SERIAL, _ROW_INDEX_BITS).cast("int")
    row_index = F.col(SERIAL) % 2**_ROW_INDEX_BITS
    target_blocks = F.sequence(
        F.when(row_index < count, own_block - count).otherwise(own_block), own_block
    )
    return blocks_df.withColumn(BLOCK, F.explode(target_blocks)).withColumn(
        OWN_ROW, F.col(BLOCK) == own_block
    )


def block_row_offsets(blocks_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return `rows_before` for each key and block: the key's row count over all earlier blocks."""
    offset = F.zeroifnull(
        F.sum("count").over(preceding_rows(Window.partitionBy(*keys).orderBy(BLOCK)))
    )
    return (
        blocks_df.groupBy(*keys, BLOCK)
        .count()
        .select(*keys, BLOCK, offset.alias("rows_before"))
    )


def block_window(keys: Sequence[Column | str], *order_by: Column | str) -> WindowSpec:
    """Return an ordered window partitioned by key and block."""
    return Window.partitionBy(*keys, BLOCK).orderBy(*order_by)


def preceding_rows(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def cumulative_rows(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def with_block_summaries(
    blocks_df: DataFrame, summaries: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join one summary row per key and block. A later block window reuses this shuffle and does the only sort."""
    return blocks_df.join(summaries.hint("shuffle_hash"), [*keys, BLOCK], "left")


def running(
    blocks_df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    earlier: Mapping[str, Measure] | None = None,
    later: Mapping[str, Measure] | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Add running aggregates (`F.min`, `F.max` or `F.sum`) over all `earlier` or all `later` rows of each key.

    The current row is excluded; over an empty frame, a sum is 0 and min and max are null. Sums require blocks
    without overlap rows. `tasks` sets the partition count for sorting the blocks; by default Spark chooses it.
    """
    agg_specs = [
        (name, agg_func, value, direction)
        for measures, direction in ((earlier, F.asc), (later, F.desc))
        for name, (agg_func, value) in (measures or {}).items()
    ]
    block_aggs = []
    cross_block_aggs = []
    result_columns = {}
    for name, agg_func, value, direction in agg_specs:
        cross_block_window = preceding_rows(
            Window.partitionBy(*keys).orderBy(direction(BLOCK))
        )
        in_block_window = preceding_rows(block_window(keys, direction(order_by)))
        block_aggs.append(agg_func(value).alias(name))
        cross_block_aggs.append(
            agg_func(F.col(name)).over(cross_block_window).alias(name)
        )
        result_columns[name] = _COMBINE[agg_func](
            F.col(name), agg_func(value).over(in_block_window)
        )
    summaries = (
        blocks_df.filter(OWN_ROW)
        .groupBy(*keys, BLOCK)
        .agg(*block_aggs)
        .select(*keys, BLOCK, *cross_block_aggs)
    )
    partitioned = repartition_blocks(blocks_df, tasks, keys) if tasks else blocks_df
    return with_block_summaries(partitioned, summaries, keys).withColumns(
        result_columns
    )
