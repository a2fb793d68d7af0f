"""Aggregate each run of consecutive rows into a single row (gaps and islands)."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermowatch.operators.blocks import (
    BLOCK,
    OWN_ROW,
    Measure,
    block_window,
    cumulative_rows,
)


def at_start(value: Column) -> Column:
    """Return the value from the run's first row, for use as a measure's aggregate function."""
    return F.min_by(value, "run_first")


def at_end(value: Column) -> Column:
    """Return the value from the run's last row, for use as a measure's aggregate function."""
    return F.max_by(value, "run_last")


def find_runs(
    blocked: DataFrame,
    keys: Sequence[str],
    axis: str,
    measures: Mapping[str, Measure],
    same: Sequence[str] = (),
    max_gap: int | None = None,
    keep: Column | None = None,
) -> DataFrame:
    """Return one row per maximal run of a key's consecutive rows with equal values in the `same` columns.

    A gap larger than `max_gap` along `axis` also ends a run. The result has the keys, `same`,
    `run_first` and `run_last` (on the axis) and the measures, for the runs that satisfy `keep`.

    Runs are first found within each block. Only a block's first and last runs can cross a boundary,
    so only these two per block are shuffled to a single task for merging.
    """
    keep = F.lit(True) if keep is None else keep

    def merge_adjacent_runs(
        runs: DataFrame, partition_col: str, can_merge: Column
    ) -> DataFrame:
        window_spec = Window.partitionBy(*keys, partition_col).orderBy("run_first")
        gap = F.col("run_first") - F.lag("run_last").over(window_spec)
        continues_run = can_merge if max_gap is None else can_merge & (gap <= max_gap)
        for name in same:
            continues_run &= F.col(name).eqNullSafe(F.lag(name).over(window_spec))
        return (
            runs.withColumn("starts_run", F.when(continues_run, 0).otherwise(1))
            .withColumn(
                "run_no", F.sum("starts_run").over(cumulative_rows(window_spec))
            )
            .groupBy(*keys, partition_col, "run_no", *same)
            .agg(
                F.min("run_first").alias("run_first"),
                F.max("run_last").alias("run_last"),
                F.max("opens_block").alias("opens_block"),
                F.max("closes_block").alias("closes_block"),
                *(
                    agg_func(F.col(name)).alias(name)
                    for name, (agg_func, _) in measures.items()
                ),
            )
        )

    window_spec = block_window(keys, axis)
    single_row_runs = blocked.filter(OWN_ROW).select(
        *keys,
        BLOCK,
        *same,
        F.col(axis).alias("run_first"),
        F.col(axis).alias("run_last"),
        F.lag(axis).over(window_spec).isNull().alias("opens_block"),
        F.lead(axis).over(window_spec).isNull().alias("closes_block"),
        *(value.alias(name) for name, (_, value) in measures.items()),
    )
    at_boundary = F.col("opens_block") | F.col("closes_block")
    block_runs = merge_adjacent_runs(single_row_runs, BLOCK, F.lit(True)).filter(
        at_boundary | keep
    )
    merged_runs = merge_adjacent_runs(
        block_runs.withColumn("lane", F.when(~at_boundary, F.col(BLOCK))),
        "lane",
        F.col("opens_block"),
    )
    return merged_runs.filter(keep).select(
        *keys, *same, "run_first", "run_last", *measures
    )
