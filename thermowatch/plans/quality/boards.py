"""Detect and separate boards that share a device ID."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from thermowatch.functions.clock import HOUR
from thermowatch.functions.values import alias_columns
from thermowatch.operators.blocks import (
    BLOCK,
    assign_axis_blocks,
    repartition_blocks,
    block_window,
    key_hash,
    running,
    task_count,
)
from thermowatch.operators.chains import find_chain_heads, link_successors
from thermowatch.operators.joins import lookup
from thermowatch.operators.readings import filter_plausible
from thermowatch.operators.rhythms import (
    MAX_CHANGE,
    MAX_JITTER,
    MIN_PERIOD,
    with_periods,
)
from thermowatch.sources.scratch import materialize
from thermowatch.sources.stored import write_table
from thermowatch.sources.tables import read_table

MIN_READINGS_TO_SPLIT = 200
REGULAR_PERCENT = 80
# Shorter chains can occur by chance, so they are not treated as boards.
MIN_CHAIN_LENGTH = 8

_READING_COLUMNS = ["reading_id", "device_id", "t", "temperature"]


def _steps(window: WindowSpec) -> dict[str, Column]:
    """Build `step` (seconds since the previous reading) and `is_smooth` (temperature change within `MAX_CHANGE`)."""
    step, change = (
        F.col(name) - F.lag(name).over(window) for name in ("t", "temperature")
    )
    return {"step": step, "is_smooth": F.abs(change) <= MAX_CHANGE}


def _deduplicate_with_steps(readings: DataFrame) -> DataFrame:
    """Deduplicate readings, then add the `_steps` columns and a `closes_hour` flag per device and hour."""
    deduplicated = repartition_blocks(
        assign_axis_blocks(readings, "t", HOUR), task_count(readings)
    ).distinct()
    window = block_window(
        [key_hash("device_id", BLOCK), "device_id"], "t", "reading_id"
    )
    return deduplicated.select(
        *_READING_COLUMNS,
        *alias_columns(_steps(window)),
        F.lead("t").over(window).isNull().alias("closes_hour")
    )


def _find_shared_names(readings: DataFrame) -> DataFrame:
    """Find device IDs where too few readings follow the previous one at the median step and a similar temperature.

    Expects the output of `_deduplicate_with_steps`. Only each hour's first and last readings are reshuffled.
    """
    readings = readings.withColumn("opens_hour", F.col("step").isNull())
    opens_hour = F.col("opens_hour")
    boundary_rows = readings.filter(opens_hour | F.col("closes_hour"))
    cross_hour_steps = boundary_rows.withColumns(
        _steps(Window.partitionBy("device_id").orderBy("t", "reading_id"))
    ).filter(opens_hour)
    with_steps = readings.filter(~opens_hour).unionByName(cross_hour_steps)
    step_counts = with_steps.groupBy("device_id", "step").agg(
        F.count("*").alias("n"),
        F.count("step").alias("taken"),
        F.count_if("is_smooth").alias("smooth"),
    )
    window = Window.partitionBy("device_id")
    step = F.col("step")
    total_steps = F.sum("n").over(window) - 1
    cumulative_steps = F.sum("taken").over(window.orderBy(step.desc()))
    ranked = step_counts.withColumn(
        "up_to_median", F.when(2 * cumulative_steps > total_steps, step)
    )
    with_median = ranked.withColumn(
        "median", F.zeroifnull(F.max("up_to_median").over(window))
    )
    is_regular_step = (step >= MIN_PERIOD) & (
        F.abs(step - F.col("median")) <= MAX_JITTER
    )
    totals = with_median.groupBy("device_id").agg(
        F.sum("n").alias("n"),
        F.sum(F.when(is_regular_step, F.col("smooth")).otherwise(0)).alias("regular"),
    )
    is_irregular = 100 * F.col("regular") < REGULAR_PERCENT * F.col("n")
    return totals.filter((F.col("n") >= MIN_READINGS_TO_SPLIT) & is_irregular).select(
        "device_id"
    )


def _number_boards(readings: DataFrame, heads: DataFrame) -> DataFrame:
    """Return the `head` and `board_no` of each long chain, numbered by start time within each device ID."""
    long_chains = (
        heads.groupBy("head").count().filter(F.col("count") + 1 >= MIN_CHAIN_LENGTH)
    )
    chain_starts = materialize(
        readings.join(long_chains, F.col("reading_id") == F.col("head")).select(
            "device_id", "t", "head"
        )
    )
    starts_per_second = assign_axis_blocks(
        chain_starts.groupBy("device_id", "t").count(), "t"
    )
    offsets = running(
        starts_per_second,
        ["device_id"],
        "t",
        earlier={"before": (F.sum, F.col("count"))},
    )
    board_no = F.col("before") + F.row_number().over(
        Window.partitionBy("device_id", "t").orderBy("head")
    )
    return materialize(
        chain_starts.join(offsets, ["device_id", "t"]).select(
            "device_id", "head", board_no.alias("board_no")
        )
    )


def _assign_board_numbers(readings: DataFrame) -> DataFrame:
    """Add `board_no` to readings of shared device IDs. Readings outside long chains share the next unused number."""
    readings = materialize(with_periods(readings))
    heads = find_chain_heads(link_successors(readings))
    boards = _number_boards(readings, heads)
    with_heads = readings.join(heads, "reading_id", "left").withColumn(
        "head", F.coalesce("head", "reading_id")
    )
    max_board_numbers = materialize(
        boards.groupBy("device_id").agg(F.max("board_no").alias("last_no"))
    )
    with_boards = lookup(
        with_heads.join(boards.drop("device_id"), "head", "left"),
        max_board_numbers,
        "device_id",
        one_pass=True,
    )
    return with_boards.select(
        *_READING_COLUMNS,
        F.coalesce("board_no", F.zeroifnull("last_no") + 1).alias("board_no")
    )


def split_shared_names(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Separate boards that share a device ID by reporting period and temperature, so each can be evaluated alone.

    An ID with few or mostly regular readings is treated as one board. Otherwise, each reading is assigned
    a period and linked to its most likely successor, and each long chain becomes a board. A board that
    pauses for more than a few periods gets a new number. The remaining readings share one number.
    """
    readings = materialize(
        _deduplicate_with_steps(
            filter_plausible(read_table(spark, data_dir, "readings")).select(
                _READING_COLUMNS
            )
        )
    )
    flagged = lookup(
        readings,
        materialize(_find_shared_names(readings).withColumn("is_shared", F.lit(True))),
        "device_id",
    )
    unshared = flagged.filter(F.col("is_shared").isNull()).select(
        *_READING_COLUMNS, F.lit(1)
    )
    return write_table(
        _assign_board_numbers(
            flagged.filter("is_shared").select(_READING_COLUMNS)
        ).union(unshared),
        output,
        "board_readings",
    )
