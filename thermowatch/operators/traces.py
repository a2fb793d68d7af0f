"""Split CSV traces into numbered, validated lines.

Spark's CSV reader skips empty lines, provides no line numbers and accepts quotes and padding. Replays
depend on line order and audits need line numbers, so files are read whole and split here.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType, TimestampType

from thermowatch.functions.parsing import (
    DATETIME_PATTERN,
    DECIMAL_PATTERN,
    parse_utc_seconds,
    is_full_match,
)
from thermowatch.functions.values import is_plausible

# Trace file schema. Field names match the CSV header.
TRACE_SCHEMA = StructType(
    [
        StructField("timestamp", TimestampType()),
        StructField("sensor1value", DoubleType()),
    ]
)
TRACE_HEADER = ",".join(TRACE_SCHEMA.names)

_DATA_LINE = rf"{DATETIME_PATTERN}Z,(?:[+-]?{DECIMAL_PATTERN}|(?i:nan))?"
_BYTE_ORDER_MARK = "\ufeff"

# Values of the `kind` column. A file with an invalid header produces only its first line.
HEADER = "header"
BAD_HEADER = "bad_header"
DATA = "data"
EMPTY = "empty"
BAD_LINE = "bad_line"


def parse_traces(files: DataFrame) -> DataFrame:
    """Parse each `csv_text` into one row per line, with `line_no`, `line`, `kind`, `t` and `temperature`.

    Every file produces at least one row, and its other columns are preserved. An empty or NaN value
    is treated as a data line with a null temperature.
    """
    passthrough_cols = [name for name in files.columns if name != "csv_text"]
    text = F.coalesce("csv_text", F.lit(""))
    header_ok = text.rlike(rf"\A{_BYTE_ORDER_MARK}?{TRACE_HEADER}(?:\r?\n|\z)")
    all_lines = F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n")
    lines = F.when(F.col("header_ok"), all_lines).otherwise(
        F.array(F.substring_index(text, "\n", 1))
    )
    numbered_lines = files.withColumn("header_ok", header_ok).select(
        *passthrough_cols, "header_ok", F.posexplode(lines).alias("index", "line")
    )

    line = F.col("line")
    # The generator blocks predicate pushdown, which would repeat the line validation in every filter.
    t = F.explode(
        F.array(F.when(is_full_match(line, _DATA_LINE), parse_utc_seconds(line)))
    )
    value = F.substring_index(line, ",", -1).try_cast(
        TRACE_SCHEMA["sensor1value"].dataType
    )
    kind = (
        F.when(~F.col("header_ok"), BAD_HEADER)
        .when(F.col("index") == 0, HEADER)
        .when(F.col("t").isNotNull(), DATA)
        .when(line == "", EMPTY)
        .otherwise(BAD_LINE)
    )
    return numbered_lines.withColumn("t", t).select(
        *passthrough_cols,
        (F.col("index") + 1).cast("long").alias("line_no"),
        "line",
        kind.alias("kind"),
        F.when(F.col("header_ok"), F.col("t")).alias("t"),
        F.when(
            F.col("t").isNotNull(), F.nanvl(value, F.lit(None).cast("double"))
        ).alias("temperature"),
    )


def is_data_line() -> Column:
    """Check whether a parsed line is a valid data line."""
    return F.col("kind") == DATA


def filter_data_rows(lines: DataFrame) -> DataFrame:
    """Keep valid data lines, including duplicates and probe faults."""
    return lines.filter(is_data_line()).drop("line", "kind")


def filter_plausible_rows(lines: DataFrame) -> DataFrame:
    """Keep valid data lines whose temperature is within the range of a working probe."""
    return filter_data_rows(lines).filter(is_plausible(F.col("temperature")))


def select_bad_lines(lines: DataFrame) -> DataFrame:
    """Return the invalid lines to quarantine, with `trace_id`, `line_no`, `reason` and the raw `line`."""
    bad_lines = lines.filter(F.col("kind").isin(BAD_HEADER, BAD_LINE))
    return bad_lines.select(
        "trace_id", "line_no", F.col("kind").alias("reason"), "line"
    )
