"""Validation predicates, defaults and helpers for column values."""

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# In degrees Celsius: the probe's measurement range, and its sentinel values for a disconnect and a reset.
PROBE_MIN = -55.0
PROBE_MAX = 125.0
PROBE_FAULT = -127.0
PROBE_RESET = 85.0

UNKNOWN = "(unknown)"


def is_finite(value: Column) -> Column:
    """Return whether the value is finite. NaN gives false because Spark orders it above infinity."""
    return F.abs(value) < math.inf


def is_plausible(temperature: Column) -> Column:
    """Return whether the temperature is within the probe's measurement range."""
    return temperature.between(PROBE_MIN, PROBE_MAX)


def is_valid_temperature(temperature: Column) -> Column:
    """Return whether the temperature is within the probe's range and is not the reset sentinel."""
    return is_plausible(temperature) & (temperature != PROBE_RESET)


def zero_if_constant(statistic: Column, value_col: str) -> Column:
    """Set a non-null aggregate, such as a spread or slope, to 0 when all values are equal to remove rounding error."""
    return F.when(
        statistic.isNotNull() & (F.min(value_col) == F.max(value_col)), 0.0
    ).otherwise(statistic)


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key, for use in `agg` or `struct`."""
    return [column.alias(name) for name, column in columns.items()]


def coalesce_unknown(col_name: str) -> Column:
    """Replace nulls in the string column `col_name` with the `UNKNOWN` placeholder."""
    return F.coalesce(col_name, F.lit(UNKNOWN)).alias(col_name)
