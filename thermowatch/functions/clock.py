"""Time arithmetic on epoch seconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3600
DAY = 86400


def _to_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def period_index(timestamp: Column | str, period_seconds: int | Column) -> Column:
    """Return the index of the epoch-aligned period containing the timestamp; negative before 1970."""
    return F.floor(_to_column(timestamp) / period_seconds)


def period_start(timestamp: Column | str, period_seconds: int) -> Column:
    """Round the timestamp down to a multiple of `period_seconds`."""
    return period_index(timestamp, period_seconds) * period_seconds


def utc_day(timestamp: Column | str) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def format_iso_time(timestamp: Column | str) -> Column:
    """Format epoch seconds as an ISO-8601 UTC string, e.g. 2024-01-07T14:33:47Z."""
    hour, minute, second = (
        F.lpad(
            F.pmod(period_index(timestamp, unit), F.lit(modulus)).cast("string"), 2, "0"
        )
        for unit, modulus in ((HOUR, 24), (MINUTE, 60), (1, 60))
    )
    return F.concat(
        utc_day(timestamp).cast("string"),
        F.lit("T"),
        F.concat_ws(":", hour, minute, second),
        F.lit("Z"),
    )
