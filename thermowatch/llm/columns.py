"""Column expressions shared by the text operators. All of them are evaluated in the JVM."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<start: int, end: int>>"


def sanitise_text(name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 bytes replaced by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))


def row_key() -> Column:
    """Build a join key that identifies a document even if its id is null or shared with a different text.

    The key is a struct because struct equality is null-safe for its fields.
    """
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(sanitise_text()).alias("text_hash"),
    )


def temp_column_name() -> str:
    """Generate a random temporary column name to avoid collisions with the caller's columns."""
    return f"_{uuid.uuid4().hex[:12]}"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Used directly in an array lambda, it is evaluated per element."""
    return F.transform(F.array(value), body)[0]


def add_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Flatten an expensive struct expression into top-level columns, replacing any with the same names.

    The struct passes through a generator so that a downstream filter on a field cannot make Spark evaluate it twice.
    """
    name = temp_column_name()
    nested = df.select("*", F.explode(F.array(struct_col)).alias(name))
    return nested.withColumns(
        {field: F.col(name)[field] for field in nested.schema[name].dataType.names}
    ).drop(name)
