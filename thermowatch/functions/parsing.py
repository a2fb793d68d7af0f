"""Strict parsers for numbers, timestamps and JSON. Each returns null for invalid input.

Spark's built-in casts are lenient (they accept `1d` as a number and `2024` as a timestamp), so the
input format is validated first.
"""

import math
import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from thermowatch.functions.clock import HOUR, MINUTE

DECIMAL_PATTERN = r"(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"
_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
DATETIME_PATTERN = rf"(?!0000)\d{{4}}-\d\d-\d\dT{_HOUR_MINUTE_PATTERN}:[0-5]\d"

_JSON_WHITESPACE = " \t\r\n"
_JSON_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_damaged",
    # Lift the parser limits so that fields outside the schema are skipped regardless of depth or length.
    "maxNestingDepth": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
}


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches the regex."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_number(text: Column) -> Column:
    """Parse a decimal number, nan, inf or infinity, allowing a sign and surrounding spaces."""
    is_valid = is_full_match(
        text, rf" *[+-]?(?:{DECIMAL_PATTERN}|(?i:nan|inf|infinity)) *"
    )
    # A signed NaN is the only valid input that the cast rejects.
    return F.when(is_valid, F.coalesce(text.try_cast("double"), F.lit(math.nan)))


def parse_utc_seconds(text: Column) -> Column:
    """Parse text known to start with `DATETIME_PATTERN` as UTC into epoch seconds; null if the date is invalid."""
    return F.unix_seconds(
        F.concat(F.substring(text, 1, 19), F.lit("Z")).try_cast("timestamp")
    )


def parse_time(text: Column) -> Column:
    """Parse an ISO-8601 timestamp into epoch seconds, dropping fractional seconds and defaulting to UTC."""
    is_valid = is_full_match(
        text, rf"{DATETIME_PATTERN}(?:\.\d+)?(?:Z|[+-]{_HOUR_MINUTE_PATTERN})?"
    )
    sign = F.substring(text, -6, 1)
    offset = (
        F.substring(text, -5, 2).try_cast("int") * HOUR
        + F.substring(text, -2, 2).try_cast("int") * MINUTE
    )
    return F.when(
        is_valid,
        parse_utc_seconds(text)
        - F.when(sign == "+", offset).when(sign == "-", -offset).otherwise(0),
    )


def _quote_numeric_fields(text: Column, keys: Iterable[str]) -> Column:
    """Quote the numeric values of the given keys, so from_json does not normalise 1.50 to 1.5 or 1e3 to 1000.0."""
    key_patterns = (
        "".join(rf"(?:{re.escape(char)}|\\u(?i:{ord(char):04x}))" for char in key)
        for key in keys
    )
    space = f"[{_JSON_WHITESPACE}]*+"
    return F.regexp_replace(
        text,
        f'("(?:{"|".join(key_patterns)})"{space}:{space})({_JSON_NUMBER_PATTERN})',
        '$1"$2"',
    )


def _is_flat_object(text: Column) -> Column:
    """Return whether the text is a single JSON object whose keys and values are all strings without escapes."""
    space = f"[{_JSON_WHITESPACE}]*+"
    string = f'{space}"[^"]*+"{space}'
    return ~text.contains("\\") & is_full_match(
        text, rf"{space}\{{{string}:{string}(?:,{string}:{string})*+\}}{space}"
    )


def with_json_object(
    df: DataFrame, output_col: str, text: Column, fields: Mapping[str, str]
) -> DataFrame:
    """Strictly parse a single JSON object and add the selected fields, as strings, in the struct `output_col`.

    `fields` maps each case-sensitive JSON key to its struct field name, which supports keys that
    differ only by case. For duplicate keys, the last value is used.
    """
    # from_json ignores trailing content after the first value. To detect it, insert a sentinel field
    # before the final brace. The sentinel is parsed only if that brace closes the first object.
    trimmed = F.when(text.endswith("}"), text).otherwise(
        F.btrim(text, F.lit(_JSON_WHITESPACE))
    )
    sentinel = F.xxhash64(text).cast("string")
    unclosed = F.substr(
        trimmed.cast("binary"), F.lit(1), F.octet_length(trimmed) - 1
    ).cast("string")
    with_sentinel = F.when(
        trimmed.endswith("}"),
        F.concat(unclosed, F.lit(',"_seal":"'), sentinel, F.lit('"}')),
    )

    def build_schema(field_names: Iterable[str]) -> StructType:
        return StructType(
            [
                StructField(field, StringType())
                for field in (*field_names, "_seal", "_damaged")
            ]
        )

    # Fast path: most inputs are flat string objects and need no sentinel or quoting, which cost more than parsing.
    is_flat_col = f"{output_col}_is_flat"
    parsed = F.col(output_col)
    is_flat = F.col(is_flat_col)
    json_text = F.when(is_flat, text).otherwise(
        _quote_numeric_fields(with_sentinel, fields)
    )
    json_struct = F.from_json(
        json_text, build_schema(fields), _STRICT_JSON_OPTIONS
    ).cast(build_schema(fields.values()))
    is_well_formed = parsed["_damaged"].isNull() & (
        is_flat | (parsed["_seal"] == sentinel)
    )
    is_empty = is_full_match(
        text, rf"[{_JSON_WHITESPACE}]*\{{[{_JSON_WHITESPACE}]*\}}[{_JSON_WHITESPACE}]*"
    )
    unvalidated_df = df.withColumn(is_flat_col, _is_flat_object(text)).withColumn(
        output_col, json_struct
    )
    return unvalidated_df.withColumn(
        output_col, F.when(is_well_formed | is_empty, parsed)
    ).drop(is_flat_col)
