"""Build alerts from classified windows, and serialize rows into messages for publishing."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from thermowatch.operators.windows import is_alert


def build_alerts(windows_df: DataFrame) -> DataFrame:
    """Return the windows that are not Stable, with the column names subscribers expect: `sensor` and `stable`."""
    return windows_df.filter(is_alert()).select(
        F.col("device_id").alias("sensor"),
        "window_start",
        "window_end",
        F.col("status").alias("stable"),
    )


def _json_bytes(columns: Sequence[str]) -> Column:
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}).cast("binary")


@dataclass(frozen=True)
class MessageFormat:
    """The schemas of a message's `key` and `value`, each serialized as a UTF-8 JSON object.

    The key identifies the message, so subscribers can detect duplicate deliveries from the broker.
    """

    key: str
    value: str

    def encode(self, df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Serialize each row into a message, keeping `passthrough_cols`."""
        key_cols, value_cols = (
            StructType.fromDDL(schema).names for schema in (self.key, self.value)
        )
        return df.select(
            _json_bytes(key_cols).alias("key"),
            _json_bytes(value_cols).alias("value"),
            *passthrough_cols,
        )

    def decode(self, messages_df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Parse the key and value into columns, keeping `passthrough_cols` and the raw value text as `payload`."""
        key_schema, value_schema = (
            StructType.fromDDL(schema) for schema in (self.key, self.value)
        )
        payload = F.col("value").cast("string")
        parsed_df = messages_df.select(
            F.from_json(F.col("key").cast("string"), key_schema).alias("key"),
            F.from_json(payload, value_schema).alias("value"),
            payload.alias("payload"),
            *passthrough_cols,
        )
        value_cols = (
            f"value.{name}"
            for name in value_schema.names
            if name not in key_schema.names
        )
        return parsed_df.select("key.*", *value_cols, "payload", *passthrough_cols)


# Subscribers expect exactly these two fields in an alert's value.
ALERT = MessageFormat(
    "sensor string, window_start bigint, window_end bigint",
    "sensor string, stable string",
)
