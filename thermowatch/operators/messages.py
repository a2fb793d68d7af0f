"""Classify raw sensor messages as readings, connection notices or rejects, in batch or streaming mode."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermowatch.functions.parsing import parse_number, parse_time, with_json_object

# A payload containing `NOTICE_WORD` anywhere is a connection notice; `LINK_DOWN_WORD` marks a lost connection.
NOTICE_WORD = "connected"
LINK_DOWN_WORD = "disconnected"

# Maps telemetry fields to internal names. Boards use two spellings of the temperature field.
_FIELDS = {
    "timestamp": "time",
    "deviceId": "device",
    "sensor1Value": "temperature",
    "sensor1value": "temperature_in_lower_case",
    "sensor2Value": "sensor2",
}

ACCEPTED = "accepted"
NOTICE = "notice"
REJECTED = "rejected"


def payload_text() -> Column:
    """Return the payload as a string, or null if it is not valid UTF-8."""
    return F.try_validate_utf8(F.col("payload").cast("string"))


def payload_bytes() -> Column:
    """Return the payload size in bytes, or 0 for a null payload."""
    return F.coalesce(F.octet_length("payload"), F.lit(0)).cast("long")


def parse_messages(messages: DataFrame, notice_word: str = NOTICE_WORD) -> DataFrame:
    """Parse each `payload`, adding `outcome`, `reason`, `device_id`, `t`, `temperature` and `sensor2`.

    Malformed payloads never raise. Notices are detected before parsing. A rejected message gets the first
    reason that applies: bad_utf8, bad_json, bad_temperature, bad_timestamp or no_device.
    """
    text = F.col("text")
    fields = F.col("fields")
    is_notice = F.col("is_notice")
    decoded = messages.withColumn("text", payload_text()).withColumn(
        "is_notice", text.contains(notice_word)
    )
    typed = with_json_object(
        decoded, "fields", F.when(~is_notice, text), _FIELDS
    ).withColumns(
        {
            "device_id": fields["device"],
            "t": parse_time(fields["time"]),
            "temperature": parse_number(
                F.coalesce(fields["temperature"], fields["temperature_in_lower_case"])
            ),
            "sensor2": parse_number(fields["sensor2"]),
        }
    )
    reason = (
        F.when(is_notice, None)
        .when(text.isNull() & F.col("payload").isNotNull(), "bad_utf8")
        .when(fields.isNull(), "bad_json")
        .when(F.col("temperature").isNull(), "bad_temperature")
        .when(F.col("t").isNull(), "bad_timestamp")
        .when(F.col("device_id").isNull(), "no_device")
    )
    # The generator blocks predicate pushdown. Otherwise, each pushed-down filter would parse the payload again.
    result = F.inline(
        F.array(
            F.struct(
                reason.alias("reason"), "is_notice", "device_id", "t", "temperature"
            )
        )
    )
    outcome = (
        F.when(is_notice, NOTICE)
        .when(F.col("reason").isNull(), ACCEPTED)
        .otherwise(REJECTED)
    )
    return (
        typed.select(*messages.columns, result, "sensor2")
        .withColumn("outcome", outcome)
        .drop("is_notice")
    )


def keep_only_rejected_payloads(parsed: DataFrame) -> DataFrame:
    """Null out `payload` for all but rejected messages, making the result cheap to cache."""
    return parsed.withColumn(
        "payload", F.when(F.col("outcome") == REJECTED, F.col("payload"))
    )


def select_accepted(parsed: DataFrame) -> DataFrame:
    """Return the accepted readings from the parsed messages."""
    return parsed.filter(F.col("outcome") == ACCEPTED).drop(
        "outcome", "reason", "payload"
    )


def select_rejected(parsed: DataFrame) -> DataFrame:
    """Return the rejected messages with their original payload bytes and rejection `reason`."""
    return parsed.filter(F.col("outcome") == REJECTED).drop(
        "outcome", "device_id", "t", "temperature", "sensor2"
    )
