"""Reconstruct connection sessions from the status notices that the alert job discards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermowatch.operators.blocks import SERIAL, running, sorted_blocks, task_count
from thermowatch.operators.messages import LINK_DOWN_WORD, NOTICE_WORD, payload_text
from thermowatch.sources.scratch import materialize
from thermowatch.sources.tables import read_table

_RANGES_PER_TASK = 2


def connection_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sender's connection sessions with their open time, close time and message count.

    Each notice sets the connection state, so it opens or closes a session exactly when it differs
    from the previous notice. A session's message count is the difference between two running counts.
    """
    keys = ["sender"]
    sort_keys = ["published_at", "message_id"]
    text, is_up = payload_text(), F.col("up")
    messages = (
        read_table(spark, data_dir, "sensor_messages")
        .filter(F.col("sender").isNotNull())
        .select(
            *keys,
            *sort_keys,
            F.when(text.contains(NOTICE_WORD), ~text.contains(LINK_DOWN_WORD)).alias(
                "up"
            )
        )
    )
    # Keep ranges small to limit skew: a high-volume sender's block spans a whole range, and one task may get several.
    num_tasks = _RANGES_PER_TASK * task_count(messages)
    with_counts = running(
        sorted_blocks(
            messages.repartition(num_tasks, *sort_keys).distinct(),
            keys,
            sort_keys,
            tasks=num_tasks,
        ),
        keys,
        SERIAL,
        earlier={
            "last_up": (F.max, F.when(is_up, F.col(SERIAL))),
            "last_down": (F.max, F.when(~is_up, F.col(SERIAL))),
        },
        later={"traffic_to_come": (F.sum, is_up.isNull().cast("int"))},
        tasks=num_tasks,
    )
    was_up = F.coalesce(
        F.col("last_up") == F.greatest("last_up", "last_down"), F.lit(False)
    )
    transitions = materialize(with_counts.filter(is_up != was_up))
    paired = running(
        transitions,
        keys,
        SERIAL,
        later={"closing": (F.min, F.struct(SERIAL, "published_at", "traffic_to_come"))},
    )
    return paired.filter(is_up).select(
        F.col("message_id").alias("opening_id"),
        "sender",
        F.col("published_at").alias("opened_at"),
        F.col("closing.published_at").alias("closed_at"),
        (F.col("traffic_to_come") - F.zeroifnull("closing.traffic_to_come")).alias(
            "messages"
        ),
    )
