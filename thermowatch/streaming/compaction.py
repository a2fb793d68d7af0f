"""Small-file compaction for the published alert log."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from thermowatch.operators.alerts import ALERT
from thermowatch.sources.batch_log import ROWS_PER_FILE, BatchLog

log = logging.getLogger(__name__)


def compact_alerts(
    spark: SparkSession,
    output: str,
    first_unfinished_day: str,
    alerts_per_file: int = ROWS_PER_FILE,
) -> list[str]:
    """Compact the alert log's small batches into larger files for each day before `first_unfinished_day`.

    `output` is the folder a streaming job publishes to, and an alert's day is the UTC date of its window end. A
    long-running job compacts automatically. Readers always see each alert exactly once, and subscribers get no repeats.
    Compacted batches are deleted if this run wrote them. Paths from other runs are returned and are safe to delete.
    """
    superseded_paths = BatchLog(spark, output).compact(
        date.fromisoformat(first_unfinished_day), alerts_per_file
    )
    for path in superseded_paths:
        log.info("no longer needed: %s", path)
    return superseded_paths


def read_alert_log(spark: SparkSession, output: str) -> DataFrame:
    """Read all alerts in a log, with their `utc_day`, `compacted` flag and `file_path`."""
    return ALERT.decode(
        BatchLog(spark, output).located(), "utc_day", "compacted", "file_path"
    ).drop("payload")
