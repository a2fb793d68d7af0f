"""Run the alert rules on archived messages instead of the live topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermowatch.operators.alerts import build_alerts
from thermowatch.operators.messages import (
    select_accepted,
    parse_messages,
    select_rejected,
    keep_only_rejected_payloads,
)
from thermowatch.operators.windows import classify_windows
from thermowatch.settings import DEFAULTS, Settings
from thermowatch.sources.scratch import cached
from thermowatch.sources.stored import claim_output_path, write_table


def alert_on_archive(
    spark: SparkSession, folder: str, output: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Apply the alert rules to a folder of JSON Lines files and write the alerts as JSON Lines.

    Archived data is never treated as late, so line and file order do not matter. The alerts
    overwrite `alerts` in `output`, then are read back and returned; invalid lines go to `rejected_lines`.
    """
    lines = spark.read.text(folder, recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("value").cast("binary").alias("payload"),
    )
    alerts_path = claim_output_path(spark, f"{output}/alerts")
    with cached(keep_only_rejected_payloads(parse_messages(lines))) as parsed:
        write_table(select_rejected(parsed), output, "rejected_lines")
        alerts = build_alerts(classify_windows(select_accepted(parsed), settings))
        alerts.write.mode("overwrite").json(alerts_path)
    return spark.read.schema(alerts.schema).json(alerts_path)
