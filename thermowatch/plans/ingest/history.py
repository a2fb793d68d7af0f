"""Build the validated history table and upsert new messages into it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermowatch.functions.clock import utc_day
from thermowatch.functions.values import PROBE_FAULT, is_plausible
from thermowatch.operators.messages import select_accepted
from thermowatch.operators.readings import clean, deduplicate_per_second
from thermowatch.plans.inputs import load_clean_history, load_parsed_messages
from thermowatch.sources.scratch import create_scratch_folder
from thermowatch.sources.stored import StoredTable, write_table
from thermowatch.sources.tables import read_table


def clean_readings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one plausible reading per device and second, partitioned by UTC day, and quarantine invalid rows."""
    output = output or create_scratch_folder(spark)
    readings = read_table(spark, data_dir, "readings")
    temperature = F.col("temperature")
    reason = (
        F.when(F.col("device_id").isNull(), "no_device")
        .when(F.col("event_time").isNull(), "no_time")
        .when(temperature.isNull() | F.isnan(temperature), "no_value")
        .when(temperature == PROBE_FAULT, "probe_fault")
        .when(~is_plausible(temperature), "out_of_range")
    )
    write_table(
        readings.withColumn("reason", reason).filter(reason.isNotNull()),
        output,
        "invalid_readings",
    )
    valid_readings = clean(readings).withColumn("utc_day", utc_day("t"))
    return write_table(
        valid_readings, output, "clean_readings", partition="utc_day"
    ).drop("utc_day")


class HistoryStore:
    """Clean history table under `output`. Each row records the ID and merge outcome of the last message applied."""

    def __init__(self, spark: SparkSession, output: str):
        schema = "device_id string, t bigint, temperature double, outcome string, message_id bigint, utc_day date"
        self._table = StoredTable(spark, f"{output}/history", schema, "utc_day")

    def start_from(self, history: DataFrame) -> None:
        """Seed the table with the initial clean history, unless it is already seeded."""
        seed_columns = {
            "outcome": F.lit("kept"),
            "message_id": F.lit(None).cast("long"),
            "utc_day": utc_day("t"),
        }
        self._table.seed(history.withColumns(seed_columns))

    def merge(self, readings: DataFrame) -> None:
        """Upsert plausible readings from accepted messages, keeping the highest `message_id` per device and second."""
        latest_readings = deduplicate_per_second(
            readings.filter(is_plausible(F.col("temperature"))), version="message_id"
        )
        message = F.struct("message_id", "temperature").alias("message")
        self._table.merge(
            latest_readings.select(
                "device_id", "t", utc_day("t").alias("utc_day"), message
            ),
            self._merged,
        )

    @staticmethod
    def _merged(target: DataFrame, source: DataFrame) -> DataFrame:
        message = F.col("message")
        is_newer = F.coalesce(
            message["message_id"] > F.col("message_id"), message.isNotNull()
        )
        outcome = (
            F.when(~is_newer, F.col("outcome"))
            .when(F.col("temperature").isNull(), "inserted")
            .when(F.col("temperature") == message["temperature"], "confirmed")
            .otherwise("updated")
        )
        updates = {
            name: F.when(is_newer, message[name]).otherwise(F.col(name))
            for name in ("temperature", "message_id")
        }
        return target.join(source, ["device_id", "t", "utc_day"], "full").withColumns(
            {"outcome": outcome, **updates}
        )

    def readings(self) -> DataFrame:
        """Return the stored readings with their `outcome`: kept, inserted, updated or confirmed."""
        return self._table.read().select("device_id", "t", "temperature", "outcome")


def merge_messages_into_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert sensor messages into the stored clean history, rewriting only the affected day partitions."""
    store = HistoryStore(spark, output or create_scratch_folder(spark))
    store.start_from(load_clean_history(spark, data_dir))
    store.merge(select_accepted(load_parsed_messages(spark, data_dir)))
    return store.readings()
