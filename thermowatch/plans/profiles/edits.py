"""Device profile change feed. A `set` upserts the setpoint and tolerance; a `drop` deletes the profile."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermowatch.functions.clock import period_start
from thermowatch.operators.blocks import SERIAL, running, sorted_blocks
from thermowatch.operators.joins import asof_join, lookup
from thermowatch.operators.profiles import (
    BAND_SETTINGS,
    WINDOW_SETTINGS,
    build_profile_detector,
    setting_or_default,
)
from thermowatch.operators.windows import (
    WINDOW_KEYS,
    assign_windows,
    classify_aggregated_windows,
    aggregate_windows,
)
from thermowatch.plans.inputs import load_measured_history
from thermowatch.settings import DEFAULTS, PROFILE_SETTINGS, Settings
from thermowatch.sources.scratch import create_scratch_folder
from thermowatch.sources.stored import StoredTable, hash_bucket, write_table
from thermowatch.sources.tables import SCHEMAS, read_table

SET = "set"
DROP = "drop"


def _normalise_edits(edits: DataFrame) -> DataFrame:
    """Keep only `set` and `drop` edits, flagging drops as `dropped` and setting their values to null."""
    kind = F.col("edit_kind")
    values = (F.when(kind == SET, F.col(name)).alias(name) for name in BAND_SETTINGS)
    return edits.filter(kind.isin(SET, DROP)).select(
        "device_id", "changed_at", "edit_id", (kind == DROP).alias("dropped"), *values
    )


def _latest_edit_agg() -> Column:
    return F.max(F.struct("changed_at", "edit_id", "dropped", *BAND_SETTINGS)).alias(
        "edit"
    )


class ProfileStore:
    """Current device profiles, stored under the `output` directory.

    Dropped profiles are kept as tombstones, and every row records its latest edit. Merges are
    therefore idempotent, and edits can arrive out of order and in any number of batches.
    """

    def __init__(self, spark: SparkSession, output: str, num_buckets: int = 8):
        schema = f"{SCHEMAS['device_profiles']}, changed_at timestamp, edit_id bigint, dropped boolean, bucket int"
        self._table = StoredTable(spark, f"{output}/device_profiles", schema, "bucket")
        self._bucket = hash_bucket("device_id", num_buckets)

    def start_from(self, profiles: DataFrame) -> None:
        """Seed the store with the initial profiles, unless it has already been seeded."""
        null_edit_columns = {
            "changed_at": F.lit(None).cast("timestamp"),
            "edit_id": F.lit(None).cast("long"),
        }
        self._table.seed(
            profiles.withColumns(
                {**null_edit_columns, "dropped": F.lit(False), "bucket": self._bucket}
            )
        )

    def apply(self, edits: DataFrame) -> None:
        """Merge edits into the store, using only each device's latest edit and whether any edit is a drop."""
        net_changes = (
            _normalise_edits(edits)
            .groupBy("device_id")
            .agg(_latest_edit_agg(), F.max("dropped").alias("any_drop"))
        )
        self._table.merge(net_changes.withColumn("bucket", self._bucket), self._edited)

    @staticmethod
    def _edited(stored: DataFrame, net_changes: DataFrame) -> DataFrame:
        edit = F.col("edit")
        is_newer = edit.isNotNull() & (
            F.struct("edit.changed_at", "edit.edit_id")
            > F.struct("changed_at", "edit_id")
        )
        columns_to_update = ("changed_at", "edit_id", "dropped", *BAND_SETTINGS)
        columns_to_clear = (
            name for name in PROFILE_SETTINGS if name not in BAND_SETTINGS
        )
        return stored.join(net_changes, ["device_id", "bucket"], "full").withColumns(
            {
                **{
                    name: F.when(is_newer, edit[name]).otherwise(F.col(name))
                    for name in columns_to_update
                },
                **{
                    name: F.when(F.col("any_drop"), None).otherwise(F.col(name))
                    for name in columns_to_clear
                },
            }
        )

    def profiles(self) -> DataFrame:
        """Return the active profiles, each with the ID of the last edit applied to it."""
        current = self._table.read().filter(~F.col("dropped"))
        return current.select(
            "device_id", *PROFILE_SETTINGS, F.col("edit_id").alias("last_edit_id")
        )


def apply_profile_edits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the change feed into the stored profiles, applying inserts, updates and deletes."""
    store = ProfileStore(spark, output or create_scratch_folder(spark))
    store.start_from(read_table(spark, data_dir, "device_profiles"))
    store.apply(read_table(spark, data_dir, "profile_edits"))
    return store.profiles()


def setpoint_history(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Write the validity periods of each device's setpoint and tolerance (SCD Type 2).

    The first period has a null start and the last a null end. Edits that change neither value are skipped.
    """
    edits = _normalise_edits(read_table(spark, data_dir, "profile_edits"))
    latest_edits = edits.groupBy(
        "device_id", F.col("changed_at").alias("valid_from")
    ).agg(_latest_edit_agg())
    profiles = read_table(spark, data_dir, "device_profiles")
    initial = profiles.join(edits.select("device_id").distinct(), "device_id", "full")
    states = (
        initial.select(
            "device_id",
            F.lit(None).cast("timestamp").alias("valid_from"),
            *BAND_SETTINGS,
        )
        .unionByName(
            latest_edits.select(
                "device_id", "valid_from", "edit.setpoint", "edit.tolerance"
            )
        )
        .withColumns(
            {name: setting_or_default(name, settings) for name in BAND_SETTINGS}
        )
    )

    keys = ["device_id"]
    band = F.struct(*BAND_SETTINGS)
    previous_band_agg = {"before": (F.max, F.struct(SERIAL, band.alias("band")))}
    with_previous = running(
        sorted_blocks(states, keys, ["valid_from"]),
        keys,
        SERIAL,
        earlier=previous_band_agg,
    )
    periods = running(
        with_previous.filter(~band.eqNullSafe(F.col("before.band"))),
        keys,
        SERIAL,
        earlier={"periods": (F.sum, F.lit(1))},
        later={"valid_to": (F.min, F.col("valid_from"))},
    ).select(
        "device_id",
        (F.col("periods") + 1).alias("period_no"),
        "valid_from",
        "valid_to",
        *BAND_SETTINGS,
    )
    return write_table(periods, output, "setpoint_history")


def verdicts_as_of_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify each window using its device's profile as of the window start.

    Window aggregation needs only the thermal constants, which change at most once, on the first
    drop. Band changes are far more frequent, so they are applied by an as-of join after aggregation.
    """
    second_before_edit = F.unix_seconds(
        F.timestamp_micros(F.unix_micros("changed_at") - 1)
    )
    first_window = (
        period_start(second_before_edit, settings.slide_seconds)
        + settings.slide_seconds
    )
    edits = _normalise_edits(read_table(spark, data_dir, "profile_edits")).withColumn(
        "since", first_window
    )
    drops = (
        edits.filter("dropped")
        .groupBy("device_id")
        .agg(F.min("since").alias("dropped_since"))
    )
    bands = edits.groupBy("device_id", "since").agg(_latest_edit_agg())

    profiles = read_table(spark, data_dir, "device_profiles")
    detector = build_profile_detector(profiles, settings)
    readings = lookup(
        load_measured_history(spark, data_dir),
        profiles.join(drops, "device_id", "left"),
        "device_id",
    )
    is_before_drop = F.col("dropped_since").isNull() | (
        F.col("window_start") < F.col("dropped_since")
    )
    windowed = assign_windows(readings, settings).withColumns(
        {
            name: setting_or_default(
                name, settings, F.when(is_before_drop, F.col(name))
            )
            for name in WINDOW_SETTINGS
        }
    )
    sums = aggregate_windows(windowed, detector, settings, WINDOW_SETTINGS)

    edit = F.col("edit")
    with_bands = asof_join(
        sums, bands, "device_id", "window_start", "since"
    ).withColumns(
        {
            name: F.when(edit.isNull(), F.col(name)).otherwise(
                setting_or_default(name, settings, edit[name])
            )
            for name in BAND_SETTINGS
        }
    )
    return classify_aggregated_windows(with_bands, detector, settings).select(
        *WINDOW_KEYS, *BAND_SETTINGS, "sse", "status"
    )
