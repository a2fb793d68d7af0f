"""Single-pass ingestion of the raw stream, shared by all windowed streaming jobs.

Each micro-batch is read and parsed once, and rejected messages are quarantined. Each reading gets a `missed_windows`
count: the windows that had ended when it was published or were closed by earlier batches. The reading is added to the
pane for its remaining windows, and written to the late readings table if it missed any. Every (reading, window) pair
is therefore either counted or recorded as missed, regardless of out-of-order data or batch boundaries.

A window closes when the watermark reaches its end. The watermark follows broker time, never device time.
"""

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermowatch.operators.blocks import task_count_for_size
from thermowatch.operators.messages import (
    ACCEPTED,
    REJECTED,
    select_accepted,
    parse_messages,
    keep_only_rejected_payloads,
)
from thermowatch.operators.panes import (
    last_closed_window_start,
    filter_open_panes,
    pack_panes,
    aggregate_pane_seconds,
    unpack_panes,
    assign_closing_windows,
)
from thermowatch.operators.windows import base_sum_aggs, count_windows_ended_by
from thermowatch.settings import Settings
from thermowatch.sources.files import Location, JsonStateStore
from thermowatch.sources.scratch import cached
from thermowatch.sources.stored import pin_settings
from thermowatch.sources.tables import SCHEMAS
from thermowatch.streaming.job import END_OF_TIME, IS_REPORT, StreamJob, side_by_side

QUARANTINE = "rejected_messages"
LATE_READINGS = "late_readings"
MAX_PANE_FOLDERS = 32

QUARANTINE_SCHEMA = f"{SCHEMAS['sensor_messages']}, reason string"
_LATE_SCHEMA = (
    "message_id bigint, device_id string, t bigint, delay_s bigint, missed_windows int, temperature double, "
    "batch bigint"
)

# Called with the per-second sums of the closing windows and the batch ID. A batch may be replayed after a restart.
WindowCloseCallback = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class Progress:
    """The last committed `batch`, the watermark it `reached`, and the folders of open `panes`."""

    batch: int = -1
    reached: int = -END_OF_TIME
    panes: Sequence[str] = ()


class Intake:
    """Quarantines rejected messages, records late readings, maintains panes and emits each window when it closes.

    Args:
        on_close: Callback for the closing windows. If omitted, no panes are stored.
        extra_aggs: Per-second temperature aggregates to compute in addition to `base_sum_aggs`.
        on_progress: Callback invoked once all output up to and including a batch has been written.
    """

    def __init__(
        self,
        job: StreamJob,
        settings: Settings,
        on_close: WindowCloseCallback | None = None,
        extra_aggs: Mapping[str, Column] | None = None,
        on_progress: Callable[[Progress], None] | None = None,
    ):
        self._job = job
        self._settings = settings
        self._on_close = on_close
        self._on_progress = on_progress
        self._sums = {**base_sum_aggs(settings), **(extra_aggs or {})}
        self._quarantine = job.log(QUARANTINE, QUARANTINE_SCHEMA)
        self._late = job.log(LATE_READINGS, _LATE_SCHEMA)
        self._panes = Location(job.spark, f"{job.checkpoint}/panes")
        self._progress = JsonStateStore(
            Location(job.spark, f"{job.checkpoint}/progress")
        )

    def has_begun(self) -> bool:
        return bool(self._progress.read())

    def run(self) -> None:
        """Run the streaming query, rejecting a checkpoint whose panes use different window settings or aggregates."""
        window_settings = {
            name: getattr(self._settings, name)
            for name in ("window_seconds", "slide_seconds")
        }
        agg_names = list(self._sums) if self._on_close else []
        pin_settings(
            self._job.spark,
            f"{self._job.checkpoint}/pane_layout",
            {**window_settings, "sums": agg_names},
        )
        parsed_df = keep_only_rejected_payloads(
            parse_messages(self._job.messages_and_reports())
        ).drop("sensor2")
        with self._job.running() as queries:
            queries.each_batch("messages", parsed_df, self._take)

    def _take(self, parsed_df: DataFrame, batch: int) -> None:
        """Process a micro-batch. The result depends only on its rows and prior progress; progress is committed last."""
        before = Progress(**self._progress.read())
        if batch <= before.batch:
            return
        publish_time = F.unix_seconds("published_at")
        is_reading = F.col("outcome") == ACCEPTED
        missed_windows = count_windows_ended_by(
            F.greatest(publish_time, F.lit(before.reached)), self._settings
        )
        is_late = is_reading & (F.col("missed_windows") > 0)
        is_rejected = (F.col("outcome") == REJECTED) & ~F.col(IS_REPORT)
        with cached(parsed_df), side_by_side(parsed_df.sparkSession) as submit:
            messages_df = parsed_df.withColumn("missed_windows", missed_windows)
            count_aggs = map(F.count_if, (is_reading, is_rejected, is_late))
            max_time, reading_count, rejected_count, late_count = messages_df.agg(
                F.max(publish_time), *count_aggs
            ).first()
            if max_time is None:
                return
            if rejected_count:
                submit(
                    self._quarantine.append,
                    messages_df.filter(is_rejected),
                    batch,
                    publish_time,
                )
            if late_count:
                late_cols = {
                    "delay_s": publish_time - F.col("t"),
                    "batch": F.lit(batch).cast("long"),
                }
                submit(
                    self._late.append,
                    messages_df.filter(is_late).withColumns(late_cols),
                    batch,
                    publish_time,
                )
            watermark = max(before.reached, max_time - self._job.disorder_seconds)
            folders = before.panes
            if self._on_close and (reading_count or self._closes(before, watermark)):
                task_count = task_count_for_size(parsed_df.sparkSession, reading_count)
                seconds_df = aggregate_pane_seconds(
                    select_accepted(messages_df), self._sums, self._settings, task_count
                )
                folders = self._advance_panes(
                    seconds_df, before, Progress(batch, watermark), submit
                )
        if self._on_progress:
            self._on_progress(Progress(batch, watermark))
        self._progress.write(asdict(Progress(batch, watermark, folders)))
        for stale_folder in set(self._panes.names()).difference(folders):
            (self._panes / stale_folder).discard()

    def _closes(self, before: Progress, reached: int) -> bool:
        """Return whether any window ends between the previous watermark and `reached`."""
        return last_closed_window_start(
            reached, self._settings
        ) > last_closed_window_start(before.reached, self._settings)

    def _advance_panes(
        self, seconds: DataFrame, before: Progress, current: Progress, start: Callable
    ) -> list[str]:
        """Emit the closing windows, submit the write of open panes via `start`, and return all open pane folders.

        Existing panes are rewritten only when a window closes or the folder limit is reached, so write
        amplification is largely independent of the trigger interval.
        """
        settings, existing_folders, new_folder = (
            self._settings,
            before.panes,
            f"{current.batch}-{uuid.uuid4().hex}",
        )
        panes_df = pack_panes(seconds)
        closes_windows = self._closes(before, current.reached)
        if existing_folders and (
            closes_windows or len(existing_folders) >= MAX_PANE_FOLDERS
        ):
            paths = [(self._panes / folder).path for folder in existing_folders]
            stored_df = seconds.sparkSession.read.schema(panes_df.schema).parquet(
                *paths
            )
            panes_df, seconds, existing_folders = (
                panes_df.union(stored_df),
                seconds.unionByName(unpack_panes(stored_df)),
                (),
            )
        writer = filter_open_panes(panes_df, current.reached, settings).write.mode(
            "append"
        )
        start(writer.parquet, (self._panes / new_folder).make_own_folder().path)
        if closes_windows:
            self._on_close(
                assign_closing_windows(
                    seconds, before.reached, current.reached, settings
                ),
                current.batch,
            )
        return [*existing_folders, new_folder]
