"""Source and sink configuration for streaming jobs, and query lifecycle management."""

import time
import uuid
from collections import deque
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from thermowatch.functions.clock import HOUR
from thermowatch.operators.alerts import MessageFormat
from thermowatch.sources.batch_log import BatchLog
from thermowatch.sources.files import Location
from thermowatch.sources.tables import SCHEMAS

KAFKA = "kafka"
TEXT = "text"

# Sentinel in epoch seconds, later than the end of any window with a four-digit year.
END_OF_TIME = 300_000_000_000
IS_REPORT = "is_report"
MESSAGE_SCHEMA = "key binary, value binary"
# Number of idle-source heartbeat files that a running job retains. Older ones are deleted.
_RETAINED_REPORTS = 8

# Publishes a micro-batch as messages, given its rows and batch ID. Each row is due at its `window_end`.
Publisher = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class Endpoint:
    """The Spark format and options for a streaming source or sink, such as a directory or Kafka topic."""

    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def folder(cls, path: str, **options: str) -> "Endpoint":
        """Create an endpoint for a directory of Parquet files."""
        return cls("parquet", {"path": path, **options})

    def publisher(
        self,
        spark: SparkSession,
        message_format: MessageFormat,
        writer_id: str,
        subscriber_seconds: float = HOUR,
    ) -> Publisher:
        """Create a publisher for this endpoint. File sinks use a `BatchLog`, and text files omit message keys."""
        if self.format == KAFKA:
            return (
                lambda df, _: message_format.encode(df)
                .write.format(KAFKA)
                .options(**self.options)
                .save()
            )
        options = dict(self.options)
        log = BatchLog(spark, options.pop("path"), subscriber_seconds, options)
        log.create(
            "value string" if self.format == TEXT else MESSAGE_SCHEMA,
            writer_id,
            self.format,
        )

        def publish(df: DataFrame, batch_id: int) -> None:
            value = F.col("value").cast("string" if self.format == TEXT else "binary")
            log.append(
                message_format.encode(df, "window_end").withColumn("value", value),
                batch_id,
                "window_end",
            )

        return publish


def messages_from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka records to sensor messages. The topic must use broker timestamps (LogAppendTime)."""
    return records.select(
        (F.shiftleft("offset", 16) + F.col("partition")).alias("message_id"),
        F.col("timestamp").alias("published_at"),
        F.col("key").cast("string").alias("sender"),
        F.col("value").alias("payload"),
    )


def messages_from_lines(lines: DataFrame) -> DataFrame:
    """Convert JSON Lines records to sensor messages, using the file modification time as the publish time."""
    return lines.select(
        F.xxhash64("_metadata.file_path", "value").alias("message_id"),
        F.col("_metadata.file_modification_time").alias("published_at"),
        F.lit(None).cast("string").alias("sender"),
        F.col("value").cast("binary").alias("payload"),
    )


def deadline(stream_df: DataFrame, watermark_col: str, epoch_seconds: Column) -> Column:
    """Build a `closes_at` grouping column whose groups are finalized when the watermark reaches `epoch_seconds`.

    Windows are assigned by device time, which can be skewed by hours, so they are closed by broker or storage
    arrival time instead. Spark identifies the watermark column by its metadata, copied here from `watermark_col`.
    """
    return F.timestamp_seconds(epoch_seconds).alias(
        "closes_at", metadata=stream_df.schema[watermark_col].metadata
    )


@contextmanager
def side_by_side(spark: SparkSession) -> Iterator[Callable[..., None]]:
    """Yield a function that submits calls to a thread pool. On exit, wait for all calls and raise if any failed.

    A micro-batch's small writes each use only a few cores, and running them sequentially would delay alerts.
    """
    futures = []
    with ThreadPoolExecutor() as pool:
        yield lambda func, *args: futures.append(
            pool.submit(inheritable_thread_target(spark)(func), *args)
        )
    for future in futures:
        future.result()


@dataclass(frozen=True)
class StreamJob:
    """Configuration and I/O for one deployment of a streaming job.

    Attributes:
        source: input endpoint, which delivers rows in arrival-time order.
        output: directory for the job's tables.
        checkpoint: checkpoint directory from which a stopped job resumes.
        sink: endpoint for published messages. Defaults to a table in `output`.
        trigger_seconds: processing-time trigger interval. None processes the available data and stops.
        disorder_seconds: watermark delay for out-of-order delivery, such as across a topic's partitions.
        source_time: for available-now runs, the epoch second before which the source has delivered
            every message. Windows that end by then are closed even if no later message arrives.
        idle_seconds: for long-running jobs, the maximum delay before a message becomes readable.
            While the source is idle, source time is assumed to be the current time minus this delay.
        subscriber_seconds: how long a completed day's batch files are retained before compaction.
    """

    spark: SparkSession
    source: Endpoint
    output: str
    checkpoint: str
    sink: Endpoint | None = None
    trigger_seconds: float | None = None
    disorder_seconds: int = 0
    source_time: int | None = None
    idle_seconds: float | None = None
    subscriber_seconds: float = HOUR

    def __post_init__(self) -> None:
        if (
            self.idle_seconds if self.trigger_seconds is None else self.source_time
        ) is not None:
            raise ValueError(
                "source_time is for a run that only catches up, idle_seconds for one that keeps running"
            )

    def finishing(self) -> "StreamJob":
        """Return a copy that drains a permanently ended source. It closes every window, so later readings are late."""
        return replace(
            self, trigger_seconds=None, idle_seconds=None, source_time=END_OF_TIME
        )

    def messages(self) -> DataFrame:
        """Read the source as a stream of raw messages."""
        adapter = {KAFKA: messages_from_kafka, TEXT: messages_from_lines}.get(
            self.source.format
        )
        return (
            adapter(self._load()) if adapter else self._load(SCHEMAS["sensor_messages"])
        )

    def messages_and_reports(self) -> DataFrame:
        """Union the raw messages with one row per source-time heartbeat, flagged by `is_report`."""
        Location(self.spark, self._reports).make_folder()
        heartbeats_df = self.spark.readStream.schema("seconds bigint").csv(
            self._reports
        )
        # Heartbeats already account for out-of-order delivery, so add the delay that the watermark will subtract.
        published_at = F.timestamp_seconds(
            F.col("seconds") + self.disorder_seconds
        ).alias("published_at")
        messages_df = self.messages().withColumn(IS_REPORT, F.lit(False))
        return messages_df.unionByName(
            heartbeats_df.select(published_at, F.lit(True).alias(IS_REPORT)),
            allowMissingColumns=True,
        )

    def clocked_messages(self) -> DataFrame:
        """Read the raw messages with a watermark advanced by both messages and source-time heartbeats."""
        # Drop heartbeats with a generator, because Spark would push a plain filter below the watermark.
        heartbeat_filter = F.explode(F.when(~F.col(IS_REPORT), F.array(IS_REPORT)))
        watermarked_df = self.clocked(self.messages_and_reports(), "published_at")
        return watermarked_df.withColumn(IS_REPORT, heartbeat_filter).drop(IS_REPORT)

    def report_time(self, epoch_seconds: int) -> Location:
        """Write a heartbeat signaling that the job's queries have received every message before `epoch_seconds`."""
        heartbeat_file = Location(self.spark, f"{self._reports}/{epoch_seconds}.csv")
        if not heartbeat_file.exists():
            heartbeat_file.publish(str(epoch_seconds))
        return heartbeat_file

    def readings(self) -> DataFrame:
        """Read the source as a stream of stored readings."""
        return self._load(SCHEMAS["readings"])

    def clocked(self, stream_df: DataFrame, watermark_col: str) -> DataFrame:
        """Add a watermark on `watermark_col`, the stream's arrival-time column."""
        return stream_df.withWatermark(
            watermark_col, f"{self.disorder_seconds} seconds"
        )

    def path(self, table_name: str) -> str:
        """Return the output path of one of the job's tables."""
        return f"{self.output}/{table_name}"

    def table(self, name: str) -> DataFrame:
        """Read the rows that the job has appended to the table `name` so far."""
        log = BatchLog(self.spark, self.path(name))
        return (log.read() if log.exists() else self.spark.read.parquet(log.path)).drop(
            "batch"
        )

    def log(self, name: str, schema: str) -> BatchLog:
        """Open the table `name` as a `BatchLog` for this job's micro-batches."""
        return BatchLog(self.spark, self.path(name), self.subscriber_seconds).create(
            schema, self._identity()
        )

    def publisher(self, name: str, message_format: MessageFormat) -> Publisher:
        """Create a publisher for the sink, or for the table `name` if no sink is configured."""
        sink = self.sink or Endpoint.folder(self.path(name))
        return sink.publisher(
            self.spark, message_format, self._identity(), self.subscriber_seconds
        )

    @contextmanager
    def running(self) -> Iterator["Queries"]:
        """Yield a registry for the job's queries. On exit, run them and stop all of them if one fails."""
        queries = Queries(self)
        try:
            yield queries
            queries.run()
        finally:
            queries.stop()

    @property
    def _reports(self) -> str:
        return f"{self.checkpoint}/source_time"

    def _load(self, schema: str | None = None) -> DataFrame:
        return self.spark.readStream.options(**self.source.options).load(
            format=self.source.format, schema=schema
        )

    def _identity(self) -> str:
        """Get or create the checkpoint's unique ID, needed because a new checkpoint restarts batch IDs at zero."""
        id_file = Location(self.spark, f"{self.checkpoint}/identity")
        if not id_file.exists():
            id_file.publish(uuid.uuid4().hex)
        return id_file.read()


class Queries:
    """The streaming queries of one job. Each reads the source independently and checkpoints under its own name."""

    def __init__(self, job: StreamJob):
        self._job = job
        self._writers: list[DataStreamWriter] = []
        self._started: list[StreamingQuery] = []

    def append(self, name: str, stream_df: DataFrame) -> None:
        """Register a query that appends to the table `name` with exactly-once semantics."""
        self._declare(
            name,
            stream_df.writeStream.format("parquet").option(
                "path", self._job.path(name)
            ),
        )

    def each_batch(
        self, name: str, stream_df: DataFrame, handler: Callable[[DataFrame, int], None]
    ) -> None:
        """Register `handler` for each micro-batch's new or updated rows. A batch may be replayed after a restart."""
        self._declare(
            name, stream_df.writeStream.outputMode("update").foreachBatch(handler)
        )

    def run(self) -> None:
        """Start all queries and wait for them to terminate."""
        job = self._job
        if job.source_time is not None:
            # Drain the backlog first so the heartbeat cannot precede messages delayed by a per-trigger rate limit.
            if any(
                option.lower().endswith("pertrigger") for option in job.source.options
            ):
                self._start_and_wait()
            job.report_time(job.source_time)
        self._start_and_wait()

    def stop(self) -> None:
        for query in self._started:
            query.stop()

    def _start_and_wait(self) -> None:
        """Start the queries and block until all terminate, raising as soon as one fails."""
        job = self._job
        next_heartbeat_at = 0.0
        heartbeat_files = deque()
        for writer in self._writers:
            self._started.append(writer.start())
        while not all([query.awaitTermination(timeout=1) for query in self._started]):
            now = time.time()
            if (
                job.idle_seconds is not None
                and now >= next_heartbeat_at
                and self._all_idle()
            ):
                heartbeat_files.append(
                    job.report_time(int(now - job.trigger_seconds - job.idle_seconds))
                )
                next_heartbeat_at = now + max(job.idle_seconds, job.trigger_seconds)
                if len(heartbeat_files) > _RETAINED_REPORTS:
                    heartbeat_files.popleft().discard()

    def _all_idle(self) -> bool:
        """Return whether every query is waiting and found no new data on its last poll."""
        statuses = [query.status for query in self._started]
        return all(
            status["message"].startswith("Waiting") and not status["isDataAvailable"]
            for status in statuses
        )

    def _declare(self, name: str, writer: DataStreamWriter) -> None:
        trigger_seconds = self._job.trigger_seconds
        trigger = (
            {"availableNow": True}
            if trigger_seconds is None
            else {"processingTime": f"{trigger_seconds} seconds"}
        )
        self._writers.append(
            writer.option(
                "checkpointLocation", f"{self._job.checkpoint}/{name}"
            ).trigger(**trigger)
        )
