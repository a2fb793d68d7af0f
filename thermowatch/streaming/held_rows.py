"""Buffer streaming rows that later batches may need, as Parquet tables in the checkpoint."""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermowatch.sources.files import Location, JsonStateStore
from thermowatch.streaming.job import END_OF_TIME, StreamJob

MAX_FOLDERS = 32

# Called with the batch's rows, the rows buffered from earlier batches, the previous watermark, and the batch ID.
# The same batch may be replayed after a restart.
BatchCallback = Callable[[DataFrame, DataFrame, int, int], None]


@dataclass(frozen=True)
class _Progress:
    """The last committed `batch`, the watermark it `reached`, and the `folders` of buffered rows."""

    batch: int = -1
    reached: int = -END_OF_TIME
    folders: Sequence[str] = ()


class ExpiringRowBuffer:
    """Buffers each row until the watermark, derived from the maximum `clock` seen, reaches its `expires` second.

    Unlike in Spark's state store, a row that expires within its own batch is never stored, so catching up on a large
    backlog needs no more state than steady-state streaming.
    """

    def __init__(
        self, job: StreamJob, clock: Column, expires: Column, on_batch: BatchCallback
    ):
        self._job = job
        self._clock = clock
        self._expires = expires
        self._on_batch = on_batch
        self._folders = Location(job.spark, f"{job.checkpoint}/held_rows")
        self._progress = JsonStateStore(self._folders / "_progress")

    def take(self, df: DataFrame, batch: int) -> None:
        """Process a micro-batch. The result depends only on its rows and prior progress; progress is committed last."""
        previous = _Progress(**self._progress.read())
        if (
            batch <= previous.batch
            or (max_time := df.agg(F.max(self._clock)).first()[0]) is None
        ):
            return
        paths = [(self._folders / folder).path for folder in previous.folders]
        buffered_df = (
            df.sparkSession.read.schema(df.schema).parquet(*paths)
            if paths
            else df.limit(0)
        )
        self._on_batch(
            df,
            buffered_df.filter(self._expires > previous.reached),
            previous.reached,
            batch,
        )

        watermark = max(previous.reached, max_time - self._job.disorder_seconds)
        new_folder = f"{batch}-{uuid.uuid4().hex}"
        folders = [*previous.folders, new_folder]
        if len(folders) > MAX_FOLDERS:
            df, folders = df.union(buffered_df), [new_folder]
        df.filter(self._expires > watermark).write.mode("append").parquet(
            (self._folders / new_folder).make_own_folder().path
        )
        self._progress.write(asdict(_Progress(batch, watermark, folders)))
        for stale_folder in set(self._folders.names()).difference(folders):
            (self._folders / stale_folder).discard()
