"""File utilities for any file system that Spark can access."""

import json
import uuid
from collections.abc import Iterator
from contextlib import closing, suppress

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession

# Files and folders created and owned by this run. `Location.discard` deletes only these.
_MADE_IN_THIS_RUN: set[str] = set()


class Location:
    """A path whose file system is resolved from the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path, self._spark = path, spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.path}/{name}")

    def uri(self) -> str:
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def arrow_uri(self) -> str:
        """Return the URI with a scheme that pyarrow's file systems accept."""
        return self.uri().replace("s3a://", "s3://", 1)

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """Return the folder's sorted entry names, except those Spark treats as hidden. A missing folder has none."""
        entries = self._system.listStatus(self._path) if self.exists() else []
        return sorted(
            name
            for entry in entries
            if not (name := entry.getPath().getName()).startswith(("_", "."))
        )

    def read(self) -> str:
        """Return the text of a small file, or an empty string if it does not exist."""
        if not self.exists():
            return ""
        with closing(self._system.open(self._path)) as stream:
            return stream.readAllBytes().decode()

    def write(self, text: str) -> None:
        with closing(self._system.create(self._path, True)) as stream:
            stream.write(text.encode())

    def publish(self, text: str) -> None:
        """Atomically create a small file, so that readers never see a partial write."""
        temp_path = self._path.getParent().suffix(f"/.{uuid.uuid4().hex}")
        with closing(self._system.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self.exists() or not self._system.rename(temp_path, self._path):
            raise OSError(f"{self.uri()} could not be written")
        _MADE_IN_THIS_RUN.add(self.path)

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def make_own_folder(self) -> "Location":
        """Create a new folder owned by this run, so that it and anything moved out of it can be discarded later."""
        if self.exists():
            raise FileExistsError(self.uri())
        self.make_folder()
        _MADE_IN_THIS_RUN.add(self.path)
        return self

    def move_to(self, target: "Location") -> None:
        """Rename the file or folder to `target`, which must not exist."""
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"{self.path} could not be moved to {target.path}")
        if self._is_own():
            _MADE_IN_THIS_RUN.discard(self.path)
            _MADE_IN_THIS_RUN.add(target.path)

    def discard(self) -> bool:
        """Delete the file or folder if this run owns it, and return whether it was deleted."""
        if not self._is_own():
            return False
        _MADE_IN_THIS_RUN.discard(self.path)
        return self._system.delete(self._path, True)

    def make_temporary_folder(self) -> None:
        """Create a new folder that is deleted when the application exits."""
        if self.exists():
            raise FileExistsError(self.uri())
        self.make_folder()
        self._system.deleteOnExit(self._path)

    def _is_own(self) -> bool:
        parts = self.path.split("/")
        path_prefixes = ("/".join(parts[:depth]) for depth in range(1, len(parts) + 1))
        return ".." not in parts and not _MADE_IN_THIS_RUN.isdisjoint(path_prefixes)


class JsonStateStore:
    """A small JSON state store. Writes alternate between two files, so the previous state survives a failed write."""

    def __init__(self, folder: Location):
        self._files = folder / "even.json", folder / "odd.json"

    def read(self) -> dict:
        """Return the latest fully written state, or an empty dict if there is none."""
        return self._latest()[1]

    def write(self, state: dict) -> None:
        version = self._latest()[0] + 1
        self._files[version % 2].write(json.dumps([version, state]))

    def _latest(self) -> list:
        snapshots = [[-1, {}]]
        for file in self._files:
            with suppress(json.JSONDecodeError):
                snapshots.append(json.loads(file.read()))
        return max(snapshots, key=lambda snapshot: snapshot[0])


def write_named_files(files_df: DataFrame, folder: str) -> None:
    """Write each row's `text` to `folder` under its `file_name`, from the executors.

    Spark's built-in writers do not support custom file names. Each file is written under a hidden name
    and then renamed, so a failed or duplicate task attempt never exposes a partial file to readers.
    """
    target = Location(files_df.sparkSession, folder)
    target.make_folder()
    uri = target.arrow_uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = pyarrow.fs.FileSystem.from_uri(uri)
        temp_path = f"{root}/.{uuid.uuid4().hex}"
        for batch in batches:
            for subfolder in {
                name.rpartition("/")[0] for name in batch["file_name"].to_pylist()
            } - {""}:
                fs.create_dir(f"{root}/{subfolder}")
            for name, text in zip(batch["file_name"], batch["text"]):
                with fs.open_output_stream(temp_path, compression=None) as stream:
                    stream.write(text.as_buffer())
                fs.move(temp_path, f"{root}/{name.as_py()}")
            yield batch.select(["file_name"])

    files_df.select("file_name", "text").mapInArrow(
        write_partition, "file_name string"
    ).write.format("noop").mode("append").save()
