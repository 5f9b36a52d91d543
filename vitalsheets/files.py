"""File operations that Spark's readers and writers do not provide, for any Hadoop file system."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import SparkSession


def escape_file_name(name: str) -> str:
    """Percent-encode unsafe characters in a file name, following Spark's partition path escaping."""
    return re.sub(
        r"""[\x00-\x1f"#%'*/:=?\\\x7f{[\]^]""",
        lambda match: f"%{ord(match[0]):02X}",
        name,
    )


class Folder:
    """A folder on the Hadoop file system resolved from its path. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._spark = spark
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._location = self._hadoop.Path(path)
        self._system = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self, pattern: str = "[^.]*") -> list[str]:
        """Return the sorted relative paths that match a glob, by default all non-hidden entries."""
        escaped_path = re.sub(r"[][*?{}\\]", r"\\\g<0>", self.path)
        statuses = self._system.globStatus(
            self._hadoop.Path(f"{escaped_path}/{pattern}")
        )
        paths = self._hadoop.FileUtil.stat2Paths(statuses)
        # Join the paths in the JVM to fetch the whole listing in a single Py4J call.
        listing = self._spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(path.split("/")[-depth:]) for path in listing.split("\n") if path
        )

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._system.mkdirs(self._location)

    def write(self, name: str, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        stream = self._system.create(self._entry(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_empty(self, name: str) -> None:
        """Create a new empty file. It has no content, so readers cannot see a partial write."""
        self._system.create(self._entry(name), False).close()

    def receive(self, source: str, name: str) -> None:
        """Move a staged file or folder into this folder, failing if ``name`` already exists."""
        source_path = self._hadoop.Path(source)
        target_path = self._entry(name)
        if self._system.exists(target_path):
            raise FileExistsError(f"{self.path}/{name}")
        self._system.mkdirs(target_path.getParent())
        if not self._system.rename(source_path, target_path):
            raise OSError(f"cannot move {source} to {self.path}/{name}")

    def for_tasks(self) -> TaskFolder:
        """Return a handle to this folder that Spark tasks can use from any working directory."""
        uri = self._system.makeQualified(self._location).toUri().toASCIIString()
        return TaskFolder(re.sub("^s3a:", "s3:", uri))

    def _entry(self, name: str) -> JavaObject:
        return self._hadoop.Path(self._location, name)


class ScratchFolder(Folder):
    """A temporary subfolder with a random name. No other kind of folder is ever deleted."""

    def __init__(
        self, spark: SparkSession, parent: str, prefix: str = "scratch"
    ) -> None:
        super().__init__(spark, f"{parent}/{prefix}-{uuid4().hex}")

    def __enter__(self) -> ScratchFolder:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion when the application exits. It must already exist."""
        self._system.deleteOnExit(self._location)


@dataclass(frozen=True)
class TaskFolder:
    """A folder that Spark tasks access through PyArrow to write files with custom names."""

    uri: str

    @cached_property
    def _place(self) -> tuple[FileSystem, str]:
        return FileSystem.from_uri(self.uri)

    @contextmanager
    def writing(self, name: str) -> Iterator[pa.NativeFile]:
        """Yield a temporary file and rename it on success, so task failures and retries are safe."""
        fs, root = self._place
        parent = f"{root}/{name}".rpartition("/")[0]
        temp_path = f"{parent}/_incoming-{uuid4().hex}"
        fs.create_dir(parent)
        with fs.open_output_stream(temp_path, buffer_size=1 << 20) as file:
            yield file
        fs.move(temp_path, f"{root}/{name}")

    def write_empty(self, name: str) -> None:
        """Write an empty file."""
        with self.writing(name):
            pass

    def reading(self, name: str) -> pa.NativeFile:
        """Open a file for random-access reading."""
        fs, root = self._place
        return fs.open_input_file(f"{root}/{name}")

    def filled_files(self, subfolder: str = "") -> list[str]:
        """Return the names of the non-empty files in the folder or the given subfolder."""
        fs, root = self._place
        entries = fs.get_file_info(FileSelector(f"{root}/{subfolder}"))
        return [entry.base_name for entry in entries if entry.is_file and entry.size]
