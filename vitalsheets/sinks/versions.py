"""Versioned output with atomic commits.

Each version is written to a new subfolder and then committed with an empty marker file. Readers
only see committed versions, so an interrupted write leaves the previous version current. Nothing
is renamed or deleted, which also suits object stores. A folder supports only one writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from vitalsheets.files import Folder


@dataclass(frozen=True)
class Version:
    """A folder of tables, each stored as ``NAME.parquet``."""

    spark: SparkSession
    label: str
    path: str

    def table_path(self, table: str) -> str:
        """Return the path of a table in this version."""
        return f"{self.path}/{table}.parquet"

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Write a table and return a DataFrame backed by the written files."""
        df.write.parquet(self.table_path(table))
        return self.spark.read.schema(df.schema).parquet(self.table_path(table))

    def read(self, table: str) -> DataFrame:
        """Read a table from this version."""
        return self.spark.read.parquet(self.table_path(table))


class VersionedFolder:
    """Lists a folder's committed versions and commits new ones."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._markers = Folder(spark, f"{path}/_committed")

    def history(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        return [self._version(name) for name in self._markers.names()]

    def current(self) -> Version:
        """Return the latest committed version."""
        history = self.history()
        if not history:
            raise FileNotFoundError(f"nothing has been committed to {self.path}")
        return history[-1]

    def has(self, label: str) -> bool:
        """Return whether a version with this label has been committed."""
        return any(version.label == label for version in self.history())

    @contextmanager
    def new_version(self, label: str = "run") -> Iterator[Version]:
        """Yield an empty version, and commit it if the block exits without an error."""
        name = self._next_name(label)
        yield self._version(name)
        self._markers.write_empty(name)

    def note(self, label: str) -> None:
        """Record an event by committing a version with no tables."""
        self._markers.write_empty(self._next_name(label))

    def _next_name(self, label: str) -> str:
        if not re.fullmatch(r"[\w-]+", label):
            raise ValueError(
                f"a label holds only letters, digits, '_' and '-', not {label!r}"
            )
        return f"{len(self._markers.names()) + 1:08d}.{label}.{uuid4().hex[:12]}"

    def _version(self, name: str) -> Version:
        return Version(self.spark, name.split(".")[1], f"{self.path}/{name}")
