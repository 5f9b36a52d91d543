"""Upserts into plain Parquet, with a cost that scales with batch size rather than table size."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from vitalsheets.sinks.versions import Version, VersionedFolder

# Every FAN_IN-th batch is compacted with the previous FAN_IN - 1 batches, every FAN_IN**2-th with
# the previous FAN_IN**2 - 1, and so on. Both the number of times a row is rewritten and the
# number of folders a reader opens grow logarithmically with the number of batches.
FAN_IN = 8

# Label prefix for a full snapshot of the table, which supersedes all earlier versions.
_SNAPSHOT_PREFIX = "whole--"


class KeyedTable:
    """A stored table with one row per key. Null keys compare as equal.

    An upsert inserts rows with new keys and merges the rest into the existing rows, using the
    per-column aggregates in ``merge`` (such as max, min or sum). Only the batch's own rows are
    written; they are merged with older rows on read or during compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        merge: Mapping[str, Callable[[str], Column]],
    ) -> None:
        self._spark = spark
        self._folder = VersionedFolder(spark, path)
        self._keys = keys
        self._merge = merge

    def batches(self) -> list[str]:
        """Return the names of the batches applied so far, in order."""
        return [
            version.label.removeprefix(_SNAPSHOT_PREFIX)
            for version in self._folder.history()
        ]

    def has(self, batch_name: str) -> bool:
        """Return whether the named batch has been applied."""
        return batch_name in self.batches()

    def upsert(self, batch_name: str, df: DataFrame, rewrite: bool = False) -> None:
        """Apply a batch atomically, skipping it if a batch with this name was already applied.

        With ``rewrite``, merge the batch with all stored rows and write a full snapshot.
        """
        if self.has(batch_name):
            return
        history = self._folder.history()
        number = len(history) + 1
        to_compact = _get_live_versions(
            history, after=0 if rewrite else number - _count_batches_in_version(number)
        )
        is_snapshot = rewrite or any(
            version.label.startswith(_SNAPSHOT_PREFIX) for version in to_compact
        )
        if to_compact:
            df = df.unionByName(self._scan(to_compact))
        with self._folder.new_version(
            _SNAPSHOT_PREFIX + batch_name if is_snapshot else batch_name
        ) as version:
            version.write("rows", self._merged(df))

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Read the table, optionally filtering rows by key with ``key_filter`` before merging."""
        live_versions = _get_live_versions(self._folder.history()) or [
            self._folder.current()
        ]
        df = self._scan(live_versions)
        if key_filter is not None:
            df = key_filter(df)
        return df if len(live_versions) == 1 else self._merged(df)

    def live_folders(self) -> list[str]:
        """Return the subfolders in use. Compaction has superseded the other numbered ones."""
        return [version.path for version in _get_live_versions(self._folder.history())]

    def _scan(self, versions: Sequence[Version]) -> DataFrame:
        return self._spark.read.parquet(
            *(version.table_path("rows") for version in versions)
        )

    def _merged(self, df: DataFrame) -> DataFrame:
        aggregates = (
            agg_func(name).alias(name) for name, agg_func in self._merge.items()
        )
        return df.groupBy(*self._keys).agg(*aggregates)


def _count_batches_in_version(number: int) -> int:
    """Return how many batches the version with this 1-based number contains."""
    batch_count = 1
    while number % (batch_count * FAN_IN) == 0:
        batch_count *= FAN_IN
    return batch_count


def _get_live_versions(history: Sequence[Version], after: int = 0) -> list[Version]:
    """Return the versions that together cover each batch numbered above ``after`` exactly once."""
    versions, number = [], len(history)
    while number > after:
        versions.append(history[number - 1])
        number -= (
            number
            if versions[-1].label.startswith(_SNAPSHOT_PREFIX)
            else _count_batches_in_version(number)
        )
    return versions
