"""A log stored alongside a form's sheets that records whether they are complete, and for which run."""

from __future__ import annotations

from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession

from vitalsheets.sinks.versions import VersionedFolder

_STARTED, _FINISHED = "started-", "finished-"


class ManifestLog:
    """Tracks the start and completion of each run that writes to a folder.

    A run logs its start before modifying any sheet, which invalidates the previous manifest, and
    commits its own manifest after its last sheet. A partially written sheet is therefore never
    listed as finished. ``params_digest`` is a hash of everything that determines sheet contents.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._log = VersionedFolder(spark, f"{folder}/_manifest")

    def is_finished(self, params_digest: str) -> bool:
        """Return whether the folder contains the complete sheets of a run with these parameters."""
        return self._labels()[-1:] == [_FINISHED + params_digest]

    def start(self, params_digest: str) -> int:
        """Log a start and return this run's consecutive unfinished attempts, including this one."""
        label = _STARTED + params_digest
        self._log.note(label)
        return len(
            list(takewhile(lambda entry: entry == label, reversed(self._labels())))
        )

    def finish(self, params_digest: str, manifest: DataFrame) -> None:
        """Commit the manifest, marking its sheets as finished."""
        with self._log.new_version(_FINISHED + params_digest) as version:
            version.write("sheets", manifest)

    def read(self) -> DataFrame:
        """Read the manifest of finished sheets. Fails if the last run is ongoing or interrupted."""
        latest = self._log.current()
        if not latest.label.startswith(_FINISHED):
            raise FileNotFoundError(
                f"the last run recorded in {self._log.path} has not finished"
            )
        return latest.read("sheets")

    def _labels(self) -> list[str]:
        return [version.label for version in self._log.history()]
