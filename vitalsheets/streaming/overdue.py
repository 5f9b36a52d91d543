"""Alerts on preliminary certificates that were not replaced in time."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from vitalsheets.codes import PRELIMINARY
from vitalsheets.functions.logic import null_as_false
from vitalsheets.operators.frames import union_by_name
from vitalsheets.plans.deaths import in_death_journal, get_replacements
from vitalsheets.plans.increments import BatchIds
from vitalsheets.sinks.keyed_table import KeyedTable
from vitalsheets.sinks.versions import VersionedFolder
from vitalsheets.sources.extract import Extract
from vitalsheets.streaming.feeds import NUM_DELIVERIES, FeedJob
from vitalsheets.workspace import resolve_output_folder

DAYS_TO_REPLACE = 45


class OverdueStream(FeedJob):
    """Detects overdue preliminary certificates. Input must arrive in ``entered_at`` order.

    The current event time is the latest ``entered_at`` seen. A certificate is tracked until it is
    replaced or overdue, so the watch list holds 45 days of state. A replacement may arrive any
    time before its original, so replacements are retained indefinitely, as one row per replaced
    certificate.
    """

    tables = ("cert",)

    def __init__(self, spark: SparkSession, feeds_root: str, folder: str) -> None:
        super().__init__(spark, feeds_root, folder)
        key_cols = ["cert_id"]
        self._replaced = KeyedTable(
            spark, f"{folder}/replaced", key_cols, {"replaced_at": F.min}
        )
        self._alerts = KeyedTable(
            spark, f"{folder}/alerts", key_cols, {"lpu": F.max, "due_at": F.max}
        )
        self._watch_list = VersionedFolder(spark, f"{folder}/watch_list")

    def stages(self) -> Iterator[DataStreamWriter]:
        required_cols = ("id", "lpu", "c_kind", "status", "prev_id", "entered_at")
        yield self.feed("cert").select(*required_cols).writeStream.foreachBatch(
            self._advance
        )

    def read(self) -> DataFrame:
        return self._alerts.read()

    def _advance(self, cert_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch. The watch list is committed last; earlier steps are idempotent."""
        batch_name = f"batch-{batch_id}"
        if self._watch_list.has(batch_name):
            return
        replacements_df = get_replacements(cert_df).selectExpr(
            "prev_id AS cert_id", "entered_at AS replaced_at"
        )
        self._replaced.upsert(batch_name, replacements_df)

        pending_df = union_by_name(
            [_get_preliminary_certificates(cert_df), *self._still_waiting()]
        )
        pending_ids = BatchIds(pending_df, "cert_id")
        replaced_df = self._replaced.read(
            lambda df: pending_ids.narrow(df, "cert_id", "cert_id")
        )
        max_event_time = cert_df.agg(F.max("entered_at")).scalar()
        unreplaced_df = (
            pending_df.join(replaced_df, "cert_id", "left")
            .where("replaced_at IS NULL OR replaced_at > due_at")
            .select(
                *pending_df.columns,
                null_as_false(F.col("due_at") < max_event_time).alias("overdue"),
            )
        )
        with self._watch_list.new_version(batch_name) as version:
            watch_list_df = version.write("certificates", unreplaced_df)
            self._alerts.upsert(
                batch_name, watch_list_df.where("overdue").drop("overdue")
            )

    def _still_waiting(self) -> list[DataFrame]:
        latest_dfs = [
            version.read("certificates") for version in self._watch_list.history()[-1:]
        ]
        return [df.where("NOT overdue").drop("overdue") for df in latest_dfs]


def stream_overdue_preliminary(
    spark: SparkSession,
    source: str,
    *,
    deliveries: int = NUM_DELIVERIES,
    output: str | None = None,
) -> DataFrame:
    """Stream an extract's certificates and return alerts for overdue preliminary certificates."""
    folder = resolve_output_folder(spark, output, "overdue")
    job = OverdueStream(spark, f"{folder}/feeds", folder)
    return job.backfill(Extract(spark, source), deliveries)


def _get_preliminary_certificates(cert_df: DataFrame) -> DataFrame:
    due_at_expr = f"entered_at + INTERVAL {DAYS_TO_REPLACE} DAYS AS due_at"
    preliminary_df = cert_df.where(
        in_death_journal() & (F.col("status") == PRELIMINARY)
    )
    return preliminary_df.selectExpr("id AS cert_id", "lpu", due_at_expr)
