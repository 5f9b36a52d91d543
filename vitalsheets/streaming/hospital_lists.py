"""Incremental updates to line lists from a stream of certificates."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from vitalsheets.periods import Period
from vitalsheets.plans.columns import ALL_COLUMNS
from vitalsheets.plans.forms import HOSPITAL_FORM, Form
from vitalsheets.plans.increments import restrict_to_certificates
from vitalsheets.reports.updates import LineListTable
from vitalsheets.sources.extract import Extract
from vitalsheets.streaming.feeds import NUM_DELIVERIES, FeedJob
from vitalsheets.workspace import resolve_output_folder


class LineListStream(FeedJob):
    """Upserts line list rows for each micro-batch. Certificates may arrive in any order."""

    tables = ("cert",)

    def __init__(
        self,
        static_extract: Extract,
        feeds_root: str,
        folder: str,
        form: Form,
        period: Period,
        run_day: date,
    ) -> None:
        self._static = static_extract
        self._lists = LineListTable(static_extract.spark, folder, form, period, run_day)
        # Checkpoints are stored with the lists, so changing the parameters reprocesses the feed.
        super().__init__(static_extract.spark, feeds_root, self._lists.path)

    def stages(self) -> Iterator[DataStreamWriter]:
        yield self.feed("cert").writeStream.foreachBatch(self._merge)

    def read(self) -> DataFrame:
        return self._lists.read()

    def _merge(self, cert_df: DataFrame, batch_id: int) -> None:
        self._lists.merge(
            f"batch-{batch_id}", restrict_to_certificates(self._static, cert_df)
        )


def stream_hospital_reports(
    spark: SparkSession,
    source: str,
    *,
    run_day: date,
    period: Period | None = None,
    deliveries: int = NUM_DELIVERIES,
    output: str | None = None,
) -> DataFrame:
    """Stream an extract's certificates into stored hospital lists, and return the lists."""
    period = period or Period.default(run_day)
    extract = Extract(spark, source)
    folder = resolve_output_folder(spark, output, "hospital-lists")
    job = LineListStream(
        extract, f"{folder}/feeds", folder, HOSPITAL_FORM, period, run_day
    )
    return job.backfill(extract, deliveries).select("report_id", *ALL_COLUMNS)
