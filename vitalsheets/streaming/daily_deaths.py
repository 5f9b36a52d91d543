"""Daily death counts that are updated as late certificates arrive."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from vitalsheets.plans.deaths import deaths
from vitalsheets.plans.groups import DiagnosisGroups
from vitalsheets.plans.increments import BatchIds
from vitalsheets.sinks.keyed_table import KeyedTable
from vitalsheets.sources.extract import Extract
from vitalsheets.streaming.feeds import NUM_DELIVERIES, FeedJob
from vitalsheets.workspace import resolve_output_folder

LATE_AFTER_DAYS = 30


class DailyDeathsStream(FeedJob):
    """Adds each micro-batch's counts per diagnosis group and day of death to the stored totals.

    No watermark is used, so a certificate is counted however late it arrives, and a death
    misdated years into the future cannot cause other rows to be dropped.
    """

    tables = ("cert",)

    def __init__(self, static_extract: Extract, feeds_folder: str, folder: str) -> None:
        super().__init__(static_extract.spark, feeds_folder, folder)
        self._static = static_extract
        merge = {"deaths": F.sum, "entered_late": F.sum}
        self._counts = KeyedTable(
            self.spark, f"{folder}/counts", ["report_id", "death_day"], merge
        )

    def stages(self) -> Iterator[DataStreamWriter]:
        yield self.feed("cert").writeStream.foreachBatch(self._count)

    def read(self) -> DataFrame:
        return self._counts.read()

    def _count(self, batch_df: DataFrame, batch_id: int) -> None:
        certificates = deaths(batch_df).where("date_death IS NOT NULL")
        batch_causes = BatchIds(certificates, "id").narrow(
            self._static.death_cause, "pid", "id"
        )
        groups = DiagnosisGroups(self._static.replacing(death_cause=batch_causes))
        increments = groups.of_certificates(certificates).selectExpr(
            "report_id",
            "date(date_death) AS death_day",
            "1L AS deaths",
            f"bigint(datediff(entered_at, date_death) > {LATE_AFTER_DAYS}) AS entered_late",
        )
        self._counts.upsert(f"batch-{batch_id}", increments)


def stream_daily_deaths(
    spark: SparkSession,
    source: str,
    *,
    deliveries: int = NUM_DELIVERIES,
    output: str | None = None,
) -> DataFrame:
    """Stream an extract's certificates into daily counts per diagnosis group, and return them."""
    extract = Extract(spark, source)
    folder = resolve_output_folder(spark, output, "daily-deaths")
    return DailyDeathsStream(extract, f"{folder}/feeds", folder).backfill(
        extract, deliveries
    )
