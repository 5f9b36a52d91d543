"""Incrementally update the pivoted cause table as individual cause lines arrive."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from vitalsheets.plans.causes import CAUSE_PIVOT_EXPRS
from vitalsheets.sinks.keyed_table import KeyedTable
from vitalsheets.sources.extract import Extract
from vitalsheets.streaming.feeds import NUM_DELIVERIES, FeedJob
from vitalsheets.workspace import resolve_output_folder


class CausePivotStream(FeedJob):
    """Upserts one pivoted row for each certificate in a micro-batch of cause lines.

    A certificate's lines may arrive months apart, so no row is ever final. Rows are therefore
    stored only in the table rather than in streaming state, where they could never be evicted.
    """

    tables = ("death_cause",)

    def __init__(self, spark: SparkSession, feeds_folder: str, folder: str) -> None:
        super().__init__(spark, feeds_folder, folder)
        merge = dict.fromkeys(CAUSE_PIVOT_EXPRS, F.max) | {
            "cause_rows": F.sum,
            "last_entered_at": F.max,
        }
        self._causes = KeyedTable(spark, f"{folder}/causes", ["pid"], merge)

    def stages(self) -> Iterator[DataStreamWriter]:
        pivot_exprs = (f"{expr} AS {name}" for name, expr in CAUSE_PIVOT_EXPRS.items())
        pivoted_causes = self.feed("death_cause").selectExpr(
            "pid", *pivot_exprs, "1L AS cause_rows", "entered_at AS last_entered_at"
        )
        yield pivoted_causes.writeStream.foreachBatch(self._upsert)

    def read(self) -> DataFrame:
        return self._causes.read()

    def _upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        self._causes.upsert(f"batch-{batch_id}", batch_df)


def stream_cause_pivot(
    spark: SparkSession,
    source: str,
    *,
    deliveries: int = NUM_DELIVERIES,
    output: str | None = None,
) -> DataFrame:
    """Stream an extract's cause lines into the pivoted cause table, and return the table."""
    folder = resolve_output_folder(spark, output, "cause-table")
    job = CausePivotStream(spark, f"{folder}/feeds", folder)
    return job.backfill(Extract(spark, source), deliveries)
