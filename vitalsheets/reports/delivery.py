"""Delivery checks that read back and profile the written sheet files."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalsheets.functions.dates import SHEET_DATE_FORMAT
from vitalsheets.operators.frames import union_by_name
from vitalsheets.periods import Period
from vitalsheets.plans.columns import ALL_COLUMNS
from vitalsheets.plans.forms import SHEET_KEY
from vitalsheets.reports.forms import hospital_reports
from vitalsheets.reports.run import ReportRun
from vitalsheets.sinks.manifests import ManifestLog
from vitalsheets.sinks.sheets import SHEET_PARTITION_COLUMNS, read_labels, read_sheets
from vitalsheets.workspace import resolve_output_folder


def report_files_readback(
    spark: SparkSession,
    source: str,
    *,
    run_day: date,
    period: Period | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write the hospital sheets, read them back and profile every column as it was delivered."""
    folder = resolve_output_folder(spark, output, "delivery")
    hospital_reports(spark, source, run_day=run_day, period=period, output=folder)
    return profile_columns(spark, folder).drop("sheet")


def finish_run(run: ReportRun) -> DataFrame:
    """Resume an interrupted run, skipping completed sheets, and profile all of its sheets."""
    run.resume()
    return union_by_name(
        profile_sheets(run.extract.spark, run.folders[form.name]) for form in run.forms
    )


def profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the label and the row, non-null and character counts per sheet column in a folder."""
    length_exprs = ", ".join(f"length(string({name}))" for name in ALL_COLUMNS)
    stats_df = (
        read_sheets(spark, folder)
        .selectExpr(
            *SHEET_PARTITION_COLUMNS,
            f"posexplode(array({length_exprs})) AS (index, chars)",
        )
        .groupBy(*SHEET_PARTITION_COLUMNS, (F.col("index") + 1).alias("column_no"))
        .agg(
            F.count("*").alias("row_count"),
            F.count("chars").alias("filled_cells"),
            F.sum("chars").alias("total_chars"),
        )
    )
    return (
        read_labels(spark, folder)
        .join(stats_df, [*SHEET_PARTITION_COLUMNS, "column_no"], "left")
        .fillna(0)
    )


def profile_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count, death date range and write attempt per completed sheet in a folder.

    After a restart, use this to verify that no sheet is missing or left over from another period.
    """
    death_date = F.to_date("date_death", SHEET_DATE_FORMAT)
    stats_df = (
        read_sheets(spark, folder)
        .groupBy(*SHEET_PARTITION_COLUMNS)
        .agg(
            F.count("*").alias("row_count"),
            F.min(death_date).alias("first_death"),
            F.max(death_date).alias("last_death"),
        )
    )
    manifest_df = ManifestLog(spark, folder).read().select(*SHEET_KEY, "attempt")
    return (
        manifest_df.join(stats_df, list(SHEET_PARTITION_COLUMNS), "left")
        .fillna({"row_count": 0})
        .select(*SHEET_KEY, "row_count", "first_death", "last_death", "attempt")
    )
