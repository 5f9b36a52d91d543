"""End-to-end jobs for the standard report forms, from source tables to written sheets."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalsheets.codes import AMBULANCE_PLACE, FEMALE, HOSPITAL_PLACE, MALE
from vitalsheets.functions.diagnoses import clean_code
from vitalsheets.operators.ordering import number_rows
from vitalsheets.periods import Period
from vitalsheets.plans.catalogues import Catalogue, as_labelled
from vitalsheets.plans.columns import ALL_COLUMNS, COMMON_COLUMNS, STANDARD_LABELS
from vitalsheets.plans.deaths import get_replacements
from vitalsheets.plans.forms import (
    HOSPITAL_FORM,
    WORKING_AGE_FORM,
    Form,
    OutcomeScope,
    Sheet,
)
from vitalsheets.plans.line_lists import build_line_lists, print_order
from vitalsheets.plans.populations import Population
from vitalsheets.reports.run import ReportRun
from vitalsheets.sources.extract import Extract
from vitalsheets.workspace import resolve_persistent_folder

# Broader populations than the standard sheets: ambulance deaths count as in-hospital, and working
# age ends five years later.
EXTENDED_SHEETS = (
    Sheet(
        "hospital",
        Population(places=(AMBULANCE_PLACE, HOSPITAL_PLACE)),
        OutcomeScope.CORONARY,
    ),
    Sheet("men", Population(sex=MALE, ages=range(16, 65))),
    Sheet("women", Population(sex=FEMALE, ages=range(16, 60))),
)


def hospital_reports(
    spark: SparkSession,
    source: str,
    *,
    run_day: date,
    period: Period | None = None,
    output: str | None = None,
) -> DataFrame:
    """List in-hospital deaths for 15 diagnosis groups, and write a sheet for each."""
    period = period or Period.default(run_day)
    lines_df = write_form(
        Extract(spark, source, period), HOSPITAL_FORM, run_day, period, output
    )
    return lines_df.select("report_id", *ALL_COLUMNS)


def working_age_reports(
    spark: SparkSession,
    source: str,
    *,
    run_day: date,
    period: Period | None = None,
    output: str | None = None,
) -> DataFrame:
    """List working-age deaths for 17 diagnosis groups, and write a sheet for each sex."""
    period = period or Period.default(run_day)
    lines_df = write_form(
        Extract(spark, source, period), WORKING_AGE_FORM, run_day, period, output
    )
    return lines_df.select("report_id", "sheet", *COMMON_COLUMNS)


def custom_catalogue_reports(
    spark: SparkSession,
    source: str,
    *,
    catalogue: Catalogue | None = None,
    sheets: Sequence[Sheet] = EXTENDED_SHEETS,
    labels: Sequence[str] | None = STANDARD_LABELS,
    run_day: date,
    period: Period | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write line lists for custom diagnosis groups, populations and labels.

    The catalogue defaults to the extract's ``report_rule`` table.
    """
    period = period or Period.default(run_day)
    extract = Extract(spark, source, period)
    form = Form(
        "custom",
        extract.report_rule if catalogue is None else catalogue,
        sheets,
        labels,
    )
    lines_df = write_form(extract, form, run_day, period, output)
    return lines_df.select("report_id", "sheet", *ALL_COLUMNS)


def corrected_hospital_reports(
    spark: SparkSession,
    source: str,
    *,
    run_day: date,
    period: Period | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write the hospital form, correcting the issues that the data quality checks measure.

    Malformed codes are cleaned where possible, superseded certificates are excluded, and each
    report matches exactly the codes in its id, with all their causes.
    """
    period = period or Period.default(run_day)
    extract = Extract(spark, source)
    superseded_ids_df = (
        get_replacements(extract.cert).selectExpr("prev_id AS id").distinct()
    )
    cleaned_code = F.coalesce(clean_code(F.col("mkb")), "mkb")
    corrected_extract = extract.replacing(
        cert=extract.cert.join(superseded_ids_df, "id", "left_anti"),
        death_cause=extract.death_cause.withColumn("mkb", cleaned_code),
    )
    form = replace(
        HOSPITAL_FORM, name="corrected", catalogue=as_labelled(HOSPITAL_FORM.catalogue)
    )
    return write_form(corrected_extract, form, run_day, period, output).select(
        "report_id", *ALL_COLUMNS
    )


def sorted_line_lists(
    spark: SparkSession,
    source: str,
    *,
    run_day: date,
    period: Period | None = None,
) -> DataFrame:
    """Number the rows of each working-age sheet in print order."""
    period = period or Period.default(run_day)
    lines_df = build_line_lists(
        Extract(spark, source, period), [WORKING_AGE_FORM], period, run_day
    )
    *sort_keys, tie_breaker = print_order()
    partition_cols = ["report_id", "sheet"]
    output_cols = ["facility", "c_num_char", "clinic"]
    rows_df = lines_df.select(
        *partition_cols, *output_cols, tie_breaker.alias("tie_break")
    )
    return number_rows(rows_df, [*sort_keys, "tie_break"], partition_cols).select(
        *partition_cols, "row_no", *output_cols
    )


def write_form(
    extract: Extract, form: Form, run_day: date, period: Period, folder: str | None
) -> DataFrame:
    """Write one form, by default under its name in the Spark warehouse, and return its rows."""
    folder = resolve_persistent_folder(extract.spark, folder, form.name)
    return ReportRun(extract, [form], period, run_day, {form.name: folder}).write()
