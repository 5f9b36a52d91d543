"""Ad hoc line lists for queries that the standard forms do not cover."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vitalsheets.periods import Period
from vitalsheets.plans.catalogues import Rule, condition
from vitalsheets.plans.columns import ALL_COLUMNS, COMMON_COLUMNS
from vitalsheets.plans.forms import Form, OutcomeScope, Sheet
from vitalsheets.plans.line_lists import format_dates, build_line_lists, print_order
from vitalsheets.plans.populations import EVERYONE, Population
from vitalsheets.reports.forms import write_form
from vitalsheets.sources.extract import Extract


def diagnosis_line_list(
    spark: SparkSession,
    source: str,
    *,
    diagnoses: Sequence[Rule],
    population: Population = EVERYONE,
    run_day: date,
    period: Period | None = None,
    labels: Sequence[str] | None = None,
) -> DataFrame:
    """List the deaths with a given diagnosis in their chain of causes, sorted by facility."""
    form = Form("ad_hoc", {"list": diagnoses}, [Sheet("all", population)], labels)
    return _build_single_list(spark, source, form, COMMON_COLUMNS, run_day, period)


def diagnosis_line_list_outcome(
    spark: SparkSession,
    source: str,
    *,
    diagnoses: Sequence[Rule],
    population: Population = EVERYONE,
    run_day: date,
    period: Period | None = None,
    labels: Sequence[str] | None = None,
) -> DataFrame:
    """List the deaths with a given diagnosis, including each hospital that recorded the death."""
    form = Form(
        "ad_hoc",
        {"list": diagnoses},
        [Sheet("all", population, OutcomeScope.ALWAYS)],
        labels,
    )
    return _build_single_list(spark, source, form, ALL_COLUMNS, run_day, period)


def condition_text_reports(
    spark: SparkSession,
    source: str,
    *,
    conditions: Mapping[str, str],
    run_day: date,
    period: Period | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write one line list per report id, filtered by its diagnosis condition string.

    See ``plans.catalogues.condition`` for the condition syntax.
    """
    catalogue = {report_id: condition(text) for report_id, text in conditions.items()}
    form = Form("conditions", catalogue, [Sheet("all", EVERYONE)])
    period = period or Period.default(run_day)
    lines_df = write_form(Extract(spark, source, period), form, run_day, period, output)
    return lines_df.select("report_id", *COMMON_COLUMNS)


def _build_single_list(
    spark: SparkSession,
    source: str,
    form: Form,
    columns: Sequence[str],
    run_day: date,
    period: Period | None,
) -> DataFrame:
    """Build a single-sheet form's line list, using its headers as column names.

    If ``period`` is None, the run day's default period is used.
    """
    period = period or Period.default(run_day)
    lines_df = build_line_lists(Extract(spark, source, period), [form], period, run_day)
    formatted_df = format_dates(lines_df.orderBy(*print_order())).select(*columns)
    return formatted_df.toDF(*form.headers[: len(columns)])
