"""Report runs: build and write the sheets for a set of forms, and record each in a manifest."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalsheets.operators.frames import union_by_name
from vitalsheets.periods import Period
from vitalsheets.plans.columns import ALL_COLUMNS
from vitalsheets.plans.forms import SHEET_COLUMNS, SHEET_KEY, STANDARD_FORMS, Form
from vitalsheets.plans.line_lists import format_dates, build_sorted_sheets
from vitalsheets.sinks.manifests import ManifestLog
from vitalsheets.sinks.sheets import write_sheets
from vitalsheets.sources.extract import Extract
from vitalsheets.sources.mapping import SourceNames, mapped
from vitalsheets.sources.schemas import get_line_list_columns
from vitalsheets.workspace import short_lived_tables, resolve_persistent_folder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReportRun:
    """The parameters of a run. ``folders`` names a folder of its own for each form's name."""

    extract: Extract
    forms: Sequence[Form]
    period: Period
    run_day: date
    folders: Mapping[str, str]
    on_finished: Callable[[Form], None] | None = None

    def __post_init__(self) -> None:
        folders = {self.folders[form.name].rstrip("/") for form in self.forms}
        if not folders or len(folders) < len(self.forms):
            raise ValueError(
                "a run needs one or more forms, each with a folder of its own"
            )

    def write(self) -> DataFrame:
        """Write every sheet, overwriting previous output, and return the formatted rows."""
        return self._write(self.forms)

    def resume(self) -> None:
        """Write only the forms that have no completed output for the same run parameters."""
        pending_forms = [
            form
            for form in self.forms
            if not self._log(form).is_finished(self._parameters(form))
        ]
        if pending_forms:
            self._write(pending_forms)

    def manifest(self) -> DataFrame:
        """Return the stored manifest, with one row per completed sheet, including empty sheets."""
        return union_by_name(self._log(form).read() for form in self.forms)

    def _write(self, forms: Sequence[Form]) -> DataFrame:
        log.info(
            "reporting on deaths from %s through %s",
            self.period.start,
            self.period.finish,
        )
        with short_lived_tables():
            rows_df = format_dates(
                build_sorted_sheets(self.extract, forms, self.period, self.run_day)
            )

        # Existing sheets remain valid until the new rows have been computed successfully.
        param_hashes = {form: self._parameters(form) for form in forms}
        attempts = {form: self._log(form).start(param_hashes[form]) for form in forms}
        folders = {form.name: self.folders[form.name] for form in forms}
        file_stats_df = write_sheets(
            rows_df, {form.name: form.headers for form in forms}, folders
        )
        for form in forms:
            # There is only one row per file, so a single task can aggregate them.
            files_by_sheet = (
                file_stats_df.where(F.col("form") == form.name)
                .coalesce(1)
                .groupBy(*SHEET_COLUMNS)
            )
            sheet_counts_df = files_by_sheet.agg(F.sum("row_count").alias("row_count"))
            manifest_df = sheet_counts_df.withColumns(
                self._provenance(attempts[form], folders[form.name])
            )
            self._log(form).finish(param_hashes[form], manifest_df)
            log.info("the sheets of %s are in %s", form.name, folders[form.name])
            if self.on_finished:
                self.on_finished(form)
        return rows_df.where("is_line")

    def _log(self, form: Form) -> ManifestLog:
        return ManifestLog(self.extract.spark, self.folders[form.name])

    def _parameters(self, form: Form) -> str:
        serialized_params = repr(
            (self.extract.folder, self.period, self.run_day, form.fingerprint())
        )
        return sha256(serialized_params.encode()).hexdigest()[:16]

    def _provenance(self, attempt: int, folder: str) -> dict[str, Column]:
        values = {
            "period_start": self.period.start,
            "period_finish": self.period.finish,
            "run_day": self.run_day,
            "source": self.extract.folder,
            "folder": folder,
            "attempt": attempt,
        }
        return {name: F.lit(value) for name, value in values.items()}


def full_report_run(
    spark: SparkSession,
    source: str,
    *,
    run_day: date,
    start_text: str | None = None,
    finish_text: str | None = None,
    forms: Sequence[Form] = STANDARD_FORMS,
    names: SourceNames | None = None,
    output: str | None = None,
    folders: Mapping[str, str] | None = None,
    resume: bool = False,
) -> DataFrame:
    """Parse the reporting period, write all sheets of the given forms and return their manifest.

    If ``start_text`` or ``finish_text`` is None, that bound comes from the run day's default
    period. ``names`` maps custom source table and column names. For ``output`` and ``folders``, see
    ``resolve_form_folders``. ``resume`` skips sheets that a previous attempt completed with the
    same parameters.
    """
    period = Period.from_texts(start_text, finish_text, run_day)
    extract = open_extract_for_forms(spark, source, forms, period, names)
    run = ReportRun(
        extract,
        forms,
        period,
        run_day,
        resolve_form_folders(spark, forms, output, folders),
    )
    if resume:
        run.resume()
    else:
        run.write()
    return run.manifest().select(
        *SHEET_KEY, "period_start", "period_finish", "column_count", "row_count"
    )


def mapped_source_reports(
    spark: SparkSession,
    source: str,
    *,
    run_day: date,
    names: SourceNames = SourceNames(),
    period: Period | None = None,
    forms: Sequence[Form] = STANDARD_FORMS,
    output: str | None = None,
    folders: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write the forms from a source with custom table and column names, and return their rows.

    Only the tables and columns that these forms read are required. Missing ones are reported before
    any sheet is written.
    """
    period = period or Period.default(run_day)
    extract = open_extract_for_forms(spark, source, forms, period, names)
    run = ReportRun(
        extract,
        forms,
        period,
        run_day,
        resolve_form_folders(spark, forms, output, folders),
    )
    return run.write().select(*SHEET_KEY, *ALL_COLUMNS)


def open_extract_for_forms(
    spark: SparkSession,
    source: str,
    forms: Sequence[Form],
    period: Period,
    names: SourceNames | None,
) -> Extract:
    """Open the extract. If ``names`` is given, validate and map the columns the forms require."""
    extract = Extract(spark, source, period)
    if names is None:
        return extract
    return mapped(
        extract,
        names,
        get_line_list_columns(any(form.shows_outcomes for form in forms)),
    )


def resolve_form_folders(
    spark: SparkSession,
    forms: Sequence[Form],
    output: str | None,
    folders: Mapping[str, str] | None,
) -> dict[str, str]:
    """Return each form's folder from ``folders``, falling back to ``<output>/<form name>``.

    ``output`` defaults to the Spark warehouse, so a rerun finds and overwrites the previous sheets.
    """
    root = resolve_persistent_folder(spark, output)
    return {
        form.name: (folders or {}).get(form.name) or f"{root}/{form.name}"
        for form in forms
    }
