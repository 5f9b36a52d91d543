"""Report form definitions. A form has one sheet per catalogue report and population."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalsheets.plans.catalogues import (
    CORONARY_CATEGORIES,
    HOSPITAL_CATALOGUE,
    WORKING_AGE_CATALOGUE,
    Catalogue,
    build_rule_table,
    get_custom_conditions,
)
from vitalsheets.plans.columns import ALL_COLUMNS, COMMON_COLUMNS, STANDARD_LABELS
from vitalsheets.plans.populations import (
    DIED_IN_HOSPITAL,
    WORKING_AGE_MEN,
    WORKING_AGE_WOMEN,
    Population,
)

SHEET_KEY = ("form", "report_id", "sheet")
SHEET_COLUMNS = (*SHEET_KEY, "column_count")


class OutcomeScope(Enum):
    """Which reports include a sheet's ``outcome_facility``, the hospital that recorded the death."""

    NEVER = "never"
    CORONARY = "coronary"
    ALWAYS = "always"


@dataclass(frozen=True)
class Sheet:
    """A sheet definition shared by all reports in a form."""

    name: str
    population: Population
    outcome: OutcomeScope = OutcomeScope.NEVER

    def layout(self, is_coronary: Column) -> list[Column]:
        """Return the ``sheet`` and ``column_count`` columns, given the report's coronary flag."""
        always_has_outcome = F.lit(self.outcome is OutcomeScope.ALWAYS)
        has_outcome = (
            is_coronary if self.outcome is OutcomeScope.CORONARY else always_has_outcome
        )
        column_count = F.when(has_outcome, len(ALL_COLUMNS)).otherwise(
            len(COMMON_COLUMNS)
        )
        return [F.lit(self.name).alias("sheet"), column_count.alias("column_count")]


@dataclass(frozen=True, eq=False)
class Form:
    """A report catalogue with its sheet definitions and header labels.

    ``labels`` are the headers for ``ALL_COLUMNS``, in order; the last may be omitted if no sheet
    includes the outcome column. If ``labels`` is None, the column names are used.
    """

    name: str
    catalogue: Catalogue
    sheets: Sequence[Sheet]
    labels: Sequence[str] | None = STANDARD_LABELS

    def __post_init__(self) -> None:
        self._check_catalogue()
        self._check_labels()
        names = [sheet.name for sheet in self.sheets]
        if not names or not all(names) or len(set(names)) < len(names):
            raise ValueError(f"form {self.name} needs sheets with names of their own")

    @property
    def headers(self) -> Sequence[str]:
        """The header labels, or the column names if ``labels`` is None."""
        return ALL_COLUMNS if self.labels is None else self.labels

    @property
    def shows_outcomes(self) -> bool:
        """Whether any sheet can include the outcome column."""
        return any(sheet.outcome is not OutcomeScope.NEVER for sheet in self.sheets)

    def rules(self, spark: SparkSession) -> DataFrame:
        """Return the rule table with the ``form`` name and a per-report ``coronary`` flag."""
        has_coronary_bound = F.concat_ws(" ", "lo", "hi").rlike(
            "|".join(CORONARY_CATEGORIES)
        )
        is_coronary = F.bool_or(has_coronary_bound).over(
            Window.partitionBy("report_id")
        )
        rules_df = build_rule_table(spark, self.catalogue)
        return rules_df.withColumns({"form": F.lit(self.name), "coronary": is_coronary})

    def conditions(self) -> list[tuple[str, bool, str]]:
        """Return ``(report_id, is_coronary, condition)`` for each custom condition."""

        def is_coronary(report_id: str) -> bool:
            bounds = " ".join(
                f"{rule.lo} {rule.hi}" for rule in self.catalogue[report_id]
            )
            return any(category in bounds for category in CORONARY_CATEGORIES)

        return [
            (report_id, is_coronary(report_id), text)
            for report_id, text in get_custom_conditions(self.catalogue)
        ]

    def sheet_table(self, spark: SparkSession) -> DataFrame:
        """Return one row of ``SHEET_COLUMNS`` per report and sheet in the form."""
        layouts = F.array(
            *(F.struct(*sheet.layout(F.col("coronary"))) for sheet in self.sheets)
        )
        return (
            self.rules(spark).select("form", "report_id", F.inline(layouts)).distinct()
        )

    def fingerprint(self) -> str:
        """Return a hash of the form definition, to detect changes that affect its output."""
        if isinstance(self.catalogue, DataFrame):
            rules_df = build_rule_table(self.catalogue.sparkSession, self.catalogue)
            row_hash = F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(38, 0)")
            catalogue = rules_df.agg(F.sum(row_hash)).first()[0]
        else:
            catalogue = {
                report_id: list(rules) for report_id, rules in self.catalogue.items()
            }
        definition = repr((self.name, catalogue, list(self.sheets), list(self.headers)))
        return sha256(definition.encode()).hexdigest()

    def _check_catalogue(self) -> None:
        if isinstance(self.catalogue, DataFrame):
            is_valid = not self.catalogue.isEmpty()
        else:
            is_valid = self.catalogue and all(self.catalogue.values())
        if not is_valid:
            raise ValueError(
                f"form {self.name} needs reports, each with a diagnosis rule"
            )

    def _check_labels(self) -> None:
        required_count = len(ALL_COLUMNS if self.shows_outcomes else COMMON_COLUMNS)
        if len(self.headers) not in (required_count, len(ALL_COLUMNS)):
            raise ValueError(
                f"form {self.name} needs {required_count} labels, not {len(self.headers)}"
            )
        names = [name.lower() for name in (*self.headers, *SHEET_KEY)]
        if not all(names) or len(set(names)) < len(names):
            raise ValueError(
                f"labels must be filled in and differ from each other and {SHEET_KEY}"
            )


HOSPITAL_FORM = Form(
    "hospstat",
    HOSPITAL_CATALOGUE,
    (Sheet("all", DIED_IN_HOSPITAL, OutcomeScope.CORONARY),),
)
WORKING_AGE_FORM = Form(
    "trudstat",
    WORKING_AGE_CATALOGUE,
    (Sheet("мужчины", WORKING_AGE_MEN), Sheet("женщины", WORKING_AGE_WOMEN)),
)
STANDARD_FORMS = (HOSPITAL_FORM, WORKING_AGE_FORM)
