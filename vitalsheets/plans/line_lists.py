"""Build line lists for any number of forms, reports and sheets in a single pass.

1. *Select* reads only narrow columns to find the certificates required by at least one sheet.
2. *Enrich* adds long text fields, addresses, clinics and outcomes for only those certificates, once
   per certificate. Each of these tables is prefiltered before the shuffle and aggregated before
   the join, so rows fan out only where a list actually displays several.
3. *Explode* copies each enriched row to its sheets and merges duplicate rows.

A *listing* assigns a certificate to one sheet. Its *pick* is the cause filter for that sheet: null
to display all causes, or a rule that the displayed causes must satisfy.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalsheets.codes import CHAIN_LINES
from vitalsheets.functions.dates import format_sheet_date
from vitalsheets.functions.logic import any_of
from vitalsheets.operators.frames import union_by_name
from vitalsheets.operators.joins import (
    MEASURED_SHARE,
    get_hot_keys_from_counts,
    build_key_prefilter,
    skew_join,
)
from vitalsheets.operators.ordering import sort_with_position
from vitalsheets.operators.rules import build_list_rule, match_rules, satisfies
from vitalsheets.periods import Period
from vitalsheets.plans.catalogues import LINE, references_shown_cause
from vitalsheets.plans.causes import (
    get_causes,
    in_chain,
    pivot_causes,
    get_shown_causes,
)
from vitalsheets.plans.columns import (
    ALL_COLUMNS,
    CAUSE_COLUMNS,
    CERTIFICATE_COLUMNS,
    DATE_COLUMNS,
    IDENTITY_COLUMNS,
)
from vitalsheets.plans.deaths import deaths, places, form_sex_code
from vitalsheets.plans.forms import SHEET_COLUMNS, SHEET_KEY, Form
from vitalsheets.plans.hospitals import get_facility_names, get_outcome_facilities
from vitalsheets.plans.persons import (
    DeceasedLookup,
    PersonLookup,
    addresses_at_death,
    clinics_at_death,
    with_person_lookups,
)
from vitalsheets.sources.extract import Extract
from vitalsheets.workspace import materialize

# Deduplication key for rows across all line lists. Merging sorts by this key, which is fastest
# when the first column is numeric and has high cardinality.
LINE_KEY = tuple(dict.fromkeys(["date_death", *SHEET_COLUMNS, *IDENTITY_COLUMNS]))
_LINE_COLUMNS = (*SHEET_COLUMNS, *ALL_COLUMNS)


def build_line_lists(
    extract: Extract, forms: Sequence[Form], period: Period, run_day: date
) -> DataFrame:
    """Return the unordered rows of every sheet, with ``SHEET_COLUMNS`` and ``ALL_COLUMNS``.

    Dates remain timestamps because rows that differ only in time of day must stay distinct.
    Use ``format_dates`` to format them for display.
    """
    return _merged(
        _build_unmerged_lines(extract, forms, period, run_day), LINE_KEY
    ).select(*_LINE_COLUMNS)


def build_sorted_sheets(
    extract: Extract, forms: Sequence[Form], period: Period, run_day: date
) -> DataFrame:
    """Return the line lists sorted by sheet and ``print_order``, using ``sort_with_position``.

    Every sheet, even an empty one, starts with a marker row whose ``is_line`` is null. Duplicate
    rows have equal sort keys, so one range-partitioning shuffle serves both the merge and the sort.
    """
    lines_df = _build_unmerged_lines(extract, forms, period, run_day).withColumn(
        "is_line", F.lit(True)
    )
    combined_df = union_by_name(
        [lines_df, *(form.sheet_table(extract.spark) for form in forms)]
    )
    *display_order, tie_break = print_order()
    sort_keys = [*SHEET_KEY, "is_line", *display_order, "tie_break"]
    partitioned_df = combined_df.withColumn("tie_break", tie_break).repartitionByRange(
        *sort_keys
    )
    merged_df = _merged(partitioned_df, ["tie_break", "is_line", *LINE_KEY])
    return sort_with_position(merged_df, sort_keys).select(
        *_LINE_COLUMNS, "is_line", "position"
    )


def format_dates(lines_df: DataFrame) -> DataFrame:
    """Format the date columns of line lists as strings."""
    return lines_df.withColumns(
        {name: format_sheet_date(name) for name in DATE_COLUMNS}
    )


def print_order() -> list[Column]:
    """Return the sort keys for rows within a sheet: by facility, with nulls last.

    The secondary keys make the order deterministic and let a sort distribute one large facility
    across many tasks.
    """
    display_order = [
        F.asc_nulls_last(name) for name in ("facility", "c_num_char", "clinic")
    ]
    return [*display_order, F.xxhash64(*IDENTITY_COLUMNS)]


def _build_unmerged_lines(
    extract: Extract, forms: Sequence[Form], period: Period, run_day: date
) -> DataFrame:
    if not forms or len({form.name for form in forms}) < len(forms):
        raise ValueError("give one or more forms with different names")
    selected_df = materialize(_select_certificates(extract, forms, period))
    return _explode_listings(_enrich_certificates(extract, selected_df, forms, run_day))


def _select_certificates(
    extract: Extract, forms: Sequence[Form], period: Period
) -> DataFrame:
    """Return one row per listed certificate and place of death, with its ``listings``."""
    sheets = [
        (form, sheet, sheet.population.includes())
        for form in forms
        for sheet in form.sheets
    ]

    def build_listings(report: Column) -> Column:
        listing_fields = (report["form"], report["report_id"], report["pick"])
        candidates = (
            F.when(
                (report["form"] == form.name) & in_population,
                F.struct(*listing_fields, *sheet.layout(report["coronary"])),
            )
            for form, sheet, in_population in sheets
        )
        return F.array(*candidates)

    return (
        deaths(extract.cert, period)
        .join(places(extract.death_content).distinct(), "cert_id", "left")
        .where(any_of(in_population for _, _, in_population in sheets))
        .join(_reports_by_certificate(extract, forms), "cert_id")
        .withColumn(
            "listings",
            F.array_compact(F.flatten(F.transform("reports", build_listings))),
        )
        .withColumn("sex", form_sex_code())
        .select(
            "cert_id",
            "agent",
            "lpu",
            *CERTIFICATE_COLUMNS,
            "dir_place",
            "listings",
            "cause_rows",
        )
    )


def _reports_by_certificate(extract: Extract, forms: Sequence[Form]) -> DataFrame:
    """Return the ``reports`` matching each certificate's codes and its estimated ``cause_rows``."""
    pick = F.when(F.col("scope") == LINE, F.struct("op", "lo", "hi"))
    rules_df = union_by_name(form.rules(extract.spark) for form in forms).withColumn(
        "pick", pick
    )
    is_match = F.col("form").isNotNull() & (in_chain() | F.col("pick").isNotNull())
    rule_matches = F.collect_set(
        F.when(is_match, F.struct("form", "report_id", "coronary", "pick"))
    )
    condition_matches = [
        _match_condition(form.name, *spec)
        for form in forms
        for spec in form.conditions()
    ]
    # Sample all causes in the same pass to detect hot certificate keys without another scan.
    return (
        match_rules(get_causes(extract.death_cause), rules_df, "left")
        .withColumn("sampled", F.rand(seed=0) < MEASURED_SHARE)
        .where(is_match | F.col("sampled") | bool(condition_matches))
        .groupBy("cert_id")
        .agg(
            F.concat(rule_matches, *condition_matches).alias("reports"),
            (F.count_if("sampled") / MEASURED_SHARE).alias("cause_rows"),
        )
        .where("size(reports) > 0")
    )


def _match_condition(
    form: str, report_id: str, coronary: bool, condition: str
) -> Column:
    """Build an aggregate that evaluates a user-supplied SQL condition on a certificate's causes.

    The result is an array with one report entry if the condition matches, and is empty otherwise.
    """
    codes = "sort_array(collect_set(struct(mkb)))"
    chain = f"collect_set(if(code IN {CHAIN_LINES}, struct(mkb), NULL))"
    predicate = f"exists({chain}, cc1 -> {condition})"
    filters_by_code = references_shown_cause(condition)
    matched_codes = F.expr(
        f"filter({codes}, cc -> {predicate})"
        if filters_by_code
        else f"if({predicate}, {codes}, array())"
    )
    report = {"form": form, "report_id": report_id, "coronary": coronary}
    fields = [F.lit(value).alias(name) for name, value in report.items()]

    def build_entry(matches: Column) -> Column:
        pick = F.when(F.size(matches) < F.size(F.expr(codes)), build_list_rule(matches))
        return F.struct(*fields, pick.alias("pick"))

    return F.transform(
        F.filter(F.array(matched_codes), lambda matches: F.size(matches) > 0),
        build_entry,
    )


def _enrich_certificates(
    extract: Extract, selected_df: DataFrame, forms: Sequence[Form], run_day: date
) -> DataFrame:
    """Join in all columns from other tables. Hospital stays are read only if a sheet needs them."""
    facility_names_df = get_facility_names(extract.facility)
    lookups = [
        addresses_at_death(extract.address),
        clinics_at_death(extract.registration, run_day),
    ]
    if any(form.shows_outcomes for form in forms):
        outcomes_df = get_outcome_facilities(
            extract.hosp_history, extract.medcard, facility_names_df
        )
        lookups.append(_build_outcome_lookup(outcomes_df))
    prefilter = build_key_prefilter(selected_df, "agent")
    lookups = [replace(lookup, records=prefilter(lookup.records)) for lookup in lookups]
    enriched_df = with_person_lookups(selected_df, *lookups)
    if "outcome_facility" not in enriched_df.columns:
        enriched_df = enriched_df.selectExpr("*", "string(NULL) AS outcome_facility")
    selection_keys = F.array_distinct(F.transform("listings.pick", _selection_key))
    return (
        enriched_df.withColumn("picked", F.explode(selection_keys))
        .join(
            _pivot_selected_causes(extract.death_cause, selected_df),
            ["cert_id", "picked"],
        )
        .join(facility_names_df, "lpu", "left")
    )


def _build_outcome_lookup(outcomes_df: DataFrame) -> PersonLookup:
    shows_outcomes = F.array_contains("listings.column_count", len(ALL_COLUMNS))

    def attach_from_array(df: DataFrame, array_col: str) -> DataFrame:
        facilities = F.when(shows_outcomes, F.col(array_col).outcome_facility)
        return df.withColumn("outcome_facility", F.explode_outer(facilities))

    def attach_by_join(
        df: DataFrame, records_df: DataFrame, deceased_lookup: DeceasedLookup
    ) -> DataFrame:
        return deceased_lookup.attach(df, records_df, where=shows_outcomes)

    return PersonLookup(outcomes_df, attach_from_array, attach_by_join, few=True)


def _pivot_selected_causes(death_cause: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Pivot causes into columns for each selected certificate and cause filter in its listings."""
    pick = F.col("pick")
    cause_filters_df = selected_df.selectExpr(
        "cert_id", "explode(listings.pick) AS pick"
    ).distinct()
    cause_filters_df = cause_filters_df.withColumn("picked", _selection_key(pick))
    is_shown = pick.isNull() | satisfies(F.col("mkb"), pick)
    hot_keys = get_hot_keys_from_counts(selected_df, "cert_id", "cause_rows")
    causes_df = build_key_prefilter(selected_df, "cert_id")(
        get_shown_causes(death_cause)
    )
    joined_df = skew_join(
        causes_df, cause_filters_df, ["cert_id"], hot=hot_keys
    ).withColumns({"in_chain": in_chain(), "code": F.when(is_shown, F.col("code"))})
    # Certificates must have a causal chain to be listed, even under a line-scoped rule.
    pivoted_df = pivot_causes(
        joined_df, "cert_id", "picked", has_chain=F.bool_or("in_chain")
    )
    return pivoted_df.where("has_chain")


def _selection_key(pick: Column) -> Column:
    """Hash a cause filter into a short, non-null string for use as a grouping and join key."""
    return F.coalesce(F.md5(F.to_json(pick)), F.lit(""))


def _explode_listings(enriched_df: DataFrame) -> DataFrame:
    outcome = F.when(
        F.col("column_count") == len(ALL_COLUMNS), F.col("outcome_facility")
    )
    return (
        enriched_df.select("*", F.inline("listings"))
        .where(_selection_key(F.col("pick")) == F.col("picked"))
        .withColumn("outcome_facility", outcome)
        .select(*_LINE_COLUMNS)
    )


def _merged(lines_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return lines_df.groupBy(*keys).agg(
        *(F.expr(f"max({name}) AS {name}") for name in CAUSE_COLUMNS)
    )
