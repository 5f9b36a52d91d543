"""Rules that define diagnosis groups, and the two standard catalogues.

Codes are matched without normalisation and compared by code point. Only a custom ``condition``
supports wildcards.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalsheets.functions.logic import any_of
from vitalsheets.operators.frames import create_constant_table
from vitalsheets.operators.rules import EXACT, PREFIX, RANGE

# Rule scopes control which causes a match adds to a line list. With CERTIFICATE scope, the match
# must be in the causal chain and selects all causes on the certificate. With LINE scope, the match
# can be on any line and selects only that cause.
CERTIFICATE, LINE = "certificate", "line"

# Operator for rules whose ``lo`` holds a custom SQL condition. Only line lists support these rules.
CONDITION = "condition"

_STRING_LITERAL = r"'[^'\\]*'"
_COMPARISON = re.compile(
    rf"""\bcc1?\.mkb \s* (?: (?:<>|[!<>]?=|[<>]) \s* {_STRING_LITERAL}
        | \b IS \s+ (?:NOT \s+)? NULL \b
        | \b (?:NOT \s+)? (?: LIKE \s* {_STRING_LITERAL}
                          | BETWEEN \s* {_STRING_LITERAL} \s* AND \s* {_STRING_LITERAL}
                          | IN \s* \( \s* {_STRING_LITERAL} (?: \s*,\s* {_STRING_LITERAL} )* \s* \) ) )""",
    re.IGNORECASE | re.VERBOSE,
)
_COMBINATION = re.compile(r"\(\s*@\s*\)|\bNOT\s*@|@\s*(?:AND|OR)\s*@", re.IGNORECASE)


@dataclass(frozen=True)
class Rule:
    """A predicate on a diagnosis code. A group contains the codes that match any of its rules."""

    op: str
    lo: str
    hi: str | None = None
    scope: str = CERTIFICATE

    def __post_init__(self) -> None:
        has_bounds = self.lo and (self.hi or self.op != RANGE)
        is_supported = self.op in (EXACT, PREFIX, RANGE, CONDITION) and self.scope in (
            CERTIFICATE,
            LINE,
        )
        if not (has_bounds and is_supported) or (
            self.op == CONDITION and not _is_well_formed(self.lo)
        ):
            raise ValueError(f"not a usable rule: {self}")

    def matches(self, code: Column) -> Column:
        """Return a boolean column that is true where ``code`` matches this rule."""
        if self.op == CONDITION:
            raise ValueError(
                "a typed condition tests a whole certificate, not one code"
            )
        if self.op == RANGE:
            return (code >= self.lo) & (code < self.hi)
        return code.startswith(self.lo) if self.op == PREFIX else code == self.lo


# A mapping of report id to rules, or a DataFrame of report_id, op, lo, hi and optionally scope.
Catalogue = Mapping[str, Sequence[Rule]] | DataFrame


def exact_rules(*codes: str) -> list[Rule]:
    """Build an exact-match rule for each code."""
    return [Rule(EXACT, code) for code in codes]


def prefix_rules(*prefixes: str, scope: str = CERTIFICATE) -> list[Rule]:
    """Build rules that match codes starting with any of the prefixes."""
    return [Rule(PREFIX, prefix, scope=scope) for prefix in prefixes]


def range_rules(start: str, *, before: str) -> list[Rule]:
    """Build a rule that matches codes from ``start`` (inclusive) to ``before`` (exclusive)."""
    return [Rule(RANGE, start, before)]


def category_rules(*blocks: str) -> list[Rule]:
    """Build rules for categories ('K70') or inclusive ranges ('I20-I25'), with all subcodes."""
    block_bounds = (block.split("-") for block in blocks)
    return [
        Rule(RANGE, bounds[0], bounds[-1][:-1] + chr(ord(bounds[-1][-1]) + 1))
        for bounds in block_bounds
    ]


def condition(text: str) -> list[Rule]:
    """Build a rule from a custom SQL condition.

    The rule selects each cause ``cc`` for which some cause ``cc1`` in the certificate's causal
    chain satisfies the condition, for example ``cc1.mkb LIKE 'I2_.0' AND NOT cc1.mkb LIKE 'I25%'``.
    A condition compares ``cc1.mkb`` or ``cc.mkb`` with string literals using =, !=, <, <=, >, >=,
    LIKE, BETWEEN, IN or IS NULL, combined with AND, OR, NOT and parentheses. Any other syntax is
    rejected. A condition that does not reference ``cc`` selects all of a certificate's causes or
    none of them.
    """
    return [Rule(CONDITION, text)]


def references_shown_cause(text: str) -> bool:
    """Return whether a custom condition references ``cc`` and so can filter individual causes."""
    return any(
        match[0].lower().startswith("cc.") for match in _COMPARISON.finditer(text)
    )


def get_custom_conditions(catalogue: Catalogue) -> list[tuple[str, str]]:
    """Return ``(report_id, condition)`` for each custom condition in the catalogue."""
    reports = {} if isinstance(catalogue, DataFrame) else catalogue
    return [
        (report_id, rule.lo)
        for report_id in reports
        for rule in reports[report_id]
        if rule.op == CONDITION
    ]


def _is_well_formed(text: str) -> bool:
    """Check the syntax by reducing comparisons and boolean expressions to a single placeholder."""
    reduced, num_replacements = _COMPARISON.subn("@", text)
    while num_replacements:
        reduced, num_replacements = _COMBINATION.subn("@", reduced)
    return reduced.strip() == "@" and "@" not in _COMPARISON.sub("", text)


def matches_any(rules: Sequence[Rule], code: Column) -> Column:
    """Build a predicate for codes that match any rule. Intended for small, static rule lists."""
    return any_of(rule.matches(code) for rule in rules)


# Code ranges for the standard reports, keyed by label. The '%' is literal and sorts between a bare
# category and its subcodes. C00-C98 and I60-I70 exclude the last category in their label.
# `range_boundary_losses` counts the deaths that these boundaries exclude.
RANGES = {
    "C00-C98": range_rules("C00%", before="C98"),
    "I20-I25": range_rules("I20%", before="I26"),
    "I60-I66": range_rules("I60%", before="I67"),
    "I60-I70": range_rules("I60%", before="I70"),
    "J00-J98": range_rules("J00%", before="J99"),
    "J12-J16": range_rules("J12%", before="J17"),
    "K00-K92": range_rules("K00%", before="K93"),
    "K25-K26": range_rules("K25%", before="K27"),
    "K70-K76": range_rules("K70%", before="K77"),
    "K85-K86": range_rules("K85%", before="K87"),
}

# I65 and I66 use LINE scope here; `stroke_report_scope_diff` shows the effect.
ISCHAEMIC_STROKE = prefix_rules("I63") + prefix_rules("I65", "I66", scope=LINE)

# Standard reports on in-hospital deaths, keyed by the report ids their recipients use.
HOSPITAL_CATALOGUE = {
    "I20_stac_pd": exact_rules("I20.0"),
    "I21_stac_pd": prefix_rules("I21"),
    "I22_stac_pd": prefix_rules("I22"),
    "I24_stac_pd": prefix_rules("I24"),
    "I60-I66_stac_pd": RANGES["I60-I66"],
    "I63,I65,I66_stac_pd": ISCHAEMIC_STROKE,
    "I60,I61,I62,I64_stac_pd": prefix_rules("I60", "I61", "I62", "I64"),
    "J00-J98_stac_pd": RANGES["J00-J98"],
    "J12-J16,J18_stac_pd": RANGES["J12-J16"] + prefix_rules("J18"),
    "J44,J47_stac_pd": prefix_rules("J44", "J47"),
    "J45,J46_stac_pd": prefix_rules("J45", "J46"),
    "K00-K92_stac_pd": RANGES["K00-K92"],
    "K25-K26_stac_pd": RANGES["K25-K26"],
    "K70-K76_stac_pd": RANGES["K70-K76"],
    "K85-K86_stac_pd": RANGES["K85-K86"],
}

# Standard reports on working-age deaths. Groups shared with HOSPITAL_CATALOGUE use the same ids.
WORKING_AGE_CATALOGUE = {
    "C00-C98_trud_pd": RANGES["C00-C98"],
    "C44_trud_pd": prefix_rules("C44"),
    "I20-I25_trud_pd": RANGES["I20-I25"],
    "I21_stac_pd": prefix_rules("I21"),
    "I22_stac_pd": prefix_rules("I22"),
    "I24_stac_pd": prefix_rules("I24"),
    "I60-I66_stac_pd": RANGES["I60-I66"],
    "I60-I70_trud_pd": RANGES["I60-I70"],
    "I63,I65,I66_stac_pd": ISCHAEMIC_STROKE,
    "I60,I61,I62,I64_stac_pd": prefix_rules("I60", "I61", "I62", "I64"),
    "J12-J16,J18_stac_pd": RANGES["J12-J16"] + prefix_rules("J18"),
    "J44,J47_stac_pd": prefix_rules("J44", "J47"),
    "J45,J46_stac_pd": prefix_rules("J45", "J46"),
    "K00-K92_stac_pd": RANGES["K00-K92"],
    "K25-K26_stac_pd": RANGES["K25-K26"],
    "K70-K76_stac_pd": RANGES["K70-K76"],
    "K85-K86_stac_pd": RANGES["K85-K86"],
}

# A report is classified as coronary if any of its rule bounds contains one of these categories.
CORONARY_CATEGORIES = ("I20", "I21", "I22", "I24")

# Unstable angina, myocardial infarction and the other acute ischaemic heart diseases.
ACUTE_CORONARY = exact_rules("I20.0") + prefix_rules("I21", "I22", "I24")


def as_labelled(catalogue: Mapping[str, Sequence[Rule]]) -> dict[str, list[Rule]]:
    """Widen a standard catalogue's ranges to match their labels and force CERTIFICATE scope."""
    widened_rules = {
        rules[0]: category_rules(label)[0] for label, rules in RANGES.items()
    }
    return {
        report_id: [
            replace(widened_rules.get(rule, rule), scope=CERTIFICATE) for rule in rules
        ]
        for report_id, rules in catalogue.items()
    }


def build_rule_table(spark: SparkSession, catalogue: Catalogue) -> DataFrame:
    """Convert a catalogue to a DataFrame with columns report_id, op, lo, hi and scope."""
    if isinstance(catalogue, DataFrame):
        scope = F.col("scope") if "scope" in catalogue.columns else F.lit(None)
        scope = F.coalesce(scope, F.lit(CERTIFICATE))
        return catalogue.select("report_id", "op", "lo", "hi", scope.alias("scope"))
    rows = [
        (report_id, *astuple(rule))
        for report_id, rules in catalogue.items()
        for rule in rules
    ]
    schema = "report_id string, op string, lo string, hi string, scope string"
    return create_constant_table(spark, rows, schema)
