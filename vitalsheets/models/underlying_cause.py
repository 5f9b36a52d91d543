"""Select the underlying cause of death by the rules of ICD-10, volume 2 (2010), section 4.

Implements the general principle, selection rules 1 to 3, modification rules A (ill-defined
conditions), B (trivial conditions), C (linkage) and D (specificity), and the preference for the
external cause of an injury. The rules use decision tables of any size; see ``coding_tables``. The
built-in tables are small, so records flagged using them need review by a medical coder.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalsheets.codes import CHAIN_LINES
from vitalsheets.functions.diagnoses import clean_code
from vitalsheets.models.coding_tables import build_default_tables
from vitalsheets.operators.frames import union_by_name
from vitalsheets.operators.joins import broadcast_if_small
from vitalsheets.plans.catalogues import (
    HOSPITAL_CATALOGUE,
    WORKING_AGE_CATALOGUE,
    Rule,
    as_labelled,
    category_rules,
    matches_any,
)
from vitalsheets.plans.causes import get_chain_causes, get_shown_causes
from vitalsheets.plans.deaths import deaths
from vitalsheets.plans.groups import DiagnosisGroups
from vitalsheets.sources.extract import Extract
from vitalsheets.workspace import materialize

INJURIES = category_rules("S00-T98")
EXTERNAL_CAUSES = category_rules("V01-Y89")
UNSPECIFIED_EXTERNAL_CAUSE = "X59.9"

# Maps each relation that can modify a selected code to its rule name, in order of precedence.
MODIFYING_RULES = {"direct": "rule_3", "link": "linkage", "specific": "specificity"}

# A condition is selected only if the certificate has none of a lower rank.
_SERIOUS, _TRIVIAL, _ILL_DEFINED = range(3)

STANDARD_GROUPS = {**HOSPITAL_CATALOGUE, **WORKING_AGE_CATALOGUE}


def underlying_cause_selection(
    spark: SparkSession,
    source: str,
    *,
    catalogue: Mapping[str, Sequence[Rule]] = STANDARD_GROUPS,
    tables: DataFrame | None = None,
) -> DataFrame:
    """Select each death's underlying cause and compare it with the assigned report groups.

    A report includes a death if any code in its causal chain matches. ``wrong_groups`` lists the
    reports that include the death but not its underlying cause, and ``missed_groups`` those that
    cover the underlying cause but omit the death. ``misfiled`` is true if either is non-empty.

    ``tables`` overrides the built-in decision tables, e.g. with an extract's ``cause_rule``.
    """
    extract = Extract(spark, source)
    death_ids = deaths(extract.cert).select("cert_id")
    tables = build_default_tables(spark) if tables is None else tables
    selected = select_causes(extract.death_cause, tables)
    selected = materialize(selected.join(death_ids, "cert_id", "left_semi"))

    actual_groups = DiagnosisGroups(extract, catalogue).of_codes(
        get_chain_causes(extract.death_cause)
    )
    underlying = selected.selectExpr("cert_id", "underlying_mkb AS mkb")
    expected_groups = DiagnosisGroups(extract, as_labelled(catalogue)).of_codes(
        underlying
    )
    groups = union_by_name(
        df.select("cert_id", F.col("report_id").alias(name))
        for name, df in (("filed", actual_groups), ("due", expected_groups))
    )
    actual_ids = F.collect_set("filed")
    expected_ids = F.collect_set("due")
    group_diffs = (
        union_by_name([groups, death_ids])
        .groupBy("cert_id")
        .agg(
            F.array_join(
                F.sort_array(F.array_except(actual_ids, expected_ids)), ";"
            ).alias("wrong"),
            F.array_join(
                F.sort_array(F.array_except(expected_ids, actual_ids)), ";"
            ).alias("missed"),
        )
    )
    return (
        death_ids.join(group_diffs, "cert_id")
        .join(selected, "cert_id", "left")
        .selectExpr(
            *selected.columns,
            "nullif(wrong, '') AS wrong_groups",
            "nullif(missed, '') AS missed_groups",
            "wrong <> '' OR missed <> '' AS misfiled",
        )
    )


def select_causes(death_cause: DataFrame, tables: DataFrame) -> DataFrame:
    """Return the ``underlying_mkb`` of each certificate that has a usable code.

    ``originating_mkb`` is the code chosen by the ``selected_by`` rule, and ``modified_by`` lists
    the rules that then changed it.
    """
    causes = _apply_modifications(
        _select_originating_causes(_collect_conditions(death_cause, tables), tables),
        tables,
    )
    is_injury = matches_any(INJURIES, F.col("mkb"))
    reported_external = F.get(
        F.filter("mentions", lambda code: matches_any(EXTERNAL_CAUSES, code)), 0
    )
    external_cause = F.coalesce(reported_external, F.lit(UNSPECIFIED_EXTERNAL_CAUSE))
    applied_rules = F.concat_ws(",", "rules", F.when(is_injury, "external_cause"))
    return causes.select(
        "cert_id",
        F.col("tried")[0].alias("originating_mkb"),
        "selected_by",
        F.when(is_injury, external_cause)
        .otherwise(F.col("mkb"))
        .alias("underlying_mkb"),
        F.nullif(applied_rules, F.lit("")).alias("modified_by"),
    )


def _collect_conditions(death_cause: DataFrame, tables: DataFrame) -> DataFrame:
    """Collect each certificate's cleaned codes (``mentions``) and apply rules A and B.

    ``eligible`` holds the remaining codes, and ``lines`` groups them by non-empty chain line. Codes
    are sorted by line, then entry time. They are deduplicated and well formed, so array sizes are
    bounded by the number of possible codes.
    """
    codes = get_shown_causes(death_cause).withColumn("mkb", clean_code(F.col("mkb")))
    codes = materialize(
        codes.dropna(subset="mkb")
        .groupBy("cert_id", "code", "mkb")
        .agg(F.min("entered_at").alias("entered_at"))
    )
    relation = F.col("relation")
    rank = F.when(relation == "ill_defined", _ILL_DEFINED).when(
        relation == "trivial", _TRIVIAL
    )
    ranks = (
        _with_prefixes(codes.select("mkb").distinct(), "mkb", "effect")
        .join(tables.where(rank.isNotNull()), "effect")
        .groupBy("mkb")
        .agg(F.max(rank).alias("rank"))
    )
    codes_by_line = (
        f"transform(array{CHAIN_LINES}, line -> filter(best, c -> c.code = line).mkb)"
    )
    return materialize(
        codes.join(broadcast_if_small(materialize(ranks)), "mkb", "left")
        .fillna({"rank": _SERIOUS})
        .groupBy("cert_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("code", "entered_at", "mkb", "rank"))
            ).alias("codes"),
            F.min("rank").alias("best_rank"),
        )
        .selectExpr("*", "filter(codes, c -> c.rank = best_rank) AS best")
        .selectExpr(
            "cert_id",
            "best_rank",
            "array_distinct(codes.mkb) AS mentions",
            "best.mkb AS eligible",
            f"filter({codes_by_line}, line -> size(line) > 0) AS lines",
            f"exists(codes, c -> c.rank = {_TRIVIAL} AND c.code IN {CHAIN_LINES}) AS trivial_chain",
        )
    )


def _select_originating_causes(conditions: DataFrame, tables: DataFrame) -> DataFrame:
    """Select the originating cause (``mkb``) from the causal chain.

    The general principle selects the single code on the lowest line if every code above can be due
    to it. Otherwise, rule 1 follows the sequence down from the first code while each code can be
    due to one on the next line. If there is no such sequence, rule 2 selects the first code.
    """
    df = conditions.selectExpr(
        "*",
        "get(lines, 0)[0] AS first",
        "try_element_at(lines, -1) AS lowest",
        "flatten(slice(lines, 1, greatest(size(lines) - 1, 0))) AS above",
    )
    df = _with_accepted_causes(
        df,
        tables,
        explained="transform(array_except(above, lowest), code -> (code, lowest[0]))",
        seconds="transform(get(lines, 1), code -> (first, code))",
    ).withColumn("second", F.get("seconds", 0))
    df = _with_accepted_causes(
        df, tables, thirds="transform(get(lines, 2), code -> (second, code))"
    )

    meets_principle = F.expr(
        "size(lowest) = 1 AND size(explained) = size(array_except(above, lowest))"
    )
    rule = (
        F.when(F.col("best_rank") == _ILL_DEFINED, "only_ill_defined")
        .when(meets_principle, "general_principle")
        .when(F.col("second").isNotNull(), "rule_1")
        .when(F.col("first").isNotNull(), "rule_2")
        .when(F.col("trivial_chain"), "rule_b")
        .otherwise("rule_a")
    )
    sequence_origin = F.coalesce(
        F.when(meets_principle, F.col("lowest")[0]), F.get("thirds", 0), "second"
    )
    origin = F.coalesce(
        F.when(F.col("best_rank") < _ILL_DEFINED, sequence_origin), F.col("eligible")[0]
    )
    return df.select(
        "cert_id", "mentions", origin.alias("mkb"), rule.alias("selected_by")
    )


def _with_accepted_causes(
    df: DataFrame, tables: DataFrame, **pair_exprs: str
) -> DataFrame:
    """For each named array of (effect, cause) pairs, add a column of causes the tables accept."""
    candidates = union_by_name(
        df.selectExpr(
            "cert_id",
            f"'{name}' AS question",
            f"posexplode(cast({pair_expr} AS array<struct<mkb: string, other: string>>))",
        )
        for name, pair_expr in pair_exprs.items()
    ).select("cert_id", "question", "pos", "col.*")

    def has_relation(relation: str) -> Column:
        return F.bool_or(F.col("relation") == relation)

    is_valid = has_relation("due_to") | (
        has_relation("plausible") & ~has_relation("improbable")
    )
    sequences = (
        _lookup_table_entries(candidates, tables)
        .groupBy("mkb", "other")
        .agg(is_valid.alias("holds"))
    )
    agg_exprs = (
        F.expr(
            f"sort_array(collect_list(if(question = '{name}', (pos, other), NULL))).other AS {name}"
        )
        for name in pair_exprs
    )
    accepted = candidates.join(
        broadcast_if_small(materialize(sequences.where("holds"))), ["mkb", "other"]
    )
    joined = df.join(accepted.groupBy("cert_id").agg(*agg_exprs), "cert_id", "left")
    return materialize(
        joined.withColumns({name: F.coalesce(name, F.array()) for name in pair_exprs})
    )


def _apply_modifications(df: DataFrame, tables: DataFrame) -> DataFrame:
    """Repeatedly apply the first matching modification until none yields a code not in ``tried``.

    Each iteration processes only the certificates changed by the previous one.
    """
    precedence = F.array_position(F.lit(list(MODIFYING_RULES)), F.col("relation")).cast(
        "int"
    )
    modifications = tables.withColumn("precedence", precedence).where("precedence > 0")
    df = df.withColumns(
        {"tried": F.array("mkb"), "rules": F.array().cast("array<string>")}
    )
    converged = []
    while True:
        candidates = df.select(
            "cert_id", "mkb", "tried", F.posexplode("mentions").alias("pos", "other")
        )
        entries = _lookup_table_entries(
            candidates.where("other <> mkb"), modifications
        ).selectExpr(
            "mkb",
            "other",
            "precedence",
            "rule_id",
            "coalesce(result, other) AS outcome",
        )
        changes = (
            candidates.join(broadcast_if_small(materialize(entries)), ["mkb", "other"])
            .where("NOT array_contains(tried, outcome)")
            .groupBy("cert_id")
            .agg(
                F.min(F.struct("precedence", "rule_id", "pos", "outcome")).alias(
                    "change"
                )
            )
        )
        joined = materialize(df.join(changes, "cert_id", "left"))
        converged.append(joined.where("change IS NULL").drop("change"))
        if (changed := joined.where("change IS NOT NULL")).isEmpty():
            return union_by_name(converged)
        rule = F.element_at(
            F.lit(list(MODIFYING_RULES.values())), F.col("change.precedence")
        )
        new_code = F.col("change.outcome")
        df = changed.withColumns(
            {
                "mkb": new_code,
                "tried": F.array_append("tried", new_code),
                "rules": F.array_append("rules", rule),
            }
        ).drop("change")


def _lookup_table_entries(pairs: DataFrame, tables: DataFrame) -> DataFrame:
    """Prefix-match each distinct pair of effect ``mkb`` and cause ``other`` to the tables."""
    effects = _with_prefixes(pairs.select("mkb", "other").distinct(), "mkb", "effect")
    return _with_prefixes(effects, "other", "cause").join(tables, ["effect", "cause"])


def _with_prefixes(df: DataFrame, code_col: str, output_col: str) -> DataFrame:
    prefixes = (
        f"transform(sequence(1, length({code_col})), size -> left({code_col}, size))"
    )
    return df.selectExpr("*", f"explode({prefixes}) AS {output_col}")
