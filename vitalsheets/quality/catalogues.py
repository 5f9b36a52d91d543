"""Checks for coverage gaps, overlaps and truncated output in diagnosis groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalsheets.codes import DISPLAYED_LINES
from vitalsheets.functions.logic import null_as_false
from vitalsheets.functions.text import empty_as_null
from vitalsheets.operators.frames import create_constant_table
from vitalsheets.operators.joins import hot_keys, skew_join
from vitalsheets.operators.rules import match_rules
from vitalsheets.plans.catalogues import (
    CERTIFICATE,
    ISCHAEMIC_STROKE,
    LINE,
    RANGES,
    Catalogue,
    as_labelled,
    matches_any,
    build_rule_table,
)
from vitalsheets.plans.causes import get_causes, get_chain_causes, in_chain
from vitalsheets.plans.deaths import deaths
from vitalsheets.plans.groups import DiagnosisGroups
from vitalsheets.sources.extract import Extract
from vitalsheets.workspace import checkpoint


def stroke_report_scope_diff(spark: SparkSession, source: str) -> DataFrame:
    """Compare the I63,I65,I66 report, where I65 and I66 are line-scoped, with its intended output.

    Each listed death is classified as 'same' (no difference), 'truncated' (only its I65 and I66
    lines are shown) or 'extra' (those codes appear only outside its causal chain).
    """
    extract = Extract(spark, source)
    matches_cert_rule, matches_line_rule = (
        matches_any(
            [rule for rule in ISCHAEMIC_STROKE if rule.scope == scope], F.col("mkb")
        )
        for scope in (CERTIFICATE, LINE)
    )
    status = (
        F.when(F.bool_or(matches_cert_rule & in_chain()), "same")
        .when(F.bool_or(matches_line_rule & in_chain()), "truncated")
        .when(F.bool_or(matches_line_rule) & F.bool_or(in_chain()), "extra")
    )
    classified_df = (
        get_causes(extract.death_cause)
        .groupBy("cert_id")
        .agg(
            status.alias("verdict"),
            _count_lines(F.lit(True)).alias("all_lines"),
            _count_lines(matches_line_rule).alias("single_lines"),
        )
        .where("verdict IS NOT NULL")
    )
    return classified_df.join(deaths(extract.cert), "cert_id", "left_semi").selectExpr(
        "cert_id",
        "verdict",
        "if(verdict = 'same', all_lines, single_lines) AS lines_written",
        "if(verdict = 'extra', 0, all_lines) AS lines_intended",
    )


def range_boundary_losses(spark: SparkSession, source: str) -> DataFrame:
    """Count the deaths that each standard code range excludes although its label includes them."""
    extract = Extract(spark, source)
    written_rules_df = build_rule_table(spark, RANGES).withColumn(
        "written", F.lit(True)
    )
    labelled_rules_df = build_rule_table(spark, as_labelled(RANGES)).withColumn(
        "written", F.lit(False)
    )
    counts_df = (
        match_rules(
            get_chain_causes(extract.death_cause),
            written_rules_df.union(labelled_rules_df),
        )
        .groupBy("cert_id", F.col("report_id").alias("code_range"))
        .agg(
            F.bool_or("written").alias("written"),
            F.bool_or(~F.col("written")).alias("labelled"),
        )
        .join(deaths(extract.cert), "cert_id", "left_semi")
        .groupBy("code_range")
        .agg(
            F.count_if("written").alias("as_written"),
            F.count_if("labelled").alias("as_labelled"),
            F.count_if(F.col("labelled") & ~F.col("written")).alias("lost"),
        )
    )
    ranges_df = create_constant_table(
        spark, [(label,) for label in RANGES], "code_range string"
    )
    return ranges_df.join(counts_df, "code_range", "left").fillna(0)


def catalogue_overlap(
    spark: SparkSession, source: str, *, catalogue: Catalogue | None = None
) -> DataFrame:
    """Count the deaths shared by each pair of diagnosis groups, to help avoid double counting.

    Deaths are pre-aggregated by combination of groups. Pairs are generated only within each
    distinct combination, which avoids a self-join on deaths.
    """
    extract = Extract(spark, source)
    combinations_df = (
        DiagnosisGroups(extract, catalogue)
        .by_certificate()
        .join(deaths(extract.cert), "cert_id", "left_semi")
        .groupBy(F.sort_array("report_ids").alias("report_ids"))
        .count()
    )
    # Keep self-pairs, since their counts are the group sizes.
    pairs_df = checkpoint(
        combinations_df.withColumn("report_a", F.explode("report_ids"))
        .withColumn("report_b", F.explode("report_ids"))
        .where("report_a <= report_b")
        .groupBy("report_a", "report_b")
        .agg(F.sum("count").alias("shared"))
    )
    group_sizes_df = pairs_df.where("report_a = report_b")
    return (
        pairs_df.where("report_a < report_b")
        .join(
            group_sizes_df.selectExpr("report_a", "shared AS certificates_a"),
            "report_a",
        )
        .join(
            group_sizes_df.selectExpr("report_b", "shared AS certificates_b"),
            "report_b",
        )
        .select("report_a", "report_b", "certificates_a", "certificates_b", "shared")
        .withColumn(
            "jaccard", F.expr("shared / (certificates_a + certificates_b - shared)")
        )
    )


def unlisted_certificates(
    spark: SparkSession, source: str, *, catalogue: Catalogue | None = None
) -> DataFrame:
    """Return the deaths that match no diagnosis group, with the reason and their codes."""
    extract = Extract(spark, source)
    chain_df = get_chain_causes(extract.death_cause).select("cert_id", "mkb")
    matched_df = (
        DiagnosisGroups(extract, catalogue)
        .of_codes(chain_df)
        .select("cert_id")
        .distinct()
    )
    unmatched_df = (
        deaths(extract.cert).select("cert_id").join(matched_df, "cert_id", "left_anti")
    )
    # Collect codes only for unmatched deaths, where the output needs the full set.
    code_list = empty_as_null(F.array_join(F.sort_array(F.collect_set("mkb")), ";"))
    reason = (
        F.when(~null_as_false(F.bool_or("has_cause")), "no_cause")
        .when(F.count("mkb") == 0, "no_code")
        .otherwise("no_rule")
    )
    return (
        skew_join(
            chain_df, unmatched_df, ["cert_id"], hot=hot_keys(chain_df, "cert_id")
        )
        .withColumn("has_cause", F.lit(True))
        .unionByName(unmatched_df, allowMissingColumns=True)
        .groupBy("cert_id")
        .agg(reason.alias("reason"), code_list.alias("mkb_list"))
    )


def _count_lines(condition: Column) -> Column:
    """Count how many of the five displayed cause lines have a row matching the condition."""
    is_displayed_match = condition & F.col("code").isin(*DISPLAYED_LINES)
    return F.bit_count(
        F.bit_or(F.when(is_displayed_match, F.expr("shiftleft(1, code)")).otherwise(0))
    )
