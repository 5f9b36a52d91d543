"""Faults in the cause lines: mistyped codes, impossible durations and conflicting versions."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalsheets.codes import CHAIN_LINES, DISPLAYED_LINES
from vitalsheets.functions.diagnoses import clean_code
from vitalsheets.functions.durations import (
    to_exact_minutes,
    to_minute_digits,
    to_double_minutes,
    parse_duration_amount,
    parse_duration_unit,
)
from vitalsheets.functions.logic import any_of, null_as_false
from vitalsheets.plans.causes import in_chain
from vitalsheets.plans.columns import CAUSE_FIELDS
from vitalsheets.sinks.versions import VersionedFolder
from vitalsheets.sources.extract import Extract
from vitalsheets.workspace import resolve_output_folder


def cause_code_cleanup(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Write cause rows with cleaned codes, quarantine unfixable ones, and return counts by code.

    Rows keep the raw code alongside the cleaned code. Rows with a null code are not quarantined.
    """
    raw_code = F.col("mkb")
    cleaned_code = F.col("clean_mkb")
    cleaned_df = Extract(spark, source).death_cause.withColumn(
        "clean_mkb", clean_code(raw_code)
    )
    is_unusable = raw_code.isNotNull() & cleaned_code.isNull()
    folder = VersionedFolder(
        spark, resolve_output_folder(spark, output, "clean-causes")
    )
    with folder.new_version() as version:
        valid_df = version.write("death_cause", cleaned_df.where(~is_unusable))
        quarantine_df = version.write("quarantine", cleaned_df.where(is_unusable))
    status = (
        F.when(is_unusable, "unusable")
        .when(cleaned_code == raw_code, "ok")
        .otherwise("repaired")
    )
    return (
        valid_df.union(quarantine_df)
        .where(raw_code.isNotNull())
        .groupBy(raw_code, cleaned_code, status.alias("verdict"))
        .agg(F.count("*").alias("cause_rows"))
    )


def cause_interval_check(spark: SparkSession, source: str) -> DataFrame:
    """Parse causal chain durations into minutes and flag effects that began before their cause."""
    parsed_df = (
        Extract(spark, source)
        .death_cause.where(in_chain())
        .withColumns(
            {
                "amount": parse_duration_amount("period_text"),
                "unit": parse_duration_unit("period_text"),
            }
        )
        .withColumn("digits", to_minute_digits(F.col("amount"), F.col("unit")))
        .withColumn("exact", to_exact_minutes(F.col("amount"), F.col("digits")))
    )
    max_durations_df = parsed_df.groupBy("pid").agg(
        *(
            F.expr(f"max(if(code = {line}, exact, NULL)) AS exact_{line}")
            for line in CHAIN_LINES
        )
    )
    exact_durations = {line: F.col(f"exact_{line}") for line in CHAIN_LINES}
    is_out_of_order = any_of(
        effect > cause for effect, cause in combinations(exact_durations.values(), 2)
    )
    minute_cols = [
        to_double_minutes(duration).alias(f"minutes_{line}")
        for line, duration in exact_durations.items()
    ]
    return max_durations_df.select(
        "pid", *minute_cols, null_as_false(is_out_of_order).alias("out_of_order")
    )


def mixed_cause_slots(spark: SparkSession, source: str) -> DataFrame:
    """Find cause lines with multiple versions and flag those where line lists mix their fields.

    A version with the maximum value in every field is also the maximum by struct ordering. The
    displayed fields therefore come from one version if and only if they equal the maximum struct.
    """
    fields = list(CAUSE_FIELDS.values())
    return (
        Extract(spark, source)
        .death_cause.where(F.col("code").isin(*DISPLAYED_LINES))
        .select("pid", "code", *fields)
        .distinct()
        .groupBy("pid", "code")
        .agg(
            F.count("*").cast("int").alias("variants"),
            *(F.max(field).alias(field) for field in fields),
            F.max(F.struct(*fields)).alias("greatest_version"),
        )
        .where("variants > 1")
        .withColumn("spliced", F.col("greatest_version") != F.struct(*fields))
        .drop("greatest_version")
    )
