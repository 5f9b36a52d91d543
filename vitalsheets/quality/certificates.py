"""Certificate validation and duplicate detection."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalsheets.codes import FEMALE, KNOWN_PLACES, MALE
from vitalsheets.functions.logic import null_as_false
from vitalsheets.operators.frames import union_by_name
from vitalsheets.operators.joins import broadcast_if_small, with_group_totals
from vitalsheets.plans.causes import get_chain_causes
from vitalsheets.plans.columns import CERTIFICATE_COLUMNS
from vitalsheets.plans.deaths import deaths, places, form_sex_code
from vitalsheets.plans.hospitals import get_facility_names
from vitalsheets.plans.populations import is_working_age
from vitalsheets.sinks.versions import VersionedFolder
from vitalsheets.sources.extract import Extract
from vitalsheets.workspace import resolve_output_folder


def certificate_validation(
    spark: SparkSession, source: str, *, run_day: date, output: str | None = None
) -> DataFrame:
    """Split certificates into accepted and quarantine tables, and return every failed check."""
    extract = Extract(spark, source)
    invalid_df = with_faults(extract, run_day).where(F.size("faults") > 0)
    folder = VersionedFolder(spark, resolve_output_folder(spark, output, "validation"))
    with folder.new_version() as version:
        quarantine_df = version.write("quarantine", invalid_df)
        version.write("accepted", extract.cert.join(quarantine_df, "id", "left_anti"))
    return quarantine_df.select(
        F.col("id").alias("cert_id"), F.explode("faults").alias("fault")
    )


def with_faults(extract: Extract, run_day: date) -> DataFrame:
    """Return every certificate with a ``faults`` array of failed check names, empty if valid."""
    facilities_df = broadcast_if_small(
        extract.facility.selectExpr("id AS lpu", "true AS known_lpu")
    )
    failed_checks = F.array(
        *(
            F.when(condition, fault)
            for fault, condition in _build_fault_checks(run_day).items()
        )
    )
    return (
        extract.cert.join(facilities_df, "lpu", "left")
        .join(_aggregate_related_rows(extract), F.col("id") == F.col("cert_id"), "left")
        .select(*extract.cert.columns, F.array_compact(failed_checks).alias("faults"))
    )


def age_disagreements(spark: SparkSession, source: str) -> DataFrame:
    """Find deaths whose stored age (displayed) differs from the age computed to select a sheet."""
    return (
        deaths(Extract(spark, source).cert)
        .where(~F.col("full_years").eqNullSafe(F.col("age")))
        .select(
            "cert_id",
            "full_years",
            F.col("age").alias("computed_age"),
            (is_working_age("full_years") != is_working_age("age")).alias(
                "changes_sheet"
            ),
        )
    )


def merged_certificates(spark: SparkSession, source: str) -> DataFrame:
    """Find deaths with identical displayed certificate fields, which a line list may merge."""
    extract = Extract(spark, source)
    displayed_df = (
        deaths(extract.cert)
        .join(get_facility_names(extract.facility), "lpu", "left")
        .withColumn("sex", form_sex_code())
    )
    aggregations = {"first_id": F.min("cert_id"), "group_size": F.count("*")}
    return with_group_totals(
        displayed_df,
        [*CERTIFICATE_COLUMNS, "facility"],
        aggregations,
        spread_by="cert_id",
        having=F.col("group_size") > 1,
    ).select("cert_id", *aggregations)


def _build_fault_checks(run_day: date) -> dict[str, Column]:
    death_day = F.to_date("date_death")
    return {
        "no_death_date": F.col("date_death").isNull(),
        "no_birthdate": F.col("birthdate").isNull(),
        "future_death": death_day > F.lit(run_day),
        "born_after_death": F.to_date("birthdate") > death_day,
        "issued_before_death": F.to_date("date_out") < death_day,
        "bad_sex": ~null_as_false(F.col("sex").isin(FEMALE, MALE)),
        "unknown_facility": ~null_as_false("known_lpu"),
        "no_number": F.col("c_num_char").isNull(),
        "shared_number": F.col("number_shared"),
        "no_cause": ~null_as_false("has_coded_cause"),
        "no_place": F.col("lowest_place").isNull(),
        "several_places": F.col("lowest_place") != F.col("highest_place"),
    }


def _aggregate_related_rows(extract: Extract) -> DataFrame:
    """Aggregate each certificate's validation inputs from related rows in a single shuffle."""
    numbered_certs_df = extract.cert.where("c_num_char IS NOT NULL").withColumnRenamed(
        "id", "cert_id"
    )
    duplicate_numbers_df = with_group_totals(
        numbered_certs_df,
        ["c_num_char"],
        {"number_shared": F.count("*") > 1},
        spread_by="cert_id",
        having=F.col("number_shared"),
    )
    coded_causes_df = get_chain_causes(extract.death_cause).where("mkb IS NOT NULL")
    known_places_df = places(extract.death_content).where(
        F.col("dir_place").isin(*KNOWN_PLACES)
    )
    related_dfs = [
        duplicate_numbers_df.select("cert_id", "number_shared"),
        coded_causes_df.selectExpr("cert_id", "true AS has_coded_cause"),
        known_places_df.selectExpr("cert_id", "try_cast(dir_place AS int) AS place"),
    ]
    return (
        union_by_name(related_dfs)
        .groupBy("cert_id")
        .agg(
            F.bool_or("number_shared").alias("number_shared"),
            F.bool_or("has_coded_cause").alias("has_coded_cause"),
            F.min("place").alias("lowest_place"),
            F.max("place").alias("highest_place"),
        )
    )
