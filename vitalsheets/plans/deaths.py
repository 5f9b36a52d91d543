"""Common certificate transformations: filtering and adding age and place of death."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalsheets.codes import DEATH_JOURNAL, FEMALE
from vitalsheets.functions.dates import age_in_years
from vitalsheets.functions.logic import null_as_false
from vitalsheets.periods import Period
from vitalsheets.plans.populations import (
    DIED_IN_HOSPITAL,
    WORKING_AGE_MEN,
    WORKING_AGE_WOMEN,
)


def certificates(cert: DataFrame) -> DataFrame:
    """Add ``cert_id`` and the computed ``age`` to certificates of any kind."""
    return cert.withColumns(
        {"cert_id": F.col("id"), "age": age_in_years("birthdate", "date_death")}
    )


def in_death_journal() -> Column:
    """Build a predicate for certificates that record a non-perinatal death."""
    return F.col("c_kind") == DEATH_JOURNAL


def deaths(cert: DataFrame, period: Period | None = None) -> DataFrame:
    """Return the death journal certificates, optionally filtered to deaths within ``period``."""
    deaths_df = cert.where(in_death_journal())
    if period is not None:
        deaths_df = deaths_df.where(period.contains("date_death"))
    return certificates(deaths_df)


def get_replacements(cert: DataFrame) -> DataFrame:
    """Return certificates that replace another one, even if the referenced one is missing."""
    return cert.where("prev_id <> id")


def form_sex_code() -> Column:
    """Return the sex code used on forms: 2 for female, otherwise 1 (including unknown)."""
    return F.when(F.col("sex") == FEMALE, 2).otherwise(1)


def places(death_content: DataFrame) -> DataFrame:
    """Return the recorded places of death by ``cert_id``, including duplicates."""
    return death_content.select(F.col("pid").alias("cert_id"), "dir_place")


def filter_hospital_deaths(df: DataFrame, death_content: DataFrame) -> DataFrame:
    """Keep certificates where any recorded place of death is a hospital."""
    return df.join(_get_hospital_cert_ids(death_content), "cert_id", "left_semi")


def with_in_hospital(df: DataFrame, death_content: DataFrame) -> DataFrame:
    """Add an ``in_hospital`` flag that is true if any recorded place of death is a hospital."""
    flags_df = _get_hospital_cert_ids(death_content).withColumn(
        "in_hospital", F.lit(True)
    )
    return df.join(flags_df, "cert_id", "left").withColumn(
        "in_hospital", null_as_false("in_hospital")
    )


def with_populations(df: DataFrame, death_content: DataFrame) -> DataFrame:
    """Return one row per certificate and matching ``population``: hospital, men or women."""
    tags = F.array(
        F.when(F.col("in_hospital"), "hospital"),
        F.when(WORKING_AGE_MEN.includes(), "men").when(
            WORKING_AGE_WOMEN.includes(), "women"
        ),
    )
    tagged_df = with_in_hospital(df, death_content).withColumn(
        "population", F.explode(tags)
    )
    return tagged_df.where(F.col("population").isNotNull())


def _get_hospital_cert_ids(death_content: DataFrame) -> DataFrame:
    return (
        places(death_content)
        .where(DIED_IN_HOSPITAL.includes())
        .select("cert_id")
        .distinct()
    )
