"""Certificate tables for causes, populations and diagnosis groups, plus an alphabetical index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalsheets.functions.text import dictionary_key
from vitalsheets.operators.ordering import number_rows
from vitalsheets.plans.catalogues import Catalogue
from vitalsheets.plans.causes import get_chain_causes, pivot_causes, get_shown_causes
from vitalsheets.plans.deaths import certificates, deaths, with_populations
from vitalsheets.plans.groups import DiagnosisGroups
from vitalsheets.sources.extract import Extract


def cause_pivot(spark: SparkSession, source: str) -> DataFrame:
    """Return every certificate with its five cause lines pivoted into columns."""
    extract = Extract(spark, source)
    pivoted_df = pivot_causes(get_shown_causes(extract.death_cause), "cert_id")
    return (
        certificates(extract.cert).select("cert_id").join(pivoted_df, "cert_id", "left")
    )


def population_tags(spark: SparkSession, source: str) -> DataFrame:
    """Tag every death with each standard population that it belongs to."""
    extract = Extract(spark, source)
    tagged_df = with_populations(deaths(extract.cert), extract.death_content)
    return tagged_df.select("cert_id", "population", "age")


def diagnosis_group_members(
    spark: SparkSession, source: str, *, catalogue: Catalogue | None = None
) -> DataFrame:
    """Assign certificates to diagnosis groups, with the first line and count of matching codes."""
    extract = Extract(spark, source)
    codes_df = (
        get_chain_causes(extract.death_cause)
        .groupBy("cert_id", "mkb")
        .agg(F.min("code").alias("code"))
        .join(certificates(extract.cert), "cert_id", "left_semi")
    )
    return (
        DiagnosisGroups(extract, catalogue)
        .of_codes(codes_df)
        .groupBy("report_id", "cert_id")
        .agg(
            F.min("code").alias("first_code"),
            F.count("*").cast("int").alias("matching_codes"),
        )
    )


def alphabetical_death_index(spark: SparkSession, source: str) -> DataFrame:
    """Assign row numbers to all deaths, sorted by name in Russian dictionary order, nulls last."""
    name_cols = ("surname", "firstname", "lastname")
    sort_keys = {f"{name}_key": dictionary_key(name) for name in name_cols}
    with_sort_keys_df = (
        deaths(Extract(spark, source).cert)
        .select("cert_id", *name_cols)
        .withColumns(sort_keys)
    )
    numbered_df = number_rows(
        with_sort_keys_df, [*map(F.asc_nulls_last, sort_keys), "cert_id"]
    )
    return numbered_df.select("row_no", "cert_id", *name_cols)
