"""Stratified random sampling of certificates for a manual coding audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalsheets.operators.ordering import number_rows
from vitalsheets.plans.deaths import deaths, filter_hospital_deaths
from vitalsheets.sources.extract import Extract

# Reference query for all eligible deaths, used by the tests to validate the sample.
ELIGIBLE_DEATHS_SQL = "SELECT id, lpu, year(date_death) FROM deaths WHERE in_hospital"


def audit_sample(
    spark: SparkSession,
    source: str,
    *,
    seed: int = 0,
    one_in: int = 20,
    at_least: int = 5,
) -> DataFrame:
    """Return a reproducible random sample of hospital deaths, stratified by facility.

    Each facility is sampled at a rate of 1 / ``one_in``, with a minimum of ``at_least`` deaths
    where available. Deaths are ranked by a seeded hash of their id, so the sample does not depend
    on row order or partitioning.
    """
    extract = Extract(spark, source)
    eligible_df = filter_hospital_deaths(
        deaths(extract.cert), extract.death_content
    ).select("cert_id", "lpu", F.xxhash64(F.lit(seed), "cert_id").alias("lot"))
    sample_size = F.greatest(F.ceil(F.col("group_size") / one_in), F.lit(at_least))
    return (
        number_rows(eligible_df, ["lot", "cert_id"], within=["lpu"])
        .where(F.col("row_no") <= sample_size)
        .select("cert_id", "lpu", F.col("group_size").alias("stratum_size"))
    )
