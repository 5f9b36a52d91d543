"""Deaths by clinic, district and branch of the facility hierarchy."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalsheets.codes import REGISTERED_ADDRESS
from vitalsheets.functions.text import district
from vitalsheets.operators.graphs import find_ancestors
from vitalsheets.periods import Period
from vitalsheets.plans.deaths import deaths, with_in_hospital
from vitalsheets.plans.persons import (
    addresses_at_death,
    is_serving,
    with_person_lookups,
)
from vitalsheets.sources.extract import Extract


def clinic_mortality(
    spark: SparkSession,
    source: str,
    *,
    run_day: date,
    first_year: int | None = None,
) -> DataFrame:
    """Compute yearly deaths per thousand persons registered with each clinic on 1 January."""
    extract = Extract(spark, source)
    first_year = first_year or Period.recent_days(run_day).start.year
    years = F.lit(list(range(first_year, run_day.year + 1))).cast("array<int>")
    year_start = F.make_date("report_year", F.lit(1), F.lit(1))
    registered_df = (
        extract.registration.where(is_serving() & F.col("lpu_reg_name").isNotNull())
        .withColumn("report_year", F.explode(years))
        .where(F.to_date("begin_date") <= year_start)
        .where(F.col("end_date").isNull() | (F.to_date("end_date") >= year_start))
        .selectExpr("pid AS agent", "lpu_reg_name AS clinic", "report_year")
        .distinct()
    )
    deaths_df = deaths(extract.cert).selectExpr(
        "agent", "year(date_death) AS report_year", "1 AS died"
    )
    return (
        registered_df.join(deaths_df.distinct(), ["agent", "report_year"], "left")
        .groupBy("clinic", "report_year")
        .agg(F.count("*").alias("persons"), F.count("died").alias("deaths"))
        .withColumn("per_thousand", 1000 * F.col("deaths") / F.col("persons"))
    )


def deaths_by_district(spark: SparkSession, source: str) -> DataFrame:
    """Count yearly deaths by the district of the registered address as of the date of death."""
    extract = Extract(spark, source)
    deaths_df = deaths(extract.cert).where("date_death IS NOT NULL")
    return (
        with_in_hospital(
            with_district(deaths_df, extract.address), extract.death_content
        )
        .groupBy("district", F.year("date_death").alias("death_year"))
        .agg(
            F.count("*").alias("deaths"),
            F.count_if("in_hospital").alias("hospital_deaths"),
        )
    )


def with_district(deaths_df: DataFrame, address_df: DataFrame) -> DataFrame:
    """Add the ``district`` of the registered address as of the date of death, or 'unknown'."""
    # Only registered addresses are needed, so prune the wide column that holds actual addresses.
    registered_df = address_df.where(F.col("kind") == REGISTERED_ADDRESS).withColumn(
        "full_text", F.lit(None).cast("string")
    )
    district_name = F.coalesce(district(F.col("address_registered")), F.lit("unknown"))
    return with_person_lookups(deaths_df, addresses_at_death(registered_df)).withColumn(
        "district", district_name
    )


def facility_tree_deaths(
    spark: SparkSession,
    source: str,
    *,
    run_day: date,
    period: Period | None = None,
) -> DataFrame:
    """Count a period's deaths for each facility, both on its own and with all its descendants.

    Deaths are pre-aggregated per facility, so only the counts are rolled up the hierarchy.
    """
    extract = Extract(spark, source)
    deaths_df = deaths(extract.cert, period or Period.default(run_day))
    facility_counts_df = (
        with_in_hospital(deaths_df, extract.death_content)
        .groupBy(F.col("lpu").alias("node"))
        .agg(
            F.count("*").alias("deaths"),
            F.count_if("in_hospital").alias("hospital_deaths"),
        )
    )
    self_edges_df = extract.facility.selectExpr("id AS node", "id AS ancestor")
    edges_df = extract.facility.selectExpr("id AS node", "parent_id AS parent").join(
        extract.facility.selectExpr("id AS parent"), "parent", "left_semi"
    )
    return (
        self_edges_df.union(find_ancestors(edges_df).where("node <> ancestor"))
        .join(facility_counts_df, "node", "left")
        .groupBy(F.col("ancestor").alias("lpu"))
        .agg(
            F.count("*").cast("int").alias("facilities"),
            F.sum(F.expr("if(node = ancestor, deaths, 0)")).alias("own_deaths"),
            F.sum("deaths").alias("tree_deaths"),
            F.sum("hospital_deaths").alias("tree_hospital_deaths"),
        )
        .fillna(0)
    )
