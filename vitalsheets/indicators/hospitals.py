"""Indicators for hospital stays and their outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalsheets.codes import STAY_DIED, STAY_DISCHARGED
from vitalsheets.operators.as_of import get_latest_events
from vitalsheets.operators.joins import hot_keys, skew_join, with_group_totals
from vitalsheets.plans.catalogues import Catalogue
from vitalsheets.plans.deaths import deaths
from vitalsheets.plans.groups import DiagnosisGroups
from vitalsheets.plans.hospitals import (
    get_facility_names,
    get_outcome_facilities,
    with_agent,
)
from vitalsheets.sources.extract import Extract

# A HyperLogLog sketch with 2**14 buckets has a standard error of 0.8%.
SKETCH_BITS = 14

# Exact stay and patient counts, used by the tests to validate the estimates.
EXACT_PATIENTS_SQL = """
SELECT report_id, time_span, count(*), count(DISTINCT agent)
FROM (SELECT *, unnest([strftime(date_in, '%Y-%m'), strftime(date_in, '%Y'), 'all']) AS time_span
      FROM stays JOIN code_groups USING (mkb))
WHERE date_in IS NOT NULL AND agent IS NOT NULL GROUP BY ALL
"""


def fatal_outcome_facilities(spark: SparkSession, source: str) -> DataFrame:
    """Count deaths by the issuing facility and the hospital whose case record shows the death."""
    extract = Extract(spark, source)
    facility_names = get_facility_names(extract.facility)
    # Both sides are reduced to one row per person and facility name, which limits join fan-out.
    cert_counts = (
        deaths(extract.cert)
        .join(facility_names, "lpu", "left")
        .groupBy("agent", "facility")
        .count()
    )
    outcomes = get_outcome_facilities(
        extract.hosp_history, extract.medcard, facility_names
    )
    return (
        cert_counts.join(outcomes, "agent", "left")
        .groupBy("facility", "outcome_facility")
        .agg(F.sum("count").alias("certificates"))
    )


def hospital_case_fatality(
    spark: SparkSession, source: str, *, catalogue: Catalogue | None = None
) -> DataFrame:
    """Compute case fatality rates by diagnosis group, year and hospital.

    ``peer_fatality`` is the pooled rate of all other hospitals for the same group and year.
    """
    extract = Extract(spark, source)
    completed_stays = extract.hosp_history.dropna(
        subset=["lpu", "hosp_result", "date_out"]
    )
    hospital_counts = (
        DiagnosisGroups(extract, catalogue)
        .of_codes(completed_stays)
        .groupBy("report_id", F.year("date_out").alias("stay_year"), "lpu")
        .agg(
            F.count("*").alias("stays"),
            F.count_if(F.col("hosp_result") == STAY_DIED).alias("fatal_stays"),
        )
    )
    totals = {"all_stays": F.sum("stays"), "all_fatal": F.sum("fatal_stays")}
    return (
        with_group_totals(
            hospital_counts, ["report_id", "stay_year"], totals, spread_by="lpu"
        )
        .join(get_facility_names(extract.facility), "lpu", "left")
        .selectExpr(
            "report_id",
            "stay_year",
            "lpu",
            "facility",
            "stays",
            "fatal_stays",
            "fatal_stays / stays AS fatality",
            "try_divide(all_fatal - fatal_stays, all_stays - stays) AS peer_fatality",
        )
    )


def deaths_after_discharge(
    spark: SparkSession, source: str, *, within_days: int = 30
) -> DataFrame:
    """Return deaths up to ``within_days`` after a discharge, each with the latest prior stay."""
    extract = Extract(spark, source)
    death_events = deaths(extract.cert).selectExpr(
        "cert_id", "agent", "date_death AS at"
    )
    discharged_stays = extract.hosp_history.where(
        F.col("hosp_result") == STAY_DISCHARGED
    )
    discharge_events = with_agent(discharged_stays, extract.medcard).selectExpr(
        "agent", "date_out AS at", "id AS stay_id", "lpu AS discharge_lpu"
    )
    recent_discharges = (
        get_latest_events(death_events, discharge_events, ["agent"])
        .withColumn("days_after", F.datediff("at", "event.at"))
        .where(F.col("days_after") <= within_days)
    )
    return skew_join(
        death_events,
        recent_discharges,
        ["agent", "at"],
        hot=hot_keys(death_events, "agent", "at"),
    ).select("cert_id", "event.stay_id", "event.discharge_lpu", "days_after")


def approx_distinct_patients(
    spark: SparkSession, source: str, *, catalogue: Catalogue | None = None
) -> DataFrame:
    """Count stays and estimate distinct patients per diagnosis group, by month, year and overall.

    Builds one HyperLogLog sketch per group and month, then merges those sketches for the yearly
    and overall estimates.
    """
    extract = Extract(spark, source)
    admissions = extract.hosp_history.where("date_in IS NOT NULL")
    admissions_with_groups = DiagnosisGroups(extract, catalogue).of_codes(admissions)
    monthly_sketches = (
        with_agent(admissions_with_groups, extract.medcard)
        .groupBy("report_id", F.trunc(F.to_date("date_in"), "month").alias("month"))
        .agg(
            F.count("*").alias("stays"),
            F.hll_sketch_agg("agent", SKETCH_BITS).alias("persons"),
        )
    )
    time_spans = F.array(
        F.date_format("month", "yyyy-MM"), F.date_format("month", "yyyy"), F.lit("all")
    )
    return (
        monthly_sketches.withColumn("time_span", F.explode(time_spans))
        .groupBy("report_id", "time_span")
        .agg(
            F.sum("stays").alias("stays"),
            F.hll_sketch_estimate(F.hll_union_agg("persons")).alias("patients"),
        )
    )
