"""Diagnostics for join fan-out and missing clinics in line lists."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalsheets.functions.logic import null_as_false
from vitalsheets.plans.deaths import deaths, places
from vitalsheets.plans.hospitals import get_facility_names, get_outcome_facilities
from vitalsheets.plans.persons import (
    DeceasedLookup,
    begun_before_death,
    clinic_spans,
    registration_spans,
)
from vitalsheets.sources.extract import Extract


def line_list_fanout(spark: SparkSession, source: str, *, run_day: date) -> DataFrame:
    """Find deaths that produce multiple line list rows, with the fan-out factor of each lookup.

    Each factor is counted separately, so the fanned-out rows are never materialised.
    """
    extract = Extract(spark, source)
    deaths_df = deaths(extract.cert).select("cert_id", "agent", "date_death")
    distinct_places_df = places(extract.death_content).distinct()
    place_counts_df = distinct_places_df.groupBy("cert_id").agg(
        F.count("*").alias("places")
    )
    outcome_counts_df = (
        get_outcome_facilities(
            extract.hosp_history, extract.medcard, get_facility_names(extract.facility)
        )
        .groupBy("agent")
        .agg(F.count("*").alias("outcomes"))
    )
    lookup = DeceasedLookup(deaths_df)
    # Start times before the date of death match every death on that date, so group them together.
    previous_day = F.date_sub("day", 1).cast("timestamp_ntz")
    clinic_counts_df = (
        lookup.clinics(clinic_spans(extract.registration, run_day))
        .groupBy("agent", "day", F.greatest("since", previous_day).alias("since"))
        .count()
    )
    counts_df = (
        lookup.attach(
            lookup.attach(deaths_df, outcome_counts_df),
            clinic_counts_df,
            begun_before_death(),
        )
        .groupBy("cert_id")
        .agg(
            F.sum("count").alias("clinics"),
            F.max("outcomes").alias("outcome_facilities"),
        )
        .join(place_counts_df, "cert_id", "left")
    )
    factor_cols = ("places", "clinics", "outcome_facilities")
    return (
        counts_df.selectExpr(
            "cert_id", *(f"int(coalesce({name}, 1)) AS {name}" for name in factor_cols)
        )
        .withColumn(
            "list_rows", F.expr("bigint(places) * clinics * outcome_facilities")
        )
        .where("list_rows > 1")
    )


def missing_clinic_reasons(
    spark: SparkSession, source: str, *, run_day: date
) -> DataFrame:
    """For each death without a serving clinic, return the first check that no registration passes.

    A check passes if and only if the earliest start among the registrations meeting its other
    conditions is before the time of death, so only the earliest start times are looked up.
    """
    extract = Extract(spark, source)
    deaths_df = deaths(extract.cert).where("date_death IS NOT NULL")
    spans_df = registration_spans(extract.registration, run_day)
    per_person_df = spans_df.groupBy("agent").agg(
        F.count("*").alias("registrations"),
        F.bool_or("serving").alias("serving"),
        F.min(F.when(F.col("serving"), F.col("since"))).alias("serving_since"),
    )
    start_time_cols = {
        "lasting_since": F.col("since"),
        "current_since": F.expr("if(NOT ending_later, since, NULL)"),
        "named_since": F.expr(
            "if(NOT ending_later AND clinic IS NOT NULL, since, NULL)"
        ),
    }
    serving_df = spans_df.where("serving AND since IS NOT NULL").withColumns(
        start_time_cols
    )
    lookup = DeceasedLookup(deaths_df)
    per_day_df = lookup.covering(serving_df, dict.fromkeys(start_time_cols, F.min))

    pass_conditions = {
        "no_registration": "registrations > 0",
        "other_purpose": "serving",
        "not_begun": "serving_since < date_death",
        "ended_before": "lasting_since < date_death",
        "ends_in_future": "current_since < date_death",
        "unnamed": "named_since < date_death",
    }
    reason = F.coalesce(
        *(
            F.when(~null_as_false(F.expr(condition)), name)
            for name, condition in pass_conditions.items()
        )
    )
    return (
        lookup.attach(lookup.attach(deaths_df, per_person_df), per_day_df)
        .select("cert_id", reason.alias("reason"))
        .where("reason IS NOT NULL")
    )
