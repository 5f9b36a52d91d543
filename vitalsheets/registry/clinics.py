"""Each person's serving clinics as of the time of death."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalsheets.operators.frames import union_by_name
from vitalsheets.plans.deaths import certificates
from vitalsheets.plans.persons import (
    DeceasedLookup,
    PersonLookup,
    clinic_spans,
    serving_clinics,
    with_person_lookups,
)
from vitalsheets.sources.extract import Extract


def clinic_at_death(spark: SparkSession, source: str, *, run_day: date) -> DataFrame:
    """Return each certificate's serving clinics, with the registration count for each clinic.

    A certificate with no serving clinic gets one row with a null clinic and a count of zero.
    """
    extract = Extract(spark, source)
    certificates_df = certificates(extract.cert).select(
        "cert_id", "agent", "date_death"
    )
    count_lookup = PersonLookup(
        clinic_spans(extract.registration, run_day), _count_from_arrays, _count_by_joins
    )
    return with_person_lookups(certificates_df, count_lookup).select(
        "cert_id",
        "clinic",
        F.coalesce("registrations", F.lit(0)).alias("registrations"),
    )


def _count_from_arrays(rows: DataFrame, spans: str) -> DataFrame:
    return (
        rows.withColumn("serving", serving_clinics(spans))
        .withColumn("clinic", F.explode_outer(F.array_distinct("serving")))
        .withColumn(
            "registrations",
            F.expr("bigint(array_size(filter(serving, c -> c <=> clinic)))"),
        )
        .drop("serving")
    )


def _count_by_joins(
    rows: DataFrame, spans: DataFrame, persons: DeceasedLookup
) -> DataFrame:
    """Count registrations by person, time of death and clinic.

    Count those that cover the date of death, then subtract those that started on that date at or
    after the time of death.
    """
    countable_spans_df = spans.withColumn("covering", F.lit(1))
    daily_counts_df = persons.covering(
        countable_spans_df, {"covering": F.sum}, by=["clinic"]
    )
    death_times_df = rows.selectExpr(
        "agent", "date_death AS at", "date(date_death) AS day"
    ).distinct()
    start_counts_df = (
        spans.where("last_day IS NULL OR last_day >= first_day")
        .groupBy(
            "agent",
            "clinic",
            F.col("first_day").alias("day"),
            F.col("since").alias("at"),
        )
        .agg(F.count("*").alias("begun"))
    )
    # Each window partition covers one day and holds at most two rows per timestamp.
    rest_of_day_window = Window.partitionBy("agent", "clinic", "day").orderBy(
        F.desc("at")
    )
    late_start_count = F.coalesce(F.sum("begun").over(rest_of_day_window), F.lit(0))
    counts_df = (
        union_by_name(
            [death_times_df.join(daily_counts_df, ["agent", "day"]), start_counts_df]
        )
        .withColumn("registrations", F.col("covering") - late_start_count)
        .where("registrations > 0")
        .selectExpr("agent", "at AS date_death", "clinic", "registrations")
    )
    return persons.attach(rows, counts_df)
