"""Longitudinal patient indicators: episodes of care and survival after admission."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalsheets.codes import STAY_DIED, STAY_TRANSFERRED
from vitalsheets.functions.logic import null_as_false
from vitalsheets.periods import Period
from vitalsheets.plans.catalogues import Catalogue
from vitalsheets.plans.deaths import deaths
from vitalsheets.plans.groups import DiagnosisGroups
from vitalsheets.plans.hospitals import with_agent
from vitalsheets.sources.extract import Extract


def hospital_episodes(
    spark: SparkSession, source: str, *, transfer_hours: int = 24
) -> DataFrame:
    """Merge each person's overlapping stays and transfers into numbered episodes of care.

    A stay that ends in a transfer is also merged with any that begins within ``transfer_hours``.
    To mitigate skew, stays are merged by admission time, then by day, and finally by person, so
    a person with many stays is pre-aggregated across tasks before the final merge in a single task.
    """
    extract = Extract(spark, source)
    outcome = F.col("hosp_result")
    grace_hours = F.when(outcome == STAY_TRANSFERRED, transfer_hours).otherwise(0)
    admissions_df = (
        with_agent(extract.hosp_history.where("date_in <= date_out"), extract.medcard)
        .groupBy("agent", F.col("date_in").alias("started_at"))
        .agg(
            F.max(F.col("date_out") + F.make_dt_interval(hours=grace_hours)).alias(
                "reach"
            ),
            F.min(F.struct("date_in", "id", "lpu", "mkb")).alias("first"),
            F.max(F.struct("date_out", "id", "lpu")).alias("last"),
            F.count("*").alias("stays"),
            F.collect_set("lpu").alias("hospitals"),
            F.bool_or(outcome.eqNullSafe(STAY_DIED)).alias("fatal"),
        )
    )
    daily_episodes_df = _merge_overlapping_intervals(
        admissions_df.withColumn("day", F.to_date("started_at")), "agent", "day"
    )
    return _merge_overlapping_intervals(daily_episodes_df, "agent").selectExpr(
        "agent",
        "int(episode_no) AS episode_no",
        "started_at",
        "last.date_out AS ended_at",
        "first.lpu AS first_lpu",
        "first.mkb AS first_mkb",
        "last.lpu AS last_lpu",
        "stays",
        "size(hospitals) AS hospitals",
        "fatal",
    )


def survival_after_admission(
    spark: SparkSession,
    source: str,
    *,
    run_day: date,
    period: Period | None = None,
    catalogue: Catalogue | None = None,
) -> DataFrame:
    """Compute Kaplan-Meier survival per diagnosis group, in days since first admission for it.

    Only admissions within the period are included; it defaults to the recent years. Deaths count
    regardless of place. Patients alive at the end of the period are right-censored on that date,
    and those with a death date before admission are excluded.
    """
    extract = Extract(spark, source)
    period = period or Period.recent_days(run_day)
    stays_df = with_agent(
        extract.hosp_history.where(period.contains("date_in")), extract.medcard
    )
    first_admissions_df = (
        DiagnosisGroups(extract, catalogue)
        .of_codes(stays_df)
        .groupBy("agent", "report_id")
        .agg(F.min(F.to_date("date_in")).alias("entry_day"))
    )
    death_dates_df = (
        deaths(extract.cert)
        .groupBy("agent")
        .agg(F.min(F.to_date("date_death")).alias("death_day"))
    )
    period_end = F.lit(period.finish)
    death_observed = null_as_false(F.col("death_day") <= period_end)
    daily_counts_df = (
        first_admissions_df.join(death_dates_df, "agent", "left")
        .withColumn("day_no", F.datediff(F.least("death_day", period_end), "entry_day"))
        .where("day_no >= 0")
        .groupBy("report_id", "day_no")
        .agg(
            F.count_if(death_observed).alias("deaths"),
            F.count_if(~death_observed).alias("censored"),
        )
    )
    # Each window partition holds at most one row per day of the period.
    group_window = Window.partitionBy("report_id")
    at_risk = F.sum(F.col("deaths") + F.col("censored")).over(
        group_window.orderBy(F.desc("day_no"))
    )
    survival = F.product(1 - F.col("deaths") / F.col("at_risk")).over(
        group_window.orderBy("day_no")
    )
    return daily_counts_df.withColumn("at_risk", at_risk).select(
        "report_id",
        "day_no",
        "at_risk",
        "deaths",
        "censored",
        survival.alias("survival"),
    )


def _merge_overlapping_intervals(
    intervals_df: DataFrame, *partition_cols: str
) -> DataFrame:
    """Merge overlapping or touching intervals within each partition (gaps and islands)."""
    window = Window.partitionBy(*partition_cols).orderBy("started_at")
    max_previous_end = F.max("reach").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals_df.withColumn(
            "opens", ~null_as_false(max_previous_end >= F.col("started_at"))
        )
        .withColumn("episode_no", F.count_if("opens").over(window))
        .groupBy(*partition_cols, "episode_no")
        .agg(
            *(F.min(name).alias(name) for name in ("started_at", "first")),
            *(F.max(name).alias(name) for name in ("reach", "last", "fatal")),
            F.sum("stays").alias("stays"),
            F.array_distinct(F.flatten(F.collect_set("hospitals"))).alias("hospitals"),
        )
    )
