"""Detect excess deaths against a seasonal baseline using Serfling regression."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalsheets.operators.frames import create_constant_table
from vitalsheets.periods import Period
from vitalsheets.plans.catalogues import Catalogue
from vitalsheets.plans.deaths import deaths
from vitalsheets.plans.groups import DiagnosisGroups
from vitalsheets.sources.extract import Extract

WEEKS_PER_YEAR = 52.18
ALERT_DEVIATIONS = 2

# The baseline has an intercept, a linear trend, and annual sine and cosine terms.
_NUM_TERMS = 4


def weekly_excess_deaths(
    spark: SparkSession,
    source: str,
    *,
    run_day: date,
    catalogue: Catalogue | None = None,
    first_day: date | None = None,
    training_weeks: int = 104,
    watched_weeks: int = 48,
) -> DataFrame:
    """Fit a weekly baseline per diagnosis group and flag later weeks above its upper limit.

    All groups are fitted by least squares on the same weeks. Each coefficient is therefore a
    weighted sum of weekly counts with the same weights for every group, so one aggregation fits
    them all. Weeks start at ``first_day``, which defaults to the Monday of ISO week 1 of the year
    in which ``Period.recent_days(run_day)`` starts.
    """
    if training_weeks <= _NUM_TERMS:
        raise ValueError(f"a baseline needs more than {_NUM_TERMS} weeks")
    extract = Extract(spark, source)
    first_day = first_day or date.fromisocalendar(
        Period.recent_days(run_day).start.year, 1, 1
    )
    total_weeks = training_weeks + watched_weeks
    period = Period(first_day, first_day + timedelta(weeks=total_weeks, days=-1))
    week = (F.datediff("date_death", F.lit(first_day)) / 7).cast("int").alias("week")
    weekly_counts = (
        DiagnosisGroups(extract, catalogue)
        .of_certificates(deaths(extract.cert, period))
        .groupBy("report_id", week)
        .count()
        .groupBy("report_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("week", "count"))).alias(
                "counts"
            )
        )
        .where(F.array_min(F.map_keys("counts")) < training_weeks)
        .withColumn("week", F.explode(F.sequence(F.lit(0), F.lit(total_weeks - 1))))
        .selectExpr(
            "report_id", "week", "coalesce(try_element_at(counts, week), 0) AS observed"
        )
        .join(_build_design_matrix(spark, training_weeks, total_weeks), "week")
    )

    group_window = Window.partitionBy("report_id")
    observed = F.col("observed")
    is_training = F.col("week") < training_weeks
    expected = sum(
        F.sum(observed * F.col("weights")[term]).over(group_window)
        * F.col("terms")[term]
        for term in range(_NUM_TERMS)
    )
    sum_squared_errors = F.sum(
        F.when(is_training, (observed - F.col("expected")) ** 2)
    ).over(group_window)
    residual_stddev = F.sqrt(sum_squared_errors / (training_weeks - _NUM_TERMS))
    return (
        weekly_counts.withColumn("expected", expected)
        .withColumn(
            "upper_limit", F.col("expected") + ALERT_DEVIATIONS * residual_stddev
        )
        .where(~is_training)
        .select(
            "report_id",
            F.date_add(F.lit(first_day), F.col("week") * 7).alias("week_start"),
            "observed",
            "expected",
            "upper_limit",
            (observed > F.col("upper_limit")).alias("alert"),
        )
    )


def _build_design_matrix(
    spark: SparkSession, training_weeks: int, total_weeks: int
) -> DataFrame:
    """Return each week's regression ``terms`` and the least-squares ``weights`` of its count."""
    week = np.arange(total_weeks)
    angle = 2 * np.pi * week / WEEKS_PER_YEAR
    terms = np.column_stack([np.ones(total_weeks), week, np.sin(angle), np.cos(angle)])
    weights = np.zeros_like(terms)
    weights[:training_weeks] = np.linalg.pinv(terms[:training_weeks]).T
    rows = zip(week.tolist(), terms.tolist(), weights.tolist(), strict=True)
    return create_constant_table(
        spark, rows, "week int, terms array<double>, weights array<double>"
    )
