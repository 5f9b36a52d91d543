"""Mortality indicators by diagnosis group. The catalogue defaults to the ``report_rule`` table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalsheets.codes import FEMALE, MALE
from vitalsheets.periods import Period
from vitalsheets.plans.catalogues import Catalogue
from vitalsheets.plans.deaths import deaths, filter_hospital_deaths, with_in_hospital
from vitalsheets.plans.groups import DiagnosisGroups
from vitalsheets.plans.populations import WORKING_AGE, is_working_age
from vitalsheets.sources.extract import Extract

# Accuracy of percentile_approx: the relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# Reference query with the sorted ages per group and sex, used to test the percentiles.
SORTED_AGES_SQL = """
SELECT report_id, sex, list_sort(list(death_day - birth_day))
FROM deaths JOIN members USING (id) WHERE sex IN (0, 1) AND birth_day <= death_day GROUP BY ALL
"""


def monthly_group_deaths(
    spark: SparkSession,
    source: str,
    *,
    catalogue: Catalogue | None = None,
    run_day: date,
    period: Period | None = None,
) -> DataFrame:
    """Count hospital deaths per group and month, comparing year-to-date totals year over year.

    Months without deaths are zero-filled. The period defaults to the recent completed months.
    """
    extract = Extract(spark, source)
    period = period or Period.recent_months(run_day)
    groups = DiagnosisGroups(extract, catalogue)
    hospital_deaths_df = filter_hospital_deaths(
        deaths(extract.cert, period), extract.death_content
    )
    counts_df = (
        groups.of_certificates(hospital_deaths_df)
        .groupBy(
            "report_id", F.trunc(F.to_date("date_death"), "month").alias("month_start")
        )
        .agg(F.count("*").alias("deaths"))
    )
    calendar_df = groups.names().withColumn(
        "month_start", F.explode(period.month_starts())
    )
    ytd_window = Window.partitionBy("report_id", F.year("month_start")).orderBy(
        "month_start"
    )
    group_window = Window.partitionBy("report_id").orderBy("month_start")
    return (
        calendar_df.join(counts_df, ["report_id", "month_start"], "left")
        .fillna({"deaths": 0})
        .withColumn("year_to_date", F.sum("deaths").over(ytd_window))
        .withColumn(
            "previous_year_to_date", F.lag("year_to_date", 12).over(group_window)
        )
        .withColumn("ratio", F.try_divide("year_to_date", "previous_year_to_date"))
    )


def facility_place_summary(
    spark: SparkSession,
    source: str,
    *,
    catalogue: Catalogue | None = None,
    run_day: date,
    period: Period | None = None,
) -> DataFrame:
    """Summarise a period's deaths by group, issuing facility and place of death, with subtotals."""
    extract = Extract(spark, source)
    deaths_df = deaths(extract.cert, period or Period.default(run_day))
    deaths_df = with_in_hospital(deaths_df, extract.death_content)
    # The order must match Spark's grouping_id, which sets a bit for each rolled-up column.
    grouping_sets = {
        "facility_place": ["report_id", "lpu", "in_hospital"],
        "facility": ["report_id", "lpu"],
        "place": ["report_id", "in_hospital"],
        "total": ["report_id"],
    }
    metrics = {
        "certificates": F.count("*"),
        "persons": F.count_distinct("agent"),
        "mean_age": F.avg("full_years"),
    }
    return (
        DiagnosisGroups(extract, catalogue)
        .of_certificates(deaths_df)
        .groupingSets(list(grouping_sets.values()), *grouping_sets["facility_place"])
        .agg(
            F.lit(list(grouping_sets))[F.grouping_id().cast("int")].alias("breakdown"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .select("report_id", "breakdown", "lpu", "in_hospital", *metrics)
    )


def working_years_lost(
    spark: SparkSession, source: str, *, catalogue: Catalogue | None = None
) -> DataFrame:
    """Compute years of working life lost per group, year and sex, and their all-cause share."""
    extract = Extract(spark, source)
    pension_age = F.coalesce(
        *(
            F.when(F.col("sex") == population.sex, population.ages.stop)
            for population in WORKING_AGE
        )
    )
    years_lost_df = (
        deaths(extract.cert)
        .where(is_working_age())
        .withColumns(
            {"death_year": F.year("date_death"), "lost": pension_age - F.col("age")}
        )
    )
    strata_cols = ["death_year", "sex"]
    totals_df = years_lost_df.groupBy(*strata_cols).agg(F.sum("lost").alias("all_lost"))
    return (
        DiagnosisGroups(extract, catalogue)
        .of_certificates(years_lost_df)
        .groupBy("report_id", *strata_cols)
        .agg(F.count("*").alias("deaths"), F.sum("lost").alias("years_lost"))
        .join(totals_df, strata_cols)
        .withColumn("loss_share", F.col("years_lost") / F.col("all_lost"))
        .select("report_id", *strata_cols, "deaths", "years_lost", "loss_share")
    )


def approx_age_quantiles(
    spark: SparkSession,
    source: str,
    *,
    catalogue: Catalogue | None = None,
    percents: Sequence[int] = (10, 25, 50, 75, 90),
) -> DataFrame:
    """Estimate percentiles of age at death in days, per group and sex, using mergeable sketches."""
    extract = Extract(spark, source)
    ages_df = (
        deaths(extract.cert)
        .withColumn("days", F.datediff("date_death", "birthdate"))
        .where(F.col("sex").isin(FEMALE, MALE) & (F.col("days") >= 0))
    )
    probabilities = [percent / 100 for percent in percents]
    return (
        DiagnosisGroups(extract, catalogue)
        .of_certificates(ages_df)
        .groupBy("report_id", "sex")
        .agg(
            F.count("*").alias("deaths"),
            F.lit(list(percents)).alias("pct"),
            F.percentile_approx("days", probabilities, QUANTILE_ACCURACY).alias(
                "age_days"
            ),
        )
        .select("report_id", "sex", "deaths", F.inline(F.arrays_zip("pct", "age_days")))
        .select("report_id", "sex", "pct", "deaths", "age_days")
    )
