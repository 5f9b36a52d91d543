"""Batch processing of the report run requests entered by operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalsheets.operators.frames import union_by_name
from vitalsheets.operators.joins import skew_join
from vitalsheets.periods import INPUT_DATE_PATTERN
from vitalsheets.plans.deaths import deaths, with_populations
from vitalsheets.sources.extract import Extract

YES = "y"

# Maps each standard population to the flag column that requests it.
_REQUEST_FLAG_COLUMNS = {
    "hospital": "want_hospital",
    "men": "want_working_age",
    "women": "want_working_age",
}


def request_periods(spark: SparkSession, source: str) -> DataFrame:
    """Validate the input dates of every run request and resolve its reporting period.

    Each bound's state is 'default' if the input is null, 'ignored' if it does not start with the
    date pattern, 'invalid' if it does but cannot be parsed, and 'given' otherwise.
    """
    period_days = F.datediff("period_finish", "period_start") + 1
    return with_periods(Extract(spark, source).report_request).select(
        "request_id",
        "period_start",
        "period_finish",
        "start_state",
        "finish_state",
        F.when(period_days < 0, 0).otherwise(period_days).alias("period_days"),
    )


def request_population_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the deaths that each valid run request covers, per requested population.

    To avoid a range join between requests and certificates, deaths are counted per day. A period's
    count is the running total at its finish minus the running total on the day before its start.
    """
    extract = Extract(spark, source)
    requested_populations = F.array(
        *(
            F.when(F.col(flag_col) == YES, name)
            for name, flag_col in _REQUEST_FLAG_COLUMNS.items()
        )
    )
    signed_bounds = F.array(
        F.struct(F.col("period_finish").alias("day"), F.lit(1).alias("sign")),
        F.struct(F.date_sub("period_start", 1).alias("day"), F.lit(-1).alias("sign")),
    )
    bounds_df = (
        with_periods(extract.report_request)
        .withColumn("population", F.explode(requested_populations))
        .dropna(subset=["population", "period_start", "period_finish"])
        .select("request_id", "population", F.inline(signed_bounds))
    )

    dated_deaths_df = deaths(extract.cert).where("date_death IS NOT NULL")
    population_deaths_df = with_populations(
        dated_deaths_df, extract.death_content
    ).select("population", F.to_date("date_death").alias("day"), "cert_id")
    # Window partitions stay small: one row per calendar day.
    running_total = F.sum(F.count("cert_id")).over(
        Window.partitionBy("population").orderBy("day")
    )
    running_totals_df = (
        union_by_name([population_deaths_df, bounds_df.select("population", "day")])
        .groupBy("population", "day")
        .agg(running_total.alias("so_far"))
    )
    return (
        skew_join(bounds_df, running_totals_df, ["population", "day"])
        .groupBy("request_id", "population")
        .agg(F.expr("greatest(sum(sign * so_far), 0)").alias("certificates"))
    )


def with_periods(requests_df: DataFrame) -> DataFrame:
    """Add each request's period bounds and their states, following ``Period.from_texts``."""
    defaults = {
        "start": F.trunc(F.to_date("requested_at"), "year"),
        "finish": F.date_sub(F.trunc(F.to_date("requested_at"), "month"), 1),
    }
    columns = {}
    for bound, default in defaults.items():
        columns[f"period_{bound}"], columns[f"{bound}_state"] = _resolve_period_bound(
            F.col(f"{bound}_text"), default
        )
    return requests_df.withColumns(columns)


def _resolve_period_bound(text: Column, default: Column) -> tuple[Column, Column]:
    """Return the resolved date and validation state of one period bound."""
    has_date_prefix = text.rlike(INPUT_DATE_PATTERN)
    parsed_date = F.when(
        text.rlike(INPUT_DATE_PATTERN + r"\z"),
        F.try_to_date(F.translate(text, "-", "."), "dd.MM.yyyy"),
    )
    state = (
        F.when(text.isNull(), "default")
        .when(~has_date_prefix, "ignored")
        .when(parsed_date.isNull(), "invalid")
        .otherwise("given")
    )
    return F.when(has_date_prefix, parsed_date).otherwise(default), state
