"""Reporting delay between a death and its entry into the system."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalsheets.functions.dates import months_apart
from vitalsheets.periods import Period
from vitalsheets.plans.deaths import deaths
from vitalsheets.sources.extract import Extract


def reporting_delay_triangle(
    spark: SparkSession, source: str, *, run_day: date, period: Period | None = None
) -> DataFrame:
    """Compute reporting completeness by month of death and lag in months, up to the run month."""
    lag = F.greatest(months_apart("date_death", "entered_at"), F.lit(0))
    monthly_counts = (
        deaths(Extract(spark, source).cert, period or Period.recent_months(run_day))
        .groupBy(
            F.trunc(F.to_date("date_death"), "month").alias("month_start"),
            lag.alias("lag"),
        )
        .count()
        # From here on there is one row per month and lag, regardless of the number of deaths.
        .groupBy("month_start")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("lag", "count"))).alias(
                "count_by_lag"
            ),
            F.sum("count").alias("total"),
        )
    )
    lags = F.sequence(F.lit(0), months_apart("month_start", F.lit(run_day)))
    cumulative_window = Window.partitionBy("month_start").orderBy("lag_months")
    return (
        monthly_counts.withColumn("lag_months", F.explode(lags))
        .withColumn(
            "entered", F.expr("coalesce(try_element_at(count_by_lag, lag_months), 0)")
        )
        .withColumn("entered_so_far", F.sum("entered").over(cumulative_window))
        .withColumn("completeness", F.col("entered_so_far") / F.col("total"))
        .drop("count_by_lag", "total")
    )
