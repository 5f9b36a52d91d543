"""Referential integrity and reconciliation checks across the source tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalsheets.operators.frames import create_constant_table, union_by_name
from vitalsheets.plans.deaths import deaths, with_in_hospital
from vitalsheets.plans.hospitals import fatal_stays, with_agent
from vitalsheets.sources.extract import Extract

# Maps each foreign key column to the table it references.
FOREIGN_KEYS = {
    "death_cause.pid": "cert",
    "death_content.pid": "cert",
    "cert.prev_id": "cert",
    "cert.lpu": "facility",
    "hosp_history.lpu": "facility",
    "facility.parent_id": "facility",
    "hosp_history.patient": "medcard",
}


def orphan_references(spark: SparkSession, source: str) -> DataFrame:
    """Count null and orphaned references for each foreign key.

    Rows are pre-aggregated by key value before the join, so each distinct value is looked up once.
    """
    extract = Extract(spark, source)
    foreign_keys_df = union_by_name(
        _select_foreign_key_values(extract, foreign_key).withColumn(
            "target", F.lit(FOREIGN_KEYS[foreign_key])
        )
        for foreign_key in FOREIGN_KEYS
    )
    primary_keys_df = union_by_name(
        getattr(extract, target).selectExpr(
            f"'{target}' AS target", "id AS value", "true AS found"
        )
        for target in sorted(set(FOREIGN_KEYS.values()))
    )
    is_null = F.col("value").isNull()
    is_orphan = ~is_null & F.col("found").isNull()
    metrics_df = (
        foreign_keys_df.groupBy("link", "target", "value")
        .count()
        .join(primary_keys_df, ["value", "target"], "left")
        .groupBy("link")
        .agg(
            F.sum("count").alias("total_rows"),
            F.sum(F.when(is_null, F.col("count"))).alias("null_rows"),
            F.sum(F.when(is_orphan, F.col("count"))).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_values"),
        )
    )
    key_names_df = create_constant_table(
        spark, [(foreign_key,) for foreign_key in FOREIGN_KEYS], "link string"
    )
    return key_names_df.join(metrics_df, "link", "left").fillna(0)


def outcome_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile each person's in-hospital death certificates with their fatal hospital stays.

    To avoid joining them, the two sources are unioned and counted by person, day and facility, then
    by person and day, then by person. A level matches if any of its groups has rows from both.
    """
    extract = Extract(spark, source)
    certificates_df = with_in_hospital(
        deaths(extract.cert), extract.death_content
    ).selectExpr(
        "agent",
        "date(date_death) AS day",
        "lpu",
        "1 AS certificates",
        "int(in_hospital) AS hospital_certificates",
    )
    fatal_stays_df = with_agent(
        fatal_stays(extract.hosp_history), extract.medcard
    ).selectExpr("agent", "date(date_out) AS day", "lpu", "1 AS fatal_stays")
    count_cols = ["certificates", "hospital_certificates", "fatal_stays"]
    sum_exprs = [F.sum(name).alias(name) for name in count_cols]
    in_both_sources = F.expr(
        "hospital_certificates > 0 AND fatal_stays > 0 AND day IS NOT NULL"
    )
    return (
        union_by_name([certificates_df.where("agent IS NOT NULL"), fatal_stays_df])
        .fillna(0, count_cols)
        .groupBy("agent", "day", "lpu")
        .agg(*sum_exprs)
        .groupBy("agent", "day")
        .agg(
            *sum_exprs,
            F.bool_or(in_both_sources & F.col("lpu").isNotNull()).alias("same_lpu"),
        )
        .groupBy("agent")
        .agg(
            *sum_exprs,
            F.bool_or("same_lpu").alias("same_lpu"),
            F.bool_or(in_both_sources).alias("same_day"),
        )
        .where("hospital_certificates > 0 OR fatal_stays > 0")
        .select(
            "agent",
            "hospital_certificates",
            "fatal_stays",
            _reconciliation_status().alias("verdict"),
        )
    )


def _select_foreign_key_values(extract: Extract, foreign_key: str) -> DataFrame:
    table, column = foreign_key.split(".")
    return getattr(extract, table).select(
        F.lit(foreign_key).alias("link"), F.col(column).alias("value")
    )


def _reconciliation_status() -> Column:
    return (
        F.when(F.col("fatal_stays") == 0, "no_stay")
        .when(F.col("certificates") == 0, "no_certificate")
        .when(F.col("hospital_certificates") == 0, "other_place")
        .when(F.col("same_lpu"), "agree")
        .when(F.col("same_day"), "other_facility")
        .otherwise("other_day")
    )
