"""Facility lookups and hospital stay transformations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalsheets.codes import STAY_DIED
from vitalsheets.operators.joins import broadcast_if_small, hot_keys, skew_join


def get_facility_names(facility: DataFrame) -> DataFrame:
    """Return a lookup table of ``facility`` names with ``lpu`` as the join key."""
    return broadcast_if_small(facility.selectExpr("id AS lpu", "fullname AS facility"))


def with_agent(stays_df: DataFrame, medcard: DataFrame) -> DataFrame:
    """Add the person id (``agent``) from each stay's medical card, dropping stays without one."""
    cards_df = medcard.selectExpr("id AS patient", "agent").where("agent IS NOT NULL")
    return skew_join(stays_df, cards_df, ["patient"], hot=hot_keys(stays_df, "patient"))


def fatal_stays(hosp_history: DataFrame) -> DataFrame:
    """Return the hospital stays that ended in death."""
    return hosp_history.where(F.col("hosp_result") == STAY_DIED)


def get_outcome_facilities(
    hosp_history: DataFrame, medcard: DataFrame, facility_names_df: DataFrame
) -> DataFrame:
    """Pair each ``agent`` with the hospitals (``outcome_facility``) that recorded their death.

    Results are deduplicated to one row per person and facility name across all cards and stays.
    """
    stays_df = with_agent(fatal_stays(hosp_history).select("patient", "lpu"), medcard)
    return (
        stays_df.join(facility_names_df, "lpu", "left")
        .select("agent", F.col("facility").alias("outcome_facility"))
        .distinct()
    )
