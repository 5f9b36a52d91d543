"""Addresses as of the date of death, and full address history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalsheets.operators.spans import aggregate_covering_spans
from vitalsheets.plans.deaths import certificates
from vitalsheets.plans.persons import (
    address_spans,
    addresses_at_death,
    with_person_lookups,
)
from vitalsheets.sinks.versions import VersionedFolder
from vitalsheets.sources.extract import Extract
from vitalsheets.workspace import resolve_output_folder

# Sentinel for an unbounded start, in days since the Unix epoch. Earlier than any valid date.
_DISTANT_PAST = -1_000_000


def address_at_death(spark: SparkSession, source: str) -> DataFrame:
    """Return the registered and actual address for each certificate as of the date of death."""
    extract = Extract(spark, source)
    enriched_df = with_person_lookups(
        certificates(extract.cert), addresses_at_death(extract.address)
    )
    return enriched_df.select("cert_id", "address_registered", "address_actual")


def address_timeline(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Write and return each person's address history as numbered, non-overlapping intervals."""
    timeline_df = address_spells(Extract(spark, source).address)
    folder = VersionedFolder(
        spark, resolve_output_folder(spark, output, "address-timeline")
    )
    with folder.new_version() as version:
        return version.write("address_timeline", timeline_df)


def address_spells(address: DataFrame) -> DataFrame:
    """Merge consecutive days with the same address into intervals, per person and address kind.

    An address can change only on a row's start date or the day after its end date. These boundary
    dates use the same point-in-time lookup as dates of death, so each window partition holds at
    most one row per calendar day.
    """
    partition_keys = ["agent", "kind"]
    sentinel_date = F.date_from_unix_date(F.lit(_DISTANT_PAST))
    spans_df = address_spans(address)
    boundary_dates = F.array(
        F.coalesce("first_day", sentinel_date), F.date_add("last_day", 1)
    )
    boundaries_df = spans_df.select(
        *partition_keys, F.explode(boundary_dates).alias("day")
    )
    latest_addresses_df = aggregate_covering_spans(
        boundaries_df, spans_df, partition_keys, {"candidate": F.max}, every_day=True
    )

    history_window = Window.partitionBy(*partition_keys).orderBy("day")
    address_text = F.col("candidate.text")
    changes_df = latest_addresses_df.withColumn(
        "unchanged", address_text.eqNullSafe(F.lag(address_text).over(history_window))
    )
    return (
        changes_df.where("NOT unchanged")
        .withColumn("valid_to", F.date_sub(F.lead("day").over(history_window), 1))
        .where(address_text.isNotNull())
        .select(
            *partition_keys,
            F.row_number().over(history_window).alias("spell_no"),
            F.nullif("day", sentinel_date).alias("valid_from"),
            "valid_to",
            address_text.alias("address_text"),
        )
    )
