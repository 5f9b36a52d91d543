"""Point-in-time lookups of a person's addresses and serving clinics at death."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalsheets.codes import ACTUAL_ADDRESS, REGISTERED_ADDRESS, SERVING_PURPOSES
from vitalsheets.operators.frames import union_by_name
from vitalsheets.operators.joins import MOST_SALTED_KEYS, hot_keys, skew_join
from vitalsheets.operators.spans import aggregate_covering_spans

# A registration still matches a death up to this many days after its end date.
GRACE_DAYS = 5

_ADDRESS_KINDS = {
    "address_registered": REGISTERED_ADDRESS,
    "address_actual": ACTUAL_ADDRESS,
}
_COVERS_DEATH = (
    "date(date_death) BETWEEN coalesce(span.first_day, date(date_death))"
    " AND coalesce(span.last_day, date(date_death))"
)


@dataclass(frozen=True)
class PersonLookup:
    """A lookup that enriches certificates from per-person ``records``, with two strategies.

    ``from_list`` enriches certificates that hold their person's records in the named array column.
    ``by_joins`` gives the same result using joins, and handles any number of records per person.
    Set ``few`` only if every person has few records; it skips skew detection on ``records``.
    """

    records: DataFrame
    from_list: Callable[[DataFrame, str], DataFrame]
    by_joins: Callable[[DataFrame, DataFrame, DeceasedLookup], DataFrame]
    few: bool = False


def with_person_lookups(df: DataFrame, *lookups: PersonLookup) -> DataFrame:
    """Apply person lookups to certificates with ``agent`` and ``date_death`` columns.

    Most records are collected into arrays and joined in a single shuffle by person. Only hot keys
    (persons with very many certificates or records) use the more expensive skew-aware joins.
    """
    skew_check_dfs = [df, *(lookup.records for lookup in lookups if not lookup.few)]
    hot_key_hashes = hot_keys(
        union_by_name(table.select("agent") for table in skew_check_dfs), "agent"
    )
    if not hot_key_hashes:
        return _lookup_from_arrays(df, lookups, F.lit(True))
    if len(hot_key_hashes) == MOST_SALTED_KEYS:
        # The hot key limit was reached, so there may be more than were returned.
        return _lookup_by_joins(df, lookups, F.lit(True))
    is_hot_key = F.xxhash64("agent").isin(*hot_key_hashes)
    return union_by_name(
        [
            _lookup_from_arrays(df, lookups, ~is_hot_key),
            _lookup_by_joins(df, lookups, is_hot_key),
        ]
    )


def addresses_at_death(address: DataFrame) -> PersonLookup:
    """Build a lookup for ``address_registered`` and ``address_actual`` as of the date of death."""

    def from_list(df: DataFrame, spans: str) -> DataFrame:
        address_exprs = (
            f"array_max(filter({spans}, span -> span.kind = {kind} AND {_COVERS_DEATH}).candidate)"
            f".text AS {name}"
            for name, kind in _ADDRESS_KINDS.items()
        )
        return df.selectExpr("*", *address_exprs)

    def by_joins(df: DataFrame, spans: DataFrame, persons: DeceasedLookup) -> DataFrame:
        candidate_exprs = (
            f"if(kind = {kind}, candidate, NULL) AS {n}"
            for n, kind in _ADDRESS_KINDS.items()
        )
        latest_addresses_df = persons.covering(
            spans.selectExpr("*", *candidate_exprs),
            dict.fromkeys(_ADDRESS_KINDS, F.max),
        )
        text_exprs = (f"{name}.text AS {name}" for name in _ADDRESS_KINDS)
        return persons.attach(
            df, latest_addresses_df.selectExpr("agent", "day", *text_exprs)
        )

    return PersonLookup(address_spans(address), from_list, by_joins)


def clinics_at_death(registration: DataFrame, run_day: date) -> PersonLookup:
    """Build a lookup giving one row per serving ``clinic`` at the time of death, null if none."""

    def from_list(df: DataFrame, spans: str) -> DataFrame:
        return df.withColumn(
            "clinic", F.explode_outer(F.array_distinct(serving_clinics(spans)))
        )

    def by_joins(df: DataFrame, spans: DataFrame, persons: DeceasedLookup) -> DataFrame:
        return persons.attach(df, persons.clinics(spans), begun_before_death()).drop(
            "since"
        )

    return PersonLookup(clinic_spans(registration, run_day), from_list, by_joins)


def serving_clinics(spans: str) -> Column:
    """Return the clinic of each span in a ``clinic_spans`` array that was active at death."""
    return F.expr(
        f"filter({spans}, span -> span.since < date_death AND {_COVERS_DEATH}).clinic"
    )


def _lookup_from_arrays(
    df: DataFrame, lookups: Sequence[PersonLookup], persons: Column
) -> DataFrame:
    lookups_by_col = {
        f"_records_{index}": lookup for index, lookup in enumerate(lookups)
    }
    records_df = union_by_name(
        lookup.records.select(
            "agent", F.struct(*lookup.records.drop("agent").columns).alias(name)
        )
        for name, lookup in lookups_by_col.items()
    )
    arrays_df = (
        records_df.where(persons)
        .groupBy("agent")
        .agg(*(F.collect_list(n).alias(n) for n in lookups_by_col))
    )
    df = df.where(persons).join(arrays_df, "agent", "left")
    for name, lookup in lookups_by_col.items():
        df = lookup.from_list(df, name).drop(name)
    return df


def _lookup_by_joins(
    df: DataFrame, lookups: Sequence[PersonLookup], persons: Column
) -> DataFrame:
    df = df.where(persons)
    deceased_lookup = DeceasedLookup(df)
    for lookup in lookups:
        df = lookup.by_joins(df, lookup.records.where(persons), deceased_lookup)
    return df


class DeceasedLookup:
    """Looks up person attributes for certificates without collecting each person's rows.

    Each lookup first aggregates by person and date of death, then joins the result to the
    certificates. This avoids a many-to-many join between certificates and raw records, either of
    which can have very many rows per person.
    """

    def __init__(self, certificates: DataFrame) -> None:
        self._deaths = certificates.selectExpr(
            "agent", "date(date_death) AS day", "date_death"
        )
        self._hot_keys = cache(partial(hot_keys, self._deaths))

    def covering(
        self,
        spans: DataFrame,
        aggregations: Mapping[str, Callable[[str], Column]],
        by: Sequence[str] = (),
    ) -> DataFrame:
        """Aggregate the spans that cover a date of death, grouped by ``agent`` and ``day``."""
        return aggregate_covering_spans(
            self._deaths, spans, ["agent"], aggregations, by
        )

    def clinics(self, spans: DataFrame) -> DataFrame:
        """Return each ``clinic`` active on a date of death and its earliest start, ``since``."""
        return self.covering(spans, {"since": F.min}, by=["clinic"])

    def attach(
        self, df: DataFrame, lookup_df: DataFrame, where: Column | None = None
    ) -> DataFrame:
        """Left join lookup results to certificate rows.

        The join keys are ``agent``, plus ``day`` or ``date_death`` if present in ``lookup_df``.
        """
        join_keys = [
            key for key in ("agent", "day", "date_death") if key in lookup_df.columns
        ]
        with_day_df = df.withColumn("day", F.to_date("date_death"))
        # A composite key can only be hot if its agent is, so one check usually covers all lookups.
        hot_key_hashes = self._hot_keys("agent") and self._hot_keys(*join_keys)
        return skew_join(
            with_day_df, lookup_df, join_keys, "left", where, hot_key_hashes
        ).drop("day")


def begun_before_death() -> Column:
    """Check whether a registration active on the date of death started before the time of death."""
    return F.col("since") < F.col("date_death")


def address_spans(address: DataFrame) -> DataFrame:
    """Return registered and actual addresses as date spans.

    If several rows are valid on a date, the maximum ``candidate`` takes precedence: the latest
    start date, with ties broken by the greatest text. Registered addresses use the short text and
    actual addresses use the full text.
    """
    is_registered = F.col("kind") == REGISTERED_ADDRESS
    address_text = F.when(is_registered, F.col("short_text")).otherwise(
        F.col("full_text")
    )
    return address.where(F.col("kind").isin(REGISTERED_ADDRESS, ACTUAL_ADDRESS)).select(
        "agent",
        "kind",
        F.col("begin_date").alias("first_day"),
        F.col("end_date").alias("last_day"),
        F.struct("begin_date", address_text.alias("text")).alias("candidate"),
    )


def is_serving() -> Column:
    """Check whether a registration assigns a person to their serving clinic."""
    return F.col("register_purpose_id").isin(*SERVING_PURPOSES)


def registration_spans(registration: DataFrame, run_day: date) -> DataFrame:
    """Return each registration with the span of death dates it can match.

    A registration matches if it is ``serving``, is not ``ending_later`` than the run date, and its
    start time (``since``) is before the time of death.
    """
    end_day = F.to_date("end_date")
    return registration.select(
        F.col("pid").alias("agent"),
        F.col("lpu_reg_name").alias("clinic"),
        F.col("begin_date").alias("since"),
        F.to_date("begin_date").alias("first_day"),
        F.date_add(end_day, GRACE_DAYS).alias("last_day"),
        is_serving().alias("serving"),
        (end_day.isNotNull() & (end_day > F.lit(run_day))).alias("ending_later"),
    )


def clinic_spans(registration: DataFrame, run_day: date) -> DataFrame:
    """Return the registration spans eligible for the serving clinic lookup."""
    spans_df = registration_spans(registration, run_day)
    eligible_df = spans_df.where("serving AND NOT ending_later AND since IS NOT NULL")
    return eligible_df.drop("serving", "ending_later")
