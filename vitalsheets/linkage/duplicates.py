"""Deterministic matching of deaths recorded under multiple person ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalsheets.functions.text import normalise_name
from vitalsheets.operators.frames import union_by_name
from vitalsheets.operators.graphs import connected_components
from vitalsheets.operators.joins import (
    hot_keys,
    skew_join,
    tiled_join,
    with_group_totals,
)
from vitalsheets.operators.spelling import find_similar_spellings
from vitalsheets.plans.deaths import certificates, deaths
from vitalsheets.sources.extract import Extract
from vitalsheets.workspace import materialize

_LIFE_DATE_COLUMNS = ("birth_day", "death_day")


def duplicate_person_pairs(spark: SparkSession, source: str) -> DataFrame:
    """Find pairs of certificates that probably record the same death under two person ids.

    A pair has the same birth date, death date and first name, and surnames at most two edits apart.
    Spellings are paired first, then person ids, and certificates last, so no step generates a
    certificate pair that is not in the result. Pairs for a common name are spread across tasks.
    """
    block_keys = [*_LIFE_DATE_COLUMNS, "firstname"]
    identities = _prepare_identities(deaths(Extract(spark, source).cert)).dropna(
        subset=["surname", "firstname"]
    )
    candidates = materialize(
        _filter_shared_across_persons(identities, block_keys).select(
            *block_keys, "surname", "agent", "cert_id"
        )
    )

    spellings = candidates.select(
        *block_keys, F.col("surname").alias("text")
    ).distinct()
    exact_matches = spellings.selectExpr(
        *block_keys, "text AS text_a", "text AS text_b", "0 AS edits"
    )
    pairs = find_similar_spellings(spellings, block_keys).unionByName(exact_matches)

    join_sides = {
        side: candidates.selectExpr(
            *block_keys,
            f"surname AS text_{side}",
            f"agent AS agent_{side}",
            f"cert_id AS cert_{side}",
        )
        for side in "ab"
    }
    for side, side_df in join_sides.items():
        agents = side_df.drop(f"cert_{side}").distinct()
        pairs = tiled_join(materialize(pairs), agents, [*block_keys, f"text_{side}"])
    pairs = pairs.where("agent_a < agent_b OR (agent_a > agent_b AND edits > 0)")
    for side, side_df in join_sides.items():
        pairs = tiled_join(
            materialize(pairs), side_df, [*block_keys, f"text_{side}", f"agent_{side}"]
        )
    return pairs.selectExpr(
        "least(cert_a, cert_b) AS cert_a",
        "greatest(cert_a, cert_b) AS cert_b",
        "edits AS surname_edits",
    )


def person_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Cluster the person ids that refer to the same deceased person, so each death counts once.

    Certificates with the same birth and death dates link their person ids if one replaces the
    other, or they share a certificate number, or they share surname and first name. Ids that share
    a match key are linked only to the lowest of them, which yields the same connected components
    as linking all pairs.
    """
    identities = _prepare_identities(certificates(Extract(spark, source).cert))
    match_keys = F.array(F.array("c_num_char"), F.array("surname", "firstname"))
    keyed_identities = identities.withColumn("trait", F.explode(match_keys)).where(
        ~F.exists("trait", F.isnull)
    )
    predecessors = identities.selectExpr(
        *_LIFE_DATE_COLUMNS, "cert_id AS prev_id", "agent AS b"
    )
    join_keys = ["prev_id", *_LIFE_DATE_COLUMNS]
    replacements = identities.where("prev_id IS NOT NULL")
    replacements = skew_join(
        replacements, predecessors, join_keys, hot=hot_keys(replacements, *join_keys)
    )
    edges = [
        _filter_shared_across_persons(
            keyed_identities, [*_LIFE_DATE_COLUMNS, "trait"]
        ).selectExpr("agent AS a", "lowest_agent AS b"),
        replacements.selectExpr("agent AS a", "b"),
    ]
    clusters = with_group_totals(
        connected_components(union_by_name(edges)).withColumnRenamed("node", "agent"),
        ["component"],
        {"cluster_id": F.min("agent"), "cluster_size": F.count("*")},
        spread_by="agent",
    )
    return (
        identities.select("agent")
        .distinct()
        .join(clusters, "agent", "left")
        .selectExpr(
            "agent",
            "coalesce(cluster_id, agent) AS cluster_id",
            "coalesce(cluster_size, 1) AS cluster_size",
        )
    )


def _prepare_identities(df: DataFrame) -> DataFrame:
    """Select certificates with a person id, birth date and death date, and normalise the names."""
    return df.dropna(subset=["agent", "birthdate", "date_death"]).select(
        "cert_id",
        "prev_id",
        "agent",
        "c_num_char",
        F.to_date("birthdate").alias("birth_day"),
        F.to_date("date_death").alias("death_day"),
        normalise_name("surname").alias("surname"),
        normalise_name("firstname").alias("firstname"),
    )


def _filter_shared_across_persons(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the rows whose values in ``columns`` occur under more than one person id."""
    return with_group_totals(
        df,
        columns,
        {"lowest_agent": F.min("agent"), "highest_agent": F.max("agent")},
        spread_by="cert_id",
        having=F.col("lowest_agent") < F.col("highest_agent"),
    )
