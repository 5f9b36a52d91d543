"""Probabilistic record linkage using the Fellegi-Sunter model.

Each identifying field of a certificate pair gets a comparison level: equal, near (a likely typo),
different or missing. The model learns, without labels, how often each level occurs among matches
(m probabilities) and non-matches (u probabilities). A missing value is not evidence for or against
a match.

Profiles that agree on all fields of a blocking rule form a block, and every pair in a block is
scored, however common the name. The blocking rules tolerate any two wrong or missing fields.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalsheets.functions.text import normalise_name, wording
from vitalsheets.linkage.blocks import BlockPairs
from vitalsheets.linkage.comparison import (
    DIFFERENT,
    EQUAL,
    FIELDS,
    MISSING,
    NAME_FIELDS,
    NEAR,
    PATTERNS,
    comparison_levels,
    find_similar_values,
    encode_pattern,
    value_counts,
)
from vitalsheets.operators.frames import create_constant_table, union_by_name
from vitalsheets.operators.graphs import connected_components
from vitalsheets.operators.joins import hot_keys, skew_join, with_group_totals
from vitalsheets.plans.deaths import certificates
from vitalsheets.plans.persons import addresses_at_death, with_person_lookups
from vitalsheets.sources.extract import Extract
from vitalsheets.workspace import materialize

# Prior pseudo-counts for the different, near and equal levels among matching pairs.
_PRIOR_PAIRS = np.array([1.0, 2.0, 12.0])


@dataclass(frozen=True)
class LinkageModel:
    """The prior match probability, and the m (``if_same``) and u (``by_chance``) probabilities."""

    match_share: float
    if_same: np.ndarray
    by_chance: np.ndarray

    def match_probabilities(self) -> np.ndarray:
        """Return the posterior match probability for each comparison pattern.

        A field's likelihood ratio for different is capped so it never exceeds near or equal.
        """
        ratios = self.if_same / self.by_chance
        ratios[:, DIFFERENT] = ratios.min(axis=1)
        ratios = np.column_stack([ratios, np.ones(len(FIELDS))])
        match_scores = self.match_share * ratios[np.arange(len(FIELDS)), PATTERNS].prod(
            axis=1
        )
        return match_scores / (match_scores + 1 - self.match_share)


def probabilistic_person_linkage(
    spark: SparkSession, source: str, *, threshold: float = 0.9
) -> DataFrame:
    """Cluster certificates by person, tolerating differences in names, dates and addresses.

    Returns every certificate with its ``agent``, the ``person_id`` it was linked to (the lowest
    certificate id of that person), the person's number of ``certificates``, and the
    ``match_probability`` of its best link, null if it has none. The agent is not used as evidence.

    Certificates with identical profiles are exact duplicates. They are scored like any other pair,
    but carry no information about how a person's certificates differ, so the model is fitted on
    deduplicated profiles.
    """
    profiles = materialize(_build_profiles(Extract(spark, source)))
    profile_groups = materialize(
        profiles.groupBy("profile").agg(
            F.min("cert_id").alias("first"), F.count("*").alias("size")
        )
    )
    distinct_profiles = profile_groups.selectExpr("first AS cert_id", "profile")
    num_profiles = distinct_profiles.count()
    candidates = BlockPairs(distinct_profiles)
    model = fit(
        candidates.counts(), _count_pairs_by_level(distinct_profiles), num_profiles
    )

    exact_match_pattern = encode_pattern(
        comparison_levels(F.col("profile"), F.col("profile"))
    )
    duplicate_groups = profile_groups.where("size > 1")
    duplicates = skew_join(
        profiles, duplicate_groups, ["profile"], hot=hot_keys(profiles, "profile")
    )
    duplicates = duplicates.where("cert_id <> first").withColumn(
        "pattern", exact_match_pattern
    )
    duplicates = duplicates.selectExpr("first AS a", "cert_id AS b", "pattern")
    match_pattern_rows = [
        row for row in enumerate(model.match_probabilities()) if row[1] >= threshold
    ]
    match_patterns = F.broadcast(
        create_constant_table(spark, match_pattern_rows, "pattern int, p double")
    )
    links = materialize(
        union_by_name(
            [
                candidates.links(match_patterns),
                duplicates.join(match_patterns, "pattern"),
            ]
        )
    )
    clusters = with_group_totals(
        connected_components(links),
        ["component"],
        {"person_id": F.min("node"), "certificates": F.count("*")},
        spread_by="node",
    )
    endpoints = links.selectExpr("explode(array(a, b)) AS cert_id", "p")
    return (
        profiles.join(clusters.withColumnRenamed("node", "cert_id"), "cert_id", "left")
        .join(
            endpoints.groupBy("cert_id").agg(F.max("p").alias("p")), "cert_id", "left"
        )
        .selectExpr(
            "cert_id",
            "agent",
            "coalesce(person_id, cert_id) AS person_id",
            "coalesce(certificates, 1) AS certificates",
            "p AS match_probability",
        )
    )


def fit(
    candidates: np.ndarray, level_counts: np.ndarray, profiles: int, steps: int = 200
) -> LinkageModel:
    """Fit the model by expectation maximisation on pair counts per comparison pattern.

    ``profiles`` is the number of profiles. The u probabilities are fixed by each field's
    ``level_counts`` over all profile pairs. Only the ``candidates`` are treated as possible matches.
    """
    total_pairs = profiles * (profiles - 1) / 2
    u_probabilities = _normalise_counts(level_counts + 0.5)
    model = LinkageModel(
        0.1 / (profiles + 1), _estimate_level_rates(0 * candidates), u_probabilities
    )
    for _ in range(steps):
        expected_matches = candidates * model.match_probabilities()
        match_share = (expected_matches.sum() + 0.5) / (total_pairs + 1)
        model = LinkageModel(
            match_share, _estimate_level_rates(expected_matches), u_probabilities
        )
    return model


def _estimate_level_rates(pattern_counts: np.ndarray) -> np.ndarray:
    """Estimate each field's level probabilities from non-missing pairs, smoothed by the prior."""
    level_counts = np.array(
        [np.bincount(levels, pattern_counts)[:MISSING] for levels in PATTERNS.T]
    )
    return _normalise_counts(level_counts + _PRIOR_PAIRS)


def _normalise_counts(counts: np.ndarray) -> np.ndarray:
    return counts / counts.sum(axis=1, keepdims=True)


def _count_pairs_by_level(profiles: DataFrame) -> np.ndarray:
    """Count the different, near and equal profile pairs for each field, using its value counts."""
    values = materialize(value_counts(profiles))
    near_pairs = dict(
        find_similar_values(values).groupBy("field").sum("pairs").collect()
    )
    totals = values.groupBy("field").agg(
        F.sum("count"), F.expr("sum(count * (count - 1) DIV 2)")
    )
    counts = np.zeros((len(FIELDS), MISSING))
    for name, non_null_count, equal_pairs in totals.collect():
        field_counts = counts[FIELDS.index(name)]
        field_counts[[NEAR, EQUAL]] = near_pairs.get(name, 0), equal_pairs
        field_counts[DIFFERENT] = (
            non_null_count * (non_null_count - 1) // 2
            - near_pairs.get(name, 0)
            - equal_pairs
        )
    return counts


def _build_profiles(extract: Extract) -> DataFrame:
    """Build a ``profile`` struct of normalised identifying fields for each certificate."""
    profile = F.struct(
        *(normalise_name(name).alias(name) for name in NAME_FIELDS),
        F.to_date("birthdate").alias("birth_day"),
        F.to_date("date_death").alias("death_day"),
        wording(F.coalesce("address_registered", "address_actual")).alias("address"),
    )
    certs_with_addresses = with_person_lookups(
        certificates(extract.cert), addresses_at_death(extract.address)
    )
    return certs_with_addresses.select("cert_id", "agent", profile.alias("profile"))
