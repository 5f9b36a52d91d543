"""Find patterns of co-occurring diseases with k-means clustering."""

from __future__ import annotations

from string import ascii_uppercase

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalsheets.operators.joins import broadcast_if_small
from vitalsheets.plans.causes import build_letter_bitmasks, get_shown_causes
from vitalsheets.plans.deaths import deaths
from vitalsheets.sources.extract import Extract
from vitalsheets.workspace import checkpoint, materialize

LETTERS = ascii_uppercase


def cause_profile_clusters(
    spark: SparkSession,
    source: str,
    *,
    clusters: int = 8,
    unsettled_share: float = 0.001,
) -> DataFrame:
    """Cluster deaths by the first letters of their diagnosis codes.

    Runs Lloyd's algorithm on the distinct profiles, weighted by death count. Centroids are seeded
    with the most frequent profiles, so the result is deterministic and no worse than those seeds.
    It converges once at most ``unsettled_share`` of the deaths would change cluster.
    """
    extract = Extract(spark, source)
    bitmasks = build_letter_bitmasks(get_shown_causes(extract.death_cause), LETTERS)
    death_profiles = materialize(
        bitmasks.join(deaths(extract.cert), "cert_id", "left_semi")
    )
    positions = F.filter(
        F.sequence(F.lit(0), F.lit(len(LETTERS) - 1)),
        lambda bit: F.getbit("letter_bits", bit) == 1,
    )
    letters = F.array_join(
        F.transform("positions", lambda bit: F.lit(list(LETTERS))[bit]), ""
    )
    profiles = checkpoint(
        death_profiles.groupBy("letter_bits")
        .count()
        .withColumn("positions", positions)
        .withColumn("letters", letters)
    )
    cluster_id = _run_kmeans(profiles, clusters, unsettled_share)
    assignments = profiles.select(
        "letter_bits", "letters", (cluster_id + 1).alias("cluster_no")
    )
    return death_profiles.join(broadcast_if_small(assignments), "letter_bits").drop(
        "letter_bits"
    )


def _run_kmeans(profiles: DataFrame, clusters: int, unsettled_share: float) -> Column:
    top_profiles = (
        profiles.orderBy(F.desc("count"), "letters").limit(clusters).collect()
    )
    if not top_profiles:
        return F.lit(0)
    seeds = np.array(
        [[letter in row.letters for letter in LETTERS] for row in top_profiles], float
    )
    assignment = _nearest_centroid(dict(enumerate(seeds)))
    centroids, _ = _lloyd_step(profiles, assignment, assignment)
    while True:
        next_assignment = _nearest_centroid(centroids)
        centroids, reassigned_share = _lloyd_step(profiles, next_assignment, assignment)
        if reassigned_share <= unsettled_share:
            return assignment
        assignment = next_assignment


def _lloyd_step(
    profiles: DataFrame, assignment: Column, previous_assignment: Column
) -> tuple[dict[int, np.ndarray], float]:
    """Compute the centroids for an assignment and the share of deaths that changed cluster."""
    letter_counts = [
        f"sum(count * getbit(letter_bits, {bit}))" for bit in range(len(LETTERS))
    ]
    cluster_stats = (
        profiles.withColumns({"cluster": assignment, "previous": previous_assignment})
        .groupBy("cluster")
        .agg(
            F.sum("count").alias("deaths"),
            F.expr("sum(if(cluster = previous, 0, count))").alias("moved"),
            F.expr(f"array({', '.join(letter_counts)})").alias("letter_counts"),
        )
        .collect()
    )
    centroids = {
        row.cluster: np.array(row.letter_counts) / row.deaths for row in cluster_stats
    }
    return centroids, sum(row.moved for row in cluster_stats) / sum(
        row.deaths for row in cluster_stats
    )


def _nearest_centroid(centroids: dict[int, np.ndarray]) -> Column:
    """Return the id of the centroid nearest to a profile, breaking ties by lowest id."""
    distances = (
        F.struct(
            _squared_distance(centroid).alias("distance"),
            F.lit(cluster_id).alias("cluster"),
        )
        for cluster_id, centroid in sorted(centroids.items())
    )
    return F.array_min(F.array(*distances))["cluster"]


def _squared_distance(centroid: np.ndarray) -> Column:
    """Return a profile's squared Euclidean distance to ``centroid``.

    This is the centroid's squared norm plus ``1 - 2 * centroid[bit]`` for each set bit.
    """
    deltas = F.expr(
        f"array({', '.join(f'{delta:.17e}D' for delta in 1 - 2 * centroid)})"
    )
    squared_norm = F.lit(float(centroid @ centroid))
    return F.aggregate("positions", squared_norm, lambda acc, bit: acc + deltas[bit])
