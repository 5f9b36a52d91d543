"""Cluster near-duplicates using DartMinHash signatures, LSH banding and exact verification.

Texts whose signatures match on an entire band share a *bucket*. Clusters are the connected
components of the similar pairs within buckets, and are found without enumerating those pairs:

1. Exact duplicates are collapsed into one node.
2. Each bucket member is compared only with the bucket's *pivot*, which links most duplicates.
3. If a bucket still has multiple clusters, the *unmatched* members outside its largest cluster are
   compared with all members, in bounded-size tiles that emit only the edges that merge clusters.

This preserves all connectivity within a bucket while distributing large buckets across many tasks.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalsheets.llm import darts
from vitalsheets.llm.arrays import segment_ids
from vitalsheets.llm.rows import (
    skew_aware_join,
    deduplicate_by_row_key,
    row_key,
    replicate_rows,
    text_or_empty,
)
from vitalsheets.llm.tasks import Columns, map_groups, map_batches
from vitalsheets.operators.graphs import connected_components
from vitalsheets.operators.joins import hot_keys, skew_join
from vitalsheets.workspace import materialize

# Added to each text's shingle count when sizing blocks, which also bounds the texts per block.
_TEXT_OVERHEAD = 200
_ROUNDING = 1e-9


@dataclass(frozen=True)
class NearDedupConfig:
    """Similarity and LSH parameters for near-duplicate detection.

    With the default bands, the false negative rate is 1 in 14,000 for pairs at the threshold and 1
    in two billion at similarity 0.9. ``block_shingles`` sets tile size and does not affect results.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    weighting: darts.Weighting = darts.by_count
    bands: int = 24
    band_rows: int = 5
    block_shingles: int = 100_000

    def sets_of(self, texts: pa.Array) -> darts.ShingleSets:
        return darts.build_shingle_sets(texts, self.shingle_words, self.weighting)

    def reached_by(self, similarity: np.ndarray | Column) -> np.ndarray | Column:
        return similarity >= self.threshold - _ROUNDING


def find_near_duplicates(
    docs: DataFrame, settings: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Group the rows of ``docs`` (``doc_id``, ``text``) into clusters of near-duplicates.

    Two texts are linked if the weighted Jaccard similarity of their lowercased word shingles
    meets the threshold. Each cluster is a connected component of the resulting graph.

    Returns one row per input row: ``doc_id``, ``class_id`` (the cluster's smallest id),
    ``class_size``, ``kept`` and ``row_key``. Exactly one row per cluster is marked ``kept``, even
    with duplicate rows, and non-null ids are preferred. A text shorter than one shingle only
    matches texts with the same words. Null, empty and blank texts form a single cluster. Extra
    columns are ignored, and empty input yields empty output.
    """
    texts = docs.select(row_key("text"), text_or_empty().alias("text"))
    signatures = materialize(
        map_batches(
            texts.withColumn("digest", F.unhex(F.sha2("text", 256))),
            partial(_compute_signatures, settings=settings),
            f"row_key {dict(texts.dtypes)['row_key']}, digest binary, cost long, bands array<long>",
        ).withColumn("row", F.monotonically_increasing_id())
    )
    sort_key = F.struct(
        F.col("row_key.doc_id").isNull().alias("missing"), "row_key", "row"
    )
    nodes = materialize(
        signatures.groupBy("digest").agg(
            F.min("row").alias("node"),
            F.min(sort_key).alias("first"),
            F.count("*").alias("copies"),
            F.first("cost").alias("cost"),
            F.first("bands").alias("bands"),
        )
    )
    labelled = materialize(
        _with_cluster_labels(
            nodes.drop("bands"), _find_clusters(nodes, texts, settings)
        )
    )
    clusters = labelled.groupBy("label").agg(
        F.min("first").alias("keeper"), F.sum("copies").alias("class_size")
    )
    assignments = skew_aware_join(labelled, clusters, "label").select(
        "digest", "keeper", "class_size"
    )
    return skew_aware_join(signatures, assignments, "digest").select(
        "row_key.doc_id",
        F.col("keeper.row_key.doc_id").alias("class_id"),
        "class_size",
        (F.col("row") == F.col("keeper.row")).alias("kept"),
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that ``find_near_duplicates`` marks as ``kept``, unchanged."""
    return replicate_rows(
        docs, row_key("text"), find_near_duplicates(docs, settings), F.col("kept")
    )


def _find_clusters(
    nodes: DataFrame, texts: DataFrame, settings: NearDedupConfig
) -> DataFrame:
    """Return ``node`` and ``component`` for every node with at least one near-duplicate."""
    entries = nodes.select("node", "cost", F.explode("bands").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.count("*").alias("size")
    )
    members = materialize(skew_aware_join(entries, buckets.where("size > 1"), "bucket"))
    candidates = nodes.join(members.select("node").distinct(), "node").select(
        "node", "first.row_key"
    )
    node_texts = materialize(
        deduplicate_by_row_key(texts, candidates)
        .join(candidates, "row_key")
        .drop("row_key")
    )

    pivot_components = materialize(
        connected_components(_link_to_pivots(members, node_texts, settings))
    )
    # Buckets with two members were already fully compared in the pivot pass.
    unresolved = _assign_blocks(
        _with_cluster_labels(members.where("size > 2"), pivot_components), settings
    )
    if not (oversized := unresolved.where("stray_blocks > 1")).isEmpty():
        linkable = _filter_linkable_nodes(
            oversized.select("node", "label").distinct(), node_texts, settings
        )
        pruned = unresolved.where("stray_blocks = 1").unionByName(
            oversized.join(linkable, "node")
        )
        unresolved = _assign_blocks(pruned, settings)
    merged_components = connected_components(
        _link_unmatched_members(unresolved, node_texts, settings)
    )
    component_mapping = merged_components.selectExpr(
        "node AS component", "component AS final"
    )
    relabelled = skew_aware_join(
        pivot_components, component_mapping, "component", "left"
    )
    relabelled = relabelled.select(
        "node", F.coalesce("final", "component").alias("component")
    )
    return relabelled.unionByName(merged_components).distinct()


def _with_cluster_labels(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components, "node", "left")
    return joined.withColumn("label", F.coalesce("component", "node")).drop("component")


def _link_to_pivots(
    members: DataFrame, node_texts: DataFrame, settings: NearDedupConfig
) -> DataFrame:
    pairs = (
        members.where("node <> pivot")
        .select("node", "pivot")
        .distinct()
        .join(node_texts, "node")
    )
    pivots = node_texts.selectExpr("node AS pivot", "text AS pivot_text")
    text_pairs = skew_join(pairs, pivots, ["pivot"], hot=hot_keys(members, "pivot"))
    return map_batches(
        text_pairs, partial(_verify_pairs, settings=settings), "a long, b long"
    )


def _assign_blocks(members: DataFrame, settings: NearDedupConfig) -> DataFrame:
    """Hash members of multi-cluster buckets into a ``block``, numbering unmatched blocks first."""

    def count_blocks(cost: Column) -> Column:
        return F.ceil(cost / settings.block_shingles)

    members = materialize(members.select("bucket", "node", "label", "cost"))
    multi_cluster_buckets = (
        members.groupBy("bucket", "label")
        .agg(F.sum("cost").alias("cost"))
        .groupBy("bucket")
        .agg(
            F.max(F.struct("cost", "label")).label.alias("largest"),
            count_blocks(F.max("cost")).alias("other_blocks"),
            count_blocks(F.sum("cost") - F.max("cost")).alias("stray_blocks"),
        )
        .where("stray_blocks > 0")
    )
    node_hash = F.xxhash64("node")
    unmatched_blocks = F.col("stray_blocks")
    other_blocks = F.col("other_blocks")
    block = F.when(
        F.col("label") == F.col("largest"),
        unmatched_blocks + F.pmod(node_hash, other_blocks),
    )
    return materialize(
        skew_aware_join(members, multi_cluster_buckets, "bucket").withColumn(
            "block", block.otherwise(F.pmod(node_hash, unmatched_blocks))
        )
    )


def _filter_linkable_nodes(
    nodes: DataFrame, node_texts: DataFrame, settings: NearDedupConfig
) -> DataFrame:
    """Keep nodes that share enough shingle weight with other clusters to possibly match one.

    The filter has no false negatives, and prunes unrelated texts that only share a passage.
    """
    shingle_shares = materialize(
        map_batches(
            nodes.join(node_texts, "node"),
            partial(_compute_shingle_shares, settings=settings),
            "node long, label long, shingle long, share double",
        )
    )
    shingle_flags = shingle_shares.groupBy("shingle").agg(
        (F.min("label") < F.max("label")).alias("spanning")
    )
    overlap_by_node = skew_aware_join(
        shingle_shares, shingle_flags.where("spanning"), "shingle"
    ).groupBy("node")
    return (
        overlap_by_node.agg(settings.reached_by(F.sum("share")).alias("able"))
        .where("able")
        .select("node")
    )


def _link_unmatched_members(
    members: DataFrame, node_texts: DataFrame, settings: NearDedupConfig
) -> DataFrame:
    """Compare each unmatched block with itself and every later block, one tile per block pair."""
    block = F.col("block")
    unmatched_blocks = F.col("stray_blocks")
    num_partners = F.when(
        block < unmatched_blocks, unmatched_blocks + F.col("other_blocks")
    ).otherwise(unmatched_blocks)
    tiles = (
        members.join(node_texts, "node")
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_partners - 1)))
        .select(
            "bucket",
            F.least("block", "partner").alias("low"),
            F.greatest("block", "partner").alias("high"),
            (block <= F.col("partner")).alias("asks"),
            "label",
            "text",
        )
    )
    compare = partial(_compare_tile, settings=settings)
    return map_groups(tiles, ["bucket", "low", "high"], compare, "a long, b long")


def _compute_signatures(batch: pa.RecordBatch, settings: NearDedupConfig) -> Columns:
    shingle_sets = settings.sets_of(batch["text"])
    signatures = darts.dart_signatures(
        shingle_sets, settings.bands * settings.band_rows
    )
    keys = darts.band_keys(signatures, settings.bands)
    return {
        "row_key": batch["row_key"],
        "digest": batch["digest"],
        "cost": np.diff(shingle_sets.offsets) + _TEXT_OVERHEAD,
        "bands": pa.FixedSizeListArray.from_arrays(keys.ravel(), settings.bands),
    }


def _verify_pairs(batch: pa.RecordBatch, settings: NearDedupConfig) -> Columns:
    shingle_sets = (
        settings.sets_of(batch[col_name]) for col_name in ("text", "pivot_text")
    )
    is_similar = settings.reached_by(darts.paired_similarity(*shingle_sets))
    return {
        "a": batch["node"].filter(is_similar),
        "b": batch["pivot"].filter(is_similar),
    }


def _compute_shingle_shares(
    batch: pa.RecordBatch, settings: NearDedupConfig
) -> Columns:
    shingle_sets = settings.sets_of(batch["text"])
    row_indices = segment_ids(np.diff(shingle_sets.offsets))
    return {
        "node": batch["node"].take(row_indices),
        "label": batch["label"].take(row_indices),
        "shingle": shingle_sets.shingles.view(np.int64),
        "share": shingle_sets.weights / shingle_sets.totals[row_indices],
    }


def _compare_tile(tile: pa.Table, settings: NearDedupConfig) -> Columns:
    """Merge the labels of similar texts and emit an edge from each changed label to its new one."""
    shingle_sets = settings.sets_of(tile["text"].combine_chunks())
    labels = tile["label"].to_numpy()
    query_indices = np.flatnonzero(tile["asks"].to_numpy())
    merged_labels = labels.copy()
    for similarity in darts.similarity_to_all(shingle_sets, query_indices):
        matched_labels = np.unique(merged_labels[settings.reached_by(similarity)])
        if len(matched_labels) > 1:
            merged_labels[np.isin(merged_labels, matched_labels)] = matched_labels[0]
    edges = np.unique(
        np.column_stack([labels, merged_labels])[labels != merged_labels], axis=0
    )
    return {"a": edges[:, 0], "b": edges[:, 1]}
