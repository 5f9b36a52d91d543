"""Blocking: count and link candidate pairs without enumerating every pair in a large block.

Small blocks are compared pairwise. Large blocks are processed once per ``shape``, a pattern that
requires some fields to be equal and some near, and leaves the rest unconstrained. Profiles that
are indistinguishable under a shape form a group, and groups are joined on equal keys and similar
values. A pair of groups represents all pairs of their members, so profiles that share only a name
are never compared individually.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalsheets.functions.logic import all_of
from vitalsheets.linkage.comparison import (
    DATE_FIELDS,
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
from vitalsheets.operators.joins import (
    MEASURED_SHARE,
    broadcast_if_small,
    hot_keys,
    skew_join,
    tiled_join,
    with_group_totals,
)
from vitalsheets.workspace import materialize

# Blocking rules, most selective first. A pair is counted under the first rule that it matches.
BLOCKING_RULES = sorted(
    (
        *combinations(NAME_FIELDS + DATE_FIELDS, 3),
        *(("address", field) for field in ("surname", *DATE_FIELDS)),
    ),
    key=lambda fields: [name not in fields for name in (*DATE_FIELDS, "address")],
)

# Up to this block size, pairwise comparison is cheaper. The threshold does not affect the result.
SMALL_BLOCK = 2_000

# Every blocking rule has one of these high-cardinality fields as its anchor for partitioning.
_ANCHOR_FIELDS = ("birth_day", "surname", "death_day")
_ANCHOR_BY_RULE = [
    next(name for name in _ANCHOR_FIELDS if name in fields) for fields in BLOCKING_RULES
]
# A task sorts each of its profiles once per block, which takes about 100 MB at this size.
_PROFILES_PER_TASK = 40_000

# An unconstrained field is scored as different, which is a lower bound on its match weight.
_UNCONSTRAINED = DIFFERENT
_RULE_FIELD_MASK = np.array([np.isin(FIELDS, fields) for fields in BLOCKING_RULES])
_RULE_MASK_BY_FIELD = dict(zip(FIELDS, _RULE_FIELD_MASK.T.tolist()))
_RULE_MATCH_MASK = np.array(
    [(PATTERNS[:, field_mask] == EQUAL).all(axis=1) for field_mask in _RULE_FIELD_MASK]
)
_FIRST_RULE_MATCH_MASK = _RULE_MATCH_MASK & (_RULE_MATCH_MASK.cumsum(axis=0) == 1)
# The first rule that a pair matches, or -1, indexed by the bitmask of its equal fields.
_FIRST_MATCHING_RULE = [
    int(rule_matches.argmax()) if rule_matches.any() else -1
    for rule_matches in _RULE_MATCH_MASK.T[
        np.isin(PATTERNS, (DIFFERENT, EQUAL)).all(axis=1)
    ]
]
# Groups are joined on the first of these fields that their shape requires to be near.
_FIELDS_BY_SELECTIVITY = (
    "birth_day",
    "surname",
    "address",
    "firstname",
    "lastname",
    "death_day",
)


class BlockPairs:
    """Candidate pairs of distinct ``profiles`` (``cert_id``, ``profile``) that share a block."""

    def __init__(self, profiles: DataFrame) -> None:
        members = _partition_block_members(profiles)
        self._grouped = self._group_pairs = None
        if not (large_blocks := materialize(_find_large_blocks(profiles))).isEmpty():
            large_blocks = broadcast_if_small(large_blocks)
            members = members.join(large_blocks, "block", "left_anti")
            large_block_members = materialize(
                with_group_totals(
                    _assign_blocks(profiles).join(large_blocks, "block", "left_semi"),
                    ["block"],
                    {"members": F.count("*")},
                    spread_by="cert_id",
                )
            )
            similar_values = find_similar_values(
                materialize(value_counts(large_block_members))
            )
            self._grouped = materialize(_grouped(large_block_members))
            self._group_pairs = materialize(
                _group_pairs(self._grouped, materialize(similar_values))
            )
        self._pairs = materialize(_pairs(members))

    def counts(self) -> np.ndarray:
        """Return the weighted pair count for each comparison pattern.

        A block of n profiles holds at most n - 1 duplicates of a person, so its pairs share a total
        weight of n - 1. Without this down-weighting, common names would bias the model towards
        matching different people with the same name.
        """
        counts = _aggregate_pair_weights(self._pairs.withColumn("pairs", F.lit(1)))
        if self._group_pairs is not None:
            for rule_index, rule_weights in enumerate(
                _aggregate_pair_weights(self._group_pairs)
            ):
                weight_table = rule_weights.reshape([4] * len(FIELDS))
                # Counts for an unconstrained field include near and equal pairs, so subtract those.
                for field_index in np.flatnonzero(~_RULE_FIELD_MASK[rule_index]):
                    by_level = np.moveaxis(weight_table, field_index, 0)
                    by_level[_UNCONSTRAINED] -= by_level[NEAR] + by_level[EQUAL]
                counts[rule_index] += weight_table.ravel().clip(0)
        return (counts * _FIRST_RULE_MATCH_MASK).sum(axis=0)

    def links(self, match_patterns: DataFrame) -> DataFrame:
        """Return links (``a``, ``b``, ``p``) for the pairs whose pattern is in ``match_patterns``.

        The links yield the same connected components as the full set of those pairs, and the same
        maximum match probability ``p`` for each profile.
        """
        links = [self._pairs.join(match_patterns, "pattern")]
        if self._group_pairs is not None:
            group_keys = ["block", "shape", "a"]
            matched_groups = self._group_pairs.join(match_patterns, "pattern")
            endpoints = matched_groups.withColumn("a", F.explode(F.array("a", "b")))
            max_probabilities = endpoints.groupBy(*group_keys).agg(
                F.max("p").alias("p")
            )
            members = self._grouped.selectExpr(
                "block", "shape", "first AS a", "cert_id AS b"
            )
            links += [
                matched_groups,
                skew_join(
                    members,
                    max_probabilities,
                    group_keys,
                    hot=hot_keys(members, *group_keys),
                ),
            ]
        return union_by_name(df.select("a", "b", "p") for df in links).where("a <> b")


def _key(kind: Column) -> Column:
    """Return a profile's blocking key for rule index ``kind``, or null if a key field is null."""
    fields = [
        (F.lit(rule_mask)[kind], F.col("profile")[name])
        for name, rule_mask in _RULE_MASK_BY_FIELD.items()
    ]
    is_complete = all_of(~in_rule | value.isNotNull() for in_rule, value in fields)
    return F.when(is_complete, F.xxhash64(kind, *(F.when(*field) for field in fields)))


def _assign_blocks(profiles: DataFrame, rules_column: str | None = None) -> DataFrame:
    """Explode profiles into one row per blocking rule (``kind``), with its ``block`` key.

    If ``rules_column`` is given, only the rules listed in that column are applied.
    """
    members = profiles.withColumn(
        "kind", F.explode(rules_column or F.lit([*range(len(BLOCKING_RULES))]))
    )
    return members.withColumn("block", _key(F.col("kind"))).where("block IS NOT NULL")


def _find_large_blocks(profiles: DataFrame) -> DataFrame:
    """Return the blocks whose size, estimated from a sample, exceeds ``SMALL_BLOCK``."""
    sample_counts = (
        _assign_blocks(profiles.sample(MEASURED_SHARE, seed=0)).groupBy("block").count()
    )
    return sample_counts.where(F.col("count") > SMALL_BLOCK * MEASURED_SHARE).select(
        "block"
    )


def _partition_block_members(profiles: DataFrame) -> DataFrame:
    """Return the members of all blocks, partitioned by a ``place`` key that co-locates each block.

    The key is the hashed value of the block's anchor field, so a profile is shuffled three times
    rather than once per block. Only blocks with a hot anchor value get their own partition key.
    """
    anchor_hashes = {
        name: F.xxhash64(F.lit(name), F.col("profile")[name]) for name in _ANCHOR_FIELDS
    }
    hot_anchors = hot_keys(
        profiles.select(F.explode(F.array(*anchor_hashes.values())).alias("value")),
        "value",
    )

    def assign_partition_keys(anchor: str) -> DataFrame:
        rules = [
            rule_index
            for rule_index, name in enumerate(_ANCHOR_BY_RULE)
            if name == anchor
        ]
        combined_rules = F.lit([rules])
        split_rules = F.lit([[rule_index] for rule_index in rules])
        is_hot = F.xxhash64(anchor_hashes[anchor]).isin(hot_anchors)
        return (
            profiles.where(F.col("profile")[anchor].isNotNull())
            .withColumn(
                "kinds",
                F.explode(F.when(is_hot, split_rules).otherwise(combined_rules)),
            )
            .withColumn(
                "place",
                F.when(is_hot, _key(F.col("kinds")[0])).otherwise(
                    anchor_hashes[anchor]
                ),
            )
        )

    parallelism = profiles.sparkSession.sparkContext.defaultParallelism
    num_partitions = parallelism * (
        1 + profiles.count() // (parallelism * _PROFILES_PER_TASK)
    )
    keyed_profiles = union_by_name(map(assign_partition_keys, _ANCHOR_FIELDS)).where(
        "place IS NOT NULL"
    )
    return _assign_blocks(keyed_profiles.repartition(num_partitions, "place"), "kinds")


def _pairs(members: DataFrame) -> DataFrame:
    """Return each pair (``a``, ``b``) with its ``pattern``, under its first matching rule."""
    block_window = Window.partitionBy("block", "place").orderBy("cert_id")
    full_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_members = F.collect_list(
        F.expr("struct(cert_id AS a, profile AS other)")
    ).over(preceding_window)
    left, right = F.col("profile"), F.col("other")
    equality_bitmask = sum(
        F.when(left[name] == right[name], 1 << bit).otherwise(0)
        for bit, name in enumerate(reversed(FIELDS))
    )
    return (
        members.withColumns(
            {"members": F.count("*").over(full_window), "earlier": preceding_members}
        )
        .selectExpr("kind", "members", "cert_id AS b", "profile", "inline(earlier)")
        .where(F.col("kind") == F.lit(_FIRST_MATCHING_RULE)[equality_bitmask])
        .select(
            "kind",
            "members",
            "a",
            "b",
            encode_pattern(comparison_levels(left, right)).alias("pattern"),
        )
    )


def _required_level(name: str) -> Column:
    """Decode a field's required comparison level from ``shape``, which is encoded as a pattern."""
    return F.shiftright("shape", 2 * FIELDS[::-1].index(name)) % 4


def _grouped(members: DataFrame) -> DataFrame:
    """Group members under each applicable ``shape``, adding the group's ``first`` id and ``size``."""
    spark = members.sparkSession
    profile = F.col("profile")
    shapes = np.argwhere(_RULE_MATCH_MASK & (PATTERNS != MISSING).all(axis=1)).tolist()
    constrained_fields = (
        F.when(_required_level(name) != _UNCONSTRAINED, profile[name]).alias(name)
        for name in FIELDS
    )
    null_mask = encode_pattern(profile[name].isNull().cast("int") for name in FIELDS)
    masked_profiles = (
        members.repartition(spark.sparkContext.defaultParallelism, "cert_id")
        .join(
            F.broadcast(create_constant_table(spark, shapes, "kind int, shape int")),
            "kind",
        )
        .where(
            all_of(
                (_required_level(name) == _UNCONSTRAINED) | profile[name].isNotNull()
                for name in FIELDS
            )
        )
        .withColumns({"shown": F.struct(*constrained_fields), "gaps": null_mask})
        .drop("profile")
    )
    return with_group_totals(
        masked_profiles,
        ["block", "shape", "shown", "gaps"],
        {"first": F.min("cert_id"), "size": F.count("*")},
        spread_by="cert_id",
    )


def _group_pairs(grouped_members: DataFrame, similar_values: DataFrame) -> DataFrame:
    """Return group pairs (``a``, ``b``) matching a shape, with a ``pattern`` and ``pairs`` count."""
    constrained_fields = F.col("shown")
    equality_keys = (
        F.when(_required_level(name) == EQUAL, constrained_fields[name])
        for name in FIELDS
    )
    similarity_keys = (
        F.when(
            _required_level(name) == NEAR,
            F.xxhash64(F.lit(name), constrained_fields[name].cast("string")),
        )
        for name in _FIELDS_BY_SELECTIVITY
    )
    groups = grouped_members.where("cert_id = first").withColumns(
        {
            "key": F.xxhash64(*equality_keys),
            "lead": F.coalesce(*similarity_keys, F.lit(0)),
        }
    )
    expanded_groups = tiled_join(
        groups, similar_values.selectExpr("a AS lead", "b AS next"), ["lead"]
    )
    left_groups = union_by_name(
        [groups.where("lead = 0"), expanded_groups.withColumn("lead", F.col("next"))]
    )
    join_keys = ["block", "shape", "key", "lead"]
    right_groups = groups.select(
        *join_keys, F.struct("first", "size", "shown", "gaps").alias("other")
    )
    level_pairs = zip(
        map(_required_level, FIELDS),
        comparison_levels(constrained_fields, F.col("other.shown")),
    )
    return (
        tiled_join(left_groups, right_groups, join_keys)
        # Similar values are listed in one direction only, so only pairs joined purely on equality
        # appear in both orders and need deduplicating.
        .where("lead <> 0 OR first < other.first OR first = other.first AND size > 1")
        .where(
            all_of(
                (required == _UNCONSTRAINED) | (required == actual)
                for required, actual in level_pairs
            )
        )
        .selectExpr(
            "kind",
            "members",
            "block",
            "shape",
            "first AS a",
            "other.first AS b",
            f"shape + (gaps | other.gaps) * {MISSING - _UNCONSTRAINED} AS pattern",
            "if(first = other.first, size * (size - 1) DIV 2, size * other.size) AS pairs",
        )
    )


def _aggregate_pair_weights(pairs: DataFrame) -> np.ndarray:
    """Sum pair weights by blocking rule and comparison pattern."""
    weights = np.zeros(_RULE_MATCH_MASK.shape)
    totals = pairs.groupBy("kind", "pattern").agg(F.expr("sum(2 * pairs / members)"))
    for rule_index, pattern, weight in totals.collect():
        weights[rule_index, pattern] = weight
    return weights
