"""Exact deduplication by a tree merge of sorted digest runs, using only DataFrame functions.

Each input partition becomes a sorted *run* of distinct digests, each with its smallest identifier
and a row count. Runs are merged in a binomial tree of radix ``fan_in``: each round merges sibling
runs into their parent and retains one entry per digest. A merge therefore handles at most
``fan_in`` entries per text, regardless of how many duplicates it has.

A run is range-partitioned by leading digest bits into arrays called *stripes*. When ``fan_in`` runs
are merged, each stripe is split ``fan_in`` ways, so stripe size stays stable and the root is merged
with the same parallelism as the leaves.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalsheets.llm.rows import (
    let,
    skew_aware_join,
    row_key,
    replicate_rows,
    text_or_empty,
)
from vitalsheets.workspace import materialize

LEADING_BITS = 60


def fold_ascii_case(text: Column) -> Column:
    """Lower-case ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def find_exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = fold_ascii_case,
    keep: Literal["smallest", "largest"] = "smallest",
    fan_in: int = 8,
    stripe_entries: int = 256,
) -> DataFrame:
    """Group the rows of ``docs`` (``doc_id``, ``text``) by normalised text.

    Rows are duplicates only if they match on SHA-256 digest, byte length and a second, independent
    hash. Texts are never shuffled. The row with the smallest id is kept by default; to ``keep`` the
    largest, ids are ordered by their bitwise complement. ``fan_in`` must be a power of two.

    Returns, per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and
    ``row_key``. Null text is treated as empty. A null id is kept only if its group has no non-null
    id. Exactly one row per group is ``kept``, even if rows are identical. Extra columns are
    ignored, and empty input produces empty output.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep the 'smallest' or the 'largest' id, not {keep!r}")
    if fan_in < 2 or fan_in.bit_count() != 1:
        raise ValueError("fan_in must be a power of two")
    text = F.col("text")
    digest = F.struct(
        F.unhex(F.sha2(text, 256)).alias("sha256"),
        F.octet_length(text).alias("bytes"),
        F.xxhash64(text).alias("check"),
    )
    digests = materialize(
        docs.select(
            "doc_id", row_key("text"), normalise(text_or_empty()).alias("text")
        ).select(
            "doc_id",
            "row_key",
            digest.alias("digest"),
            F.spark_partition_id().alias("run"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("missing"),
        (F.bitwise_not("doc_id") if keep == "largest" else F.col("doc_id")).alias(
            "order"
        ),
        "row_key",
        "row",
    )
    groups = _merge_tree(digests.withColumn("keeper", sort_key), fan_in, stripe_entries)
    is_unique = F.col("copies").isNull()
    return skew_aware_join(
        digests, groups.where("copies > 1"), "digest", "left"
    ).select(
        "doc_id",
        F.when(is_unique, F.col("doc_id"))
        .otherwise(F.col("keeper.row_key.doc_id"))
        .alias("keep_id"),
        F.coalesce("copies", F.lit(1)).alias("group_size"),
        (is_unique | (F.col("row") == F.col("keeper.row"))).alias("kept"),
        F.lower(F.hex("digest.sha256")).alias("text_sha256"),
        "row_key",
    )


def drop_exact_duplicates(docs: DataFrame, **settings: object) -> DataFrame:
    """Deduplicate ``docs``, returning the rows kept by ``find_exact_duplicates`` unchanged."""
    return replicate_rows(
        docs, row_key("text"), find_exact_duplicates(docs, **settings), F.col("kept")
    )


def _merge_tree(digests: DataFrame, fan_in: int, stripe_entries: int) -> DataFrame:
    """Merge all runs and return the root run's entries: ``digest``, ``keeper`` and ``copies``."""
    max_run_id, max_run_size = (
        digests.groupBy("run").count().agg(F.max("run"), F.max("count")).first()
    )
    prefix_bits = ((max_run_size or 0) // stripe_entries).bit_length()
    entry = F.struct("digest", "keeper", "copies", _leading_bits().alias("leading"))
    stripes = (
        digests.groupBy("run", "digest")
        .agg(F.min("keeper").alias("keeper"), F.count("*").alias("copies"))
        .groupBy(
            "run",
            F.shiftright(_leading_bits(), LEADING_BITS - prefix_bits).alias("stripe"),
        )
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    )
    fan_in_bits = fan_in.bit_length() - 1
    for _ in range(0, (max_run_id or 0).bit_length(), fan_in_bits):
        prefix_bits += fan_in_bits
        stripes = _merge_round(stripes, fan_in_bits, prefix_bits)
    return stripes.select(F.inline("entries")).drop("leading")


def _leading_bits() -> Column:
    return F.conv(
        F.substring(F.hex("digest.sha256"), 1, LEADING_BITS // 4), 16, 10
    ).cast("long")


def _merge_round(stripes: DataFrame, fan_in_bits: int, prefix_bits: int) -> DataFrame:
    """Split stripes on ``prefix_bits`` leading bits and merge every ``2**fan_in_bits`` runs."""

    def get_stripe_id(entry: Column) -> Column:
        return F.shiftright(entry.leading, LEADING_BITS - prefix_bits)

    def build_stripe(stripe_id: Column) -> Column:
        entries = F.filter("entries", lambda entry: get_stripe_id(entry) == stripe_id)
        return F.struct(stripe_id.alias("stripe"), entries.alias("entries"))

    substripes = F.transform(
        F.array_distinct(F.transform("entries", get_stripe_id)), build_stripe
    )
    merged = F.sort_array(F.flatten(F.collect_list("entries")))
    return (
        stripes.select(
            F.shiftright("run", fan_in_bits).alias("run"), F.inline(substripes)
        )
        .groupBy("run", "stripe")
        .agg(let(merged, _deduplicate_by_digest).alias("entries"))
    )


def _deduplicate_by_digest(entries: Column) -> Column:
    """Keep the first entry per digest in a sorted array, summing ``copies`` across duplicates."""
    size = F.size(entries)
    starts = F.filter(
        F.sequence(F.lit(0), size - 1),
        lambda i: ~entries[i].digest.eqNullSafe(F.get(entries, i - 1).digest),
    )

    def merge_group(start: Column, end: Column) -> Column:
        group = F.slice(entries, start + 1, end - start)
        copies = F.aggregate(
            group, F.lit(0).cast("long"), lambda acc, entry: acc + entry.copies
        )
        return entries[start].withField("copies", copies)

    return let(
        starts,
        lambda idx: F.zip_with(
            idx, F.array_append(F.slice(idx, 2, size), size), merge_group
        ),
    )
