"""Skew-tolerant joins and size-checked broadcasts."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalsheets.operators.frames import union_by_name
from vitalsheets.workspace import materialize

BROADCAST_BYTES = 16 * 1024 * 1024

# Number of salt buckets per hot key.
SALTS = 1024

# A key with at least this many rows is hot. Hot keys are detected by sampling, and the most
# frequent are salted. This affects only which task joins a row; any remaining skew is left to
# adaptive query execution (AQE).
HOT_ROWS = 10_000
MEASURED_SHARE = 0.01
MOST_SALTED_KEYS = 200

# Target number of rows from each side per tile in a many-to-many join.
TILE_ROWS = 1_000

# Spark reads an input of this size in one task anyway, so it needs no skew handling.
UNSPLIT_BYTES = 4 * 1024 * 1024


def is_small(rows: DataFrame) -> bool:
    """Check whether a DataFrame of scalar columns is small enough to broadcast. Runs a job."""
    string_cols = [name for name, dtype in rows.dtypes if dtype == "string"]
    row_bytes = F.octet_length(F.concat_ws("", *string_cols)) + 8 * (
        len(rows.columns) + 1
    )
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame is small; otherwise leave it to a shuffle join."""
    return F.broadcast(rows) if is_small(rows) else rows


def hot_keys(rows: DataFrame, *keys: str) -> list[int]:
    """Return the hot key hashes for a join on exactly ``keys``. Scans the key columns once."""
    if _estimate_source_bytes(rows) < UNSPLIT_BYTES:
        return []
    sample = rows.select(F.xxhash64(*keys).alias("key")).sample(MEASURED_SHARE, seed=0)
    return _hottest(
        sample.groupBy("key").agg((F.count("*") / MEASURED_SHARE).alias("rows"))
    )


def get_hot_keys_from_counts(counts: DataFrame, key: str, rows: str) -> list[int]:
    """Like ``hot_keys``, but use the precomputed per-key counts in the column named by ``rows``."""
    return _hottest(
        counts.select(F.xxhash64(key).alias("key"), F.col(rows).alias("rows"))
    )


def _hottest(counts: DataFrame) -> list[int]:
    hot_counts = counts.where(F.col("rows") >= HOT_ROWS).orderBy(F.desc("rows"))
    return [row.key for row in hot_counts.take(MOST_SALTED_KEYS)]


def build_key_prefilter(
    keys_df: DataFrame, key: str
) -> Callable[[DataFrame], DataFrame]:
    """Build a shuffle-free filter that drops most rows whose ``key`` is not in ``keys_df``.

    There are no false negatives, so a later join on the key gives the same result. The keys are
    broadcast as a Bloom filter of at most ``BROADCAST_BYTES``. The false positive rate rises
    beyond a few million keys.
    """
    key_hash = F.xxhash64(key)
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, hash({n}, xxhash64(`{key}`)) & 63)" for n in range(3)
        )
    )

    @cache
    def build_bloom_filter() -> tuple[Column, DataFrame]:
        word_index = F.pmod(
            key_hash, F.lit(min(keys_df.count() // 4 + 1, BROADCAST_BYTES // 16))
        )
        bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bitmask).alias("_bits")
        )
        return word_index, F.broadcast(materialize(bloom_df))

    def apply_prefilter(rows: DataFrame) -> DataFrame:
        if dict(rows.dtypes)[key] != dict(keys_df.dtypes)[key]:
            raise TypeError(f"the key {key} must have the same type on both sides")
        if _estimate_source_bytes(rows) < UNSPLIT_BYTES:
            return rows
        word_index, bloom_df = build_bloom_filter()
        might_contain = F.col("_bits").bitwiseAND(bitmask) == bitmask
        return rows.join(
            bloom_df, (word_index == F.col("_word")) & might_contain, "left_semi"
        )

    return apply_prefilter


def skew_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
    hot: Sequence[int] = (),
) -> DataFrame:
    """Join ``rows`` to ``other`` on ``keys`` and an optional ``where`` condition, handling skew.

    The keys in ``hot``, from ``hot_keys``, are salted by input partition id, which preserves their
    distribution. Matching rows in ``other`` are replicated to every salt.

    Any other skewed partition is left to AQE, which splits it only if both inputs come directly
    from a shuffle and no downstream step relies on the join's partitioning. An adjacent aggregate
    or join on the same keys would prevent that. Adding a hash of the keys to the join condition
    gives the join its own partitioning without changing the result. AQE detects skew by compressed
    size, so it misses large numbers of identical rows; pass ``hot`` in that case.

    Splitting does not reduce the output size, so ``other`` should have few rows per key.
    """
    if how not in ("inner", "left", "left_semi"):
        raise ValueError(f"a {how} join cannot be split by its left side")
    if hot:
        is_hot = F.xxhash64(*keys).isin(*hot)
        # Unlike a random salt, the partition id is stable across task retries.
        salt = F.when(is_hot, F.spark_partition_id() % SALTS).otherwise(0)
        salts = F.sequence(F.lit(0), F.when(is_hot, SALTS - 1).otherwise(0))
        rows = rows.withColumn("_salt", salt)
        other = other.withColumn("_salt", F.explode(salts))
        return skew_join(rows, other, [*keys, "_salt"], how, where).drop("_salt")
    left_types = dict(rows.dtypes)
    right_types = dict(other.dtypes)
    if any(left_types[key] != right_types[key] for key in keys):
        raise TypeError(f"the keys {list(keys)} must have the same types on both sides")
    key_aliases = {key: f"_other_{key}" for key in keys}
    seed = F.lit(",".join(right_types))
    conditions = [F.col(key) == F.col(alias) for key, alias in key_aliases.items()]
    conditions.append(F.hash(seed, *keys) == F.hash(seed, *key_aliases.values()))
    if where is not None:
        conditions.append(where)
    return rows.join(other.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def tiled_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join two deduplicated DataFrames that may both be skewed on the same key.

    Each side of a skewed key is split into buckets of about ``TILE_ROWS`` rows. Every bucket pair
    (tile) gets its own join key, distributing the work across tasks. Reads both inputs twice.
    """
    sides = {"_left": left, "_right": right}
    tagged = union_by_name(
        df.select(*keys, F.lit(1).alias(side)) for side, df in sides.items()
    )
    bucket_counts = (F.ceil(F.count(side) / TILE_ROWS).alias(side) for side in sides)
    skewed_keys = materialize(
        tagged.groupBy(*keys).agg(*bucket_counts).where("_left * _right > 1")
    )
    if skewed_keys.isEmpty():
        return left.join(right, list(keys))
    skewed_keys = broadcast_if_small(skewed_keys)

    def assign_tiles(this_side: str, other_side: str) -> DataFrame:
        df = (
            sides[this_side]
            .join(skewed_keys, list(keys), "left")
            .fillna(1, list(sides))
        )
        df = df.withColumn(
            this_side, F.pmod(F.xxhash64(*sides[this_side].columns), F.col(this_side))
        )
        return df.withColumn(
            other_side, F.explode(F.sequence(F.lit(0), F.col(other_side) - 1))
        )

    return (
        assign_tiles("_left", "_right")
        .join(assign_tiles("_right", "_left"), [*keys, *sides])
        .drop(*sides)
    )


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    agg_exprs: Mapping[str, Column],
    *,
    spread_by: str,
    having: Column | None = None,
) -> DataFrame:
    """Add group aggregates to each row, like a window, without moving a group to one partition.

    Rows are salted by a hash of ``spread_by``, which should vary within a group. Each group's
    totals are replicated only to the salts that occur in it. A small group therefore adds no extra
    rows, and a hot one is joined across up to ``SALTS`` buckets.

    Key comparison is null-safe. Groups whose totals fail ``having`` are dropped.
    """
    salted = rows.withColumns(
        {
            "_group": F.struct(*keys),
            "_salt": F.pmod(F.xxhash64(spread_by), F.lit(SALTS)),
        }
    )
    group_totals = salted.groupBy(*keys).agg(
        F.collect_set("_salt").alias("_salts"),
        *(expr.alias(name) for name, expr in agg_exprs.items()),
    )
    if having is not None:
        group_totals = group_totals.where(having)
    replicated_totals = group_totals.select(
        F.struct(*keys).alias("_group"), F.explode("_salts").alias("_salt"), *agg_exprs
    )
    return salted.join(replicated_totals, ["_salt", "_group"]).drop("_salt", "_group")


def _estimate_source_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the source tables from plan statistics, without running a job."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        sources.apply(index).stats().sizeInBytes() for index in range(sources.size())
    )
