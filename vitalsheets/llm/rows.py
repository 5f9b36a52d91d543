"""Relational helpers shared by several operators, built on plain DataFrame operations."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalsheets.operators.joins import broadcast_if_small, hot_keys, skew_join
from vitalsheets.operators.ordering import sort_with_position
from vitalsheets.workspace import materialize

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Maximum number of copies of a row generated in a single batch.
COPIES_PER_BATCH = 1_000


def text_or_empty(name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(name), F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``; in a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def row_key(*content_cols: Column | str) -> Column:
    """Build a join key from the id and a content hash, so null and duplicate ids can be joined."""
    return F.struct(F.col("doc_id"), F.xxhash64(*content_cols).alias("content")).alias(
        "row_key"
    )


def deduplicate_by_row_key(df: DataFrame, other: DataFrame) -> DataFrame:
    """Keep one row per ``row_key``, partitioned for a join with the materialized table ``other``.

    A materialized key has nullable fields. Unless both key types match exactly, Spark casts one of
    them for the join, which triggers a second shuffle.
    """
    key = F.col("row_key").cast(other.schema["row_key"].dataType)
    return df.withColumn("row_key", key).dropDuplicates(["row_key"])


def replicate_rows(
    docs: DataFrame, key: Column, decisions: DataFrame, copies: Column
) -> DataFrame:
    """Replicate each full row of ``docs`` by the sum of ``copies`` over its rows in ``decisions``.

    ``key`` computes the ``row_key`` used in ``decisions``. Rows with the same key are treated as
    identical. Hot keys are deduplicated before the shuffle and replicated across many tasks.
    """
    totals = decisions.groupBy("row_key").agg(
        F.sum(copies.cast("long")).alias("copies")
    )
    copy_counts = materialize(totals.where("copies > 0"))
    distinct = deduplicate_by_row_key(
        docs.select(key, F.struct("*").alias("row")), copy_counts
    )
    is_hot = F.col("copies") > COPIES_PER_BATCH
    selected = distinct.join(copy_counts.where(~is_hot), "row_key")
    if not (hot_counts := copy_counts.where(is_hot)).isEmpty():
        selected = selected.unionByName(
            _batch_copies(distinct.join(hot_counts, "row_key"))
        )
    return selected.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def _batch_copies(hot_rows: DataFrame) -> DataFrame:
    batch_start = F.explode(
        F.sequence(F.lit(0), F.col("copies") - 1, F.lit(COPIES_PER_BATCH))
    )
    # Set the partition count explicitly, or Spark would coalesce these seemingly small partitions.
    n_partitions = int(hot_rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    batches = hot_rows.withColumn("first", batch_start).repartition(
        n_partitions, "row_key", "first"
    )
    batch_size = F.least(F.col("copies") - F.col("first"), F.lit(COPIES_PER_BATCH))
    return batches.select("row_key", "row", batch_size.alias("copies"))


def skew_aware_join(
    df: DataFrame, other: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a materialized ``df`` to a table unique on ``key``, detecting and salting hot keys."""
    return skew_join(df, other, [key], how, hot=hot_keys(df, key))


def with_running_total(
    df: DataFrame,
    value_col: str,
    order: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``running_total``, the inclusive cumulative sum of ``value_col`` within each group.

    A range sort spreads a large group across partitions. Each partition is summed independently and
    offset by the total of the preceding ones, so no task has to process an entire group. Null keys
    compare equal.
    """
    partitioned = sort_with_position(df, [*within, *order]).withColumns(
        # A monotonically increasing id stores its partition id above the low 33 bits.
        {"_slice": F.shiftright("position", 33), "_group": F.to_json(F.struct(*within))}
    )
    totals = partitioned.groupBy("_group", "_slice").agg(
        F.sum(value_col).alias("total")
    )
    cumulative_total = F.sum("total").over(
        Window.partitionBy("_group").orderBy("_slice")
    )
    offsets = materialize(
        totals.select(
            "_group", "_slice", (cumulative_total - F.col("total")).alias("_start")
        )
    )
    local_total = F.sum(value_col).over(
        Window.partitionBy("_slice", "_group").orderBy("position")
    )
    return partitioned.join(broadcast_if_small(offsets), ["_slice", "_group"]).select(
        *df.columns, (F.col("_start") + local_total).alias("running_total")
    )
