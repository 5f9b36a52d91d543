"""Sort and number rows without passing a whole group through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalsheets.operators.joins import broadcast_if_small
from vitalsheets.workspace import checkpoint


def sort_with_position(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort across the cluster and add a rising ``position``, consecutive within a partition.

    A sort picks its partition bounds from a sample, anew each time it runs. The result is
    checkpointed so that every reader sees the same partitions. ``order`` should end in a column
    that varies, since rows that tie share a partition.
    """
    return checkpoint(
        rows.orderBy(*order).withColumn("position", F.monotonically_increasing_id())
    )


def number_rows(
    rows: DataFrame, order: Sequence[Column | str], within: Sequence[str] = ()
) -> DataFrame:
    """Add ``row_no``, counting from 1 in each group, and ``group_size``. Null keys are equal."""
    return number_ordered_rows(
        sort_with_position(rows, [*within, *order]), within
    ).select(*rows.columns, "row_no", "group_size")


def number_ordered_rows(ordered: DataFrame, within: Sequence[str]) -> DataFrame:
    """Like ``number_rows``, for rows that ``in_fixed_order`` has sorted by their groups first.

    The sort lays a large group over many partitions. Only the sizes of these slices, one row per
    group and partition, go through a window, which finds the number that each slice starts from.
    """
    sliced = ordered.withColumns(
        {
            # A monotonically increasing id holds its partition above the low 33 bits.
            "_slice": F.shiftright("position", 33),
            "_group": F.to_json(F.struct(*within)),
        }
    )
    sizes = checkpoint(
        sliced.groupBy("_group", "_slice").agg(
            F.count("*").alias("rows"), F.max("position").alias("last_position")
        )
    )
    group = Window.partitionBy("_group")
    shifts = sizes.select(
        "_group",
        "_slice",
        (F.sum("rows").over(group.orderBy("_slice")) - F.col("last_position")).alias(
            "_shift"
        ),
        F.sum("rows").over(group).alias("group_size"),
    )
    return sliced.join(broadcast_if_small(shifts), ["_slice", "_group"]).select(
        *ordered.columns,
        (F.col("position") + F.col("_shift")).alias("row_no"),
        "group_size",
    )
