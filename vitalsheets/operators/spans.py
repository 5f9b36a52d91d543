"""Interval join: aggregate the date spans that cover each query day.

Joining days to spans by key and then filtering costs O(days * spans) per key. That is cheapest for
keys with few days, but too expensive for hot keys such as the placeholder id shared by all
unidentified people. For those keys the calendar is split into aligned blocks of 1, 2, 4, ... days,
as in a segment tree. A span is the disjoint union of at most two blocks of each size, and a day
falls in one block of each size, so they can be matched by an equi-join on the block.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalsheets.operators.frames import union_by_name
from vitalsheets.operators.joins import hot_keys, skew_join

# Keys with more query days than this use the block join. Both strategies are exact.
FEW_DAYS = 16


def aggregate_covering_spans(
    query_days: DataFrame,
    spans: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Callable[[str], Column]],
    by: Sequence[str] = (),
    every_day: bool = False,
) -> DataFrame:
    """Aggregate the spans that cover each query day, per key.

    Args:
        query_days: the ``keys`` and a date ``day``. Duplicates are allowed; rows with a null are
            ignored.
        spans: the ``keys``, the dates ``first_day`` and ``last_day`` (inclusive, null for
            unbounded), and the ``by`` and ``measures`` columns.
        measures: aggregate function per measure. Must support re-aggregation, like min, max or sum.
        by: additional span columns to group by.
        every_day: also return query days that no span covers, with null measures.

    Returns:
        One row per key, ``day`` and ``by`` value covered by at least one span.
    """
    calendars = _build_calendars(query_days, keys)
    joined = skew_join(spans, calendars.drop("days"), keys, hot=hot_keys(spans, *keys))
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in measures.items()]

    direct_matches = joined.selectExpr("*", "explode(few_days) AS day").where(
        "day BETWEEN coalesce(first_day, day) AND coalesce(last_day, day)"
    )
    block_keys = [*keys, "level", "block"]
    block_matches = (
        _split_spans_into_blocks(joined.where("few_days IS NULL"))
        .groupBy(*block_keys, *by)
        .agg(*agg_exprs)
        .join(
            _map_days_to_blocks(calendars.where("few_days IS NULL"), keys), block_keys
        )
    )

    columns = [*keys, "day", *by, *measures]
    result_dfs = [direct_matches.select(*columns), block_matches.select(*columns)]
    if every_day:
        result_dfs.append(calendars.select(*keys, F.explode("days").alias("day")))
    return union_by_name(result_dfs).groupBy(*keys, "day", *by).agg(*agg_exprs)


def _build_calendars(query_days: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect each key's query days, their min and max, and the level of a block covering them.

    The set of distinct days is bounded by the date range, regardless of the key's row count.
    """
    return (
        query_days.where(" AND ".join(f"{name} IS NOT NULL" for name in (*keys, "day")))
        .groupBy(*keys)
        .agg(F.collect_set("day").alias("days"))
        .selectExpr(
            "*",
            f"if(size(days) <= {FEW_DAYS}, days, NULL) AS few_days",
            "array_min(days) AS origin",
            "array_max(days) AS horizon",
            "length(bin(datediff(array_max(days), array_min(days)))) AS top_level",
        )
    )


def _map_days_to_blocks(calendars: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Map each query day to its block at every level. Blocks are numbered from ``origin``."""
    return (
        calendars.selectExpr(*keys, "origin", "top_level", "explode(days) AS day")
        .selectExpr("*", "explode(sequence(0, top_level)) AS level")
        .selectExpr(
            *keys, "day", "level", "shiftright(datediff(day, origin), level) AS block"
        )
    )


def _split_spans_into_blocks(spans: DataFrame) -> DataFrame:
    """Clip each span to its key's query range and split it into the fewest aligned blocks.

    A span that reaches the last query day (``horizon``) is extended to the end of the top-level
    block, so the common case of a span covering every query day needs only one block.
    """
    clipped = spans.selectExpr(
        "*",
        "datediff(greatest(first_day, origin), origin) AS start",
        "if(last_day < horizon, datediff(last_day, origin) + 1, shiftleft(1, top_level)) AS stop",
    ).where("start < stop")
    # At each level, the span fully covers the blocks in the half-open range [lowest, beyond).
    block_ranges = (
        clipped.selectExpr(
            "*", "explode(sequence(0, length(bin(stop - start)) - 1)) AS level"
        )
        .selectExpr(
            "*",
            "-shiftright(-start, level) AS lowest",
            "shiftright(stop, level) AS beyond",
        )
        .where("lowest < beyond")
    )
    # Sibling blocks are covered by their parent, leaving at most one unpaired block at each end.
    unpaired = (
        "array(if(lowest % 2 = 1, lowest, NULL), if(beyond % 2 = 1, beyond - 1, NULL))"
    )
    return block_ranges.selectExpr("*", f"explode({unpaired}) AS block").where(
        "block IS NOT NULL"
    )
