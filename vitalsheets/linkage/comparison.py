"""Field-level profile comparison and fuzzy matching of field values."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from itertools import combinations, product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalsheets.operators.frames import create_constant_table, union_by_name
from vitalsheets.operators.joins import tiled_join

NAME_FIELDS = ("surname", "firstname", "lastname")
DATE_FIELDS = ("birth_day", "death_day")
FIELDS = (*NAME_FIELDS, *DATE_FIELDS, "address")

DIFFERENT, NEAR, EQUAL, MISSING = range(4)
# A pattern encodes the fields' comparison levels as base-4 digits, first field most significant.
PATTERNS = np.array(list(product(range(4), repeat=len(FIELDS))))

# The segment count does not affect recall. More segments produce more signatures, each shared by
# fewer strings.
_NUM_SEGMENTS = 6


def comparison_levels(left: Column, right: Column) -> list[Column]:
    """Return the comparison level of each field for two profiles."""
    levels = []
    for name in FIELDS:
        a, b = left[name], right[name]
        is_similar = (
            _are_dates_similar(a, b)
            if name in DATE_FIELDS
            else _are_texts_similar(a, b)
        )
        level = (
            F.when(a == b, EQUAL)
            .when(is_similar, NEAR)
            .when(a != b, DIFFERENT)
            .otherwise(MISSING)
        )
        levels.append(level)
    return levels


def encode_pattern(levels: Iterable[Column]) -> Column:
    return reduce(lambda pattern, level: pattern * 4 + level, levels)


def value_counts(profiles: DataFrame) -> DataFrame:
    """Count profiles by ``field`` and ``value``, with values cast to strings."""
    string_fields = profiles.select(
        *(F.col("profile")[name].cast("string").alias(name) for name in FIELDS)
    )
    field_values = string_fields.unpivot([], list(FIELDS), "field", "value")
    return field_values.dropna().groupBy("field", "value").count()


def find_similar_values(values: DataFrame) -> DataFrame:
    """Find the distinct pairs of similar values in the output of ``value_counts``.

    Returns their hashes ``a`` and ``b``, their ``field``, and the number of profile ``pairs`` with
    those values. Candidates are joined on signatures, at least one of which any two similar values
    share, and then verified with a full comparison.
    """
    is_date = F.col("field").isin(*DATE_FIELDS)
    # Each value expands to dozens of signatures, so even a small table is worth repartitioning.
    values = values.repartition(
        values.sparkSession.sparkContext.defaultParallelism, "value"
    )
    signatures = union_by_name(
        [
            _date_signatures(values.where(is_date)),
            _text_signatures(values.where(~is_date)),
        ]
    )
    join_keys = ["signature", "field"]
    probe_signatures = signatures.select(*join_keys, "value", "count")
    index_signatures = signatures.where("own").selectExpr(
        *join_keys, "value AS other", "count AS others"
    )
    a, b = F.col("value"), F.col("other")
    return (
        tiled_join(probe_signatures, index_signatures, join_keys)
        .where(
            "length(value) > length(other) OR length(value) = length(other) AND value > other"
        )
        .where(
            F.when(is_date, _are_dates_similar(a, b)).otherwise(
                _are_texts_similar(a, b)
            )
        )
        .selectExpr(
            "field",
            "xxhash64(field, value) AS a",
            "xxhash64(field, other) AS b",
            "count * others AS pairs",
        )
        .distinct()
    )


def _are_dates_similar(a: Column, b: Column) -> Column:
    date_a = a.try_cast("date")
    date_b = b.try_cast("date")
    days_apart = F.abs(F.datediff(date_a, date_b))
    # A single-digit typo preserves either the year and month or the day of the month, so other
    # pairs can skip the string comparison.
    is_possible_typo = (days_apart <= 30) | (
        F.dayofmonth(date_a) == F.dayofmonth(date_b)
    )
    return (days_apart <= 3) | (is_possible_typo & (F.levenshtein(a, b, 1) >= 0))


def _are_texts_similar(a: Column, b: Column) -> Column:
    return F.levenshtein(a, b, 2) >= 0


def _date_signatures(dates: DataFrame) -> DataFrame:
    """Generate signatures for matching similar dates.

    These are the date string with at most one character deleted, and each four-day window that
    contains the date.
    """
    deletion_hashes = "transform(sequence(1, length(value) + 1), i -> xxhash64(overlay(value, '', i, 1)))"
    date_windows = (
        "transform(sequence(0L, 3L), i -> unix_date(try_cast(value AS date)) + i)"
    )
    return dates.selectExpr(
        "*",
        f"explode(array_union({deletion_hashes}, {date_windows})) AS signature",
        "true AS own",
    )


def _text_signatures(texts: DataFrame) -> DataFrame:
    """Generate signatures by splitting each string into segments and dropping two of them.

    A string is split at its ``own`` segment boundaries and at those of any shorter similar string.
    Two edits affect at most two segments of the shorter string. The prefix and suffix around them
    are unchanged, and the text between them shifts by at most one position. Unlike character
    deletion, this produces no more signatures for a long address than for a name.
    """
    variants = [
        (i, j, shorter_by, shift, shorter_by == shift == 0)
        for i, j in combinations(range(_NUM_SEGMENTS), 2)
        for shorter_by in range(3)
        for shift in (range(shorter_by - 1, 2) if j > i + 1 else [0])
    ]
    schema = "i int, j int, shorter_by int, shift int, own boolean"
    length = F.length("value") - F.col("shorter_by")
    i = F.col("i")
    j = F.col("j")

    def slice_segments(
        first: Column | int, stop: Column | int, shift: Column | int
    ) -> Column:
        start, end = (
            F.floor(length * segment / _NUM_SEGMENTS).cast("int")
            for segment in (first, stop)
        )
        return F.col("value").substr(start + shift + 1, end - start)

    retained_segments = (
        slice_segments(0, i, 0),
        slice_segments(i + 1, j, F.col("shift")),
        slice_segments(j + 1, _NUM_SEGMENTS, F.col("shorter_by")),
    )
    text_variants = texts.crossJoin(
        F.broadcast(create_constant_table(texts.sparkSession, variants, schema))
    )
    return text_variants.where(length > 0).select(
        *texts.columns,
        F.xxhash64(length, i, j, *retained_segments).alias("signature"),
        "own",
    )
