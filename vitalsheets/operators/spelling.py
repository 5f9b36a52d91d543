"""Similarity join: find spellings within edit distance 2 without comparing all pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalsheets.operators.joins import tiled_join
from vitalsheets.workspace import materialize

MAX_EDITS = 2

# The number of two-character deletions is quadratic in string length. Strings longer than this use
# segment signatures instead, which are equally selective at that length.
MAX_LENGTH_FOR_DELETIONS = 40


def find_similar_spellings(spellings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find all pairs of distinct ``text`` values with equal ``keys`` and edit distance at most 2.

    The input must be deduplicated. Returns the keys, ``text_a`` < ``text_b`` and ``edits``.

    Strings are indexed by signatures chosen so that any two similar strings share at least one.
    Joining on the signature yields candidate pairs, which are verified by Levenshtein distance.
    """
    length = F.length("text")
    deletions = _deletion_signatures(
        spellings.where(length <= MAX_LENGTH_FOR_DELETIONS)
    )
    segments = _segment_signatures(
        spellings.where(length > MAX_LENGTH_FOR_DELETIONS - MAX_EDITS)
    )
    signatures = deletions.select(*keys, "text", "signature").union(
        segments.select(*keys, "text", "signature")
    )
    signatures = materialize(signatures.distinct())
    sides = (
        signatures.withColumnRenamed("text", side) for side in ("text_a", "text_b")
    )
    return (
        tiled_join(*sides, ["signature", *keys])
        .where("text_a < text_b")
        .select(*keys, "text_a", "text_b")
        .distinct()
        .withColumn("edits", F.levenshtein("text_a", "text_b", MAX_EDITS))
        .where("edits >= 0")
    )


def _deletion_signatures(spellings: DataFrame) -> DataFrame:
    """Hash every variant of each string with zero, one or two characters deleted.

    Deleting the edited characters from two similar strings produces the same variant. Deleting at
    a position past the end is a no-op.
    """
    return (
        spellings.selectExpr("*", "explode(sequence(1, length(text) + 1)) AS i")
        .selectExpr("*", "explode(sequence(i, greatest(i, length(text)))) AS j")
        .selectExpr(
            "*", "xxhash64(overlay(overlay(text, '', i, 1), '', j, 1)) AS signature"
        )
    )


def _segment_signatures(spellings: DataFrame) -> DataFrame:
    """Hash three segments of each string, for every possible length and offset of a shorter match.

    Two edits leave at least one third of the shorter string intact, shifted by at most two places.
    """
    return (
        spellings.selectExpr("*", "explode(sequence(0, 2)) AS shorter_by")
        .selectExpr("*", "int((length(text) - shorter_by) DIV 3) AS third")
        .selectExpr("*", "explode(sequence(0, 2)) AS piece")
        .selectExpr("*", "explode(sequence(-2, 2)) AS shift")
        .where("piece * third + shift >= 0")
        .selectExpr("*", "substring(text, piece * third + shift + 1, third) AS content")
        .selectExpr("*", "xxhash64(piece, content) AS signature")
    )
