"""Match diagnosis codes against a table of exact, prefix and range rules by equi-join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalsheets.operators.joins import hot_keys, is_small, skew_join

EXACT, PREFIX, RANGE = "exact", "prefix", "range"

_LISTED_OP = "listed"
_KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}
_NON_ASCII = 128
_SECOND_CHARACTER_CLASSES = 12


def match_rules(df: DataFrame, rules: DataFrame, how: str = "inner") -> DataFrame:
    """Label rows by the rules (``op``, ``lo``, ``hi``) that their ``mkb`` matches.

    The remaining rule columns form the label. Each row is returned once per matching label, even
    if several of that label's rules match. With ``how="left"``, unmatched rows get a null label.

    Each rule is indexed by the code buckets it overlaps, and a code is compared only with the
    rules in its own bucket. A small index is broadcast to avoid shuffling ``df``. A larger one is
    joined to the distinct codes.
    """
    label_cols = [name for name in rules.columns if name not in ("op", "lo", "hi")]
    index = _build_interval_index(rules, label_cols)
    code = F.col("mkb").cast("binary")
    condition = (
        (_bucket(F.col("mkb")) == F.col("_bucket"))
        & (code >= F.col("_from"))
        & (code < F.col("_until"))
    )
    if is_small(index):
        # Coalesce the small index to one partition to remove overlaps without a shuffle.
        index = F.broadcast(_remove_overlaps(index.coalesce(1), label_cols))
        return df.join(index, condition, how).select(*df.columns, *label_cols)
    codes = (
        df.select("mkb").distinct().join(_remove_overlaps(index, label_cols), condition)
    )
    return skew_join(
        df, codes.select("mkb", *label_cols), ["mkb"], how, hot=hot_keys(df, "mkb")
    )


def satisfies(code: Column, rule: Column) -> Column:
    """Check whether a code matches one rule, given as a struct of ``op``, ``lo`` and ``hi``."""
    op, lo, hi = rule["op"], rule["lo"], rule["hi"]
    return (
        F.when(op == EXACT, code == lo)
        .when(op == PREFIX, code.startswith(lo))
        .when(op == RANGE, (code >= lo) & (code < hi))
        .when(
            op == _LISTED_OP,
            lo.contains(F.to_json(F.struct(code.alias("mkb")), _KEEP_NULLS_OPTIONS)),
        )
    )


def build_list_rule(codes: Column) -> Column:
    """Build a ``satisfies`` rule matching the codes in an array of ``mkb`` structs, even null."""
    codes_json = F.to_json(codes, _KEEP_NULLS_OPTIONS)
    null_bound = F.lit(None).cast("string")
    return F.struct(
        F.lit(_LISTED_OP).alias("op"), codes_json.alias("lo"), null_bound.alias("hi")
    )


def _build_interval_index(rules: DataFrame, label_cols: Sequence[str]) -> DataFrame:
    """Convert each rule to a half-open UTF-8 byte interval, with one row per bucket it overlaps."""
    op, lo, hi = F.col("op"), F.col("lo"), F.col("hi")
    lower_bound = lo.cast("binary")
    # Appending 0x00 gives a string's immediate successor, and 0xFF never occurs in UTF-8.
    upper_bound = (
        F.when(op == EXACT, F.concat(lower_bound, F.lit(b"\x00")))
        .when(op == PREFIX, F.concat(lower_bound, F.lit(b"\xff")))
        .when(op == RANGE, hi.cast("binary"))
    )
    max_code = F.when(op == RANGE, hi).otherwise(F.concat(lo, F.lit("~")))
    return rules.where((lo != "") & (lower_bound < upper_bound)).select(
        *label_cols,
        lower_bound.alias("_from"),
        upper_bound.alias("_until"),
        F.explode(F.sequence(_bucket(lo), _bucket(max_code))).alias("_bucket"),
    )


def _remove_overlaps(index: DataFrame, label_cols: Sequence[str]) -> DataFrame:
    """Trim intervals so they are disjoint within each label and bucket."""
    window = Window.partitionBy("_bucket", *label_cols).orderBy("_from", "_until")
    max_prior_end = F.max("_until").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return index.withColumn("_from", F.greatest("_from", max_prior_end)).where(
        "_from < _until"
    )


def _bucket(code: Column) -> Column:
    """Compute an order-preserving bucket id from a code's first two characters.

    The second character is classed as one of the ten digits, below "0" or above "9". Codes that
    start with a non-ASCII character share the last bucket.
    """
    first_ord = F.ascii(code)
    digit_offset = F.ascii(F.substring(code, 2, 1)) - (ord("0") - 1)
    second_class = F.least(
        F.greatest(digit_offset, F.lit(0)), F.lit(_SECOND_CHARACTER_CLASSES - 1)
    )
    return F.least(
        first_ord * _SECOND_CHARACTER_CLASSES + second_class,
        F.lit(_NON_ASCII * _SECOND_CHARACTER_CLASSES),
    )
