"""Filters and aggregations for the cause-of-death lines on certificates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalsheets.codes import CHAIN_LINES, DISPLAYED_LINES
from vitalsheets.plans.columns import CAUSE_FIELDS

# SQL expression for each pivoted cause column: the source field on the matching line, else null.
CAUSE_PIVOT_EXPRS = {
    f"{prefix}_{line}": f"if(code = {line}, {source_col}, NULL)"
    for line in DISPLAYED_LINES
    for prefix, source_col in CAUSE_FIELDS.items()
}


def get_causes(death_cause: DataFrame) -> DataFrame:
    """Return all cause rows, with ``pid`` renamed to ``cert_id``."""
    return death_cause.withColumnRenamed("pid", "cert_id")


def in_chain() -> Column:
    """Build a predicate for cause rows in the causal chain that led to death."""
    return F.col("code").isin(*CHAIN_LINES)


def get_chain_causes(death_cause: DataFrame) -> DataFrame:
    """Return the rows in the causal chain, which determine a certificate's diagnosis groups."""
    return get_causes(death_cause).where(in_chain())


def get_shown_causes(death_cause: DataFrame) -> DataFrame:
    """Return the cause rows for the five lines of the printed certificate."""
    return get_causes(death_cause).where(F.col("code").isin(*DISPLAYED_LINES))


def pivot_causes(df: DataFrame, *keys: str, **extra_aggs: Column) -> DataFrame:
    """Group by ``keys``, pivot the cause rows into columns and compute any ``extra_aggs``.

    If a line has multiple versions, the maximum of each field is taken independently.
    """
    max_aggs = (
        F.expr(f"max({expr}) AS {name}") for name, expr in CAUSE_PIVOT_EXPRS.items()
    )
    return df.groupBy(*keys).agg(
        *max_aggs, *(agg.alias(name) for name, agg in extra_aggs.items())
    )


def get_underlying_codes(death_cause: DataFrame) -> DataFrame:
    """Return each certificate's stated ``underlying_mkb``: the last non-null code in its chain."""
    return (
        get_chain_causes(death_cause)
        .where(F.col("mkb").isNotNull())
        .groupBy("cert_id")
        .agg(F.max(F.struct("code", "mkb"))["mkb"].alias("underlying_mkb"))
    )


def build_letter_bitmasks(df: DataFrame, letters: str) -> DataFrame:
    """Build a bitmask per certificate of the ``letters`` that its codes start with.

    Bit i of ``letter_bits`` represents ``letters[i]``. Certificates with no match are omitted.
    """
    return (
        df.withColumn("position", F.position(F.substring("mkb", 1, 1), F.lit(letters)))
        .where("position > 0")
        .groupBy("cert_id")
        .agg(F.expr("bit_or(shiftleft(1, position - 1))").alias("letter_bits"))
    )
