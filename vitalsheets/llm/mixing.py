"""Mix sources to target weights by systematic sampling, using only DataFrame functions."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalsheets.llm.rows import (
    WORD_PATTERN,
    skew_aware_join,
    row_key,
    with_running_total,
    replicate_rows,
    text_or_empty,
)
from vitalsheets.operators.ordering import number_rows
from vitalsheets.workspace import materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
SourceWeighter = Callable[[DataFrame], DataFrame]

# Expected copy counts are summed in fixed point, so the result is independent of summation order.
FIXED_POINT_SCALE = 1 << 40


def fixed_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> SourceWeighter:
    """Assign ``weights`` to the listed sources and ``default_weight`` to all others."""
    weight = F.lit(float(default_weight))
    for source, value in weights.items():
        weight = F.when(F.col("source").eqNullSafe(source), float(value)).otherwise(
            weight
        )
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(cycle: Sequence[float]) -> SourceWeighter:
    """Assign the weights in ``cycle`` round-robin to sources sorted by code point, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        cycle_idx = ((F.col("row_no") - 1) % len(cycle)).cast("int")
        numbered = number_rows(sources, [F.col("source").asc_nulls_last()])
        return numbered.select(
            *sources.columns, F.lit(list(cycle))[cycle_idx].alias("weight")
        )

    return assign_weights


def plan_mix(
    docs: DataFrame,
    weighter: SourceWeighter,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times to sample each row of ``docs`` (``doc_id``, ``source``, ``text``).

    A budget of ``share`` times the total word count is allocated to sources by weight. Each target
    is capped at ``max_repeats`` times the source's word count, with the excess redistributed by
    weight.

    A document's expected copy count is target / source size. These counts are accumulated per
    source from a random offset, and a document is sampled once for each integer the running total
    crosses, which rounds its expected count up or down. Sorting documents by size keeps the sampled
    word count's deviation from the target within the length of the longest document.

    Returns one row per input row: ``doc_id``, ``source``, ``size``, ``source_size``, ``target``,
    ``copies``, ``taken`` (sampled words) and ``row_key``. The result depends on ``seed`` but not on
    partitioning. A null source forms its own group. Null or empty text has size 0 and no copies.
    Null ids and duplicate rows are sampled normally. Extra columns only distinguish otherwise
    identical rows, and empty input yields empty output.
    """
    doc_sizes = materialize(
        docs.select(
            "doc_id",
            "source",
            F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
            .cast("long")
            .alias("size"),
            _whole_row_key(),
            F.xxhash64(F.lit(seed), row_key("text", "source")).alias("draw"),
            F.to_json(F.struct("source")).alias("source_key"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    source_sizes = materialize(
        doc_sizes.groupBy("source_key", "source").agg(
            F.sum("size").alias("source_size")
        )
    )
    targets = _with_targets(materialize(weighter(source_sizes)), share, max_repeats)
    rate = F.least(F.col("target") / F.col("source_size"), F.lit(max_repeats))
    expected = (
        F.when(F.col("size") > 0, rate * FIXED_POINT_SCALE)
        .otherwise(0)
        .cast("decimal(20, 0)")
    )
    running_totals = with_running_total(
        skew_aware_join(doc_sizes, targets, "source_key").withColumn(
            "expected", expected
        ),
        "expected",
        # The row id only breaks ties between identical rows, so large runs of them can be split up.
        order=["size", "draw", "row_key.content", "row"],
        within=["source"],
    )
    shifted_total = F.col("running_total") + F.pmod(
        F.xxhash64(F.lit(seed), "source_key"), F.lit(FIXED_POINT_SCALE)
    )
    copies = _integer_part(shifted_total) - _integer_part(
        shifted_total - F.col("expected")
    )
    return running_totals.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * F.col("size")).alias("taken"),
        "row_key",
    )


def mix_sources(
    docs: DataFrame, weighter: SourceWeighter, **settings: float
) -> DataFrame:
    """Replicate each row of ``docs``, unchanged, by its copy count from ``plan_mix``."""
    return replicate_rows(
        docs, _whole_row_key(), plan_mix(docs, weighter, **settings), F.col("copies")
    )


def _whole_row_key() -> Column:
    # JSON makes any column type hashable and keeps (null, x) distinct from (x, null).
    return row_key("text", F.to_json(F.struct("*").dropFields("text")))


def _integer_part(fixed_point: Column) -> Column:
    return F.call_function("div", fixed_point, F.lit(FIXED_POINT_SCALE))


def _with_targets(sources: DataFrame, share: float, max_repeats: int) -> DataFrame:
    """Compute word targets by water-filling, so uncapped sources absorb the remaining budget."""
    weight = F.col("weight").cast("double")
    cap = F.col("source_size") * max_repeats
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight > cap
        remaining = F.sum("source_size") * share - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_estimate = sources.agg(
            F.try_divide(remaining, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_estimate is None or next_estimate <= words_per_weight:
            target = F.least(weight * words_per_weight, cap.cast("double"))
            return sources.select("source_key", "source_size", target.alias("target"))
        words_per_weight = next_estimate
