"""Tests for resampling sources to target weights."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.support import table, with_dummy_columns
from tests.support import collect_row_counts, settings
from vitalsheets.llm.mixing import fixed_weights, mix_sources, plan_mix, cyclic_weights

SCHEMA = "doc_id long, source string, text string"


def test_targets_are_capped_redistributed_and_met_regardless_of_partitioning(spark):
    sizes = {
        "B": [1 + i % 19 for i in range(380)],
        "a": [10] * 10,
        "é": [5] * 100,
        None: [6] * 100,
    }
    texts = [
        (source, "w\t" * size)
        for source, doc_sizes in sizes.items()
        for size in doc_sizes
    ]
    rows = [(i, *text) for i, text in enumerate([*texts, ("B", None), ("B", " ")])]
    plan = plan_mix(table(spark, rows, SCHEMA), cyclic_weights([1, 2, 3])).collect()

    # Of 5,000 words, "a" and "é" are capped at 3x their size; the others split the rest evenly.
    for source, target in {"B": 1600, "a": 300, "é": 1500, None: 1600}.items():
        source_rows = [row for row in plan if row.source == source]
        rate = target / sum(sizes[source])
        assert [row.target for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= max(sizes[source])
        assert {row.copies for row in source_rows if row.size} <= {
            math.floor(rate),
            math.ceil(rate),
        }
    assert [row.copies for row in plan if not row.size] == [0, 0]

    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        repartitioned_plan = plan_mix(
            table(spark, rows[::-1], SCHEMA, 7), cyclic_weights([1, 2, 3])
        )
        assert collect_row_counts(repartitioned_plan) == Counter(map(tuple, plan))


def test_emits_planned_number_of_unmodified_copies(spark):
    long_text = "w " * 50_000
    rows = [
        (1, "up", "a b"),
        (1, "up", "a b"),
        (None, "up", "c"),
        (2, "up", ""),
        (3, "out", long_text),
    ]
    docs = with_dummy_columns(
        table(spark, rows, SCHEMA), "size", "copies", "position", "target"
    )
    mixed_df = mix_sources(docs, fixed_weights({"up": 1}))
    assert mixed_df.columns == docs.columns
    assert collect_row_counts(mixed_df, "doc_id", "text") == {
        (1, "a b"): 6,
        (None, "c"): 3,
    }


def test_rows_differing_only_in_extra_columns_are_each_sampled(spark):
    rows = [(None, "s", "a b", lang) for lang in ("de", "en", None)]
    docs = table(spark, rows, f"{SCHEMA}, lang string").selectExpr(
        "*", "map('k', lang) AS `a.b`"
    )
    mixed_df = mix_sources(docs, fixed_weights({"s": 1}), share=2)
    assert collect_row_counts(mixed_df, "lang") == {("de",): 2, ("en",): 2, (None,): 2}


def test_heavily_duplicated_row_is_spread_across_partitions(spark):
    docs = spark.range(20_100).selectExpr(
        "least(id, 1) AS doc_id", "'s' AS source", "'a' AS text"
    )
    mixed_df = mix_sources(docs, fixed_weights({"s": 1}), share=3)
    partition_counts = (
        mixed_df.groupBy("doc_id", F.spark_partition_id()).count().collect()
    )
    hot_key_counts = [row["count"] for row in partition_counts if row.doc_id == 1]
    assert [row["count"] for row in partition_counts if row.doc_id == 0] == [3]
    assert (
        sum(hot_key_counts) == 3 * 20_099
        and max(hot_key_counts) < sum(hot_key_counts) / 3
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_samples_nothing_from_corpus_without_words(spark, rows):
    plan = plan_mix(table(spark, rows, SCHEMA), cyclic_weights([1, 2, 3]))
    assert collect_row_counts(plan, "target", "taken") == Counter(
        [(0.0, 0)] * len(rows)
    )
