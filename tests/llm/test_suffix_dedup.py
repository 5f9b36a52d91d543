"""Tests for suffix-based deduplication of repeated passages."""

import random
from collections import Counter
from itertools import groupby, pairwise
from os.path import commonprefix

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_prose,
    with_dummy_columns,
)
from vitalsheets.llm import suffix_dedup, suffix_runs
from vitalsheets.llm.suffix_dedup import remove_repeated_passages
from vitalsheets.llm.suffix_runs import Suffix, decode_run, encode_run, merge_runs


@pytest.fixture(autouse=True, scope="module")
def many_buckets():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(suffix_dedup, "BUCKET_SUFFIXES", range(300, 3000))
        yield


def encode_runs(runs):
    return [
        encode_run(Suffix(text.encode(), b"x", -1, 2, 3) for text in run)
        for run in runs
    ]


@given(st.lists(st.lists(st.text("ab\0", max_size=6), max_size=8), max_size=7))
@settings(deadline=None, database=None)
def test_loser_tree_yields_sorted_suffixes_with_lcp_lengths(runs):
    sorted_texts = sorted(text.encode() for run in runs for text in run)
    expected = [
        (len(commonprefix(pair)), pair[1]) for pair in pairwise([b"", *sorted_texts])
    ]
    merged = merge_runs([decode_run(run) for run in encode_runs(runs)])
    assert [(lcp, suffix.text) for lcp, suffix in merged] == expected


def test_loser_tree_does_not_recompare_known_prefixes(monkeypatch):
    runs = encode_runs(
        [["p" * 500 + f"{i:03}" for i in range(start, 400, 8)] for start in range(8)]
    )
    original_common_prefix = suffix_runs.common_prefix
    match_lengths = []

    def common_prefix_spy(a, b, known_lcp):
        match_lengths.append(original_common_prefix(a, b, known_lcp) - known_lcp)
        return known_lcp + match_lengths[-1]

    monkeypatch.setattr(suffix_runs, "common_prefix", common_prefix_spy)
    assert len(list(merge_runs([decode_run(run) for run in runs]))) == 400
    assert sum(match_lengths) <= 8 * 500 + 400 * 3


def brute_force_dedup(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        t[i : i + length] for t in texts for i in range(len(t) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if window_counts[text[i : i + length]] > 1:
                removal_mask[i : i + length] = b"\1" * length
        runs = [
            list(run)
            for removed, run in groupby(range(len(text)), removal_mask.__getitem__)
            if removed
        ]
        remaining = bytes(
            byte for byte, removed in zip(text, removal_mask) if not removed
        )
        yield doc_id, len(text), sum(removal_mask), tuple(
            (r[0], r[-1] + 1) for r in runs
        ), remaining


def assert_equals_brute_force(spark, rows, length, **options):
    docs = with_dummy_columns(make_documents(spark, rows), "doc", "content", "spans")
    results = remove_repeated_passages(docs, length, **options).collect()
    actual = (
        (*row[:3], tuple(map(tuple, row.spans)), bytes(row.remaining))
        for row in results
    )
    assert Counter(actual) == Counter(brute_force_dedup(rows, length))


@pytest.mark.parametrize("hot_anchor_count", [3, 2_000])
def test_passages_near_minimum_length_match_brute_force(spark, hot_anchor_count):
    rng = random.Random(2)
    shared_text = make_prose(400, 0)
    slices = [(rng.randrange(2000), rng.randrange(170, 230)) for _ in range(60)]
    texts = [
        make_prose(9, i) + shared_text[start : start + n] + make_prose(9, -i)
        for i, (start, n) in enumerate(slices, 1)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "z" * 200,
        "y" * 201,
        "ab " * 90,
        make_prose(30_000, 99) + make_prose(40, 99),
    ]
    duplicate_rows = (
        [(None, make_prose(50, 77))] * 2
        + [(5, make_prose(50, 78))] * 2
        + [(7, "short")] * 2
    )
    rows = [*enumerate(texts), *duplicate_rows, (None, make_prose(50, 79))]
    assert_equals_brute_force(spark, rows, 200, hot_anchor_count=hot_anchor_count)


@pytest.mark.parametrize("length", [1, 16])
def test_binary_alphabet_texts_match_brute_force(spark, length):
    rng = random.Random(length)
    texts = ["".join(rng.choices("ab", k=rng.randrange(120))) for _ in range(150)]
    assert_equals_brute_force(
        spark, [*enumerate([*texts, "abc"])], length, hot_anchor_count=150
    )


def test_bucket_spans_are_independent_of_batch_size(monkeypatch):
    rng = random.Random(3)
    texts = [bytes(rng.choices(b"ab", k=10)) for _ in range(300)]
    suffixes = [Suffix(text[4:], text[:4], doc, 0, 4) for doc, text in enumerate(texts)]
    bucket = pa.table({"run": [encode_run(suffixes)], "settled": [b""]})
    expected = pa.table(suffix_dedup._merge_bucket(bucket, 8))
    monkeypatch.setattr(suffix_dedup, "LOT_SUFFIXES", 1)
    assert (
        pa.table(suffix_dedup._merge_bucket(bucket, 8)) == expected
        and expected.num_rows
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents(spark, [])).collect() == []
