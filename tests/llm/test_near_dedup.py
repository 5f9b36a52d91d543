"""Tests for near-duplicate clustering."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_prose,
    with_dummy_columns,
    words,
)
from tests.support import collect_row_counts
from vitalsheets.llm import darts
from vitalsheets.llm.near_dedup import (
    NearDedupConfig,
    drop_near_duplicates,
    find_near_duplicates,
)


def shingles(text):
    tokens = (text or "").lower().encode().split()
    return Counter(tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1)))


def apply_random_edits(tokens, num_edits, seed):
    edited = list(tokens)
    for i in random.Random(seed).sample(range(len(edited)), num_edits):
        edited[i] = f"edit{seed}"
    return edited


@pytest.mark.parametrize("weighting", [darts.by_count, np.sqrt])
def test_signature_match_rate_approximates_similarity(weighting):
    base = words(300, 1)
    left_docs = [base, base, base[:40] * 5, base[:6], []]
    right_docs = [
        apply_random_edits(base, 6, 1),
        apply_random_edits(base, 40, 2),
        base[:40] * 2,
        base[:8],
        [],
    ]
    left, right = (
        darts.build_shingle_sets(pa.array(map(" ".join, docs)), 5, weighting)
        for docs in (left_docs, right_docs)
    )
    matches = darts.dart_signatures(left, 4000) == darts.dart_signatures(right, 4000)
    assert matches.mean(axis=1) == pytest.approx(
        darts.paired_similarity(left, right), abs=0.03
    )


@pytest.mark.parametrize("block_shingles", [900, 100_000])
def test_clusters_match_connected_components_of_similar_pairs(spark, block_shingles):
    edit_chain = [words(200, 1)]
    for step in range(8):
        edit_chain.append(apply_random_edits(edit_chain[-1], 3, step))
    variants = [
        apply_random_edits(words(150, 2), 1 + i % 4, 100 + i) for i in range(50)
    ]
    shared_prefix_docs = [words(100, 3) + words(6 + i % 20, 200 + i) for i in range(40)]
    texts = [" ".join(tokens) for tokens in edit_chain + variants + shared_prefix_docs]
    texts += [
        *EDGE_CASE_TEXTS,
        "A",
        texts[0].upper(),
        *[make_prose(30, 4)] * 20,
        make_prose(30, 5),
    ]
    random.Random(0).shuffle(texts)

    multisets, labels = [shingles(text) for text in texts], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if multisets[a].keys() & multisets[b].keys():
            if (
                5 * (multisets[a] & multisets[b]).total()
                >= 4 * (multisets[a] | multisets[b]).total()
            ):
                low, high = sorted((labels[a], labels[b]))
                labels = [low if label == high else label for label in labels]
    result_df = find_near_duplicates(
        make_documents(spark, texts), NearDedupConfig(block_shingles=block_shingles)
    )
    assert collect_row_counts(result_df.drop("row_key")) == Counter(
        (doc_id, label, labels.count(label), doc_id == label)
        for doc_id, label in enumerate(labels)
    )


def test_deduplicates_identical_rows_null_ids_and_long_texts(spark):
    long_text = make_prose(30_000, 1)
    short_text = make_prose(40, 2)
    rows = [
        (2, long_text),
        (2, long_text),
        (None, long_text + " more"),
        (None, short_text),
        (None, short_text),
        (2, "x"),
    ]
    docs = with_dummy_columns(
        make_documents(spark, rows), "node", "label", "kept", "digest", "row_key"
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_row_counts(deduped_df, "doc_id", "text") == Counter(
        [(2, long_text), (None, short_text), (2, "x")]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_documents(spark, [])).collect() == []
