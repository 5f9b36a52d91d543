"""Tests for the toxic span tagger and its training labels."""

import random
from itertools import product

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_prose,
    read_parquet_rows,
    table,
    with_dummy_columns,
    words,
)
from vitalsheets.llm import crf
from vitalsheets.llm.queries import toxicity_scores
from vitalsheets.llm.token_labels import label_tokens, sample_labelled_docs
from vitalsheets.llm.toxicity import (
    calibrate,
    drop_toxic,
    fit_span_tagger,
    score_toxicity,
)


@pytest.fixture(scope="module")
def tagger(spark):
    # The toxic tokens are synthetic: any word starting with "grumb", and "fish" directly after one.
    rng = random.Random(0)
    passages = [(None, None), ([], []), (["a"], [True, False])]
    for seed in range(300):
        tokens = [*words(20, seed), "fish"]
        labels = [False] * 21
        if seed % 2:
            i = rng.randrange(18)
            tokens[i : i + 2], labels[i : i + 2] = ["grumb" + tokens[i], "fish"], [
                True,
                True,
            ]
        passages.append((tokens, labels))
    return fit_span_tagger(
        table(spark, passages, "tokens array<string>, toxic array<boolean>")
    )


@pytest.mark.parametrize("coupling", [-2.0, 0.0, 3.0])
def test_crf_marginals_match_brute_force_enumeration(coupling):
    rng = np.random.default_rng(1)
    chains = [rng.normal(0, 3, size) for size in rng.integers(1, 9, 60)]
    expected = []
    for scores in chains:
        tags = np.array(list(product([0, 1], repeat=len(scores))))
        weights = np.exp(
            tags @ scores + coupling * (tags[:, 1:] * tags[:, :-1]).sum(axis=1)
        )
        expected += list(weights @ tags / weights.sum())
    has_previous = np.concatenate([np.arange(len(chain)) > 0 for chain in chains])
    assert crf.marginals(
        np.concatenate(chains), coupling, has_previous
    ) == pytest.approx(expected)


def test_spans_locate_unseen_word_forms_at_any_position(spark, tagger):
    toxic_texts = [
        "Éé 🙂 a “GRUMBLY fish”, a fish.",
        make_prose(40_000, 1) + " Grumbo fish",
    ]
    texts = [*toxic_texts, "fish " + make_prose(40_000, 2), *EDGE_CASE_TEXTS]
    docs = with_dummy_columns(make_documents(spark, texts, 1), "score", "row", "made")
    rows = score_toxicity(docs, tagger).orderBy("doc_id").collect()
    span_texts = [
        [row.text[span.begin : span.end] for span in row.spans] for row in rows
    ]
    assert span_texts == [["GRUMBLY fish"], ["Grumbo fish"]] + [[]] * (len(texts) - 2)
    assert [row.predicted for row in rows] == [row.score >= 0.3 for row in rows]
    assert [row.score for row in rows if not row.text] == [0, 0]


def test_non_toxic_rows_pass_through_unchanged(spark, tagger):
    rows = [(None, "a grumbo fish"), (None, "a fish"), (1, None), (1, None)]
    docs = with_dummy_columns(make_documents(spark, rows), "predicted", "doc")
    non_toxic_rows = drop_toxic(docs, tagger).orderBy("doc_id").collect()
    assert [tuple(row) for row in non_toxic_rows] == [
        (*row, "clash", "clash") for row in rows[1:]
    ]
    assert drop_toxic(make_documents(spark, []), tagger).collect() == []


def test_predicts_held_out_labels_without_leakage(spark, sample, tmp_path):
    labels_df = spark.read.parquet(f"{sample}/labels.parquet")
    flip_held_out_expr = "if(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic) AS toxic"
    labels_df.selectExpr("doc_id", flip_held_out_expr).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample}/documents.parquet")

    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_parquet_rows(sample, "labels")
    }
    rows = toxicity_scores(spark, str(tmp_path)).where("held_out").collect()
    pairs = [
        (true_labels[row.doc_id], row.predicted)
        for row in rows
        if row.doc_id in true_labels
    ]
    assert pairs.count((1, 1)) >= 0.8 * sum(toxic for toxic, _ in pairs) > 0
    assert pairs.count((0, 1)) <= 0.03 * len(pairs)


def test_predicts_non_toxic_without_usable_labels(spark):
    docs = make_documents(spark, ["some text", None])
    labels_df = table(spark, [(0, None), (None, 1), (9, 1)], "doc_id long, toxic int")
    training_sample = sample_labelled_docs(docs, labels_df)
    untrained_tagger = calibrate(
        fit_span_tagger(label_tokens(training_sample)), training_sample
    )
    assert [
        row.predicted for row in score_toxicity(docs, untrained_tagger).collect()
    ] == [0, 0]
