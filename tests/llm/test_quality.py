"""Tests for the quality rules, which filter lines before evaluating the whole document."""

import random
import re
from collections import Counter

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_prose,
    read_parquet_rows,
    with_dummy_columns,
)
from vitalsheets.llm.quality import apply_quality_rules
from vitalsheets.llm.queries import quality_verdicts

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_expected_metrics(text):
    word_re = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_re.findall(text)
    lines = [line for line in text.split("\n") if word_re.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for i in range(8)
        }
    )
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        n_repeat_words,
        len(words) < 20 or 100 * n_repeat_words > 30 * len(words),
    )


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "b\n", "a\r\n", "#🙂 ", "\x0c"]
    texts = ["".join(rng.choices(fragments[: 3 + i % 4], k=i)) for i in range(120)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        make_prose(30_000, 1) + " " + make_prose(50, 1),
    ]
    metrics_df = (
        apply_quality_rules(make_documents(spark, texts))
        .orderBy("doc_id")
        .select(METRIC_COLUMNS)
    )
    assert list(map(tuple, metrics_df.collect())) == [
        compute_expected_metrics(text or "") for text in texts
    ]


def test_removes_failing_lines_and_rejects_documents_over_loss_threshold(spark):
    good_lines = [
        make_prose(60, 1),
        f"{make_prose(40, 2)} Our privacy policy is beside the point.",
        '"Is it?"',
    ]
    bad_lines = [
        "Home | News | Sport",
        "Read more.",
        "All rights reserved.",
        "no end",
        "OH!! NO!! BUY!!!",
    ]
    texts = [
        "\n".join(bad_lines[:2] + good_lines + ["", " "] + bad_lines[2:]),
        "\n".join([make_prose(12, 3), *bad_lines]),
        None,
    ]
    docs = make_documents(
        spark, [*enumerate(texts), (None, texts[0]), (None, texts[0])]
    )
    result_df = apply_quality_rules(
        with_dummy_columns(docs, "kept", "words", "row", "a.b")
    )
    duplicate_a, duplicate_b, cleaned, rejected, empty = result_df.orderBy(
        "doc_id"
    ).collect()
    assert (
        cleaned.clean_text == "\n".join(good_lines)
        and cleaned.kept
        and cleaned.words == "clash"
    )
    failed_line_counts = (
        cleaned.n_navigation_lines,
        cleaned.n_boilerplate_lines,
        cleaned.n_punctuation_lines,
    )
    assert failed_line_counts == (2, 1, 2)
    assert not rejected.base_failed and not rejected.kept
    assert (empty.clean_text, empty.lost_share, empty.kept) == ("", 0, False)
    assert duplicate_a == duplicate_b and duplicate_a.kept


def test_filter_decisions_agree_with_labels(spark, sample):
    labels = {
        row["doc_id"]: row["quality"] for row in read_parquet_rows(sample, "labels")
    }
    rows = quality_verdicts(spark, sample).where("n_words >= 20").collect()
    matches = [row.kept == labels[row.doc_id] for row in rows if row.doc_id in labels]
    assert sum(matches) / len(matches) > 0.98


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(make_documents(spark, [])).collect() == []
