"""Tests for exact deduplication."""

from collections import Counter
from hashlib import sha256
from importlib.resources import files

import duckdb
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, make_documents, with_dummy_columns
from tests.support import collect_row_counts, settings
from vitalsheets.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from vitalsheets.llm.queries import exact_copies


def test_corpus_query_matches_reference_sql(spark, sample):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample}/documents.parquet").create_view("documents")
        expected = conn.sql((files("vitalsheets.llm") / "exact_copies.sql").read_text())
        actual = collect_row_counts(exact_copies(spark, sample), *expected.columns)
        assert actual == Counter(expected.fetchall())


@pytest.mark.parametrize("keep, choose", [("smallest", min), ("largest", max)])
def test_deep_merge_tree_with_hot_key_matches_naive_grouping(spark, keep, choose):
    texts = ["Hot" if i % 3 else f"text {i % 40}" for i in range(300)] + [
        "hOT",
        "É",
        "é",
    ]
    rows = [(i - 100, text) for i, text in enumerate(texts + EDGE_CASE_TEXTS)]
    groups = {}
    for doc_id, text in rows:
        groups.setdefault((text or "").encode().lower(), []).append(doc_id)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
        result_df = find_exact_duplicates(
            make_documents(spark, rows, 11), keep=keep, fan_in=2, stripe_entries=4
        )
    assert collect_row_counts(result_df.drop("row_key")) == Counter(
        (doc_id, choose(ids), len(ids), doc_id == choose(ids), sha256(text).hexdigest())
        for text, ids in groups.items()
        for doc_id in ids
    )


def test_deduplicates_identical_rows_and_null_ids(spark):
    rows = [(1, "a"), (1, "a"), (None, "A"), (None, "b"), (None, "b"), (1, "c")]
    docs = with_dummy_columns(
        make_documents(spark, rows), "row", "row_key", "kept", "copies", "a.b"
    )
    deduped_df = drop_exact_duplicates(docs, keep="largest")
    assert deduped_df.columns == docs.columns
    assert collect_row_counts(deduped_df, "doc_id", "text") == Counter(
        [(1, "a"), (None, "b"), (1, "c")]
    )


def test_deduplication_shuffles_texts_once(spark, sample, capsys):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        drop_exact_duplicates(
            spark.read.parquet(f"{sample}/documents.parquet")
        ).explain()
    # One exchange shuffles the texts; the other shuffles the keep/drop decisions.
    assert capsys.readouterr().out.count("Exchange") == 2


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(make_documents(spark, [])).collect() == []
