"""Tests for language identification."""

import pytest

from tests.llm.support import read_parquet_rows, table, with_dummy_columns
from vitalsheets.llm.language import fit_text_model, identify_languages
from vitalsheets.llm.queries import languages

PAGES_SCHEMA = "page_id long, url string, text string, declared_language string"
ENGLISH = "the weather is with those who think "
GERMAN = "über die straße zog ein schöner zug "


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (ENGLISH, "en"),
        (GERMAN, "de"),
        (None, "fr"),
        ("", "fr"),
        ("unlabelled", None),
    ]
    return fit_text_model(table(spark, rows, "text string, lang string"))


def test_falls_back_to_weaker_signals_when_stronger_ones_are_missing(spark, model):
    cases = {
        "text over a wrong declaration": (
            "http://en.example.com/",
            GERMAN * 3000,
            "en",
            "de",
        ),
        "declaration": ("http://new.example.org/", None, " DE-at", "de"),
        "host": ("HTTPS://user@DE.example.com:80/x?y", "", None, "de"),
        "its sibling host": ("en.example.com", "", "zz", "en"),
        "domain": ("http://new.example.co.uk/", "", None, "de"),
        "suffix": ("http://example.at./", "", None, "de"),
        "no address": (None, ENGLISH, None, "en"),
        "nothing": ("not an address", None, None, "en"),
    }
    prior_rows = [(None, "http://de.example.com/", GERMAN, "de")] * 10
    prior_rows += [(None, "http://old.example.co.uk/", GERMAN, None)] * 12
    prior_rows += [(None, "http://en.example.com/", ENGLISH, "en")] * 30
    rows = [(i, *case[:3]) for i, case in enumerate(cases.values())] + prior_rows
    pages_df = with_dummy_columns(
        table(spark, rows, PAGES_SCHEMA), "lang", "host", "own", "prior"
    )
    results = identify_languages(pages_df, model).collect()
    assert len(results) == len(rows) and all(
        0.5 <= row.confidence <= 1 for row in results
    )
    predictions = {
        list(cases)[row.page_id]: row.lang for row in results if row.page_id is not None
    }
    assert predictions == {name: case[3] for name, case in cases.items()}


def test_tie_resolves_to_first_language(spark, model):
    (row,) = identify_languages(
        table(spark, [(None,) * 4], PAGES_SCHEMA), model
    ).collect()
    assert (row.lang, row.confidence, row.text_lang, row.host) == (
        "de",
        0.5,
        None,
        None,
    )


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert identify_languages(table(spark, [], PAGES_SCHEMA), model).collect() == []
    untrained_model = fit_text_model(table(spark, [], "text string, lang string"))
    (row,) = identify_languages(
        table(spark, [(1, "example.de", GERMAN, "de")], PAGES_SCHEMA), untrained_model
    ).collect()
    assert (row.lang, row.confidence) == (None, None)


def test_identifies_held_out_documents_from_text_alone(spark, sample):
    docs = spark.read.parquet(f"{sample}/documents.parquet")
    held_out_df = docs.where("doc_id % 2 = 1").selectExpr(
        "lang AS page_id",
        "string(NULL) AS url",
        "text",
        "string(NULL) AS declared_language",
    )
    results = identify_languages(
        held_out_df, fit_text_model(docs.where("doc_id % 2 = 0"))
    ).collect()
    assert sum(row.lang == row.page_id for row in results) / len(results) > 0.97


def test_corpus_query_mostly_agrees_with_declared_languages(spark, sample):
    results = languages(spark, sample).collect()
    page_matches = [
        row.lang == row.declared_lang for row in results if row.page_id is not None
    ]
    declared_langs = {
        row["doc_id"]: row["lang"] for row in read_parquet_rows(sample, "documents")
    }
    doc_matches = [
        row.lang == declared_langs[row.doc_id] for row in results if row.page_id is None
    ]
    assert (len(page_matches), len(doc_matches)) == (
        len(read_parquet_rows(sample, "pages")),
        len(declared_langs),
    )
    assert (
        min(sum(matches) / len(matches) for matches in (page_matches, doc_matches))
        > 0.95
    )
