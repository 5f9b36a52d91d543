"""Tests for main text extraction from web pages."""

import html
import re
import time
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import make_prose, read_parquet_rows, table, with_dummy_columns
from vitalsheets.llm.extraction import (
    select_content_blocks,
    extract_main_text,
    fit_block_weights,
)
from vitalsheets.llm.html_blocks import parse_page
from vitalsheets.llm.min_cut import solve_min_cut
from vitalsheets.llm.queries import page_texts

ONE = make_prose(60, 1)
TWO = make_prose(50, 2)
NOISE = make_prose(70, 3)
ARTICLE_HTML = f"<h1>Title</h1><p>{ONE}<p>Yes.<h2 id=related>Part</h2><ul><li>item<li>other</ul><p>{TWO}"
ARTICLE_TEXT = f"Title {ONE} Yes. Part item other {TWO}"
NAV_LINKS_HTML = "<ul><li><a href=/a>Home</a><li><a href=/b>World news</a></ul>"


def extract_text(page, **options):
    return " ".join(select_content_blocks(parse_page(page)[0], **options))


@given(
    st.lists(st.integers(-9, 9), min_size=6, max_size=6),
    st.lists(st.tuples(st.integers(0, 5), st.integers(0, 5), st.integers(0, 9))),
)
@settings(deadline=None, database=None)
def test_min_cut_matches_brute_force_optimum(gains, edges):
    def objective(labels):
        cut_cost = sum(cost for a, b, cost in edges if labels[a] != labels[b])
        return sum(
            gain for gain, selected in zip(gains, labels) if selected
        ) - cut_cost, -sum(labels)

    assert tuple(solve_min_cut(gains, edges)) == max(
        product([False, True], repeat=6), key=objective
    )


@pytest.mark.parametrize(
    "layout",
    [
        "<header><h1>Site</h1></header><nav>{links}</nav><article>{story}</article><footer>{noise}",
        "<main><article>{story}<footer>{noise}</footer></article><aside><p>{noise}</aside></main>",
        "<div class='cookie-bar'>{noise}</div><div id=content>{story}</div><div id=sideBar>{noise}",
        "<article>{story}<section id=comments><article><p>{noise}<p>{noise}<p>{noise}</section>",
        "<body class=sidebar><div class='page has-sidebar'><div>{links}</div><div>{story}</div>",
        "<form id=page><div>{links}</div><div>{story}</div><div>© All rights reserved.</form>",
        "<table><tr><td>{links}<td>{story}<tr><td>We use cookies.</table>",
        "<div><div>{story}</div></div><div><div><p>{noise}</div></div><form><p>{noise}</form>",
        "<div class=post>{story}</div><div><article><a href=/c>A teaser</a></article></div>",
        "<article>{story}<p hidden>{noise}<script>'</p>'</script><!-- {noise} --></article>",
        "<article class='post comments-open'>{story}</article><footer><p>{noise}<p>{noise}",
        "<article>{story}</article><section><article>{noise}</article><article>{noise}</article>",
        "<article>{story}<section><article><p>{noise}</article></section></article>",
        "<main>{story}<h3>3 Comments</h3><h4>Ann says:</h4><p>{noise}<p>{noise}<p>{noise}</main>",
        "<article>{story}<h3>Related articles</h3>{links}</article>",
        "<article>{story}<div itemprop=comment>{noise}</div><p>Advertisement</article>",
        "<article>{story}<p aria-label=Advertisement>{noise}<p aria-hidden=true>{noise}</article>",
        "<div id=main><div id=header><h1>Site</h1>{links}</div><div>{story}</div></div>",
        "<div class=comment><h1>Wow</h1><p>{noise}</div><article>{story}</article>",
        "<nav>{links}<article>{story}</article>",
    ],
)
def test_extracts_article_across_layouts(layout):
    assert (
        extract_text(
            layout.format(story=ARTICLE_HTML, links=NAV_LINKS_HTML, noise=NOISE)
        )
        == ARTICLE_TEXT
    )


@pytest.mark.parametrize(
    "page",
    [
        f"<article><h1>Title</h1><article><p>{ONE}<p>{TWO}</article></article>",
        f"<main><article><p>{ONE}</article><article><p>{TWO}</article></main>",
        f"<article><h1>Title</h1><section><h1>Part</h1><p>{ONE}</section></article>",
        f"<article aria-label='The social side of it'><h1>Comments</h1><p>{ONE}</article>",
        f"<article><h1>Title</h1><h2>Comments on the law</h2><p>{ONE}</article>",
    ],
    ids=[
        "nested body",
        "two parts",
        "titled section",
        "telling title",
        "telling heading",
    ],
)
def test_preserves_article_content_that_resembles_boilerplate(page):
    assert extract_text(page) == " ".join(re.sub("<[^>]*>", " ", page).split())


def test_removes_ad_and_byline_inside_article():
    header = "<header><h1>Title</h1><p>By A. Writer</header>"
    page = f"<article>{header}<p>{ONE}<div class=ad>{NOISE}</div><p>{TWO}</article>"
    assert extract_text(page) == f"Title {ONE} {TWO}"


def test_smoothing_keeps_low_scoring_block_between_content_blocks():
    page = f"<div><p>{ONE}<p>See <a href=/x>this</a><p>{TWO}</div>"
    assert extract_text(page, smoothness=0) == f"{ONE} {TWO}"
    assert extract_text(page) == f"{ONE} See this {TWO}"


def test_fitted_weights_correct_misclassified_blocks(spark):
    def make_page(seed):
        paragraphs = [make_prose(50, seed), make_prose(40, seed + 100)]
        links = "".join(
            f"<li><a href=/{i}>{make_prose(3, seed + i)}</a>" for i in range(6)
        )
        return f"<div><p>{paragraphs[0]}<p>{paragraphs[1]}<ul>{links}</ul></div><nav>{NAV_LINKS_HTML}</nav>"

    # On this site, the list of source links is part of the article.
    def get_article_text(seed):
        return " ".join(block.text for block in parse_page(make_page(seed))[0][:-2])

    training_rows = [
        (make_page(seed), get_article_text(seed)) for seed in range(40)
    ] + [(None, "x"), (make_page(0), None)]
    weights = fit_block_weights(
        table(spark, training_rows, "html string, article string")
    )
    assert (
        extract_text(make_page(77))
        != extract_text(make_page(77), weights=weights)
        == get_article_text(77)
    )


def test_decodes_entities_once_and_collapses_whitespace():
    page = "<article><p> a&amp;lt;b&#233;\n\t<b>c</b>d<br>e &lt;p&gt; </p><pre>f\n  g</pre>"
    assert extract_text(page) == "a&lt;bé cd e <p> f g"


@pytest.mark.parametrize(
    "markup, text",
    [
        ("""a <B title="x > y" alt='>'>b</B> 1 < 2 <3""", "a b 1 < 2 <3"),
        ("a<!-->b<!-- <p> -->c<![if x]>d<?x y?>e", "abcde"),
        ("a<script>if (b<c) '<!--'</SCRIPT >b<textarea></article></textarea>c", "abc"),
        ("a<script src='x'/>b<svg/>c<span hidden id=/x/>d</span>e", "abce"),
        ("a&#" + "9" * 5000 + ";b", "a\ufffdb"),
    ],
    ids=["brackets", "comments", "raw text", "closing slashes", "overlong reference"],
)
def test_distinguishes_markup_from_text(markup, text):
    assert extract_text(f"<article><p>{ONE} {markup}</article>") == f"{ONE} {text}"


@pytest.mark.parametrize(
    "unclosed", ["<a ", "<!--", "</", "<?", "<a b='", '<a b="c', "<style>"]
)
def test_parses_repeated_unclosed_markup_in_linear_time(unclosed):
    start_time = time.process_time()
    assert extract_text(f"<article><p>{ONE}" + unclosed * 100_000) == ONE
    assert time.process_time() - start_time < 5


@given(
    st.lists(
        st.sampled_from([*"<>/=\"' !-&#;a", "<p", "</p", "<h1>", "<article", "<nav>"])
    )
)
@settings(deadline=None, database=None)
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = extract_text("".join(fragments))
    assert text == " ".join(text.split())


def test_handles_edge_case_pages(spark):
    nested_page = "<div>" * 5000 + f"<p>{ONE}" * 2000
    pages = [
        None,
        "",
        "<",
        "<![x <p",
        f"</p></div>{ONE}",
        f"<nav>{NAV_LINKS_HTML}</nav>",
        nested_page,
        nested_page,
    ]
    pages_df = table(
        spark,
        [(i, None, page) for i, page in enumerate(pages)],
        "at int, url string, html string",
    )
    results = (
        extract_main_text(with_dummy_columns(pages_df, "TEXT", "row"))
        .orderBy("at")
        .collect()
    )
    nested_text = " ".join([ONE] * 2000)
    assert [row.text for row in results[:2] + results[4:]] == [
        "",
        "",
        ONE,
        "",
        nested_text,
        nested_text,
    ]
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_corpus_query_returns_exact_article_text(spark, sample):
    expected = {}
    for page in read_parquet_rows(sample, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected[page["page_id"]] = (page["url"], text, len(text))
    assert {
        row.page_id: row[1:] for row in page_texts(spark, sample).collect()
    } == expected
