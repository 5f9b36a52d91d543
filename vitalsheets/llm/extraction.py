"""Extract the main text of web pages by minimum-cut labelling of their blocks.

A linear classifier scores each block with its log-odds of being content, which set the capacity of
its edge to the source or sink. Adjacent and sibling blocks are connected by edges whose weight
decreases with DOM distance. The minimum cut then keeps a short line inside an article and drops a
long one inside a menu, both of which the classifier alone would mislabel.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from vitalsheets.llm.html_blocks import (
    ARTICLE,
    HEADINGS,
    MAIN,
    UNMARKED,
    Block,
    Element,
    parse_page,
)
from vitalsheets.llm.logistic import fit_weights
from vitalsheets.llm.min_cut import solve_min_cut
from vitalsheets.llm.quality import BOILERPLATE_PHRASES, NAVIGATION_PHRASES
from vitalsheets.llm.tasks import Columns, map_batches, with_text_columns

# Log-odds are scaled by this factor and rounded to integer capacities so that the flow is exact.
_SCORE_SCALE = 100
_BOILERPLATE_PATTERN = re.compile(
    "|".join(map(re.escape, BOILERPLATE_PHRASES + NAVIGATION_PHRASES))
)
_MAX_BOILERPLATE_LENGTH = 300
# Multiplier applied to the text length of an element that contains a title.
_TITLE_BONUS = 4

# Headings that start a non-article section. Matched exactly after lower-casing and removing counts.
APPENDIX_HEADINGS = (
    "comment",
    "comments",
    "reader comments",
    "leave a comment",
    "leave a reply",
    "kommentare",
    "commentaires",
    "comentarios",
    "related articles",
    "related posts",
    "related stories",
    "you may also like",
)
# Advert labels, matched against the full text of a block.
ADVERT_LABELS = ("advertisement", "sponsored", "anzeige", "publicité", "publicidad")


class BlockFeatures(NamedTuple):
    """A block's classifier features, each in [0, 1], or the corresponding feature weights."""

    bias: float
    length: float
    ends_sentence: float
    is_title: float
    link_share: float
    is_linked_item: float
    reads_as_notice: float
    in_furniture: float
    in_appendix: float
    in_other_article: float
    is_advert_label: float
    is_site_title: float
    is_byline: float
    in_marked_article: float
    beside_marked_article: float
    in_densest_box: float


# Hand-tuned weights, in log-odds. Use ``fit_block_weights`` to refine them when labelled pages are
# available.
DEFAULT_WEIGHTS = BlockFeatures(
    bias=-3.6,
    length=2.5,
    ends_sentence=0.7,
    is_title=3.2,
    link_share=-3.5,
    is_linked_item=-2.5,
    reads_as_notice=-2.5,
    in_furniture=-16.0,
    in_appendix=-12.0,
    in_other_article=-12.0,
    is_advert_label=-9.0,
    is_site_title=-9.0,
    is_byline=-7.0,
    in_marked_article=4.0,
    beside_marked_article=-4.0,
    in_densest_box=3.6,
)


def extract_main_text(
    pages: DataFrame, weights: BlockFeatures = DEFAULT_WEIGHTS, smoothness: float = 1.0
) -> DataFrame:
    """Extract the article text from each row's ``html``, removing boilerplate.

    Adds ``text``, ``declared_language``, ``n_blocks`` and ``n_content_blocks``, replacing existing
    columns with those names. Character references are decoded, whitespace within a block is
    collapsed, and blocks are joined in document order with a single space. ``smoothness`` is the
    cost, in log-odds, of labelling two adjacent paragraphs differently.

    A null or empty page, or one without an article, yields empty text. Malformed HTML is parsed on
    a best-effort basis, with no length or depth limit. A block is dropped if its label costs tie.
    Rows are processed independently, so duplicate rows get the same result and other columns have
    no effect. Empty input produces empty output.
    """
    return with_text_columns(
        pages,
        "html",
        partial(_extract, weights=weights, smoothness=smoothness),
        "text string, declared_language string, n_blocks long, n_content_blocks long",
    )


def fit_block_weights(pages: DataFrame, max_blocks: int = 100_000) -> BlockFeatures:
    """Train the classifier on at most ``max_blocks`` blocks from ``pages`` (``html``, ``article``).

    A block is labelled as content if its text appears in the page's ground-truth article. Rows with
    a null in either column are dropped. The default weights serve as the prior and are returned for
    empty input.
    """
    labelled = pages.select("html", "article").dropna()
    blocks = map_batches(
        labelled, _label_blocks, "features array<double>, label boolean, draw long"
    )
    return BlockFeatures(*fit_weights(blocks, DEFAULT_WEIGHTS, max_blocks))


def select_content_blocks(
    blocks: list[Block],
    weights: BlockFeatures = DEFAULT_WEIGHTS,
    smoothness: float = 1.0,
) -> list[str]:
    """Return the text of each block on the content side of the minimum cut."""
    log_odds = (
        sum(w * x for w, x in zip(weights, features))
        for features in _extract_features(blocks)
    )
    edges = (
        (a, b, round(_SCORE_SCALE * smoothness * weight))
        for a, b, weight in _build_edges(blocks)
    )
    labels = solve_min_cut([round(_SCORE_SCALE * score) for score in log_odds], edges)
    return [block.text for block, is_content in zip(blocks, labels) if is_content]


def _extract(pages: pa.Array, weights: BlockFeatures, smoothness: float) -> Columns:
    parsed = [parse_page(html or "") for html in pages.to_pylist()]
    contents = [
        select_content_blocks(blocks, weights, smoothness) for blocks, _ in parsed
    ]
    return {
        "text": [" ".join(texts) for texts in contents],
        "declared_language": [language for _, language in parsed],
        "n_blocks": [len(blocks) for blocks, _ in parsed],
        "n_content_blocks": [len(texts) for texts in contents],
    }


def _label_blocks(pages: pa.RecordBatch) -> Columns:
    examples = {"features": [], "label": [], "draw": []}
    for page in pages.to_pylist():
        blocks, _ = parse_page(page["html"])
        article, page_hash = " ".join(page["article"].split()), zlib.crc32(
            page["html"].encode()
        )
        examples["features"] += [
            list(map(float, features)) for features in _extract_features(blocks)
        ]
        examples["label"] += [f" {block.text} " in f" {article} " for block in blocks]
        examples["draw"] += range(page_hash, page_hash + len(blocks))
    return examples


def _build_edges(blocks: list[Block]) -> Iterator[tuple[int, int, float]]:
    """Yield weighted edges to each block's predecessor and, if not adjacent, its last sibling."""
    last_child: dict[Element | None, int] = {}
    for i, block in enumerate(blocks):
        if i:
            # Siblings have a DOM distance of two; each additional hop halves the edge weight.
            yield i - 1, i, 0.5 ** max(block.distance - 2, 0)
        if (sibling := last_child.get(block.box.parent, i)) < i - 1:
            yield sibling, i, 0.5
        last_child[block.box.parent] = i


def _extract_features(blocks: list[Block]) -> Iterator[BlockFeatures]:
    non_link_lengths = [len(block.text) * (1 - block.link_share) for block in blocks]
    in_boilerplate = _in_boilerplate(blocks, non_link_lengths)
    in_appendix = list(_in_appendix(blocks))
    candidates = [
        (block, length)
        for block, length, *exclusions in zip(
            blocks, non_link_lengths, in_boilerplate, in_appendix
        )
        if length and not any(exclusions)
    ]
    marker_level = _select_article_marker_level(candidates)
    densest_range = _find_densest_container(candidates)
    secondary_articles = _find_secondary_articles(candidates)
    site_titles = _find_site_titles(blocks, densest_range)
    for i, block in enumerate(blocks):
        text, box = block.text, block.box
        yield BlockFeatures(
            bias=1,
            length=min(math.log1p(len(text) / 20) / 3, 1),
            ends_sentence=text.rstrip("\"'”’»)")[-1:] in tuple(".!?…。！？"),
            is_title=box.tag == "h1",
            link_share=block.link_share,
            is_linked_item=box.tag == "li" and block.link_share > 0.8,
            reads_as_notice=len(text) <= _MAX_BOILERPLATE_LENGTH
            and bool(_BOILERPLATE_PATTERN.search(text.lower())),
            in_furniture=in_boilerplate[i],
            in_appendix=in_appendix[i],
            in_other_article=box.article in secondary_articles,
            is_advert_label=box.tag != "h1" and text.lower() in ADVERT_LABELS,
            is_site_title=i in site_titles,
            is_byline=box.in_header and box.tag not in HEADINGS,
            in_marked_article=UNMARKED < marker_level <= box.marking,
            beside_marked_article=box.marking < marker_level and box.tag != "h1",
            in_densest_box=i in densest_range,
        )


def _in_boilerplate(blocks: list[Block], non_link_lengths: list[float]) -> list[bool]:
    """Flag blocks in boilerplate elements, except forms or containers that wrap the article."""
    cum_lengths = [0, *accumulate(non_link_lengths)]
    cum_titles = [0, *accumulate(block.box.tag == "h1" for block in blocks)]
    cum_marked = [
        0,
        *accumulate(b.box.tag == "h1" and b.box.marking >= MAIN for b in blocks),
    ]

    def wraps_article(element: Element) -> bool:
        start = element.first_block
        end = element.end_block
        text_ratio = (cum_lengths[end] - cum_lengths[start]) / max(cum_lengths[-1], 1)
        has_all_marked_titles = (
            0 < cum_marked[end] - cum_marked[start] == cum_marked[-1]
        )
        if element.tag in ("article", "main") and has_all_marked_titles:
            return True
        if element.tag in ("aside", "footer", "header", "nav") or element.in_header:
            # These elements only contain the article when their closing tag is missing.
            return has_all_marked_titles and text_ratio > 0.9
        has_title = cum_titles[end] > cum_titles[start]
        return (
            text_ratio > 0.5
            and has_title
            or text_ratio > 0.9
            and element.tag == "form"
            and end - start > 3
        )

    return [
        bool(block.furniture) and not wraps_article(block.furniture) for block in blocks
    ]


def _in_appendix(blocks: list[Block]) -> Iterator[bool]:
    """Flag blocks in non-article sections that start with a heading such as "3 Comments".

    A section ends with its container or at the next heading of the same or a higher level.
    """
    end, heading_tag = 0, ""
    for i, block in enumerate(blocks):
        box = block.box
        if box.tag in HEADINGS and (i >= end or box.tag <= heading_tag):
            heading = block.text.lower().strip("0123456789 :()")
            starts_appendix = box.tag != "h1" and heading in APPENDIX_HEADINGS
            end = box.parent.box.end_block if starts_appendix else 0
            heading_tag = box.tag
        yield i < end


def _find_secondary_articles(candidates: list[tuple[Block, float]]) -> set[Element]:
    """Find ``article`` elements in or beside the titled main one, such as comments and teasers."""
    lengths: Counter[Element] = Counter()
    for block, length in candidates:
        if block.box.article:
            lengths[block.box.article] += length
    titled_articles = {
        block.box.article for block, _ in candidates if block.box.tag == "h1"
    }
    main_article = _highest_scoring_element(lengths, titled_articles)
    secondary_articles = set(lengths) if main_article in titled_articles else set()
    while main_article:
        secondary_articles.discard(main_article)
        main_article = main_article.parent.article
    return secondary_articles


def _find_site_titles(blocks: list[Block], densest_range: range) -> set[int]:
    """Return the indices of titles outside any article, if the main text has its own title."""
    title_indices = [i for i, block in enumerate(blocks) if block.box.tag == "h1"]
    if not any(i in densest_range for i in title_indices):
        return set()
    return {
        i
        for i in title_indices
        if i not in densest_range and blocks[i].box.marking < ARTICLE
    }


def _select_article_marker_level(candidates: list[tuple[Block, float]]) -> int:
    """Return the highest marker level with a title or at least 25% of the text, to skip teasers."""
    lengths: Counter[int] = Counter()
    for block, length in candidates:
        lengths[block.box.marking] += length
    title_levels = {
        block.box.marking for block, _ in candidates if block.box.tag == "h1"
    }
    major_levels = {
        level for level, length in lengths.items() if length >= 0.25 * lengths.total()
    }
    return max(title_levels | major_levels, default=UNMARKED)


def _find_densest_container(candidates: list[tuple[Block, float]]) -> range:
    """Return the block range of the container with most paragraph text, boosting titled ones."""
    lengths: Counter[Element] = Counter()
    titled_containers = set()
    for block, length in candidates:
        box = block.box
        is_paragraph = box.end_block - box.first_block == 1 and box.tag != "td"
        container = box.parent.box if box.parent and is_paragraph else box
        lengths[container] += length
        if container.parent:
            # Credit the parent so that a multi-section article outscores its individual sections.
            lengths[container.parent.box] += 0.6 * length
        if box.tag == "h1":
            titled_containers.add(container)
    best = _highest_scoring_element(lengths, titled_containers)
    return range(best.first_block, best.end_block) if best else range(0)


def _highest_scoring_element(
    lengths: Counter[Element], titled: set[Element]
) -> Element | None:
    return max(
        lengths,
        key=lambda e: lengths[e] * (_TITLE_BONUS if e in titled else 1),
        default=None,
    )
