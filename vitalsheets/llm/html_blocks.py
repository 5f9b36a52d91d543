"""Parse an HTML page into visible text blocks annotated with their structural context."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

from vitalsheets.llm.html_tags import EndTag, StartTag, tokenize_html


def _name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML elements by category.
HEADINGS = _name_set("h1 h2 h3 h4 h5 h6")
BLOCK_TAGS = HEADINGS | _name_set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul"
)
VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
INVISIBLE_TAGS = _name_set(
    "audio button canvas datalist iframe noframes noscript object script select style svg template "
    "textarea title video"
)
# Elements that each start tag implicitly closes when they are the innermost open block.
IMPLIED_END_TAGS = {
    "li": _name_set("li"),
    "dd": _name_set("dd dt"),
    "dt": _name_set("dd dt"),
    "td": _name_set("td th"),
    "th": _name_set("td th"),
    "tr": _name_set("td th tr"),
}

# Tags, ARIA roles and class name keywords that indicate boilerplate.
BOILERPLATE_TAGS = _name_set("aside dialog footer form menu nav")
BOILERPLATE_ROLES = _name_set(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search"
)
BOILERPLATE_WORDS = _name_set(
    "ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs "
    "comment commentlist comments consent cookie cookies copyright disclaimer discussion disqus "
    "foot footer gdpr login masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo recommended related replies reply respond share sharing side sidebar "
    "signup social sponsor sponsored subscribe toolbar topbar widget"
)
# Class name keywords that indicate main content.
CONTENT_WORDS = _name_set("article content entry main post story")

# How strongly the markup signals main content, from weakest to strongest.
UNMARKED, NAMED, MAIN, ARTICLE = range(4)

_CLASS_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes such as "has-sidebar" or "tag-social" do not indicate the element's own role.
_DESCRIPTIVE_CLASS = re.compile(r"(?<![a-z])(?:has|with|no|tag|category)[-_]\S*")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element and its inherited state. It spans ``blocks[first_block:end_block]``."""

    tag: str
    parent: Element | None = None
    box: Element | None = None
    furniture: Element | None = None
    article: Element | None = None
    depth: int = 0
    marking: int = UNMARKED
    unseen: bool = False
    in_link: bool = False
    in_header: bool = False
    first_block: int = 0
    end_block: int = 0


@dataclass(slots=True)
class Block:
    """Text between block-level tags.

    ``box`` is the enclosing block-level element, and ``furniture`` is the nearest boilerplate
    ancestor (menu, ad, etc.). ``distance`` counts the tree edges from the previous block's ``box``.
    """

    text: str
    link_share: float
    box: Element
    furniture: Element | None
    distance: int


def parse_page(html: str) -> tuple[list[Block], str | None]:
    """Return a page's text blocks in order and its declared language. Tolerates malformed HTML."""
    parser = _PageParser()
    for token in tokenize_html(html):
        if isinstance(token, StartTag):
            parser.start(*token)
        elif isinstance(token, EndTag):
            parser.end(token.name)
        else:
            parser.add_text(token)
    parser.close()
    return parser.blocks, parser.language


def _extract_attribute_words(attributes: dict[str, str]) -> set[str]:
    """Extract lowercase words from ``class``, ``id``, ``itemprop`` and ``aria-label``.

    An ``aria-label`` longer than two words is treated as a title and ignored.
    """
    names = [attributes.get(attribute, "") for attribute in ("class", "id", "itemprop")]
    if len(label_words := attributes.get("aria-label", "").split()) <= 2:
        names += label_words
    filtered_names = _DESCRIPTIVE_CLASS.sub("", " ".join(names))
    return {word.lower() for word in _CLASS_WORD.findall(filtered_names)}


class _PageParser:
    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self.language: str | None = None
        self._top = Element("")
        self._top.box = self._top
        self._open: Counter[str] = Counter()
        self._pieces: list[tuple[str, Element]] = []
        self._shallowest = 0

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag == "html":
            self.language = (
                self.language or attributes.get("lang") or attributes.get("xml:lang")
            )
        elif (
            tag == "meta"
            and attributes.get("http-equiv", "").lower() == "content-language"
        ):
            self.language = self.language or attributes.get("content")
        elif tag == "br":
            self.add_text(" ")
        if tag in BLOCK_TAGS:
            # Blocks inside an invisible inline element, such as a button, do not split nearby text.
            if self._top.box.unseen or not self._top.unseen:
                self._end_block()
                while (
                    self._top.box.tag == "p"
                    or self._top.box.tag in IMPLIED_END_TAGS.get(tag, ())
                ):
                    self.end(self._top.box.tag)
        if tag in HEADINGS:
            # Ignore heading ids: they are slugs of the heading text, such as "related-work".
            attributes.pop("id", None)
        if tag not in VOID_TAGS:
            self._top = self._element(
                tag, {} if tag in ("html", "body") else attributes
            )
            self._open[tag] += 1

    def end(self, tag: str) -> None:
        if self._open[tag]:
            while self._close_top().tag != tag:
                pass
        elif tag in ("p", "br"):
            self.add_text(" ")

    def add_text(self, data: str) -> None:
        if not self._top.unseen:
            self._pieces.append((data, self._top))

    def close(self) -> None:
        while self._top.parent:
            self._close_top()
        self._end_block()
        self._top.end_block = len(self.blocks)

    def _element(self, tag: str, attributes: dict[str, str]) -> Element:
        parent = self._top
        role = attributes.get("role", "").lower()
        words = _extract_attribute_words(attributes) if attributes else set()
        style = attributes.get("style", "").replace(" ", "").lower()
        is_hidden = (
            "hidden" in attributes
            or "display:none" in style
            or "visibility:hidden" in style
        )
        if tag == "article" or attributes.get("itemprop") == "articleBody":
            content_signal = ARTICLE
        elif "main" in (tag, role):
            content_signal = MAIN
        else:
            content_signal = NAMED if words & CONTENT_WORDS else UNMARKED
        is_header = tag == "header" or "header" in words
        element = Element(
            tag,
            parent,
            depth=parent.depth + (tag in BLOCK_TAGS),
            marking=max(content_signal, parent.marking),
            unseen=parent.unseen or is_hidden or tag in INVISIBLE_TAGS,
            in_link=parent.in_link or (tag == "a" and "href" in attributes),
            in_header=parent.in_header or is_header,
            first_block=len(self.blocks),
        )
        is_boilerplate = (
            tag in BOILERPLATE_TAGS
            or role in BOILERPLATE_ROLES
            or words & BOILERPLATE_WORDS
        )
        # A header inside main content holds the article title; any other is site boilerplate.
        is_boilerplate = is_boilerplate or (is_header and element.marking == UNMARKED)
        is_boilerplate = is_boilerplate or (
            tag in BLOCK_TAGS and attributes.get("aria-hidden") == "true"
        )
        element.box = element if tag in BLOCK_TAGS else parent.box
        element.article = element if tag == "article" else parent.article
        element.furniture = element if is_boilerplate else parent.furniture
        return element

    def _close_top(self) -> Element:
        closed = self._top
        if closed.box is closed and not closed.unseen:
            self._end_block()
        closed.end_block = len(self.blocks)
        self._open[closed.tag] -= 1
        self._top = closed.parent
        self._shallowest = min(self._shallowest, self._top.depth)
        return closed

    def _end_block(self) -> None:
        fragments, self._pieces = self._pieces, []
        raw_text = "".join(data for data, _ in fragments)
        if text := " ".join(raw_text.split()):
            container = self._top.box
            link_chars = sum(
                len("".join(data.split()))
                for data, element in fragments
                if element.in_link
            )
            _, dominant_element = max(
                fragments, key=lambda fragment: len(fragment[0].strip())
            )
            previous_depth = self.blocks[-1].box.depth if self.blocks else 0
            distance = previous_depth + container.depth - 2 * self._shallowest
            link_density = link_chars / (len(text) - text.count(" "))
            self.blocks.append(
                Block(
                    text, link_density, container, dominant_element.furniture, distance
                )
            )
            self._shallowest = container.depth
