"""Single-pass HTML tokenizer that tolerates malformed markup.

The standard library parser rescans to the end of the input for every unclosed tag or comment, so
one malformed page can stall a task for hours. This tokenizer follows browser behaviour instead:
an unclosed construct extends to the end of the input.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

# HTML elements whose content is raw text rather than markup.
RAW_TEXT_TAGS = ("iframe", "noframes", "script", "style", "textarea", "title")

_MARKUP = re.compile(
    r"""
    <!-- (?: -?> | .*? (?: --!?> | \Z ) )
    | < (?P<slash> /? ) (?P<name> [a-zA-Z] [^\s/>]*+ )
      (?P<attributes> (?: [^>=]++ | = \s*+ (?: "[^"]*+" | '[^']*+' )? )*+ ) >?
    | < [!?/] [^>]*+ >?
    """,
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RAW_TEXT_ENDS = {
    name: re.compile(rf"</{name}[\s/>]|\Z", re.IGNORECASE) for name in RAW_TEXT_TAGS
}
# References this long are not valid code points and can exceed Python's int conversion limit.
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


class StartTag(NamedTuple):
    name: str
    attributes: dict[str, str]


class EndTag(NamedTuple):
    name: str


def tokenize_html(html: str) -> Iterator[StartTag | EndTag | str]:
    """Yield tags with lowercase names, and the entity-decoded text between them.

    Comments, declarations and the content of ``RAW_TEXT_TAGS`` are skipped. A self-closing tag
    yields both a ``StartTag`` and an ``EndTag``.
    """
    pos = 0
    while match := _MARKUP.search(html, pos):
        if match.start() > pos:
            yield _decode_entities(html[pos : match.start()])
        pos = match.end()
        if not match["name"]:
            continue
        name = match["name"].lower()
        attributes = match["attributes"]
        if match["slash"]:
            yield EndTag(name)
            continue
        yield StartTag(name, _parse_attributes(attributes))
        if _is_self_closing(attributes):
            yield EndTag(name)
        elif name in _RAW_TEXT_ENDS:
            pos = _RAW_TEXT_ENDS[name].search(html, pos).start()
    if pos < len(html):
        yield _decode_entities(html[pos:])


def _parse_attributes(attributes: str) -> dict[str, str]:
    return {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }


def _is_self_closing(attributes: str) -> bool:
    """Check for a trailing slash that is not part of an unquoted value such as ``href=/news/``."""
    return attributes.endswith("/") and attributes[-2:-1].strip() in ("", '"', "'")


def _decode_entities(text: str) -> str:
    return unescape(_OVERLONG_REFERENCE.sub("�", text)) if "&" in text else text
