"""Tokenize HTML into tags and text runs. Accepts any string and runs in linear time."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

WORD, LINK_WORD = "word", "link word"

# Void elements have no content; inline elements do not break a line of text.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_ELEMENTS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q ruby s samp"
    " small span strike strong sub sup time tt u var wbr".split()
)
# Elements that are implicitly closed by another start tag with the same name.
IMPLICITLY_CLOSED_ELEMENTS = frozenset("a dd dt li option td th tr".split())
# Elements, and keywords in a class, id or role, that indicate page boilerplate.
BOILERPLATE_ELEMENTS = frozenset(
    "aside button dialog footer form header menu nav noscript select svg template".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar"
    " navigation newsletter notice pagination popup promo related share sidebar social sponsor"
    " sponsored subscribe".split()
)
# A class such as "has-sidebar" or "tag-cookies" describes content and does not mark boilerplate.
DESCRIPTIVE_PREFIXES = frozenset("category has no tag with without".split())

_ATTRIBUTES_PATTERN = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*"""
_MARKUP_RE = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<raw>script|style|title|textarea|iframe)(?=[\s/>]){_ATTRIBUTES_PATTERN}"
    r".*?(?:</(?P=raw)\s*>|\Z)"
    rf"|<(?P<closing>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>{_ATTRIBUTES_PATTERN})>?"
    r"|<[!?/][^>]*>?",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_OVERLONG_REFERENCE_RE = re.compile(r"&#0*(\d{1,8})\d*")


class Token(NamedTuple):
    """A tag such as ``<p>`` or ``</p>``, or a text run of ``kind`` ``WORD`` or ``LINK_WORD``."""

    kind: str
    text: str
    weight: int  # 1 for a tag, or the word count for a text run
    ends_block: bool
    in_furniture: bool
    in_article: bool


class _Element(NamedTuple):
    name: str
    furniture: str  # Name of the outermost enclosing boilerplate element, if any
    article: bool
    link: bool


def tokenize(page: str) -> Iterator[Token]:
    """Yield tokens in order, skipping comments, scripts and styles and decoding HTML entities."""
    open_elements, offset = _OpenElements(), 0
    for match in _MARKUP_RE.finditer(page):
        if match.start() > offset:
            yield _make_text_token(
                page[offset : match.start()], open_elements.innermost
            )
        offset = match.end()
        if match["name"]:
            name = match["name"].lower()
            previous_element = open_elements.innermost
            if match["closing"]:
                open_elements.close(name)
            else:
                open_elements.open(name, match["attributes"])
            current_element = open_elements.innermost
            yield Token(
                f"<{match['closing']}{name}>",
                "",
                1,
                name not in INLINE_ELEMENTS,
                bool(previous_element.furniture and current_element.furniture),
                previous_element.article and current_element.article,
            )
    if offset < len(page):
        yield _make_text_token(page[offset:], open_elements.innermost)


class _OpenElements:
    """Stack of open elements that tolerates missing and unmatched end tags."""

    def __init__(self) -> None:
        self._stack = [_Element("", "", False, False)]
        self._open: Counter[str] = Counter()

    @property
    def innermost(self) -> _Element:
        return self._stack[-1]

    def open(self, name: str, raw_attrs: str) -> None:
        if name not in INLINE_ELEMENTS and name != "br":
            self.close("p")
        if name in IMPLICITLY_CLOSED_ELEMENTS and self.innermost.name == name:
            self.close(name)
        if name in VOID_ELEMENTS or name == "svg" and raw_attrs.endswith("/"):
            return
        parent = self.innermost
        attrs = _parse_attributes(raw_attrs)
        is_main = name == "main" or attrs.get("role") == "main"
        is_article = (
            is_main or name == "article" or attrs.get("itemprop") == "articlebody"
        )
        boilerplate_tag = (
            ""
            if is_main or is_article and parent.furniture == "form"
            else parent.furniture
        )
        if not (boilerplate_tag or is_main) and _is_boilerplate(name, attrs, parent):
            boilerplate_tag = name
        in_article = parent.article or is_article and not boilerplate_tag
        self._stack.append(
            _Element(name, boilerplate_tag, in_article, parent.link or name == "a")
        )
        self._open[name] += 1

    def close(self, name: str) -> None:
        remaining = max(self._open[name] - 1, 0)
        while self._open[name] > remaining:
            self._open[self._stack.pop().name] -= 1


def _parse_attributes(raw_attrs: str) -> dict[str, str]:
    return {
        key: value.strip("\"'")
        for key, value in _ATTRIBUTE_RE.findall(raw_attrs.lower())
    }


def _is_boilerplate(name: str, attrs: dict[str, str], parent: _Element) -> bool:
    if name in BOILERPLATE_ELEMENTS:
        return not (name == "header" and parent.article)
    if not attrs or name in ("html", "body"):
        return False
    if "hidden" in attrs or "display:none" in attrs.get("style", "").replace(" ", ""):
        return True
    identifiers = " ".join(
        attrs.get(key, "") for key in ("class", "id", "role")
    ).replace("_", "-")
    return any(
        words[0] not in DESCRIPTIVE_PREFIXES and not BOILERPLATE_WORDS.isdisjoint(words)
        for words in (identifier.split("-") for identifier in identifiers.split())
    )


def _make_text_token(raw_text: str, parent: _Element) -> Token:
    # Truncate numeric character references: thousands of digits fail integer conversion, and
    # eight digits are already outside the Unicode range.
    text = (
        unescape(_OVERLONG_REFERENCE_RE.sub(r"&#\1", raw_text))
        if "&" in raw_text
        else raw_text
    )
    kind = LINK_WORD if parent.link else WORD
    return Token(
        kind, text, len(text.split()), False, bool(parent.furniture), parent.article
    )
