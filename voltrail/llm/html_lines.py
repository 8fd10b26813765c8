"""Parse HTML into elements and text lines with tag counts, using the standard library parser."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_BLOCKS = HEADINGS | frozenset(
    "blockquote caption dd dl dt figcaption figure hgroup li ol p pre summary ul".split()
)
_BLOCKS = TEXT_BLOCKS | frozenset(
    """address article aside body center details dialog div fieldset footer form head header hr html
    main menu nav section table tbody td tfoot th thead tr""".split()
)
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements that never contain article text.
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas datalist dialog footer iframe label menu nav noframes noscript
    object script select style svg template textarea title video""".split()
)
_BOILERPLATE_ROLES = frozenset(
    """alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search
    toolbar""".split()
)
# Words in a class name or id that commonly indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment
    comments consent cookie cookies copyright disclaimer discussion disqus foot footer gdpr login
    masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo rail
    recommended related replies reply respond share sharing side sidebar signup social sponsor
    sponsored subscribe teaser toolbar topbar trending widget""".split()
)
# Prefixes of modifier classes, such as "has-sidebar", which do not identify the element itself.
_STATE_WORDS = frozenset("category has is no tag with without".split())
# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "body": {"head"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True)
class Element:
    """An HTML element. Other elements are referenced by their index in document order."""

    tag: str
    classes: str
    parent: int
    block: int
    """Index of the nearest enclosing block, or its own index if it is a block."""
    last: int
    """Index of the last element in its subtree."""
    is_furniture: bool = False
    """Whether it or an ancestor is hidden or has a boilerplate tag or role."""
    is_suspect: bool = False
    """Whether it looks like boilerplate but might wrap the whole page."""
    in_link: bool = False


@dataclass(slots=True)
class Line:
    """The text between two block boundaries, with the tag count since the previous line."""

    block: int
    text: str
    tags: int
    link_chars: int


@dataclass
class Page:
    elements: list[Element] = field(
        default_factory=lambda: [Element("html", "", 0, 0, 0)]
    )
    lines: list[Line] = field(default_factory=list)
    title: str = ""


def parse_page(html: str) -> Page:
    """Parse any string as HTML, inferring missing end tags and ignoring unmatched ones."""
    parser = _PageParser()
    # HTMLParser raises on unknown marked sections and overlong numeric character references.
    parser.feed(_LONG_REFERENCE.sub(r"&#\1", html).replace("<![", "<! ["))
    parser.close()
    return parser.page


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.page = Page()
        self._current = 0
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._tags = self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCKS:
            self._end_line()
        self._imply_ends(tag)
        self._tags += 1
        if tag == "br":
            self._parts.append(" ")
        if tag in _VOID:
            return
        elements = self.page.elements
        parent = elements[self._current]
        index = len(elements)
        attributes = dict(attrs)
        block = index if tag in _BLOCKS else parent.block
        element = Element(
            tag, attributes.get("class") or "", self._current, block, index
        )
        element.is_furniture = (
            parent.is_furniture
            or tag in _BOILERPLATE_TAGS
            or _is_hidden_or_boilerplate(attributes)
        )
        element.is_suspect = tag == "form" or _has_boilerplate_name(attributes)
        element.in_link = parent.in_link or (tag == "a" and "href" in attributes)
        elements.append(element)
        self._current = index
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag in _BLOCKS:
            self._end_line()
        if self._open[tag] and (
            tag in _BLOCKS or tag in _BOILERPLATE_TAGS or self._is_open_inline(tag)
        ):
            while self._pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        element = self.page.elements[self._current]
        if element.tag == "title" and not self.page.title:
            self.page.title = " ".join(data.split())
        if not element.is_furniture and (
            not element.is_suspect or element.tag in _BLOCKS
        ):
            self._parts.append(data)
            self._link_chars += len(data.strip()) * element.in_link

    def close(self) -> None:
        super().close()
        self._end_line()
        while self._current:
            self._pop()
        self.page.elements[0].last = len(self.page.elements) - 1

    def _imply_ends(self, tag: str) -> None:
        elements = self.page.elements
        if tag == "a" and elements[self._current].tag == "a":
            self._pop()
        while tag in _BLOCKS:
            block = elements[self._current].block
            block_tag = elements[block].tag
            if (
                block_tag != "p"
                and block_tag not in HEADINGS
                and block_tag not in _IMPLIED_END_TAGS.get(tag, ())
            ):
                return
            while self._current >= block:
                self._pop()

    def _is_open_inline(self, tag: str) -> bool:
        """Return whether ``tag`` is open within the current block.

        An inline end tag must not close a block that was opened inside the inline element.
        """
        element = self.page.elements[self._current]
        while element.tag != tag and element.tag not in _BLOCKS:
            element = self.page.elements[element.parent]
        return element.tag == tag

    def _pop(self) -> str:
        element = self.page.elements[self._current]
        element.last = len(self.page.elements) - 1
        self._open[element.tag] -= 1
        self._current = element.parent
        return element.tag

    def _end_line(self) -> None:
        text = " ".join("".join(self._parts).split())
        if text:
            block = self.page.elements[self._current].block
            self.page.lines.append(Line(block, text, self._tags, self._link_chars))
            self._tags = 0
        self._parts, self._link_chars = [], 0


def _is_hidden_or_boilerplate(attributes: dict[str, str | None]) -> bool:
    return bool(attributes) and (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or attributes.get("role") in _BOILERPLATE_ROLES
        or bool(_HIDDEN_STYLE.search(attributes.get("style") or ""))
    )


def _has_boilerplate_name(attributes: dict[str, str | None]) -> bool:
    for name in f"{attributes.get('class') or ''} {attributes.get('id') or ''}".split():
        words = [word.lower() for word in _NAME_WORD.findall(name)]
        if (
            words
            and words[0] not in _STATE_WORDS
            and not _BOILERPLATE_WORDS.isdisjoint(words)
        ):
            return True
    return False
