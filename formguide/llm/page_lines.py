"""Parse an HTML page into lines of text, each with its tag count and enclosing block element."""

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

from formguide.session import register_pickle_by_value

# HTML element categories.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist iframe noframes noscript object script select style svg template textarea title "
    "video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_CONTAINER_TAGS = _BOILERPLATE_TAGS | frozenset(
    "article body center div main section td".split()
)
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | HEADING_TAGS
    | frozenset(
        "address blockquote br caption dd details dl dt fieldset figcaption figure hgroup hr legend li ol p pre summary "
        "table tbody tfoot th thead tr ul".split()
    )
)
_BOX_TAGS = frozenset("center div ol p table td ul".split())
# Maps a start tag to the open elements it implicitly closes, whose end tags are optional in HTML.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# ARIA roles and class or id keywords that indicate user comments, adverts and other boilerplate.
_COMMENT_WORDS = frozenset(
    "comment commentlist comments disqus replies respond".split()
)
_ADVERT_WORDS = frozenset(
    "ad ads adsense adv advert advertisement adverts promo sponsor sponsored".split()
)
_BOILERPLATE_WORDS = (
    _COMMENT_WORDS
    | _ADVERT_WORDS
    | frozenset(
        "advertising alertdialog banner breadcrumb breadcrumbs byline complementary consent contentinfo cookie cookies "
        "dialog footer gdpr login masthead menu menubar modal nav navbar navigation newsletter notice pager pagination "
        "paywall popup share sharing sidebar signup subscribe toolbar topbar widget".split()
    )
)
# Keywords that may indicate boilerplate but are also used for article content.
_AMBIGUOUS_WORDS = frozenset(
    "alert copyright disclaimer discussion foot header recommended related reply search side social trending".split()
)
# Class names that describe the layout or the subject of a page, such as "has-sidebar" or "tag-cookies".
_DESCRIPTIVE_NAME = re.compile(r"(?:has|no|with|without|tag|category)[-_]")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_TAG_START = re.compile("<[A-Za-z/!?]")
_FEED_CHARACTERS = 2**20


class Element:
    """An HTML element spanning the line indices from ``first`` (inclusive) to ``end`` (exclusive)."""

    def __init__(
        self,
        tag: str,
        attributes: dict[str, str | None],
        parent: "Element | None",
        first_line: int,
    ):
        self.tag = tag
        self.parent = parent
        self.first = first_line
        self.end = first_line
        self.classes = attributes.get("class") or ""
        self.name = (
            (attributes.get("id") or "").rstrip("0123456789") if tag == "div" else ""
        )
        self.words = _extract_attribute_words(attributes) if attributes else frozenset()
        self.furniture = tag in _BOILERPLATE_TAGS or not self.words.isdisjoint(
            _BOILERPLATE_WORDS
        )
        self.suspect = self.furniture or (
            tag in _BOX_TAGS and not self.words.isdisjoint(_AMBIGUOUS_WORDS)
        )
        hidden = "hidden" in attributes or _HIDING_STYLE.search(
            attributes.get("style") or ""
        )
        inline_boilerplate = (
            self.furniture and tag not in _BLOCK_TAGS and not parent.in_code
        )
        self.unseen = bool(
            tag in _INVISIBLE_TAGS
            or (hidden and tag != "body")
            or parent
            and parent.unseen
        )
        self.in_link = bool(
            (tag == "a" and "href" in attributes)
            or inline_boilerplate
            or parent
            and parent.in_link
        )
        self.in_code = bool(tag in ("pre", "code") or parent and parent.in_code)
        self.is_main = tag == "main" or attributes.get("role") == "main"
        self.in_content = bool(
            self.is_main
            or tag in ("article", "section")
            or parent
            and parent.in_content
        )
        self.article = self if tag == "article" else parent and parent.article
        self.block = self if tag in _BLOCK_TAGS else parent.block
        self.container = self if tag in _CONTAINER_TAGS else parent.container

    def is_named_after(self, line: "Line") -> bool:
        """Return whether this element's class, id or role just repeats the heading ``line``, as section anchors do."""
        matches_heading = line.block.tag in HEADING_TAGS and self.words.issuperset(
            _NAME_WORD.findall(line.text.lower()) or [""]
        )
        return (
            matches_heading
            and self.tag not in _BOILERPLATE_TAGS
            and self.words.isdisjoint(_COMMENT_WORDS | _ADVERT_WORDS)
        )

    def lineage(self) -> Iterator["Element"]:
        """Yield this element and its ancestors, innermost first."""
        element = self
        while element:
            yield element
            element = element.parent


class Line(NamedTuple):
    """The text between two block boundaries, and the number of tags since the previous line.

    ``link_chars`` counts the characters inside links or inline elements classified as boilerplate.
    """

    text: str
    link_chars: int
    tags: int
    block: Element


def _extract_attribute_words(attributes: dict[str, str | None]) -> frozenset[str]:
    names = " ".join(
        attributes.get(key) or "" for key in ("class", "id", "role")
    ).split()
    words = (
        word
        for name in names
        if not _DESCRIPTIVE_NAME.match(name)
        for word in _NAME_WORD.findall(name)
    )
    return frozenset(map(str.lower, words))


class _LineReader(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.landmarks: list[Element] = []
        self._current = Element("body", {}, None, 0)
        self._open = Counter()
        self._parts: list[str] = []
        self._link_chars = self._tags = 0

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "head", "body"):
            return
        if tag in _BLOCK_TAGS and not self._current.unseen:
            self._end_line()
            while tag != "br" and (open_tag := self._current.block.tag) in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._close(open_tag)
        self._tags += 1
        if tag not in _VOID_TAGS:
            # Ignore a heading's id: it is a slug of the heading text and says nothing about its role.
            attributes = {
                key: value
                for key, value in attrs
                if key != "id" or tag not in HEADING_TAGS
            }
            self._current = Element(tag, attributes, self._current, len(self.lines))
            self._open[tag] += 1
            if self._current.is_main or (self._current.suspect and tag in _BLOCK_TAGS):
                self.landmarks.append(self._current)

    def handle_endtag(self, tag):
        if self._open[tag]:
            self._close(tag)
        elif tag in ("p", "br") and not self._current.unseen:
            self._end_line()

    def handle_data(self, data):
        if not self._current.unseen:
            self._parts.append(data)
            self._link_chars += (
                len(" ".join(data.split())) if self._current.in_link else 0
            )

    def parse_marked_section(self, i, report=1):
        """Skip ``<![...]>`` as a browser does; the base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self):
        # Discard a truncated trailing tag or comment, which would otherwise be emitted as text.
        if _TAG_START.match(self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_line()
        for element in self._current.lineage():
            element.end = len(self.lines)

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` and any unclosed descendants."""
        for element in self._current.lineage():
            if element.tag in _BLOCK_TAGS and not element.unseen:
                self._end_line()
            element.end, self._current = len(self.lines), element.parent
            self._open[element.tag] -= 1
            if element.tag == tag:
                return

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.lines.append(
                Line(text, self._link_chars, self._tags, self._current.block)
            )
            self._tags = 0
        self._parts, self._link_chars = [], 0


def read_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Return a page's visible lines in order, and the elements that are likely main content or boilerplate."""
    reader = _LineReader()
    for start in range(0, len(html), _FEED_CHARACTERS):
        reader.feed(html[start : start + _FEED_CHARACTERS])
    reader.close()
    return reader.lines, reader.landmarks


register_pickle_by_value(__name__)
