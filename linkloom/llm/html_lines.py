"""Split an HTML page into lines of text using the standard library's streaming parser.

A line is the text between two block boundaries, so this also works on minified pages.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section"
    " summary table tbody td tfoot th thead tr ul".split()
)

# Maps a start tag to the open elements it implicitly closes, where HTML makes end tags optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
    **dict.fromkeys(_HEADING_TAGS, _HEADING_TAGS),
}

# Tags and ARIA roles that mark boilerplate rather than content.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer iframe menu nav noscript object script select style"
    " svg template textarea title video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation"
    " search".split()
)

# Words that indicate boilerplate anywhere in a class name.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement breadcrumb breadcrumbs comment comments consent cookie"
    " cookies footer gdpr masthead nav navbar newsletter pagination popup promo sidebar signup"
    " sponsored subscribe toolbar topbar".split()
)
# Words that count only when they dominate a name: "related-posts", but not "related-work".
_AMBIGUOUS_WORDS = frozenset(
    "banner foot menu modal navigation notice related replies reply share social sponsor"
    " widget".split()
)
# Words that carry no signal about an element's content.
_NEUTRAL_WORDS = frozenset(
    "area articles bar block bottom box button buttons container content icons inner item items"
    " left links list main page panel post posts primary right section site stories top wrap"
    " wrapper".split()
)
# Words that make a name describe the layout or the topic, as in "has-sidebar" and "tag-cookies".
_MODIFIER_WORDS = frozenset("category has no tag topic with without".split())

_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Require a count or a reader-related qualifier, since a bare heading may be an article section.
_COMMENT_WORDS_PATTERN = "(comments?|responses?|replies)"
_COMMENT_HEADING_PATTERN = re.compile(
    rf"(\d{{1,3}}|no|readers?'?|user) {_COMMENT_WORDS_PATTERN}|{_COMMENT_WORDS_PATTERN} \(\d+\)|leave a (comment|reply)",
    re.IGNORECASE,
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Truncate long numeric character references, since int() rejects thousands of digits.
# Eight significant digits are already outside the Unicode range.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element spanning the page's lines in ``[first_line, end_line)``.

    ``suspect`` is the nearest enclosing element that is a form or has a boilerplate class or id.
    It is only a hint, since some sites wrap the whole page in such an element.
    """

    tag: str
    parent: Element | None = None
    names: str = ""
    furniture: bool = False
    in_article: bool = False
    suspect: Element | None = None
    block: Element | None = None
    first_line: int = 0
    end_line: int = 0


@dataclass(slots=True)
class Line:
    """Text directly inside one ``block``. ``tags`` counts start tags since the previous line."""

    text: str
    tags: int
    link_chars: int
    block: Element

    @property
    def prose_chars(self) -> int:
        """The number of characters outside links."""
        return max(len(self.text) - self.link_chars, 0)

    @property
    def is_heading(self) -> bool:
        """Whether this is a heading of any level."""
        return self.block.tag in _HEADING_TAGS

    @property
    def is_link(self) -> bool:
        """Whether this could be a menu item: mostly link text, in a ``div`` or ``li``."""
        return 2 * self.link_chars > len(self.text) and self.block.tag in ("div", "li")

    @property
    def opens_discussion(self) -> bool:
        """Whether this is the heading of a comment section."""
        return self.is_heading and bool(_COMMENT_HEADING_PATTERN.fullmatch(self.text))


def split_lines(html: str) -> list[Line]:
    """Return a page's lines in order. Boilerplate is skipped; its tags count toward the next line."""
    parser = _LineParser()
    parser.feed(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", html))
    parser.close()
    return parser.lines


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        root = Element("")
        root.block = root
        self.lines: list[Line] = []
        self._stack = [root]
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._tags = self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
            while (innermost := self._stack[-1].block.tag) in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._close(innermost)
        elif tag == "br":
            self.handle_data(" ")
        elif tag == "a":
            self._close("a")
        self._tags += 1
        if tag not in _VOID_TAGS:
            self._stack.append(self._element(tag, dict(attrs)))
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS or tag in _BOILERPLATE_TAGS or self._open_in_block(tag):
            self._close(tag)

    def handle_data(self, data: str) -> None:
        element = self._stack[-1]
        if not element.furniture and element.suspect is element.block.suspect:
            self._pieces.append(data)
            if self._open["a"]:
                self._link_chars += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...`` as a comment, as browsers do. Some parser versions would raise."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_line()
        for element in self._stack:
            element.end_line = len(self.lines)

    def _element(self, tag: str, attrs: dict[str, str | None]) -> Element:
        parent = self._stack[-1]
        is_article = tag in ("article", "main") or attrs.get("role") in (
            "article",
            "main",
        )
        check_attrs = bool(attrs) and tag not in ("html", "body")
        is_boilerplate = (
            parent.furniture
            or tag in _BOILERPLATE_TAGS
            or (tag == "header" and not parent.in_article)
            or (check_attrs and _has_boilerplate_attrs(attrs))
        )
        class_names = attrs.get("class") or ""
        in_article = is_article or parent.in_article
        element = Element(
            tag,
            parent,
            class_names,
            is_boilerplate,
            in_article,
            first_line=len(self.lines),
        )
        # Inside code blocks, a class such as "comment" is syntax highlighting, not boilerplate.
        check_names = check_attrs and not (self._open["pre"] or self._open["code"])
        is_suspect = tag == "form" or (
            check_names and _has_boilerplate_name(attrs, in_article)
        )
        element.suspect = element if is_suspect else parent.suspect
        element.block = element if tag in _BLOCK_TAGS else parent.block
        return element

    def _open_in_block(self, tag: str) -> bool:
        """Return whether an inline end tag has a matching start tag in the innermost block."""
        element = self._stack[-1]
        while self._open[tag] and element is not element.block:
            if element.tag == tag:
                return True
            element = element.parent
        return False

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag``, if any, along with its unclosed descendants."""
        remaining = self._open[tag] - 1
        while 0 <= remaining < self._open[tag]:
            if self._stack[-1].tag in _BLOCK_TAGS:
                self._end_line()
            element = self._stack.pop()
            element.end_line = len(self.lines)
            self._open[element.tag] -= 1

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.lines.append(
                Line(text, self._tags, self._link_chars, self._stack[-1].block)
            )
            self._tags = 0
        self._pieces, self._link_chars = [], 0


def _has_boilerplate_attrs(attrs: dict[str, str | None]) -> bool:
    is_hidden = "hidden" in attrs or bool(
        _HIDDEN_STYLE_PATTERN.search(attrs.get("style") or "")
    )
    return (
        is_hidden
        or attrs.get("aria-hidden") == "true"
        or attrs.get("role") in _BOILERPLATE_ROLES
    )


def _has_boilerplate_name(attrs: dict[str, str | None], in_article: bool) -> bool:
    # Ids are often generated from heading text, so no single word in an id is conclusive.
    for attribute, strong_keywords in (
        ("class", _BOILERPLATE_WORDS),
        ("id", frozenset()),
    ):
        for name in (attrs.get(attribute) or "").split():
            words = {word.lower() for word in _NAME_TOKEN_PATTERN.findall(name)}
            is_site_header = not in_article and words - {"site", "page"} == {"header"}
            hint_count = len(words & _BOILERPLATE_WORDS) + len(words & _AMBIGUOUS_WORDS)
            is_majority = 2 * hint_count > len(words - _NEUTRAL_WORDS)
            if (
                is_site_header or is_majority or words & strong_keywords
            ) and not words & _MODIFIER_WORDS:
                return True
    return False
