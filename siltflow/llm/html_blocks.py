"""Split an HTML page into text blocks and label each with its page region."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from itertools import count
from typing import NamedTuple

# Regions inferred from markup, in ascending rank: boilerplate, unmarked, main content, article.
FURNITURE, PLAIN, MAIN, ARTICLE = range(-1, 3)
# Provisional region for an article inside a form or sidebar, which may be a teaser. Resolved after parsing.
_ENCLOSED_REGION = -2

# HTML tags, grouped by how they affect text extraction.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rb ruby "
    "s samp small span strike strong sub sup time tt u var wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas iframe noscript object rp rt script select style svg template textarea title "
    "video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_SIBLING_CLOSED_TAGS = frozenset("dd dt li option td th tr".split())

# Words that indicate boilerplate at the start or end of a class, id or role.
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar navigation newsletter "
    "notice pagination popup promo related replies share sidebar social sponsor sponsored subscribe "
    "widget".split()
)
# Words that make a name describe the layout or topic instead, as in "has-sidebar" or "tag-social".
_NAME_QUALIFIERS = frozenset("category closed has no open tag with without".split())
# Boilerplate roles and names that must match in full, because partial matches are ambiguous.
_BOILERPLATE_ROLES = frozenset("alert alertdialog menubar search toolbar".split())
_HEADER_NAME_PATTERN = re.compile(r"(site[-_]*)?header", re.IGNORECASE)
# Boilerplate markers that are also used on whole-page wrappers, as in "layout sidebar-right".
_WRAPPER_NAMES = frozenset({"form", "sidebar"})
# Names that mark the article, such as "post" or "entry-content".
_ARTICLE_NAME_PATTERN = re.compile(
    r"(article|entry|post|story)[-_]*(body|content|text)?", re.IGNORECASE
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Python rejects integer strings with thousands of digits; eight suffice to keep a code point out of range.
_LONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Block(NamedTuple):
    """Text between two block-level tags, with character references decoded and whitespace collapsed."""

    text: str
    link_chars: int
    heading: bool
    region: int
    # Parent element ID, shared by sibling paragraphs and headings. 0 for other blocks and children of <body>.
    family: int


class _Element(NamedTuple):
    tag: str = ""
    region: int = PLAIN
    unseen: bool = False
    link: bool = False
    heading: bool = False
    # The region that headings inherit when inside the header of a main or article region.
    headline_of: int = PLAIN
    block_tag: str = ""
    number: int = 0
    family: int = 0
    # Whether this element is boilerplate only because of ``_WRAPPER_NAMES``.
    wrapped: bool = False


def extract_blocks(html: str) -> list[Block]:
    """Return the visible text blocks in document order. Unclosed and unmatched tags are tolerated."""
    parser = _BlockParser()
    # Browsers treat marked sections as comments, whereas HTMLParser rejects most of them.
    parser.feed(_LONG_CHARREF_PATTERN.sub(r"&#\1", html.replace("<![", "<!-[")))
    parser.close()
    parser.end_block()
    region = _resolve_enclosed_region(parser.blocks)
    return [
        block._replace(region=region) if block.region == _ENCLOSED_REGION else block
        for block in parser.blocks
    ]


def _resolve_enclosed_region(blocks: list[Block]) -> int:
    """Classify articles inside a form or sidebar as content or boilerplate.

    They are content if the page has no other main or article region and they have more non-link text
    than the unmarked blocks.
    """
    non_link_chars: Counter[int] = Counter()
    for block in blocks:
        non_link_chars[block.region] += len(block.text) - block.link_chars
    has_content_region = MAIN in non_link_chars or ARTICLE in non_link_chars
    return (
        ARTICLE
        if not has_content_region
        and non_link_chars[_ENCLOSED_REGION] > non_link_chars[PLAIN]
        else FURNITURE
    )


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [_Element()]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = 0
        self._numbers = count(1)
        self._holder = self._open[0]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        elif self._breaks_block(tag):
            self.end_block()
            enclosing_tag = self._open[-1].block_tag
            if enclosing_tag == "p" or (
                enclosing_tag == tag and tag in _SIBLING_CLOSED_TAGS
            ):
                self.handle_endtag(enclosing_tag)
        if tag not in _VOID_TAGS:
            self._open.append(
                _create_element(self._open[-1], tag, dict(attrs), next(self._numbers))
            )
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            while (closed_tag := self._open.pop().tag) != tag:
                self._open_tags[closed_tag] -= 1
            self._open_tags[tag] -= 1
        if self._breaks_block(tag):
            self.end_block()

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._holder = self._open[-1]
            self._parts.append(data)
            if self._holder.link:
                self._link_chars += len(" ".join(data.split()))

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            element = self._holder
            self.blocks.append(
                Block(
                    text,
                    self._link_chars,
                    element.heading,
                    element.region,
                    element.family,
                )
            )
        self._parts, self._link_chars = [], 0

    def _breaks_block(self, tag: str) -> bool:
        return (
            tag not in _INLINE_TAGS
            and tag not in _HIDDEN_TAGS
            and not self._open[-1].unseen
        )


def _create_element(
    parent: _Element, tag: str, attrs: dict[str, str | None], element_id: int
) -> _Element:
    """Derive a new element's state from its parent, tag and attributes."""
    if tag in ("html", "body"):
        return parent._replace(tag=tag)
    names = " ".join(
        attrs.get(key) or "" for key in ("class", "id", "itemprop", "role")
    ).split()
    markers = (
        set()
        if tag == "main"
        else _find_boilerplate_markers(tag, attrs.get("role"), names)
    )
    region, wrapped = parent.region, parent.wrapped
    if markers:
        region, wrapped = FURNITURE, markers <= _WRAPPER_NAMES and (
            wrapped or region != FURNITURE
        )
    elif tag in _HEADING_TAGS and parent.headline_of:
        region = parent.headline_of
    elif tag == "main" or attrs.get("role") == "main":
        region, wrapped = max(region, MAIN), False
    elif tag not in _INLINE_TAGS and any(
        map(_ARTICLE_NAME_PATTERN.fullmatch, [tag, *names])
    ):
        if wrapped:
            region = _ENCLOSED_REGION
        elif region != FURNITURE:
            region = ARTICLE
    hidden = "hidden" in attrs or bool(
        attrs.get("style") and _HIDDEN_STYLE_PATTERN.search(attrs["style"])
    )
    return _Element(
        tag,
        region,
        unseen=parent.unseen
        or tag in _HIDDEN_TAGS
        or hidden
        or (tag in _INLINE_TAGS and bool(markers)),
        link=parent.link or (tag == "a" and "href" in attrs),
        heading=parent.heading or tag in _HEADING_TAGS,
        headline_of=(
            max(parent.region, PLAIN) if "header" in markers else parent.headline_of
        ),
        block_tag=parent.block_tag if tag in _INLINE_TAGS else tag,
        number=element_id,
        family=(
            parent.family
            if tag in _INLINE_TAGS
            else parent.number * (tag == "p" or tag in _HEADING_TAGS)
        ),
        wrapped=wrapped,
    )


def _find_boilerplate_markers(tag: str, role: str | None, names: list[str]) -> set[str]:
    """Return the boilerplate markers found in an element's tag, role and names."""
    markers = {tag} & _BOILERPLATE_TAGS | {role} & _BOILERPLATE_ROLES
    for name in names:
        parts = [part.lower() for part in _NAME_PART_PATTERN.findall(name)]
        if tag == "div" and _HEADER_NAME_PATTERN.fullmatch(name):
            markers.add("header")
        elif _NAME_QUALIFIERS.isdisjoint(parts):
            markers |= _BOILERPLATE_NAMES.intersection(parts[:1] + parts[-1:])
    return markers
