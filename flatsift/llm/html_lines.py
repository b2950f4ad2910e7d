"""Split a web page into lines of text, one per block, for comparison with neighbouring pages.

Comparing pages detects boilerplate that repeats across a site. It misses adverts, comments and teasers that differ
on every page, so this module drops the lines that the markup identifies as such.
"""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate, groupby
from typing import NamedTuple
from zlib import crc32

# Tags grouped by their role in a page, based on the HTML standard.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas iframe noscript script select style svg template textarea title video".split()
)
_CONTAINER_TAGS = frozenset("article body center div form html main td".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BLOCK_TAGS = (_CONTAINER_TAGS | _HEADING_TAGS | _BOILERPLATE_TAGS).union(
    "address blockquote caption dd details dl dt fieldset figcaption figure hgroup hr legend li ol p pre section "
    "summary table tbody tfoot th thead tr ul".split()
)
# Open elements that each start tag implicitly closes. Any block tag also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS |= {"tr": {"td", "th", "tr"}}

# Keywords in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"(?<![a-z])(?:ads?|advert[a-z]*|alert|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?"
    r"|dialog|disqus|footer|header|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo"
    r"|related|replies|reply|search|share|sharing|sidebar|social|sponsor[a-z]*|subscribe|toolbar|widget)(?![a-z])"
)
# Modifier classes such as has-sidebar or tag-social describe a property of an element, not its role.
_MODIFIER_CLASS_PATTERN = re.compile(r"\S*\b(?:has|with|no|tag|category)[-_]\S*")
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_ALPHANUMERIC_PATTERN = re.compile(r"\w")

# A line's prominence is its tag's score, plus its length if it matches the page title.
# Lines scoring at least HEADLINE are headline candidates.
HEADING, HEADLINE = 1, 20


class Line(NamedTuple):
    """A block's text and position. Its box is the enclosing article, or else the smallest multi-line container."""

    text: str
    style: int
    weight: float
    box_start: int
    box_stop: int
    prominence: int
    is_enclosed: bool
    has_named_box: bool
    in_article: bool
    is_link: bool

    @property
    def box(self) -> range:
        return range(self.box_start, self.box_stop)


LINE_TYPE = (
    "struct<text: string, style: long, weight: double, box_start: int, box_stop: int,"
    " prominence: int, is_enclosed: boolean, has_named_box: boolean, in_article: boolean, is_link: boolean>"
)


def extract_lines(html: str) -> list[Line]:
    """Extract a page's candidate article lines, decoding character references and collapsing whitespace.

    `style` is a hash of a line's enclosing tags and classes. `weight` is its non-link text length divided by the number
    of boxes styled like its own, which discounts repeated containers such as comments. `is_enclosed` is true if the
    page also has lines outside the line's box.
    """
    parser = _BlockParser()
    parser.feed(html.replace("<![", "<!"))
    parser.close()
    blocks = _narrow_to_landmarks(_drop_menus(_drop_boilerplate(parser)))

    boxes = {block.holder.box for block in blocks}
    style_counts = Counter(box.style for box in boxes)
    content_indices = {block.number for block in blocks}
    line_offsets = _prefix_sums(
        block.number in content_indices for block in parser.blocks
    )
    title, lines = " ".join(parser.title.split()), []
    for block in blocks:
        element, box = block.holder, block.holder.box
        span = line_offsets[box.start], line_offsets[box.stop]
        prominence = (
            HEADLINE
            if element.tag == "h1"
            else HEADING * (element.tag in _HEADING_TAGS)
        )
        if 3 * len(block.text) > len(title) and block.text in title:
            prominence += len(block.text)
        flags = (
            box.stop - box.start < len(parser.blocks),
            box.has_class,
            element.article is not None,
        )
        weight = block.prose / style_counts[box.style]
        is_link = block.is_link and element.tag in _CONTAINER_TAGS
        lines.append(
            Line(block.text, element.style, weight, *span, prominence, *flags, is_link)
        )
    return lines


@dataclass(eq=False)
class _Element:
    """An HTML element spanning the page's blocks from `start` to `stop`, exclusive."""

    tag: str
    parent: "_Element | None"
    start: int
    stop: int = 0
    style: int = 0
    aside_names: frozenset[str] = frozenset()
    has_class: bool = False
    is_unseen: bool = False
    is_aside: bool = False
    in_main: bool = False
    article: "_Element | None" = None
    block: "_Element | None" = None
    box: "_Element | None" = None


class _Block(NamedTuple):
    number: int
    text: str
    prose: int
    links: int
    holder: _Element

    @property
    def is_link(self) -> bool:
        return self.links > 0 and not self.prose


class _BlockParser(HTMLParser):
    """Collects a page's visible text blocks and their enclosing elements. Tolerates missing and unmatched end tags."""

    def __init__(self):
        super().__init__()
        self._top = _Element("", None, 0)
        self._top.block = self._top
        self.elements = [self._top]
        self.blocks = []
        self.title = ""
        self._open, self._parts = Counter(), []
        self._prose = self._links = 0
        self._after_break = self._has_own_text = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS or tag == "br" and self._after_break:
            self._end_block()
        while tag in _BLOCK_TAGS and (
            self._top.block.tag == "p"
            or self._top.block.tag in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self._close_to(self._top.block.parent)
        if tag == "br":
            self._parts.append(" ")
            self._after_break = True
        elif tag not in _VOID_TAGS:
            self._push(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        if self._open[tag]:
            element = self._top
            while element.tag != tag:
                element = element.parent
            self._close_to(element.parent)

    def handle_data(self, data: str) -> None:
        if self._top.tag == "title":
            self.title = self.title or data
        elif not self._top.is_unseen:
            self._parts.append(data)
            in_inline_boilerplate = (
                self._top.aside_names and self._top is not self._top.block
            )
            self._has_own_text |= not (data.isspace() or in_inline_boilerplate)
            self._after_break &= data.isspace()
            if self._open["a"]:
                self._links += not data.isspace()
            elif _ALPHANUMERIC_PATTERN.search(data):
                self._prose += len(data.strip())

    def close(self) -> None:
        super().close()
        self._end_block()
        self._close_to(None)

    def _push(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._top
        role = attributes.get("role", "")
        element = _Element(
            tag, parent, len(self.blocks), style=parent.style, block=parent.block
        )
        markers = _boilerplate_markers(
            tag, attributes, is_nested=parent.article is not None
        )
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        )
        element.is_unseen = (
            parent.is_unseen
            or tag in _INVISIBLE_TAGS
            or is_hidden
            and tag not in ("html", "body")
        )
        element.in_main = parent.in_main or "main" in (tag, role)
        element.article = parent.article or (
            element if "article" in (tag, role) else None
        )
        if tag in _BLOCK_TAGS:
            element.block, element.aside_names, element.has_class = (
                element,
                markers,
                bool(attributes.get("class")),
            )
            if tag != "section" or element.has_class:
                element.style = crc32(
                    f"/{tag}.{attributes.get('class', '')}".encode(errors="ignore"),
                    parent.style,
                )
        else:
            element.aside_names = (
                markers if parent is parent.block else markers | parent.aside_names
            )
        self._open[tag] += 1
        self._top = element
        self.elements.append(element)

    def _close_to(self, ancestor: _Element | None) -> None:
        while self._top is not ancestor:
            if self._top.block is self._top:
                self._end_block()
            self._top.stop = len(self.blocks)
            self._open[self._top.tag] -= 1
            self._top = self._top.parent

    def _end_block(self) -> None:
        if self._has_own_text and (text := " ".join("".join(self._parts).split())):
            self.blocks.append(
                _Block(
                    len(self.blocks), text, self._prose, self._links, self._top.block
                )
            )
        self._parts, self._prose, self._links = [], 0, 0
        self._after_break = self._has_own_text = False


def _boilerplate_markers(
    tag: str, attributes: dict[str, str], is_nested: bool
) -> frozenset[str]:
    """Return the boilerplate keywords in an element's tag and attributes. Nested articles are treated as comments."""
    if tag in ("html", "body", "main"):
        return frozenset()
    tag_markers = (
        [tag] if tag in _BOILERPLATE_TAGS or tag == "article" and is_nested else []
    )
    if attributes.keys().isdisjoint(("class", "role", "id")):
        return frozenset(tag_markers)
    # Ignore the id of a heading or its anchor: it is generated from the heading text and may contain any word.
    attribute_names = (
        ("class", "role", "id")
        if tag in _BLOCK_TAGS - _HEADING_TAGS
        else ("class", "role")
    )
    attribute_text = _CAMEL_CASE_BOUNDARY.sub(
        "-", " ".join(attributes.get(name, "") for name in attribute_names)
    ).lower()
    return frozenset(
        tag_markers
        + _BOILERPLATE_NAME_PATTERN.findall(
            _MODIFIER_CLASS_PATTERN.sub("", attribute_text)
        )
    )


def _drop_boilerplate(parser: _BlockParser) -> list[_Block]:
    """Set `box` and `is_aside` on each element, and return the blocks that are not boilerplate.

    An element that contains most of the non-link text, plus a headline or the main landmark, is treated as a page
    wrapper regardless of its markers. Headers are kept inside an article, or inside the main landmark if they contain
    a headline.
    """
    text_cumsum = _prefix_sums(block.prose for block in parser.blocks)
    headline_cumsum = _prefix_sums(block.holder.tag == "h1" for block in parser.blocks)
    main_cumsum = _prefix_sums(block.holder.in_main for block in parser.blocks)
    parser.elements[0].box = parser.elements[0]
    for element in parser.elements[1:]:
        parent = element.parent
        start = element.start
        stop = element.stop
        has_headline = headline_cumsum[stop] > headline_cumsum[start]
        has_main = main_cumsum[stop] > main_cumsum[start] and not parent.in_main
        is_page_wrapper = (has_headline or has_main) and 2 * (
            text_cumsum[stop] - text_cumsum[start]
        ) > text_cumsum[-1]
        is_article_header = element.aside_names == {"header"} and (
            element.article or element.in_main and has_headline
        )
        element.is_aside = (
            parent.is_aside
            or bool(element.aside_names)
            and not is_page_wrapper
            and not is_article_header
        )
        is_box = stop - start > 1 and (
            element.tag in _CONTAINER_TAGS
            or element.tag == "section"
            and element.has_class
        )
        element.box = element.article or (element if is_box else parent.box)
    return [block for block in parser.blocks if not block.holder.is_aside]


def _drop_menus(blocks: list[_Block]) -> list[_Block]:
    """Drop runs of link-only blocks that contain three or more links in total."""
    content_blocks = []
    for is_link, group in groupby(blocks, lambda block: block.is_link):
        run = list(group)
        if not is_link or sum(block.links for block in run) < 3:
            content_blocks += run
    return content_blocks


def _narrow_to_landmarks(blocks: list[_Block]) -> list[_Block]:
    """Filter to the main landmark, then to articles, if they contain a headline or over a third of the non-link text."""
    for in_landmark in (
        lambda element: element.in_main,
        lambda element: element.article,
    ):
        landmark_blocks = [block for block in blocks if in_landmark(block.holder)]
        has_headline = any(block.holder.tag == "h1" for block in landmark_blocks)
        if has_headline or 3 * sum(block.prose for block in landmark_blocks) > sum(
            block.prose for block in blocks
        ):
            blocks = landmark_blocks
    return blocks


def _prefix_sums(values: Iterable[int]) -> list[int]:
    return list(accumulate(values, initial=0))
