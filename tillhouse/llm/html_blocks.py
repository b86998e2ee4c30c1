"""Parse an HTML page into a sequence of text blocks, each with its tag path."""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

PATH_BITS = 64

# Page zones inferred from the tag path. FURNITURE (boilerplate such as a form) may still wrap an
# article, whereas ASIDE is inherited by all descendants.
UNMARKED, MAIN, ARTICLE, FURNITURE, ASIDE = ZONES = range(5)

# HTML element categories.
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
BLOCK_TAGS = HEADINGS | set(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = set(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>, innermost first.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dd", "dt"),
    "dd": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Keywords in tags, roles, classes and ids that commonly identify page sections.
ASIDE_WORDS = set(
    """aside complementary comment comments contentinfo discussion disqus footer nav navigation
    recommended related replies reply respond responses teaser teasers trending""".split()
)
BOILERPLATE_WORDS = set(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb
    breadcrumbs byline consent cookie cookies copyright dialog foot form gdpr legal login masthead
    menu modal navbar newsletter notice pager pagination popup promo rail search share sharing side
    sidebar signup social sponsor sponsored subscribe tags toolbar topbar widget""".split()
)
ARTICLE_WORDS = {"article", "entry", "post", "story"}
MAIN_WORDS = {"content", "main", "primary"}
# Keywords that describe only an element's position or shape.
LAYOUT_WORDS = set(
    """area articles bar block body bottom box buttons col column container global header inner item
    items left link links list outer page panel posts right section site slot stories text thread
    title top unit wrap wrapper""".split()
)
MARKUP_KEYWORDS = (
    ASIDE_WORDS | BOILERPLATE_WORDS | ARTICLE_WORDS | MAIN_WORDS | LAYOUT_WORDS
)

KEYWORD_ATTRIBUTES = ("class", "id", "role", "itemprop")
NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes such as has-sidebar or tag-social do not identify the element's role.
MODIFIER_CLASS_PATTERN = re.compile(r"(?<![a-z])(?:has|no|with|tag|category)[-_]\S*")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
TAG_START_PATTERN = re.compile("<[A-Za-z/!?]")
OVERLONG_CHARREF_PATTERN = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


class ZoneHint(NamedTuple):
    """The zone suggested by an ambiguous name, and the index of the element with that name."""

    zone: int = UNMARKED
    root: int = 0
    # A section's id is usually generated from its heading, so it does not indicate a role.
    is_anchor: bool = False


@dataclass(slots=True)
class Element:
    """An HTML element. ``path`` is a bitmask of the hashed tags and names from the root to it.

    Only tags, and names made up entirely of ``MARKUP_KEYWORDS``, set the ``zone``. A name with other
    words may be boilerplate (promo-summer) or not (side-effects), so it only sets a ``hint``.
    """

    tag: str
    path: int = 0
    zone: int = UNMARKED
    hint: ZoneHint = ZoneHint()
    unseen: bool = False
    in_link: bool = False
    block_level: int = 0
    # Indices of the innermost block element, its block parent and its block grandparent.
    lineage: tuple[int, int, int] = (0, 0, 0)
    # Index of the element where the zone starts.
    zone_root: int = 0


@dataclass(slots=True)
class Block:
    """A text block. ``common_level`` is the depth of the path it shares with the previous block."""

    text: str
    element: Element
    link_share: float
    in_title: bool
    common_level: int


def split_blocks(html: str) -> list[Block]:
    """Split a page's visible text into blocks, decoding entities and collapsing whitespace."""
    # A page may be truncated inside a tag or comment, which the parser would treat as text.
    truncated_tag = TAG_START_PATTERN.search(html, html.rfind(">") + 1)
    html = html[: truncated_tag.start() if truncated_tag else None] + "<!-- -->"
    # int() rejects thousands of digits, and eight already exceed the Unicode code point range.
    html = OVERLONG_CHARREF_PATTERN.sub(r"&#\1", html)
    blocks = _BlockParser().read(html)
    wrapper = _find_misclassified_wrapper(blocks)
    return _BlockParser(wrapper).read(html) if wrapper else blocks


def _find_misclassified_wrapper(blocks: list[Block]) -> int | None:
    """Find a boilerplate element that wraps most of the text on a page with no article markup."""
    if any(block.element.zone in (MAIN, ARTICLE) for block in blocks):
        return None
    text_sizes = Counter()
    boilerplate_counts = Counter()
    for block in blocks:
        text_sizes[block.element.zone_root] += len(block.text) * (1 - block.link_share)
        boilerplate_counts[block.element.zone_root] += block.element.zone == FURNITURE
    threshold = 0.7 * text_sizes.total()
    return next(
        (
            root
            for root in text_sizes
            if text_sizes[root] > threshold and boilerplate_counts[root] > 2
        ),
        None,
    )


def _classify_zone(parent_zone: int, tag: str, words: set[str]) -> int:
    if parent_zone == ASIDE or tag in ("html", "body"):
        return parent_zone
    if words & ASIDE_WORDS:
        return ASIDE
    is_page_header = (
        "header" in words and parent_zone != ARTICLE and not words & ARTICLE_WORDS
    )
    if is_page_header or words & BOILERPLATE_WORDS:
        return FURNITURE
    if parent_zone == FURNITURE and tag not in ("article", "main"):
        return parent_zone
    if words & ARTICLE_WORDS:
        return ARTICLE
    return MAIN if words & MAIN_WORDS and parent_zone != ARTICLE else parent_zone


class _BlockParser(HTMLParser):
    """Single-page parser. The element at index ``wrapper`` always inherits its parent's zone."""

    def __init__(self, wrapper: int | None = None) -> None:
        super().__init__()
        self._wrapper = wrapper
        self._blocks: list[Block] = []
        self._open = [Element("")]
        self._levels: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._link_chars = 0
        self._common_level = 0
        self._elements = 0
        self._title = ""

    def read(self, html: str) -> list[Block]:
        self.feed(html)
        self.close()
        self._end_block()
        return self._blocks

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in BLOCK_TAGS
        if is_block and not (
            self._open[-1].unseen and any(map(self._levels.get, NON_TEXT_TAGS))
        ):
            self._end_block()
            for tag_to_close in ("p", *IMPLIED_END_TAGS.get(tag, ())):
                if self._innermost_block().tag == tag_to_close:
                    self._close(self._open[-1].block_level)
        if tag == "br":
            self.handle_data(" ")
        if tag not in VOID_TAGS:
            self._levels[tag].append(len(self._open))
            self._open.append(self._describe(tag, dict(attrs), is_block))

    def handle_endtag(self, tag: str) -> None:
        if self._levels[tag]:
            level = self._levels[tag][-1]
            if tag in BLOCK_TAGS and not self._open[level].unseen:
                self._end_block()
            if (
                tag in BLOCK_TAGS
                or tag in NON_TEXT_TAGS
                or level > self._open[-1].block_level
            ):
                self._close(level)
        elif tag == "p":
            self._end_block()

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.tag == "title":
            self._title = self._title or " ".join(data.split())
        elif not element.unseen:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if element.in_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do. The inherited method raises on unknown keywords."""
        return self.parse_bogus_comment(i)

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            element = self._innermost_block()
            link_share = min(1.0, self._link_chars / len(text))
            self._blocks.append(
                Block(
                    text, element, link_share, text in self._title, self._common_level
                )
            )
            self._common_level = element.block_level
        self._pieces, self._link_chars = [], 0

    def _innermost_block(self) -> Element:
        return self._open[self._open[-1].block_level]

    def _close(self, level: int) -> None:
        while len(self._open) > level:
            self._levels[self._open.pop().tag].pop()
        self._common_level = min(self._common_level, level - 1)

    def _describe(
        self, tag: str, attributes: dict[str, str | None], is_block: bool
    ) -> Element:
        parent = self._open[-1]
        words = {tag}
        ambiguous_words = set()
        is_invisible = parent.unseen or tag in NON_TEXT_TAGS
        if attributes:
            names = " ".join(attributes.get(name) or "" for name in KEYWORD_ATTRIBUTES)
            for name in MODIFIER_CLASS_PATTERN.sub("", names).split():
                tokens = set(map(str.lower, NAME_TOKEN_PATTERN.findall(name)))
                (words if tokens <= MARKUP_KEYWORDS else ambiguous_words).update(tokens)
            hidden = "hidden" in attributes or HIDDEN_STYLE_PATTERN.search(
                attributes.get("style") or ""
            )
            is_invisible = is_invisible or bool(hidden) and tag not in ("html", "body")
        path = parent.path
        for word in words | ambiguous_words:
            path |= 1 << zlib.crc32(word.encode()) % PATH_BITS
        self._elements += 1
        zone = (
            parent.zone
            if self._elements == self._wrapper
            else _classify_zone(parent.zone, tag, words)
        )
        hint = parent.hint if zone == parent.zone else ZoneHint()
        if (
            ambiguous_words
            and zone == parent.zone
            and (hint_zone := _classify_zone(zone, tag, ambiguous_words)) != zone
        ):
            hint = ZoneHint(
                hint_zone, self._elements, "section" in words and "id" in attributes
            )
        return Element(
            tag,
            path,
            zone,
            hint,
            is_invisible,
            parent.in_link or tag == "a" and "href" in attributes,
            len(self._open) if is_block else parent.block_level,
            (self._elements, *parent.lineage[:2]) if is_block else parent.lineage,
            parent.zone_root if zone == parent.zone else self._elements,
        )
