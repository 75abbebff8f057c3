"""Parse a web page into text blocks and extract features for classifying them as article or boilerplate.

The word count and link density of a block and its two neighbours are the shallow features of Kohlschuetter et al.,
"Boilerplate Detection using Shallow Text Features" (2010). They cannot distinguish a one-word paragraph from a button,
or a reader's comment from the article, so they are supplemented with flags derived from the enclosing markup.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import takewhile

import numpy as np

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "is_headline",
    "is_prose",
    "in_furniture",
    "in_article",
    "in_main_container",
    "page_has_article",
    "page_has_container",
    "in_headline_flow",
)

# Tags grouped by layout role: prose, block-level, container, void (no end tag) and ignored (no visible text).
_PROSE_TAGS = set(
    "p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre td th caption figcaption".split()
)
_BLOCK_TAGS = _PROSE_TAGS | set(
    """address article aside body center details dialog div dl fieldset figure footer form header hgroup hr html
    legend main menu nav ol search section summary table tbody tfoot thead tr ul""".split()
)
_CONTAINER_TAGS = (
    _BLOCK_TAGS
    - _PROSE_TAGS
    - set("dl figure ol table tbody tfoot thead tr ul".split())
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Elements whose end tag may be omitted before another element with the same tag.
_IMPLICITLY_CLOSED_TAGS = set("a p li dt dd td th tr".split())

# Tags and id, class or role keywords that identify boilerplate and article regions.
_BOILERPLATE_TAGS = set("aside dialog footer form menu nav search".split())
_BOILERPLATE_KEYWORDS = set(
    """ad ads adsbygoogle advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog discussion disqus foot footer gdpr legal login
    masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo promoted recommended
    related replies reply respond responses share sharing side sidebar signup social sponsor sponsored subscribe
    teaser toolbar topbar trending widget""".split()
)
_ARTICLE_TAGS = {"article", "main"}
_ARTICLE_KEYWORDS = {"article", "content", "entry", "main", "post", "story"}

# A headline's ancestor with fewer additional words than this (e.g. just a byline) is a header, not the article.
_ARTICLE_MIN_WORDS = 30

# A character reference far outside the Unicode range, which could exceed Python's digit limit for int conversion.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False, slots=True)
class _Element:
    tag: str
    parent: "_Element | None" = None
    unseen: bool = False
    in_link: bool = False
    in_furniture: bool = False
    in_article: bool = False
    in_main_container: bool = False
    # Non-link word counts: for the whole subtree, and for direct paragraphs plus half of those in child sections.
    words_below: int = 0
    paragraph_words: float = 0
    holds_headline: bool = False
    # The nearest ancestor that groups blocks, excluding lists, tables and quotations.
    division: "_Element | None" = None


@dataclass(eq=False, slots=True)
class _Block:
    text: str
    words: int
    link_density: float
    element: _Element
    in_headline_flow: bool = False

    @property
    def plain_words(self) -> int:
        return round(self.words * (1 - self.link_density))


def page_blocks(html: str) -> tuple[list[str], np.ndarray]:
    """Return the text of each visible block in page order, and a matrix with one row of ``FEATURES`` per block."""
    parser = _BlockParser()
    parser.feed(_OVERLONG_CHAR_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", html))
    parser.close()
    _propagate_region_flags(parser.elements, parser.blocks)
    candidates = [block for block in parser.blocks if not block.element.in_furniture]
    headlines = (block for block in candidates if block.element.tag == "h1")
    headline = max(headlines, key=lambda block: block.plain_words, default=None)
    _mark_main_container(parser.elements, candidates, headline)
    if headline:
        _mark_headline_flow(candidates, headline)

    has_article = any(
        block.element.in_article and not block.element.in_furniture
        for block in parser.blocks
    )
    has_container = any(block.element.in_main_container for block in parser.blocks)
    stats = [
        (0, 0),
        *((block.words, block.link_density) for block in parser.blocks),
        (0, 0),
    ]
    rows = []
    for i, block in enumerate(parser.blocks):
        element = block.element
        tag_flags = element.tag == "h1", element.tag in _PROSE_TAGS
        region_flags = (
            element.in_furniture,
            element.in_article,
            element.in_main_container,
            has_article,
            has_container,
        )
        rows.append(
            (
                *stats[i + 1],
                *stats[i],
                *stats[i + 2],
                *tag_flags,
                *region_flags,
                block.in_headline_flow,
            )
        )
    return [block.text for block in parser.blocks], np.array(rows, float).reshape(
        -1, len(FEATURES)
    )


class _BlockParser(HTMLParser):
    """Collects elements and blocks. Unmatched end tags are ignored, and an end tag closes any open descendants."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.elements, self.blocks = [_Element("")], []
        self._open, self._open_blocks, self._open_tags = (
            self.elements[:],
            self.elements[:],
            Counter(),
        )
        self._parts = []
        self._linked_words = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and self._open_blocks[-1].tag == "p":
            self.handle_endtag("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and tag in (
            self._open[-1].tag,
            self._open_blocks[-1].tag,
        ):
            self.handle_endtag(tag)
        if not self._open[-1].unseen and (
            tag in _BLOCK_TAGS or (tag == "br" and self._after_break)
        ):
            self._end_block()
        if tag == "br":
            self._parts.append(" ")
            self._after_break = True
        if tag not in _VOID_TAGS:
            self._push(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        remaining = self._open_tags[tag] - 1
        while self._open_tags[tag] > remaining >= 0:
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            if element is self._open_blocks[-1]:
                if not element.unseen:
                    self._end_block()
                self._open_blocks.pop()

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._parts.append(data)
            self._after_break &= data.isspace()
            if self._open[-1].in_link:
                self._linked_words += len(data.split())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![`` as the start of a comment, as browsers do. The base implementation may raise on it."""
        return self.parse_bogus_comment(i)

    def close(self) -> None:
        super().close()
        self._end_block()

    def _push(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._open[-1]
        hidden = (
            tag in _IGNORED_TAGS
            or "hidden" in attributes
            or _HIDDEN_STYLE.search(attributes.get("style", ""))
        )
        is_link = tag == "a" and "href" in attributes
        element = _Element(
            tag,
            parent,
            unseen=parent.unseen or bool(hidden),
            in_link=parent.in_link or is_link,
        )
        element.division = parent if parent.tag in _CONTAINER_TAGS else parent.division
        if tag in _BLOCK_TAGS:
            attr_text = " ".join(
                attributes.get(key, "") for key in ("id", "class", "role")
            )
            tokens = (
                set()
                if tag in ("html", "body")
                else {token.lower() for token in _NAME_PART.findall(attr_text)}
            )
            is_site_header = (tag == "header" or "header" in tokens) and not (
                tokens & _ARTICLE_KEYWORDS
                or any(self._open_tags[name] for name in _ARTICLE_TAGS)
            )
            element.in_article = tag in _ARTICLE_TAGS or bool(
                tokens & _ARTICLE_KEYWORDS
            )
            element.in_furniture = (
                tag in _BOILERPLATE_TAGS
                or bool(tokens & _BOILERPLATE_KEYWORDS)
                or is_site_header
            )
            self._open_blocks.append(element)
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def _end_block(self) -> None:
        if words := "".join(self._parts).split():
            link_density = min(self._linked_words / len(words), 1)
            self.blocks.append(
                _Block(" ".join(words), len(words), link_density, self._open_blocks[-1])
            )
        self._parts, self._linked_words, self._after_break = [], 0, False


def _propagate_region_flags(elements: list[_Element], blocks: list[_Block]) -> None:
    """Propagate each element's boilerplate and article flags to its descendants.

    An element that contains the headline and most of the page's words is treated as a layout wrapper, even if its
    tag or attributes suggest boilerplate.
    """
    for block in blocks:
        block.element.words_below += block.plain_words
    for element in reversed(elements[1:]):
        element.holds_headline |= element.tag in ("h1", "main")
        element.parent.holds_headline |= element.holds_headline
        element.parent.words_below += element.words_below
    for element in elements[1:]:
        is_wrapper = (
            element.holds_headline and 2 * element.words_below > elements[0].words_below
        )
        element.in_furniture = element.parent.in_furniture or (
            element.in_furniture and not is_wrapper
        )
        element.in_article |= element.parent.in_article


def _mark_main_container(
    elements: list[_Element], blocks: list[_Block], headline: _Block | None
) -> None:
    """Mark the element with the most paragraph text, and its descendants. The headline's container is weighted 4x."""
    for block in blocks:
        is_whole_element = (
            block.element.parent and block.element.words_below == block.plain_words
        )
        container = block.element.parent if is_whole_element else block.element
        container.paragraph_words += block.plain_words
        if container.parent and not container.holds_headline:
            container.parent.paragraph_words += block.plain_words / 2
    if headline:
        container = headline.element
        while (
            container.parent
            and container.words_below < headline.plain_words + _ARTICLE_MIN_WORDS
        ):
            container = container.parent
        container.paragraph_words *= 4
    main_container = max(elements, key=lambda element: element.paragraph_words)
    # An element spanning the whole page does not separate article from boilerplate.
    main_container.in_main_container = main_container.tag not in ("", "html", "body")
    for element in elements[1:]:
        element.in_main_container |= element.parent.in_main_container


def _mark_headline_flow(blocks: list[_Block], headline: _Block) -> None:
    """Mark the headline and the consecutive blocks after it that share its container.

    This identifies an article that has no enclosing element of its own.
    """
    following = blocks[blocks.index(headline) :]
    for block in takewhile(
        lambda block: block.element.division is headline.element.division, following
    ):
        block.in_headline_flow = True
