"""Split an HTML page into text blocks and compute the shallow features used to classify them."""

import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple

# HTML tags, grouped by their role in text extraction.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BLOCK_TAGS = (
    _HEADING_TAGS
    | _BOILERPLATE_TAGS
    | frozenset(
        "address article blockquote body caption center dd details div dl dt fieldset figcaption figure hgroup hr legend"
        " li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
    )
)
# Maps a start tag to the open tags it implicitly closes and the containers that limit the search scope.
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
    "a": (("a",), ("table",)),
}

# Keywords that identify page regions in ``class``, ``id`` and ``role`` attributes.
_BOILERPLATE_WORD_RE = re.compile(
    r"(?:ad|advert|advertisement|advertising|alert|banner|breadcrumb|comment|commentlist|complementary|consent"
    r"|contentinfo|cookie|copyright|dialog|disclaimer|disqus|foot|footer|gdpr|header|login|masthead|menu|modal|nav"
    r"|navbar|navigation|newsletter|notice|pager|pagination|popup|promo|recommended|related|replies|reply|respond"
    r"|search|share|sharing|side|sidebar|signup|social|sponsor|sponsored|subscribe|teaser|toolbar|topbar|widget)s?"
)
_ARTICLE_NAME_RE = re.compile(
    r"(?:article|entry|post|story)(?: (?:body|content|text))?"
)
_MAIN_NAME_RE = re.compile(r"main|(?:main |page )?content")
# Names such as ``has-sidebar`` or ``tag-cookies`` are modifiers and don't mark the element as boilerplate.
_MODIFIER_WORDS = frozenset("category has no tag with without".split())
_NAME_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHARREF_RE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# Minimum share of the page's body text that article or main markup must contain to be trusted.
_CREDIBLE_SHARE = 0.1
# The headline's section is its smallest enclosing element with at least this share of the body text.
_SECTION_SHARE = 0.2


class Zone(IntEnum):
    """A block's page region, inferred from markup. The headline matters only if no element is marked as the article."""

    FURNITURE = 0
    BESIDE_CONTENT = 1
    AWAY_FROM_HEADLINE = 2
    UNMARKED = 3
    MAIN = 4
    ARTICLE = 5


class Block(NamedTuple):
    """The text between two block-level tags.

    ``link_density`` is the share of its characters inside links. ``parent_share`` is the share of the page's body
    text (all text outside links and boilerplate) contained in this block and its siblings.
    """

    text: str
    zone: int
    words: int
    link_density: float
    parent_share: float
    is_heading: bool


@dataclass(slots=True)
class _Furniture:
    """A candidate boilerplate element. It is not boilerplate if it wraps the main content, as some forms do."""

    outer: "_Furniture | None"
    wraps_content: bool = False


class _OpenElement(NamedTuple):
    """An open element and its inherited state. ``box`` is the id of the nearest block element, ``parent`` of the next."""

    tag: str = ""
    box: int = 0
    parent: int = 0
    zone: Zone = Zone.UNMARKED
    furniture: _Furniture | None = None
    unseen: bool = False
    link: bool = False
    heading: str = ""

    def final_zone(self) -> Zone:
        return (
            Zone.FURNITURE
            if self.furniture and not self.furniture.wraps_content
            else self.zone
        )


class _BlockParser(HTMLParser):
    """HTML parser that collects each block's (text fragment, enclosing element) pairs in ``runs``.

    ``joints`` holds the number of ancestors that each non-empty block shares with the previous one.
    """

    def __init__(self):
        super().__init__()
        self.runs: list[list[tuple[str, _OpenElement]]] = [[]]
        self.joints: list[int] = []
        self._open = [_OpenElement()]
        self._stayed_open = 0
        self._depths: dict[str, list[int]] = {}
        self._boxes = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            self._close(self._depth("p"))
        if tag in _IMPLIED_END_TAGS:
            tags_to_close, scope_tags = _IMPLIED_END_TAGS[tag]
            if self._depth(*tags_to_close) > self._depth(*scope_tags):
                self._close(self._depth(*tags_to_close))
        if tag == "br":
            self.handle_data(" ")
            if self._after_break:
                self._end_block()
            self._after_break = True
        elif tag not in _VOID_TAGS:
            element = self._child(tag, dict(attrs))
            self._depths.setdefault(tag, []).append(len(self._open))
            self._open.append(element)

    def handle_endtag(self, tag: str) -> None:
        self._close(
            self._depth(*_HEADING_TAGS) if tag in _HEADING_TAGS else self._depth(tag)
        )
        if tag in _BLOCK_TAGS:
            self._end_block()

    def handle_data(self, data: str) -> None:
        is_blank = not data.strip()
        if self._open[-1].unseen or is_blank and not self.runs[-1]:
            return
        if not self.runs[-1]:
            self.joints.append(self._stayed_open)
        self.runs[-1].append((data, self._open[-1]))
        self._stayed_open = len(self._open)
        self._after_break &= is_blank

    def _child(self, tag: str, attributes: dict[str, str | None]) -> _OpenElement:
        parent = self._open[-1]
        zone = _infer_zone(tag, attributes)
        boilerplate = (
            _Furniture(parent.furniture) if zone == Zone.FURNITURE else parent.furniture
        )
        if tag == "main":
            _mark_as_content_wrapper(parent.furniture)
        elif tag == "h1" and self._depth("article"):
            _mark_as_content_wrapper(self._open[self._depth("article")].furniture)
        self._boxes += 1
        box_id, parent_id = (
            (self._boxes, parent.box)
            if tag in _BLOCK_TAGS
            else (parent.box, parent.parent)
        )
        hidden = (
            "hidden" in attributes
            or "style" in attributes
            and _HIDDEN_STYLE_RE.search(attributes["style"] or "")
        )
        is_ignored = parent.unseen or tag in _IGNORED_TAGS or bool(hidden)
        in_link = parent.link or tag == "a" and "href" in attributes
        heading = tag if tag in _HEADING_TAGS else parent.heading
        return _OpenElement(
            tag,
            box_id,
            parent_id,
            max(zone, parent.zone),
            boilerplate,
            is_ignored,
            in_link,
            heading,
        )

    def _depth(self, *tags: str) -> int:
        """Return the stack depth of the innermost open element matching any of ``tags``, or 0 if there is none."""
        return max(
            [depths[-1] for tag in tags if (depths := self._depths.get(tag))], default=0
        )

    def _close(self, depth: int) -> None:
        while 0 < depth < len(self._open):
            self._depths[self._open.pop().tag].pop()
        self._stayed_open = min(self._stayed_open, len(self._open))

    def _end_block(self) -> None:
        if self.runs[-1]:
            self.runs.append([])


def _mark_as_content_wrapper(boilerplate: _Furniture | None) -> None:
    while boilerplate and not boilerplate.wraps_content:
        boilerplate.wraps_content, boilerplate = True, boilerplate.outer


def _infer_zone(tag: str, attributes: dict[str, str | None]) -> Zone:
    if tag in _BOILERPLATE_TAGS:
        return Zone.FURNITURE
    zone = (
        Zone.ARTICLE
        if tag == "article"
        else Zone.MAIN if tag == "main" else Zone.UNMARKED
    )
    if not attributes or tag in ("html", "body", "main"):
        return zone
    # Ignore heading ids, which are slugs of the heading text.
    attr_names = (
        ("class", "role", "itemprop")
        if tag in _HEADING_TAGS
        else ("class", "id", "role", "itemprop")
    )
    for name in " ".join(attributes.get(attr) or "" for attr in attr_names).split():
        words = [word.lower() for word in _NAME_WORD_RE.findall(name)]
        if _MODIFIER_WORDS.isdisjoint(words) and any(
            map(_BOILERPLATE_WORD_RE.fullmatch, words)
        ):
            return Zone.FURNITURE
        if _ARTICLE_NAME_RE.fullmatch(" ".join(words)):
            zone = Zone.ARTICLE
        elif _MAIN_NAME_RE.fullmatch(" ".join(words)):
            zone = max(zone, Zone.MAIN)
    return zone


def flatten(html: str) -> list[Block]:
    """Return a page's visible blocks in document order, with character references decoded and whitespace collapsed.

    Missing and unmatched end tags are tolerated. A single ``<br>`` becomes a space; two in a row end the block.
    """
    parser = _BlockParser()
    # Python's parser fails on unknown marked sections (comments in HTML) and overlong numeric character references.
    parser.feed(_OVERLONG_CHARREF_RE.sub(r"&#\1", html.replace("<![", "<! [")))
    parser.close()

    stats = [_compute_block_stats(run) for run in parser.runs if run]
    words_by_parent = Counter()
    words_by_zone = Counter()
    for block in stats:
        words_by_parent[block.element.parent] += block.running_words
        words_by_zone[block.element.zone] += block.running_words
    total = words_by_zone.total() or 1
    content_zone = max(
        (zone for zone, n in words_by_zone.items() if n >= _CREDIBLE_SHARE * total),
        default=Zone.UNMARKED,
    )

    blocks = []
    for (words, link_density, _, element), near_headline in zip(
        stats, _flag_headline_blocks(stats, parser.joints), strict=True
    ):
        zone = element.final_zone()
        if Zone.FURNITURE < zone < content_zone:
            zone = Zone.BESIDE_CONTENT
        elif Zone.FURNITURE < zone < Zone.ARTICLE and not near_headline:
            zone = Zone.AWAY_FROM_HEADLINE
        parent_share = words_by_parent[element.parent] / total
        blocks.append(
            Block(
                " ".join(words),
                int(zone),
                len(words),
                link_density,
                parent_share,
                bool(element.heading),
            )
        )
    return blocks


class _BlockStats(NamedTuple):
    """Statistics for a single block. ``element`` is the element containing its longest text fragment."""

    words: list[str]
    link_density: float
    running_words: float
    element: _OpenElement


def _compute_block_stats(run: list[tuple[str, _OpenElement]]) -> _BlockStats:
    words = "".join(text for text, _ in run).split()
    lengths = [len(text.strip()) for text, _ in run]
    element = run[lengths.index(max(lengths))][1]
    link_density = sum(
        length for length, (_, parent) in zip(lengths, run, strict=True) if parent.link
    ) / sum(lengths)
    return _BlockStats(
        words,
        link_density,
        (
            0
            if element.final_zone() == Zone.FURNITURE
            else len(words) * (1 - link_density)
        ),
        element,
    )


def _flag_headline_blocks(
    blocks: list[_BlockStats], shared_depths: list[int]
) -> list[bool]:
    """Flag the blocks in the headline's section, or all blocks if there is no headline.

    The headline is the last ``h1`` in the first half of the body text; earlier ones are assumed to be the site name.
    """
    offsets = list(accumulate((block.running_words for block in blocks), initial=0))
    h1_indices = [
        i
        for i, block in enumerate(blocks)
        if block.element.heading == "h1" and 2 * offsets[i] < offsets[-1]
    ]
    if not h1_indices:
        return [True] * len(blocks)
    i = h1_indices[-1]
    ancestor_depths = [
        *list(accumulate(shared_depths[i:0:-1], min))[::-1],
        max(shared_depths),
        *accumulate(shared_depths[i + 1 :], min),
    ]
    words_by_depth = Counter()
    for depth, block in zip(ancestor_depths, blocks, strict=True):
        words_by_depth[depth] += 0 if block.element.heading else block.running_words
    depths_desc = sorted(words_by_depth, reverse=True)
    cumulative_words = zip(
        depths_desc, accumulate(map(words_by_depth.get, depths_desc)), strict=True
    )
    section_depth = next(
        depth
        for depth, words in cumulative_words
        if words >= _SECTION_SHARE * words_by_depth.total()
    )
    return [depth >= section_depth for depth in ancestor_depths]
