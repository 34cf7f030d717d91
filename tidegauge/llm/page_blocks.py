"""Parse HTML into leaf text blocks and extract features that separate main content from boilerplate."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Tags that start a new block, tags that only split a block, and tags whose content is never page text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hgroup label legend li main menu nav ol p pre section summary "
    "table td th tr ul".split()
)
BREAK_TAGS = frozenset({"br", "hr"})
NON_CONTENT_TAGS = frozenset(
    "audio canvas iframe noscript object script select style svg template textarea title video".split()
)

# Maps a start tag to the open elements it implicitly closes. Paragraphs are handled separately.
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
}

# Maps each page region to the tag names and class, id and role keywords that identify it.
REGION_KEYWORDS = {
    "story": "article articlebody blogpost entry post prose story",
    "content": "body content main primary text",
    "menu": "breadcrumb breadcrumbs crumbs links menu menubar nav navbar navigation pager pagination tabs toc topnav",
    "header": "brand head header logo masthead top topbar",
    "footer": "bottom colophon contentinfo copyright foot footer legal",
    "sidebar": "aside complementary popular rail recommended related secondary side sidebar teaser trending widget",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice notification overlay paywall popup",
    "advert": "ad ads adsbygoogle advert advertisement advertising banner promo promotion sponsor sponsored",
    "form": "button fieldset form label login newsletter search signup subscribe",
    "comments": "comment commentlist comments discussion disqus feedback replies reply respond responses thread",
    "meta": "author bio byline date dateline meta share sharing social tags timestamp",
}
REGION_BY_KEYWORD = {
    word: region for region, words in REGION_KEYWORDS.items() for word in words.split()
}
ARTICLE_REGIONS = frozenset({"story", "content"})
# Some sites wrap the whole page in a form.
NON_BOILERPLATE_REGIONS = ARTICLE_REGIONS | {"form"}

# Phrases that typically indicate boilerplate.
CUE_PATTERN = re.compile(
    r"(?P<legal>©|copyright|rights reserved)|(?P<notice>cookie|privacy)|(?P<advert>advertis|sponsored)|"
    r"(?P<form>subscribe|newsletter|log in|sign up|sign in)|(?P<other>read more|share |comments?\b|reply|related)"
)

# A block's DOM relationship to the previous block: unrelated (0), cousin (1) or sibling (2).
N_TRANSITION_TYPES = 3

_TOPIC_OR_LAYOUT_CLASS = re.compile(r"(?<!\S)(?:tag|category|has|with|no)-\S+")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class _Element(NamedTuple):
    tag: str
    parent: int
    parts: frozenset[str]
    is_silent: bool


class _Block(NamedTuple):
    text: str
    element: int
    link_share: float


def _detect_regions(
    tag: str, attributes: list[tuple[str, str | None]]
) -> frozenset[str]:
    """Infer an element's page regions from its tag and attributes.

    Other regions take precedence over article regions, so ``comment-body`` is classified as a comment.
    """
    if tag == "body":
        return frozenset()
    regions = {REGION_BY_KEYWORD.get(tag)}
    for name, value in attributes:
        if name in ("class", "id", "role", "itemprop") and value:
            regions.update(
                REGION_BY_KEYWORD.get(word.lower())
                for word in _NAME_WORD.findall(_TOPIC_OR_LAYOUT_CLASS.sub("", value))
            )
        elif name == "hidden" or (name, value) == ("aria-hidden", "true"):
            regions.add("hidden")
        elif name == "style" and _HIDDEN_STYLE.search(value or ""):
            regions.add("hidden")
    regions -= {None, "meta"} if tag == "article" else {None}
    return frozenset(regions - ARTICLE_REGIONS or regions)


class _BlockParser(HTMLParser):
    """HTML parser that collects block-level elements, parents first, and the text blocks between their tags."""

    def __init__(self) -> None:
        super().__init__()
        self.elements = [_Element("", 0, frozenset(), False)]
        self.blocks = []
        self.title_text = ""
        self.path, self.open_tags = [0], Counter()
        self.pieces = []
        self.link_chars = 0
        self.link_depth = 0

    def end_block(self) -> None:
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                self.blocks.append(
                    _Block(text, self.path[-1], min(self.link_chars / len(text), 1.0))
                )
            self.pieces, self.link_chars = [], 0

    def _pop(self) -> str:
        tag = self.elements[self.path.pop()].tag
        self.open_tags[tag] -= 1
        if len(self.path) < self.link_depth:
            self.link_depth = 0
        return tag

    def handle_starttag(self, tag: str, attributes: list) -> None:
        if tag in BLOCK_TAGS or tag in NON_CONTENT_TAGS:
            if tag in BLOCK_TAGS:
                self.end_block()
                while (
                    innermost := self.elements[self.path[-1]].tag
                ) == "p" or innermost in IMPLICITLY_CLOSED_BY.get(tag, ()):
                    self._pop()
            is_non_content = (
                tag in NON_CONTENT_TAGS or self.elements[self.path[-1]].is_silent
            )
            self.elements.append(
                _Element(
                    tag, self.path[-1], _detect_regions(tag, attributes), is_non_content
                )
            )
            self.path.append(len(self.elements) - 1)
            self.open_tags[tag] += 1
        elif tag in BREAK_TAGS:
            self.end_block()
        elif tag == "a" and any(name == "href" for name, _ in attributes):
            self.link_depth = len(self.path)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.link_depth = 0
        elif tag in BLOCK_TAGS:
            self.end_block()
        while self.open_tags.get(tag) and self._pop() != tag:
            pass

    def handle_data(self, data: str) -> None:
        element = self.elements[self.path[-1]]
        if not element.is_silent:
            self.pieces.append(data)
            self.link_chars += len(data.strip()) if self.link_depth else 0
        elif element.tag == "title":
            self.title_text = self.title_text or " ".join(data.split())

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class may raise an error on it."""
        return self.parse_bogus_comment(start, report)


def _path_to_root(elements: list[_Element], element_idx: int) -> list[int]:
    """Return the indices of an element and its ancestors, innermost first."""
    path = [element_idx]
    while path[-1]:
        path.append(elements[path[-1]].parent)
    return path


def _resolve_enclosing_regions(elements: list[_Element]) -> list[frozenset[str]]:
    """Return each element's page regions, including those inherited from its ancestors."""
    regions = [frozenset()]
    for element in elements[1:]:
        regions.append(
            regions[element.parent] | element.parts
            if element.parts
            else regions[element.parent]
        )
    return regions


def _find_headline(page: _BlockParser, regions: list[frozenset[str]]) -> int | None:
    """Return the block index of the most likely article headline, or None.

    Links and boilerplate headings are excluded, and headings that appear in the page title are preferred.
    """

    def score_heading(block_idx: int) -> tuple:
        text, element, link_density = page.blocks[block_idx]
        in_article = bool(regions[element] & ARTICLE_REGIONS)
        title_match_len = len(text) * (text in page.title_text)
        return (
            link_density < 0.5
            and (in_article or regions[element] <= NON_BOILERPLATE_REGIONS),
            title_match_len,
            in_article,
        )

    headings = (
        block_idx
        for block_idx, block in enumerate(page.blocks)
        if (tag := page.elements[block.element].tag) == "h1"
        or tag == "h2"
        and block.text in page.title_text
    )
    best = max(headings, key=score_heading, default=None)
    return best if best is not None and score_heading(best)[0] else None


def _find_headline_container(page: _BlockParser, headline_idx: int) -> int | None:
    """Return the headline's nearest non-header ancestor that contains prose after the headline, or None."""
    elements = page.elements
    prose_elements = {
        block.element
        for block in page.blocks[headline_idx + 1 :]
        if block.link_share < 1
    }
    for idx in range(len(elements) - 1, 0, -1):
        if idx in prose_elements and elements[idx].parts <= ARTICLE_REGIONS:
            prose_elements.add(elements[idx].parent)
    ancestors = _path_to_root(elements, page.blocks[headline_idx].element)
    return next(
        (
            idx
            for idx in ancestors
            if idx in prose_elements and "header" not in elements[idx].parts
        ),
        None,
    )


def _find_prose_container(
    elements: list[_Element], regions: list[frozenset[str]], prose_lengths: Counter
) -> int:
    """Return the container with the most prose, or its enclosing ``story`` element if it has one.

    Containers outside boilerplate take precedence, followed by those inside a ``story`` region.
    """
    best = max(
        +prose_lengths,
        key=lambda idx: (
            regions[idx] <= NON_BOILERPLATE_REGIONS,
            "story" in regions[idx],
            prose_lengths[idx],
        ),
        default=0,
    )
    return next(
        (
            idx
            for idx in _path_to_root(elements, best)
            if "story" in elements[idx].parts
        ),
        best,
    )


def _extract_ancestor_features(
    elements: list[_Element], root_ancestors: set[int], root: int
) -> list[tuple]:
    """Return each element's inherited features, nearest regions and depth within the article container.

    Elements in ``root_ancestors`` enclose the article, so their names describe the page layout and are
    treated separately.
    """
    features = [(frozenset(), frozenset({"none"}), 0 if root == 0 else -1)]
    for idx, (tag, parent, regions, _) in enumerate(elements[1:], 1):
        inherited, nearest, depth = features[parent]
        if idx in root_ancestors:
            inherited = inherited | {f"around:{tag}"}
            nearest = regions & ARTICLE_REGIONS or nearest
        else:
            inherited = inherited | {
                f"in:{tag}",
                *(f"part:{region}" for region in regions),
            }
            nearest = regions or nearest
        features.append(
            (
                inherited,
                nearest,
                0 if idx == root else min(depth + 1, 4) if depth >= 0 else -1,
            )
        )
    return features


def _extract_text_features(text: str, link_density: float) -> list[str]:
    """Return features for word count, link density, final punctuation and, in short blocks, boilerplate cues."""
    length_bucket = min((text.count(" ") + 1).bit_length(), 7)
    cue = CUE_PATTERN.search(text.lower()) if length_bucket <= 5 else None
    return [
        f"words:{length_bucket}",
        f"links:{int(link_density * 3.9) + (link_density > 0)}",
        f"sentence:{text[-1] in '.!?…。'}",
        f"cue:{cue.lastgroup}:{cue.start() == 0}" if cue else "cue:none",
    ]


def parse_blocks(html: str) -> tuple[list[str], list[list[str]], list[int]]:
    """Return the text, features and transition type of every leaf block, in document order."""
    page = _BlockParser()
    # Truncate numeric character references: Python rejects integers with thousands of digits, and eight
    # digits already exceed the Unicode range.
    page.feed(_LONG_CHAR_REFERENCE.sub(r"&#\1", html))
    page.close()
    page.end_block()
    elements = page.elements
    blocks = page.blocks
    regions = _resolve_enclosing_regions(page.elements)

    # A block's container is the element that holds it and its siblings. Prose is non-link text. It is
    # down-weighted for a standalone div or td, which may share a parent with its siblings only for layout.
    block_counts = Counter(block.element for block in blocks)
    parents = {element.parent for element in elements}
    containers = [
        idx if block_counts[idx] > 1 or idx in parents else elements[idx].parent
        for _, idx, _ in blocks
    ]
    prose_lengths = Counter()
    for (text, element, link_density), container in zip(blocks, containers):
        if elements[element].parts <= ARTICLE_REGIONS:
            is_standalone = (
                elements[element].tag in ("div", "td") and container != element
            )
            prose_lengths[container] += (
                len(text) * (1 - link_density) / (3 if is_standalone else 1)
            )
    max_prose_length = max(
        (
            length
            for container, length in prose_lengths.items()
            if regions[container] <= NON_BOILERPLATE_REGIONS
        ),
        default=0,
    )

    # The root is a heuristic estimate of the article container. The model learns how much weight to give it.
    headline_idx = _find_headline(page, regions)
    root = (
        None if headline_idx is None else _find_headline_container(page, headline_idx)
    )
    if root is None:
        headline_idx = None
        root = _find_prose_container(elements, regions, prose_lengths)
    ancestor_features = _extract_ancestor_features(
        elements, set(_path_to_root(elements, root)), root
    )
    root_kind = min(
        elements[root].parts & ARTICLE_REGIONS,
        default="page" if elements[root].tag in ("", "body") else "box",
    )
    blocks_in_root = (
        idx
        for idx, block in enumerate(blocks)
        if ancestor_features[block.element][2] >= 0
    )
    article_start = (
        next((idx for idx in blocks_in_root if prose_lengths[containers[idx]]), 0)
        if headline_idx is None
        else headline_idx
    )

    features = []
    transition_types = []
    prev_container = 0
    for idx, ((text, element, link_density), container) in enumerate(
        zip(blocks, containers)
    ):
        (inherited, nearest, depth), tag = (
            ancestor_features[element],
            elements[element].tag,
        )
        structural_features = [
            f"tag:{tag}",
            f"tags:{elements[elements[element].parent].tag}>{tag}",
            f"opening:{headline_idx is None}:{(idx > article_start) - (idx < article_start)}",
            f"depth:{root_kind}:{depth}",
            f"inside:{root_kind}:{depth >= 0}",
            f"inside:{root_kind}:{headline_idx is None}:{depth >= 0}",
            f"prose:{root_kind}:{headline_idx is None}:{min(int(4 * prose_lengths[container] / (max_prose_length or 1)), 4)}",
            *sorted(inherited),
            *(f"nearest:{region}" for region in sorted(nearest)),
        ]
        features.append(
            structural_features + _extract_text_features(text, link_density)
        )
        is_related = bool(
            {container, elements[container].parent}
            & {prev_container, elements[prev_container].parent}
        )
        transition_types.append(is_related + (container == prev_container))
        prev_container = container
    return [block.text for block in blocks], features, transition_types
