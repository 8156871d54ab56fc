"""Extract leaf text blocks from an HTML element tree and compute the features used to classify them."""

from __future__ import annotations

import re
from collections import defaultdict
from typing import NamedTuple

from footfall.llm.markup import (
    BLOCK_TAGS,
    parse_attributes,
    normalize_text,
    tokenize_html,
)

# Relation of a block to the previous one: same parent, same grandparent, or more distant.
# If exactly one of the two is outside the article, STEPS_ASIDE or STEPS_BACK takes precedence.
RELATIONS = SIBLING, COUSIN, APART, STEPS_ASIDE, STEPS_BACK = range(5)

# Tags, roles and class/id tokens that indicate a page zone. The model learns a weight for each zone.
_ZONE_KEYWORDS = {
    "comments": "comment commentlist comments discussion disqus feedback replies reply respond responses",
    "advert": "ad ads adsense advert advertisement advertising adverts promo promotion sponsor sponsored",
    "notice": "alert banner consent cookie cookies dialog gdpr modal notice overlay paywall popup",
    "form": "button fieldset form label login newsletter search signup subscribe",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination tags toolbar topbar",
    "sidebar": "aside complementary popular rail recommended related share side sidebar social trending widget",
    "footer": "bottom colophon contentinfo copyright foot footer legal",
    "header": "head header masthead",
    "content": "article content entry main post story",
}
_ZONE_BY_KEYWORD = {
    word: (rank, zone)
    for rank, (zone, words) in enumerate(_ZONE_KEYWORDS.items())
    for word in words.split()
}
# Zone keywords that also match as a suffix, as in "pagefooter".
_ZONE_SUFFIX_PATTERN = re.compile(
    r"(?:banner|comments?|content|footer|header|menu|nav|sidebar)\Z"
)
# Neutral layout and ownership tokens. A zone keyword next to any other token, as in "side-effects", is ambiguous.
_LAYOUT_KEYWORDS = frozenset(
    "amp app area bar block blog body box button buttons col column container global inner item left link links list"
    " outer page panel posts primary reader right secondary section site slot text thread top unit user wrap"
    " wrapper".split()
)
# Inline elements whose content is rendered only by browsers that do not support them.
_FALLBACK_TAGS = ("audio", "canvas", "object", "video")
_INLINE_SECTION_TAGS = frozenset(("ins", "span", *_FALLBACK_TAGS))
# Zones that page-level wrappers are often named after, and landmark tags that are never such wrappers.
_WRAPPER_ZONES = ("form", "header", "menu", "sidebar")
_LANDMARK_TAGS = ("aside", "header", "nav")
# Open elements that each start tag implicitly closes. Any block-level tag closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dd": ("p", "dd", "dt"),
    "dt": ("p", "dd", "dt"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Element:
    """A block-level element, or an inline section: an inline element that forms its own zone, such as an advert."""

    __slots__ = (
        *(
            "tag",
            "parent",
            "depth",
            "host",
            "held",
            "names",
            "zone",
            "hint",
            "is_contested",
        ),
        *("prose", "has_headline", "context", "core_depth", "fork"),
    )

    def __init__(
        self,
        tag: str,
        raw_attributes: str = "",
        parent: Element | None = None,
        saved_buffer: tuple | None = None,
    ):
        self.tag, self.parent, self.depth = (
            tag,
            parent or self,
            parent.depth + 1 if parent else 0,
        )
        # An inline section saves the text buffer it interrupts, and its host is the nearest block-level ancestor.
        self.held, self.host = saved_buffer, parent.host if saved_buffer else self
        self.names, self.zone, self.hint, self.is_contested = _classify_element(
            tag, raw_attributes
        )
        self.prose = 0.0
        self.has_headline = False
        self.core_depth = None
        self.fork = None
        self.context = _AncestorContext(frozenset(), "page", "page", False, None)


class _AncestorContext(NamedTuple):
    """Inherited state: ancestor tags, two nearest zones, nearest hint, and whether the element is outside the article."""

    tags: frozenset[str]
    zone: str
    outer_zone: str
    is_aside: bool
    hint: str | None


class _ZoneClassification(NamedTuple):
    """The ``zone`` inferred from an element's tag and attributes, and a lower-confidence alternative as ``hint``.

    ``is_contested`` is set if the zone is not content, but the tag or another name marks the element as content.
    """

    names: tuple[str, ...]
    zone: str | None
    hint: str | None = None
    is_contested: bool = False


class Block(NamedTuple):
    """A run of text between two block-level tags."""

    text: str
    link_share: float
    element: Element


class _PageTree:
    """Incremental tree builder. ``pending`` buffers the open block's text; ``linked`` counts its link characters."""

    def __init__(self):
        self.current = Element("")
        self.elements = [self.current]
        self.blocks = []
        self._open_tags = defaultdict(int)
        self.pending, self.linked = [], 0

    def start(self, tag: str, attributes: str, is_inline_section: bool) -> None:
        saved_buffer = (self.pending, self.linked) if is_inline_section else None
        if not is_inline_section:
            while self.current.host.tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
                self._leave()
            self._end_block()
        if tag != "hr":
            self.current, self.pending, self.linked = (
                Element(tag, attributes, self.current, saved_buffer),
                [],
                0,
            )
            self.elements.append(self.current)
            self._open_tags[tag] += 1

    def end(self, tag: str, is_inline_section: bool) -> None:
        open_count = self._open_tags[tag]
        while 0 < open_count == self._open_tags[tag]:
            self._leave()
        if not is_inline_section:
            self._end_block()

    def finish(self) -> None:
        while self.current.depth:
            self._leave()
        self._end_block()

    def _leave(self) -> None:
        self._end_block()
        self.pending, self.linked = self.current.held or ([], 0)
        self._open_tags[self.current.tag] -= 1
        self.current = self.current.parent

    def _end_block(self) -> None:
        if self.pending and (
            normalized := normalize_text(raw := "".join(self.pending))
        ):
            self.blocks.append(
                Block(normalized, min(self.linked / len(raw.strip()), 1), self.current)
            )
        self.pending, self.linked = [], 0


def extract_leaf_blocks(html: str) -> list[Block]:
    """Return the non-empty text blocks in closing order. Missing end tags are implied, unmatched ones ignored.

    An inline section becomes its own block without splitting the surrounding text.
    """
    tree = _PageTree()
    open_inline = defaultdict(list)
    in_link = False
    for tag, attributes, text in tokenize_html(html):
        name = tag.lstrip("/")
        is_block = name in BLOCK_TAGS
        is_inline_section = False
        if name in _INLINE_SECTION_TAGS or "-" in name:
            if tag == name and not attributes.endswith("/"):
                zone = _classify_element(name, attributes).zone
                is_inline_section = zone in ("advert", "hidden")
                is_block = (
                    zone
                    and "-" in name
                    and not tree.pending
                    and tree.current.tag != "p"
                )
                open_inline[name].append((is_block, is_inline_section))
            elif tag != name and open_inline[name]:
                is_block, is_inline_section = open_inline[name].pop()
        if (is_block or is_inline_section) and tag == name:
            tree.start(name, attributes, is_inline_section)
        elif is_block or is_inline_section:
            tree.end(name, is_inline_section)
            in_link &= is_inline_section
        elif name == "a":
            in_link = tag == name
        elif name == "br" and tree.pending:
            tree.pending.append(" ")
        if text and (tree.pending or not text.isspace()):
            tree.pending.append(text)
            tree.linked += in_link * len(text)
    tree.finish()
    _annotate_tree(tree.elements, tree.blocks)
    return tree.blocks


def extract_block_features(blocks: list[Block]) -> list[list[str]]:
    """Return the active feature names for each block."""
    features = []
    position = "before"
    after_headline = False
    prev_link_parent = None
    for text, link_density, element in blocks:
        tag = element.tag
        parent = element.parent
        context = element.context
        if element.core_depth is not None:
            position = "inside"
        elif position == "inside":
            position = "after"
        link_bucket = round(3 * link_density)
        length_bucket = min(len(text).bit_length(), 10)
        after_link = prev_link_parent is parent
        prev_link_parent = parent if link_bucket == 3 else None
        features.append(
            [
                *context.tags,
                *element.names,
                *parent.names,
                f"tag={tag}",
                f"path={parent.tag}/{tag}",
                f"zone={context.zone}",
                f"zones={context.outer_zone}/{context.zone}",
                f"aside={context.is_aside}",
                f"hint={context.hint}/{position}",
                f"core={position}/{element.core_depth}",
                f"core={position}/{tag}",
                f"core={position}/{context.zone}",
                f"fork={element.fork}",
                f"fork={element.fork}/{position}/{context.is_aside}",
                f"headline={after_headline}/{parent.has_headline}",
                f"links={link_bucket}",
                f"length={length_bucket}",
                f"links={link_bucket}/{length_bucket // 3}",
                f"after_link={after_link}/{position}",
                f"sentence={text[-1] in '.!?'}",
                f"copyright={'©' in text}",
            ]
        )
        after_headline |= tag == "h1"
    return features


def compute_block_relations(blocks: list[Block]) -> list[int]:
    """Return each block's relation to the previous block."""
    relations, previous = [], Element("")
    for _, _, element in blocks:
        prev_parent = previous.parent
        parent = element.parent
        is_near = (
            prev_parent.parent is parent.parent
            or prev_parent.parent is parent
            or prev_parent is parent.parent
        )
        if element.context.is_aside != previous.context.is_aside:
            relations.append(STEPS_ASIDE if element.context.is_aside else STEPS_BACK)
        else:
            relations.append(
                SIBLING if prev_parent is parent else COUSIN if is_near else APART
            )
        previous = element
    return relations


def _classify_element(tag: str, raw_attributes: str) -> _ZoneClassification:
    """Infer an element's zone from its tag and each class, id, itemprop and role name, evaluated separately.

    A name is unambiguous if all its tokens are zone or layout keywords. Ambiguous names set the zone only if
    there is no strong match. Ambiguous ids only provide a hint, because they often repeat a heading.
    """
    attributes = parse_attributes(raw_attributes) if raw_attributes else {}
    if (
        tag in _FALLBACK_TAGS
        or "hidden" in attributes
        or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    ):
        return _ZoneClassification((), "hidden")
    names = [
        (key, name)
        for key in ("class", "id", "itemprop", "role")
        for name in attributes.get(key, "").split()
    ]
    features = {}
    strong = [_ZONE_BY_KEYWORD[tag]] if tag in _ZONE_BY_KEYWORD else []
    moderate = []
    weak = []
    for key, name in names + [("tag", tag)] * ("-" in tag):
        tokens = (token.lower() for token in _NAME_TOKEN_PATTERN.findall(name))
        tokens = [
            suffix[0] if (suffix := _ZONE_SUFFIX_PATTERN.search(token)) else token
            for token in tokens
        ]
        is_unambiguous = all(
            token in _ZONE_BY_KEYWORD or token in _LAYOUT_KEYWORDS for token in tokens
        )
        zones = [
            _ZONE_BY_KEYWORD[token] for token in tokens if token in _ZONE_BY_KEYWORD
        ]
        (
            strong
            if is_unambiguous or "comment" in name.lower()
            else weak if key == "id" else moderate
        ).extend(zones)
        features |= {
            f"name={token}": None
            for token in tokens
            if is_unambiguous or token not in _ZONE_BY_KEYWORD
        }
    zone_matches, hint_matches = (
        (strong, moderate + weak) if strong else (moderate, weak)
    )
    zone, hint = (
        min(zones)[1] if zones else None for zones in (zone_matches, hint_matches)
    )
    return _ZoneClassification(
        tuple(features),
        zone,
        hint,
        zone != "content" and _ZONE_BY_KEYWORD["content"] in strong,
    )


def _annotate_tree(elements: list[Element], blocks: list[Block]) -> None:
    """Set the attributes that need the full tree: each element's context and position relative to the main content.

    The main content is the element with the highest prose score. Elements inside it get a ``core_depth``, and
    every element gets a ``fork``: the tag and zone of its lowest common ancestor with the main content.
    """
    for _, _, element in blocks:
        is_headline = element.tag == "h1"
        while is_headline and not element.has_headline:
            element.has_headline, element = True, element.parent
    _clear_wrapper_zones(elements, blocks)
    for element in elements[1:]:
        tags, zone, outer_zone, is_aside, hint = element.parent.context
        if element.is_contested and element.has_headline:
            element.names, element.zone, element.hint = (), "content", element.zone
        if element.zone and element.zone != zone:
            zone, outer_zone = element.zone, zone
        is_aside |= (
            element.zone not in (None, "content")
            and not element.has_headline
            and element.tag != "body"
        )
        element.context = _AncestorContext(
            tags | {f"in={element.tag}"},
            zone,
            outer_zone,
            is_aside,
            element.hint or hint,
        )
    for text, link_density, element in blocks:
        prose_score = (
            len(text) * (1 - link_density) * (0.01 if element.context.is_aside else 1)
        )
        element.parent.prose += prose_score
        element.parent.parent.prose += prose_score / 4
    main_content = max(elements, key=_main_content_score)
    main_content.core_depth, main_content.fork, ancestor = (
        0,
        "core",
        main_content.parent,
    )
    while ancestor.fork is None:
        ancestor.fork, ancestor = f"{ancestor.tag}/{ancestor.zone}", ancestor.parent
    for element in elements[1:]:
        element.fork = element.fork or element.parent.fork
        if element is not main_content and element.parent.core_depth is not None:
            element.core_depth = min(element.parent.core_depth + 1, 3)


def _clear_wrapper_zones(elements: list[Element], blocks: list[Block]) -> None:
    """Clear the zone of page-level wrappers, so that a class like "has-sidebar" is not treated as a sidebar.

    A wrapper contains all of the page's text, or the headline and at least half of the text.
    """
    text_lengths = dict.fromkeys(elements, 0)
    for text, _, element in blocks:
        text_lengths[element] += len(text)
    for element in reversed(elements[1:]):
        text_lengths[element.parent] += text_lengths[element]
    for element, text_length in text_lengths.items():
        wraps_page = (
            text_length * (2 if element.has_headline else 1)
            >= text_lengths[elements[0]]
        )
        if (
            wraps_page
            and element.zone in _WRAPPER_ZONES
            and element.tag not in _LANDMARK_TAGS
        ):
            element.names, element.zone = (), None


def _main_content_score(element: Element) -> float:
    return (
        element.prose
        * (3 if element.context.zone == "content" else 1)
        * (2 if element.has_headline else 1)
    )
