"""Parse a possibly malformed HTML page into text blocks and scored container elements."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Hashable, Sequence
from typing import NamedTuple

import xxhash

# HTML tags grouped by their role in text extraction.
_CONTAINERS = frozenset("article center div main section td".split())
_BOILERPLATE_BLOCKS = frozenset("aside dialog footer form menu nav".split())
_BLOCKS = (
    _CONTAINERS
    | _BOILERPLATE_BLOCKS
    | frozenset(
        "address blockquote caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 "
        "header hgroup legend li ol p pre summary table tbody tfoot th thead tr ul".split()
    )
)
_NOT_PROSE = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_SKIPPED = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
_BREAKS = frozenset(["br", "hr"])
_IMPLICITLY_CLOSED_BY = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Keywords in class names, ids and roles that indicate boilerplate or main content.
_BOILERPLATE_HINTS = frozenset(
    "ad ads advert advertisement advertising adverts alert alertdialog aside banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog "
    "disclaimer discussion foot footer gdpr masthead menu modal nav navbar navigation newsletter "
    "notice pager pagination popup promo related replies reply search share side sidebar social "
    "sponsor sponsored subscribe toolbar topbar widget".split()
)
_CONTENT_HINTS = frozenset("article body content entry main post story text".split())

_MARKUP = re.compile(
    r"""<!(?=--).*?(?:--!?>|\Z)
    | <(iframe|noembed|noframes|noscript|script|style|textarea|title)(?=[\s/>])
      [^>]*>?(.*?)(?:</\1(?=[\s/>])[^>]*>?|\Z)
    | <(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*)>?
    | <[!?/][^>]*>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Class names that encode state or topic, and so vary between pages with the same template.
_VARYING_CLASS = re.compile(
    r"(?:author|category|has|is|no|tag|with)[-_]|(?:active|even|odd)$"
)
_SERIAL_NUMBER = re.compile(r"(?<=[-_])\d+|\d{3,}")
_HINT_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Truncates overlong character references: they are invalid and can exceed Python's int digit limit.
_LONG_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# Weight factors for mixed child containers: one for the heaviest kind, one for the total.
_SHARE_OF_HEAVIEST, _SHARE_OF_ALL = 0.9, 0.5
_SEMANTIC_BONUS = 2.0
_HINT_BONUS = 1.25
_HEADLINE_BONUS = 1.75
_SURROUNDED_PENALTY = 0.1
# Minimum text, excluding the headline, for a container to count as the article and not its header.
_BODY_CHARS = 150
_MAX_TITLE_LENGTH = 1000


class Element:
    """A block-level element with text statistics for its subtree."""

    def __init__(self, tag: str, parent: Element | None, names: str = "") -> None:
        self.tag = tag
        self.parent = parent
        self.names = names
        path_key = f"{parent.path if parent else ''}/{tag}.{names and _SERIAL_NUMBER.sub('0', names)}"
        self.path = xxhash.xxh3_64_intdigest(path_key.encode()) >> 1
        self.surrounded = parent is not None and (
            parent.surrounded or parent.boilerplate
        )
        self.boilerplate = self.has_headline = False
        self.bonus = 1.0
        self.score = 0.0
        self.own_weight = 0.0
        self.n_blocks = self.n_links = self.chars = self.link_chars = 0
        self.parts: dict[Hashable, list[float]] = {}

    @property
    def kind(self) -> Hashable:
        """Grouping key shared by sibling containers that appear to belong to the same text."""
        is_groupable = (
            self.names
            or self.tag == "section"
            or (self.tag == "div" and self.n_blocks == 1)
        )
        return (self.tag, self.names) if is_groupable else self

    def weight(self) -> float:
        """Return the non-link text length, discounting child containers of mixed kinds."""
        kind_weights = [sum(weights) for weights in self.parts.values()]
        if len(kind_weights) <= 1:
            return self.own_weight + sum(kind_weights)
        return self.own_weight + max(
            _SHARE_OF_HEAVIEST * max(kind_weights), _SHARE_OF_ALL * sum(kind_weights)
        )

    def absorb(self, child: Element, weight: float) -> None:
        """Add a child's text statistics and weight to this element."""
        self.has_headline |= child.has_headline
        self.n_blocks += child.n_blocks
        self.n_links += child.n_links
        self.chars += child.chars
        self.link_chars += child.link_chars
        if weight and (child.tag in _CONTAINERS or child.parts):
            self.parts.setdefault(child.kind, []).append(weight)
        else:
            self.own_weight += weight


class _OpenElement(NamedTuple):
    tag: str
    element: Element
    block_depth: int
    in_link: bool
    muted: bool


class Page:
    """A parsed page: its text blocks in document order and its scored containers."""

    def __init__(self, markup: str) -> None:
        root = Element("div", None)
        self._elements, self._blocks = [root], []
        self._stack = [_OpenElement("", root, 0, False, False)]
        self._depths = defaultdict(list)
        self._pieces, self._link_chars = [], 0
        tokens = _MARKUP.split(markup)
        self._add_text(tokens[0])
        for closing, tag, attributes, text in zip(*(tokens[n::6] for n in range(3, 7))):
            if tag and (tag := tag.lower()) in _BREAKS:
                self._end_block()
            elif closing:
                self._close(tag)
            elif tag and tag not in _SKIPPED:
                self._open(tag, attributes)
            if text:
                self._add_text(text)
        self._end_block()
        titles = (
            raw
            for tag, raw in zip(tokens[1::6], tokens[2::6])
            if tag in ("title", "TITLE")
        )
        self._weigh(" ".join(_unescape(next(titles, "")).split()))

    def best_container(self, paths: Sequence[int] = ()) -> Element:
        """Return the highest-scoring container, preferring the first of ``paths`` that has text."""

        def sort_key(element: Element) -> tuple:
            rank = paths.index(element.path) if element.path in paths else len(paths)
            return rank < len(paths), element.score > 0, -rank, element.score

        return max(
            filter(_is_article_candidate, reversed(self._elements)), key=sort_key
        )

    def text_of(self, container: Element) -> str:
        """Return the container's text blocks, one per line, excluding boilerplate."""
        included = {container}
        for element in self._elements:
            if element.parent in included and not element.boilerplate:
                included.add(element)
        return "\n".join(text for element, text in self._blocks if element in included)

    def _open(self, tag: str, attributes: str) -> None:
        names, hints, hidden = _parse_attributes(attributes)
        is_excluded = (
            hidden or tag in _NOT_PROSE or not hints.isdisjoint(_BOILERPLATE_HINTS)
        )
        if tag in _BLOCKS:
            self._end_block()
            while self._stack[-1].element.tag in (
                "p",
                *_IMPLICITLY_CLOSED_BY.get(tag, ()),
            ):
                self._pop_to(self._stack[-1].block_depth)
        _, element, block_depth, in_link, skip_text = self._stack[-1]
        if tag in _BLOCKS:
            element = Element(tag, element, names)
            block_depth = len(self._stack)
            is_page_header = (
                tag == "header" or "header" in hints
            ) and not self._depths["article"]
            element.boilerplate = (
                is_excluded or is_page_header or tag in _BOILERPLATE_BLOCKS
            )
            if tag == "article":
                element.bonus = _SEMANTIC_BONUS
            elif tag == "main" or not hints.isdisjoint(_CONTENT_HINTS):
                element.bonus = _HINT_BONUS
            self._elements.append(element)
        elif tag in _NOT_PROSE and attributes.endswith("/"):
            return
        else:
            is_link = tag == "a" and "href" in attributes.lower()
            element.n_links += is_link
            in_link = in_link or is_link
            skip_text = skip_text or is_excluded
        self._depths[tag].append(len(self._stack))
        self._stack.append(_OpenElement(tag, element, block_depth, in_link, skip_text))

    def _close(self, tag: str) -> None:
        """Handle an end tag. Unmatched tags close nothing, and inline tags never close a block."""
        depths = self._depths[tag]
        if tag in _BLOCKS:
            self._end_block()
        if depths and (tag in _BLOCKS or depths[-1] > self._stack[-1].block_depth):
            self._pop_to(depths[-1])

    def _pop_to(self, depth: int) -> None:
        while len(self._stack) > depth:
            self._depths[self._stack.pop().tag].pop()

    def _add_text(self, text: str) -> None:
        if not self._stack[-1].muted:
            text = _unescape(text)
            self._pieces.append(text)
            self._link_chars += len(text.strip()) if self._stack[-1].in_link else 0

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            element = self._stack[-1].element
            link_chars = min(self._link_chars, len(text))
            self._blocks.append((element, text))
            element.n_blocks += 1
            element.chars += len(text)
            element.link_chars += link_chars
            element.own_weight += len(text) - link_chars
        self._pieces, self._link_chars = [], 0

    def _mark_headline(self, title: str) -> int:
        """Mark the longest heading found in the title, else the first ``h1``; return its length."""
        headings = [
            block for block in self._blocks if block[0].tag in ("h1", "h2", "h3")
        ]
        title = title[:_MAX_TITLE_LENGTH]
        title_matches = sorted(
            (b for b in headings if b[1] in title), key=lambda b: -len(b[1])
        )
        h1_blocks = sorted(
            (b for b in headings if b[0].tag == "h1"), key=lambda b: b[0].surrounded
        )
        if not (title_matches or h1_blocks):
            return 0
        element, text = (title_matches or h1_blocks)[0]
        element.has_headline = True
        return len(text)

    def _weigh(self, title: str) -> None:
        """Score containers bottom-up, favouring the innermost one with both headline and body."""
        min_article_weight = self._mark_headline(title) + _BODY_CHARS
        headline_containers = []
        for element in reversed(self._elements):
            weight = element.weight()
            is_menu = (
                element.n_links > 1 and element.link_chars >= 0.7 * element.chars > 0
            )
            element.boilerplate |= is_menu and element.tag != "p" and element.bonus == 1
            if element.has_headline and (
                element.tag in _CONTAINERS or element.tag == "form"
            ):
                headline_containers.append(element)
                element.boilerplate &= weight < min_article_weight
            element.score = weight * element.bonus
            if element.parent and not element.boilerplate:
                element.parent.absorb(element, weight)
        for element in headline_containers:
            element.score *= _HEADLINE_BONUS
            has_similar_siblings = (
                element.parent and len(element.parent.parts.get(element.kind, ())) > 1
            )
            if element.weight() >= min_article_weight and not has_similar_siblings:
                break
        for element in self._elements[1:]:
            element.surrounded = element.parent.surrounded or element.parent.boilerplate
            element.score *= _SURROUNDED_PENALTY if element.surrounded else 1


def _is_article_candidate(element: Element) -> bool:
    """Return whether the element can be the article. Inside boilerplate it needs a content hint."""
    inherits_boilerplate = element.surrounded and element.bonus == 1
    is_candidate = element.tag in _CONTAINERS and not (
        element.boilerplate or inherits_boilerplate
    )
    return is_candidate or element.parent is None


def _unescape(text: str) -> str:
    return html.unescape(_LONG_REFERENCE.sub(r"&#\1", text) if "&#" in text else text)


def _parse_attributes(attributes: str) -> tuple[str, set[str], bool]:
    """Return an element's stable class names, its hint keywords, and whether it is hidden."""
    if not attributes:
        return "", set(), False
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    classes = [
        name
        for name in values.get("class", "").split()
        if not _VARYING_CLASS.match(name)
    ]
    names = ".".join(sorted({name.lower() for name in classes}))
    hint_text = " ".join([*classes, values.get("id", ""), values.get("role", "")])
    hidden = "hidden" in values or bool(_INVISIBLE.search(values.get("style", "")))
    return names, {word.lower() for word in _HINT_WORD.findall(hint_text)}, hidden
