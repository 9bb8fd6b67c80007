"""Parse possibly malformed HTML into a flat list of nodes with parent references."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Set
from dataclasses import dataclass, field
from html.parser import HTMLParser

# HTML tags grouped by category.
INLINE_TAGS = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_CONTENT_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
PARAGRAPH_TAGS = {"p", *HEADING_TAGS}
BLOCK_TAGS = PARAGRAPH_TAGS | set(
    "address article aside blockquote caption center dd details dialog dir div dl dt fieldset "
    "figcaption figure footer form header hgroup hr li main menu nav ol pre search section summary "
    "table tbody td tfoot th thead tr ul".split()
)

# Open tags that each block start tag implicitly closes, in addition to paragraphs.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_ROOT_TAGS = {"html", "head", "body"}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# A longer aria-label describes the element's content rather than its role.
_LABEL_WORDS = 2


@dataclass(eq=False, repr=False)
class Node:
    """A block element or, if ``tag`` is empty, a run of text and inline markup inside one.

    ``names`` holds the tokens from its class, id, role and aria-label. The counts initially
    exclude those of its descendants.
    """

    tag: str
    parent: Node | None
    names: frozenset[str] = frozenset()
    unseen: bool = False
    pieces: list[str] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0


def parse_page(html: str, skipped_inline: Set[str] = frozenset()) -> list[Node]:
    """Return the nodes in document order, body first. Parsing is iterative, so depth is unlimited.

    Inline elements with a name token in ``skipped_inline`` are treated as hidden.
    """
    builder = _TreeBuilder(skipped_inline)
    # Browsers treat "<![" as the start of a comment, but some HTMLParser versions reject it.
    builder.feed(html.removeprefix("\ufeff").replace("<![", "<! ["))
    builder.close()
    return builder.nodes


def _extract_name_tokens(attributes: dict[str, str]) -> frozenset[str]:
    parts = [attributes[name] for name in ("class", "id", "role") if name in attributes]
    if len(label_words := attributes.get("aria-label", "").split()) <= _LABEL_WORDS:
        parts += label_words
    return frozenset(map(str.lower, _NAME_TOKEN_PATTERN.findall(" ".join(parts))))


class _TreeBuilder(HTMLParser):
    def __init__(self, skipped_inline: Set[str]) -> None:
        super().__init__(convert_charrefs=True)
        self.skipped_inline = skipped_inline
        self.nodes = [Node("body", None)]
        self.open = self.nodes[:]
        self.open_tags = Counter()
        self.run = None
        self.link_holder = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = {name: value or "" for name, value in attrs}
        names = _extract_name_tokens(attributes)
        is_inline = self._is_inline(tag)
        is_hidden = bool(
            "hidden" in attributes
            or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
            or (is_inline and names & self.skipped_inline)
        )
        if is_inline and (tag in VOID_TAGS or not (is_hidden or self.open[-1].unseen)):
            text_run = self._current_run()
            text_run.tags += 1
            if tag == "a" and "href" in attributes:
                text_run.link_tags += 1
                self.link_holder = self.open[-1]
        elif tag not in _ROOT_TAGS:
            self._open_block(tag, names, is_hidden or tag in NON_CONTENT_TAGS)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.link_holder = None
        if self.open_tags[tag]:
            while self._close_block() != tag:
                pass
        elif tag in ("p", "br"):
            self.run = None

    def handle_data(self, data: str) -> None:
        if self.open[-1].unseen or (self.run is None and data.isspace()):
            return
        text_run = self._current_run()
        n_chars = len(data.strip())
        text_run.pieces.append(data)
        text_run.chars += n_chars
        text_run.link_chars += n_chars if self.link_holder else 0

    def _is_inline(self, tag: str) -> bool:
        """Return whether ``tag`` is inline. Inside a paragraph, rare and custom tags count too."""
        if self.open[-1].tag in PARAGRAPH_TAGS:
            return not (tag in BLOCK_TAGS or tag in NON_CONTENT_TAGS or tag == "br")
        return tag in INLINE_TAGS

    def _current_run(self) -> Node:
        if self.run is None:
            self.run = Node("", self.open[-1])
            self.nodes.append(self.run)
        return self.run

    def _open_block(self, tag: str, names: frozenset[str], is_hidden: bool) -> None:
        if tag in BLOCK_TAGS:
            implied_end_tags = _IMPLIED_END_TAGS.get(tag, ())
            while (
                self.open[-1].tag in PARAGRAPH_TAGS
                or self.open[-1].tag in implied_end_tags
            ):
                self._close_block()
        parent = self.open[-1]
        is_hidden = is_hidden or parent.unseen
        if not is_hidden:
            self.run = None
            # Line breaks are part of the text, so they should not lower its density.
            parent.tags += tag != "br"
        if tag not in VOID_TAGS:
            node = Node(tag, parent, names, is_hidden)
            self.nodes.append(node)
            self.open.append(node)
            self.open_tags[tag] += 1

    def _close_block(self) -> str:
        node = self.open.pop()
        self.open_tags[node.tag] -= 1
        if self.run and self.run.parent is node:
            self.run = None
        if self.link_holder is node:
            self.link_holder = None
        return node.tag
