"""Parse an HTML page into visible text blocks annotated with structural metadata."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Roles inferred from the markup. An element inherits its parent's role unless its own is greater.
UNMARKED, MAIN, ARTICLE, FURNITURE, HIDDEN = range(5)

# The dominant content type of a block.
PROSE, LINKS, HEADLINE = range(3)

# Container ID for text placed directly in the body.
ROOT_CONTAINER = 0

# HTML tags grouped by rendering behavior.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_HIDDEN_TAGS = set(
    "iframe noscript object script select style svg template textarea title".split()
)
_BOILERPLATE_TAGS = set("aside button dialog footer form header menu nav".split())
_CONTAINER_TAGS = set(
    "article aside div footer form header main nav section td".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | set(
    "address blockquote br caption dd details dl dt fieldset figcaption figure "
    "h1 h2 h3 h4 h5 h6 hr li ol p pre summary table th tr ul".split()
)
_IMPLICITLY_CLOSED_TAGS = set("dd dt li td th".split())

# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies footer header masthead menu modal nav navbar navigation "
    "newsletter notice popup promo related replies share sidebar social sponsor sponsored".split()
)
# Modifier classes such as "has-sidebar" describe an element's contents, not the element itself.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<![a-z])(has|no|with)[-_]\S*")


class Block(NamedTuple):
    """A text block with its role, container ID, content kind and whether it is inside a section.

    Container IDs are assigned in document order. The range from ``parent`` to ``last_sibling``
    covers the element enclosing the block's container and all of that element's descendants.
    """

    text: str
    role: int
    container: int
    kind: int
    in_section: bool
    parent: int = ROOT_CONTAINER
    last_sibling: int = ROOT_CONTAINER


class _Element(NamedTuple):
    tag: str
    role: int
    container: int
    block_tag: str


def parse_blocks(html: str) -> list[Block]:
    """Return text blocks in document order, with entities decoded and whitespace collapsed.

    A container with a single block acts as a paragraph, so its block is assigned to the parent.
    """
    parser = _BlockParser()
    # Browsers treat a marked section as a comment, whereas HTMLParser may raise an error.
    parser.feed(html.replace("<![", "<! ["))
    parser.close()
    parser.end_block()
    block_counts = Counter(block.container for block in parser.blocks)
    resolved_ids = {
        node: node if count > 1 else parser.parents[node]
        for node, count in block_counts.items()
    }
    spans = _sibling_spans(parser.parents, parser.sections, set(resolved_ids.values()))
    return [
        Block(
            text,
            role,
            resolved_ids[container],
            kind,
            in_section,
            *spans[resolved_ids[container]],
        )
        for text, role, container, kind, in_section, *_ in parser.blocks
    ]


def _sibling_spans(
    parents: list[int], sections: set[int], text_containers: set[int]
) -> list[tuple]:
    """Return each container's effective parent and the last descendant of that parent.

    Plain wrappers are skipped as parents, as are sections, which are part of a larger element.
    """
    last_descendants = list(range(len(parents)))
    subtree_counts = [int(node in text_containers) for node in last_descendants]
    for node in range(len(parents) - 1, ROOT_CONTAINER, -1):
        subtree_counts[parents[node]] += subtree_counts[node]
        last_descendants[parents[node]] = max(
            last_descendants[parents[node]], last_descendants[node]
        )
    spans = [(ROOT_CONTAINER, last_descendants[ROOT_CONTAINER])]
    for node, parent in enumerate(parents[1:], 1):
        skip_parent = (
            parent in sections or subtree_counts[parent] == subtree_counts[node]
        )
        spans.append(
            spans[parent] if skip_parent else (parent, last_descendants[parent])
        )
    return spans


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self.parents = [ROOT_CONTAINER]
        self.sections: set[int] = set()
        self._stack = [_Element("", UNMARKED, ROOT_CONTAINER, "")]
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._owner = self._stack[0]
        self._linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and self._stack[-1].role != HIDDEN:
            self.end_block()
            enclosing_tag = self._stack[-1].block_tag
            if enclosing_tag == "p" or (
                enclosing_tag == tag and tag in _IMPLICITLY_CLOSED_TAGS
            ):
                self.handle_endtag(enclosing_tag)
        if tag in _VOID_TAGS:
            return
        _, parent_role, container, block_tag = self._stack[-1]
        if tag in _CONTAINER_TAGS:
            self.parents.append(container)
            container = len(self.parents) - 1
            if tag == "section":
                self.sections.add(container)
        role = _infer_role(tag, dict(attrs), parent_role)
        self._stack.append(
            _Element(tag, role, container, tag if tag in _BLOCK_TAGS else block_tag)
        )
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS and self._stack[-1].role != HIDDEN:
            self.end_block()
        target_depth = self._open[tag] - 1
        while self._open[tag] > target_depth >= 0:
            self._open[self._stack.pop().tag] -= 1

    def handle_data(self, data: str) -> None:
        element = self._stack[-1]
        if element.role == HIDDEN:
            return
        if element.role != self._owner.role:
            self.end_block()
        self._owner = element
        self._parts.append(data)
        self._linked += len(data.strip()) if self._open["a"] else 0

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            _, role, container, block_tag = self._owner
            kind = HEADLINE if block_tag == "h1" else PROSE
            kind = LINKS if 2 * self._linked > len(text) else kind
            self.blocks.append(
                Block(text, role, container, kind, self._open["section"] > 0)
            )
        self._parts, self._linked = [], 0


def _infer_role(tag: str, attributes: dict[str, str | None], parent_role: int) -> int:
    style = (attributes.get("style") or "").replace(" ", "")
    if (
        parent_role == HIDDEN
        or tag in _HIDDEN_TAGS
        or "hidden" in attributes
        or "display:none" in style
    ):
        return HIDDEN
    if tag in ("html", "body"):
        return parent_role
    if tag == "main" or attributes.get("role") == "main":
        return ARTICLE if parent_role == ARTICLE else MAIN
    markers = {tag} & _BOILERPLATE_TAGS
    if names := " ".join(filter(None, map(attributes.get, ("class", "id", "role")))):
        markers |= (
            set(re.findall("[a-z]+", _MODIFIER_CLASS_PATTERN.sub("", names.lower())))
            & _BOILERPLATE_KEYWORDS
        )
    if parent_role == ARTICLE:
        markers.discard("header")
    if markers:
        return FURNITURE
    return max(parent_role, ARTICLE if tag == "article" else UNMARKED)
