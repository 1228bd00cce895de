"""Lenient HTML parser that builds a tree of block elements with text blocks as leaves."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Elements that delimit a text block. All others are treated as inline.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul".split()
)
# Elements whose content is not rendered as page text.
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
# Void elements, and elements whose tags do not affect the tree.
_IGNORED_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes describe an element's layout or topic rather than its role.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
# Very long numeric references can exceed Python's int parsing limit. Browsers render them as U+FFFD.
_OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False, repr=False, slots=True)
class Node:
    """An element, or a text block if ``text`` is set. Counts exclude descendants until aggregated."""

    tag: str
    parent: "Node | None"
    names: frozenset[str] = frozenset()
    text: str = ""
    children: list["Node"] = field(default_factory=list)
    n_chars: int = 0
    n_link_chars: int = 0
    n_tags: int = 0
    n_links: int = 0


def parse_page(html: str) -> list[Node]:
    """Return all nodes in document order, starting with the body. An element's ``names`` are the tokens
    of its id, classes and role. Character references are decoded and whitespace is collapsed.
    """
    parser = _PageParser()
    parser.feed(
        _OVERSIZED_CHAR_REF_PATTERN.sub("\ufffd", html)
        .removeprefix("\ufeff")
        .replace("<![", "<!")
    )
    parser.close()
    parser.end_block()
    return parser.nodes


class _PageParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.nodes = [Node("body", None)]
        # Stack of open elements: (tag, own or nearest enclosing block node, whether it is hidden).
        self._open = [("body", self.nodes[0], False)]
        self._n_open = Counter()
        self._parts: list[str] = []
        self._n_link_chars = self._n_links = 0

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.handle_data(" ")
        elif tag == "hr":
            self.end_block()
        elif tag not in _IGNORED_TAGS:
            self._begin(tag, dict(attrs))

    def handle_endtag(self, tag):
        if tag in _BLOCK_TAGS:
            self.end_block()
        closed_tag = None
        while closed_tag != tag and self._n_open[tag]:
            if self._open[-1][0] in _BLOCK_TAGS:
                if (
                    tag not in _BLOCK_TAGS
                    and tag not in _NON_CONTENT_TAGS
                    and tag != "a"
                ):
                    return
                self.end_block()
            closed_tag, _, _ = self._open.pop()
            self._n_open[closed_tag] -= 1

    def handle_data(self, data):
        if not self._open[-1][2]:
            self._parts.append(data)
            if self._n_open["a"]:
                self._n_link_chars += len(" ".join(data.split()))

    def end_block(self) -> None:
        """Flush the text buffered since the previous block into a leaf node."""
        if self._parts and (text := " ".join("".join(self._parts).split())):
            leaf = self._add("#text")
            leaf.text, leaf.n_chars, leaf.n_link_chars = (
                text,
                len(text),
                self._n_link_chars,
            )
            leaf.n_tags = leaf.n_links = self._n_links
        self._parts, self._n_link_chars, self._n_links = [], 0, 0

    def _begin(self, tag: str, attributes: dict) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            while (
                parent_tag := self._open[-1][1].tag
            ) == "p" or parent_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(parent_tag)
        elif tag == "a":
            self.handle_endtag("a")
            self._n_links += 1
        _, node, parent_hidden = self._open[-1]
        if tag in _BLOCK_TAGS:
            node = self._add(
                role if (role := attributes.get("role")) in ("main", "article") else tag
            )
            if attributes:
                names = " ".join(
                    attributes.get(name) or "" for name in ("id", "class", "role")
                )
                node.names = frozenset(
                    map(
                        str.lower,
                        _NAME_TOKEN_PATTERN.findall(
                            _MODIFIER_CLASS_PATTERN.sub("", names)
                        ),
                    )
                )
        hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
        self._open.append(
            (tag, node, parent_hidden or hidden or tag in _NON_CONTENT_TAGS)
        )
        self._n_open[tag] += 1

    def _add(self, tag: str) -> Node:
        node = Node(tag, self._open[-1][1])
        node.parent.children.append(node)
        self.nodes.append(node)
        return node
