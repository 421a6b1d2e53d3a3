"""Parse an HTML page into its *layout* (the tree of block elements) and the text blocks attached to that tree.

Inline markup is stripped. Sibling paragraphs, list items and other prose elements with the same label are merged
into one node, so pages that differ only in the length of their article or menu have the same layout.
"""

from __future__ import annotations

import re
from html import unescape

# HTML elements grouped by role.
PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre figure figcaption caption tr".split()
)
CONTAINER_TAGS = frozenset(
    "div section article main nav aside header footer form fieldset table td th address details summary dialog menu "
    "center hgroup button select".split()
)
SEPARATOR_TAGS = frozenset({"br", "hr"})
UNRENDERED_TAGS_PATTERN = "script|style|title|noscript|template|textarea|iframe|svg"
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
IMPLICIT_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLICIT_END_TAGS["tr"] = {"tr", "td", "th"}
# Elements nested deeper than this still separate blocks, but share the node of their ancestor.
MAX_DEPTH = 100

_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP_PATTERN = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|({UNRENDERED_TAGS_PATTERN})(?=[\s/>]){_ATTRIBUTE_LIST_PATTERN}(?:(?<=/)>|>.*?(?:</\1\s*>|\Z)|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTE_LIST_PATTERN})>?|[!?/][^>]*+>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NUMBER_PATTERN = re.compile(r"\d+")
_HREF_PATTERN = re.compile(r"\bhref\b", re.IGNORECASE)


class ParsedPage:
    """The layout tree and text blocks of an HTML page.

    ``labels`` and ``parents`` describe the nodes, with parents before children; node 0 is the page root.
    ``blocks`` lists each ``text`` in document order, with its ``node`` and its count of link characters.
    """

    def __init__(self, html: str) -> None:
        self.labels = ["body"]
        self.parents = [-1]
        self.blocks = []
        self._open_tags, self._open_nodes = ["body"], [0]
        self._pieces = []
        self._link_chars = 0
        self._in_link = False
        offset = 0
        for match in _MARKUP_PATTERN.finditer(html):
            self._add_text(html[offset : match.start()])
            offset = match.end()
            if match[3]:
                self._take_tag(match[3].lower(), match[4], is_end=bool(match[2]))
        self._add_text(html[offset:])
        self._end_block()
        self._fold_repeats()

    def _add_text(self, raw_text: str) -> None:
        if raw_text:
            self._pieces.append(_unescape_html(raw_text))
            self._link_chars += self._in_link * len(self._pieces[-1])

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self.blocks.append(
                {
                    "node": self._open_nodes[-1],
                    "text": text,
                    "link_chars": self._link_chars,
                }
            )
        self._pieces, self._link_chars = [], 0

    def _take_tag(self, tag: str, attributes: str, is_end: bool) -> None:
        if tag == "a":
            self._in_link = not is_end and bool(_HREF_PATTERN.search(attributes))
        elif tag in SEPARATOR_TAGS:
            self._pieces.append(" ")
        elif tag in PROSE_TAGS or tag in CONTAINER_TAGS:
            self._end_block()
            if not is_end:
                self._start(tag, attributes)
            elif tag in self._open_tags:
                while self._end() != tag:
                    pass

    def _start(self, tag: str, attributes: str) -> None:
        while self._open_tags[-1] == "p" or self._open_tags[
            -1
        ] in IMPLICIT_END_TAGS.get(tag, ()):
            self._end()
        if len(self._open_tags) <= MAX_DEPTH:
            self.labels.append(_label(tag, attributes))
            self.parents.append(self._open_nodes[-1])
            self._open_tags.append(tag)
            self._open_nodes.append(len(self.labels) - 1)

    def _end(self) -> str:
        self._open_nodes.pop()
        return self._open_tags.pop()

    def _fold_repeats(self) -> None:
        labels = self.labels[:1]
        parents = self.parents[:1]
        element_to_node = [0]
        key_to_node = {}
        for element in range(1, len(self.labels)):
            label = self.labels[element]
            parent = element_to_node[self.parents[element]]
            key = (parent, label) if get_tag(label) in PROSE_TAGS else element
            if key not in key_to_node:
                key_to_node[key] = len(labels)
                labels.append(label)
                parents.append(parent)
            element_to_node.append(key_to_node[key])
        self.labels, self.parents = labels, parents
        for block in self.blocks:
            block["node"] = element_to_node[block["node"]]


def get_tag(label: str) -> str:
    return label.partition(" ")[0]


def build_child_lists(parents: list[int]) -> list[list[int]]:
    children = [[] for _ in parents]
    for node in range(1, len(parents)):
        children[parents[node]].append(node)
    return children


def _label(tag: str, attributes: str) -> str:
    """Build a node label from the tag, classes, id and role, stripping digits since they tend to vary between pages."""
    names = set()
    for name, *values in _ATTRIBUTE_PATTERN.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name in ("class", "id", "role"):
            names.update(_NUMBER_PATTERN.sub("", value).split())
        elif name == "hidden" or (
            name == "style" and "display:none" in value.replace(" ", "")
        ):
            names.add("hidden")
    return " ".join([tag, *sorted(names)])


def _unescape_html(raw_text: str) -> str:
    try:
        return unescape(raw_text)
    except ValueError:
        # Raised for a numeric character reference with thousands of digits, which is not a valid code point.
        return unescape(re.sub(r"&#\d{100,};?", "\N{REPLACEMENT CHARACTER}", raw_text))
