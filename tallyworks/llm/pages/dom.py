"""Parse HTML pages into trees of blocks. Like a browser, the parser accepts any input.

Nodes are block-level elements, with the runs of inline text between them as leaves. They are
indexed in document order, so a node's subtree is the index range from the node to its ``end``.
"""

import html
import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tallyworks.llm.pages import vocabulary
from tallyworks.llm.pages.vocabulary import FLAG_BITS, BLOCK_BITS

# In training pages, this attribute labels the elements whose direct text is main text.
LABEL_ATTRIBUTE = "data-main"

_MARKUP_RE = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*) ((?: [^>=]+ | =\s*(?:"[^"]*"|'[^']*')? )*) (?:>|\Z)
           | !-- (?: -?> | .*? (?:-->|\Z) )
           | [!?/] [^>]* (?:>|\Z) )""",
    re.VERBOSE | re.DOTALL,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_END_TAG_REGEXES = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.I) for tag in vocabulary.OPAQUE_TAGS
}
_NUMERIC_CHARREF_RE = re.compile(r"&#0*(\d{1,8})\d*")
# Maps a start tag to the open elements it implicitly closes. Any block also closes an open <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}


@dataclass(frozen=True)
class DomForest:
    """The DOM nodes of multiple pages, with one array per property. A root is its own parent."""

    parent: np.ndarray
    end: np.ndarray
    flags: np.ndarray
    link_chars: np.ndarray
    marked: np.ndarray
    texts: list[str]

    @property
    def roots(self) -> np.ndarray:
        """The index of each page's root node."""
        return np.flatnonzero(self.parent == np.arange(len(self.parent)))

    def has(self, *flags: str) -> np.ndarray:
        """Return a boolean mask of the nodes that have any of the given flags."""
        return self.flags & sum(FLAG_BITS[name] for name in flags) > 0

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        prefix_sums = np.concatenate([[0], np.cumsum(values)])
        return prefix_sums[self.end] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.end, values, len(values) + 1)[:-1])


def parse_pages(pages: Iterable[str]) -> DomForest:
    """Parse pages into one forest, skipping hidden elements, scripts and similar content."""
    parser = _PageParser()
    for page in pages:
        parser.read(page)
    return DomForest(*np.array(parser.nodes, np.int64).T, parser.texts)


class _OpenElement(NamedTuple):
    """An unclosed element. ``node`` is its own index if it is a block, or its enclosing block's."""

    tag: str
    node: int
    is_block: bool
    linked: bool = False
    hidden: bool = False
    inline_hints: int = 0


class _PageParser:
    def __init__(self) -> None:
        self.nodes: list[list[int]] = []
        self.texts: list[str] = []
        self._stack: list[_OpenElement] = []
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._blocks: list[int] = []
        self._run: list[tuple[str, _OpenElement]] = []

    def read(self, page: str) -> None:
        self._push(_OpenElement("", self._add(len(self.nodes), FLAG_BITS["box"]), True))
        pos = 0
        while markup := _MARKUP_RE.search(page, pos):
            self._text(page[pos : markup.start()])
            pos, (closing, tag, attributes) = markup.end(), markup.groups()
            if not tag or (tag := tag.lower()) in vocabulary.DOCUMENT_TAGS:
                continue
            if closing:
                self._end_tag(tag)
            elif tag not in _END_TAG_REGEXES:
                self._start_tag(tag, attributes)
            elif not attributes.endswith("/"):
                pos = _END_TAG_REGEXES[tag].search(page, pos).start()
        self._text(page[pos:])
        self._close(0)

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self._text(" ")
        block_flags = BLOCK_BITS.get(tag, FLAG_BITS["box"] if "-" in tag else 0)
        hints, hidden, marked = (
            _parse_attributes(attributes) if attributes else (0, False, False)
        )
        if block_flags:
            self._end_run()
            while self._stack[self._blocks[-1]].tag in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._close(self._blocks[-1])
        if tag in vocabulary.VOID_TAGS:
            return
        parent = self._stack[-1]
        in_link = parent.linked or (tag == "a" and "href" in attributes.lower())
        hidden = hidden or parent.hidden or tag in vocabulary.CONTROL_TAGS
        if block_flags:
            node = self._add(parent.node, block_flags | hints, marked=marked)
            self._push(_OpenElement(tag, node, True, in_link, hidden))
        else:
            self._push(
                _OpenElement(
                    tag,
                    parent.node,
                    False,
                    in_link,
                    hidden,
                    parent.inline_hints | hints,
                )
            )

    def _end_tag(self, tag: str) -> None:
        """Close the matching open element, if any. An inline end tag never closes a block."""
        depths = self._depths[tag]
        if depths and (
            self._stack[depths[-1]].is_block or depths[-1] > self._blocks[-1]
        ):
            self._close(depths[-1])

    def _push(self, element: _OpenElement) -> None:
        self._depths[element.tag].append(len(self._stack))
        if element.is_block:
            self._blocks.append(len(self._stack))
        self._stack.append(element)

    def _close(self, depth: int) -> None:
        while len(self._stack) > depth:
            element = self._stack.pop()
            self._depths[element.tag].pop()
            if element.is_block:
                self._end_run()
                self._blocks.pop()
                self.nodes[element.node][1] = len(self.nodes)

    def _text(self, raw: str) -> None:
        if raw and not self._stack[-1].hidden:
            text = (
                html.unescape(_NUMERIC_CHARREF_RE.sub(r"&#\1", raw))
                if "&" in raw
                else raw
            )
            self._run.append((text, self._stack[-1]))

    def _end_run(self) -> None:
        run, self._run = self._run, []
        non_blank = [(text, element) for text, element in run if text.strip()]
        if not non_blank:
            return
        hints, link_chars = -1, 0
        for text, element in non_blank:
            hints &= element.inline_hints
            link_chars += len(text) * element.linked
        # bytes.split() only splits on ASCII whitespace, which preserves non-breaking spaces.
        text = b" ".join("".join(text for text, _ in run).encode().split()).decode()
        marked = self.nodes[element.node][-1]
        self._add(
            element.node,
            FLAG_BITS["text"] | hints,
            text,
            min(link_chars, len(text)),
            marked,
        )

    def _add(
        self,
        parent: int,
        flags: int,
        text: str = "",
        link_chars: int = 0,
        marked: int = 0,
    ) -> int:
        self.nodes.append([parent, len(self.nodes) + 1, flags, link_chars, marked])
        self.texts.append(text)
        return len(self.nodes) - 1


def _parse_attributes(text: str) -> tuple[int, bool, bool]:
    """Return an element's hint bits, whether it is hidden and whether it has the training label."""
    attributes = {name.lower(): value for name, value in _ATTRIBUTE_RE.findall(text)}
    hint_text = " ".join(
        attributes[name]
        for name in ("class", "id", "role", "itemprop")
        if name in attributes
    )
    hidden = "hidden" in attributes or bool(
        _HIDDEN_STYLE_RE.search(attributes.get("style", ""))
    )
    return vocabulary.hint_bits(hint_text), hidden, LABEL_ATTRIBUTE in attributes
