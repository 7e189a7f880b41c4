"""Split possibly malformed HTML into text blocks with their tag paths."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# HTML elements grouped by layout behavior. All other elements are treated as inline.
CONTAINER_TAGS = frozenset(
    "article aside body center details dialog div fieldset footer form header html main menu nav "
    "td".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = (CONTAINER_TAGS | HEADING_TAGS).union(
    "address blockquote caption dd dl dt figcaption figure hgroup hr li ol p pre section summary "
    "table tbody tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)

# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "li": ("li",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# CSS classes that identify inline ads.
ADVERT_CLASSES = frozenset("ad ads advert advertisement sponsored".split())

_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class TagPathNode(NamedTuple):
    """The last element of a tag path: its parent path index, tag, and class, id and role names."""

    parent: int
    tag: str
    names: tuple[str, ...]


class TextBlock(NamedTuple):
    """Text between block boundaries, with its tag path index and link character count."""

    path: int
    text: str
    link_chars: int


def split_blocks(html: str) -> tuple[list[TagPathNode], list[TextBlock]]:
    """Return the page's distinct tag paths (parents first) and visible blocks in document order."""
    parser = _BlockParser()
    # Browsers treat a marked section as a comment, but HTMLParser may reject it.
    parser.feed(html.replace("<![", "<! ["))
    parser.close()
    parser.end_block()
    return list(parser.paths), parser.blocks


class _OpenElement(NamedTuple):
    tag: str
    block_tag: str
    path: int
    is_hidden: bool


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.paths = {TagPathNode(0, "", ()): 0}
        self.blocks: list[TextBlock] = []
        self._stack = [_OpenElement("", "", 0, False)]
        self._n_open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            while self._stack[-1].block_tag in ("p", *IMPLIED_END_TAGS.get(tag, ())):
                self.handle_endtag(self._stack[-1].block_tag)
            self.end_block()
        if tag == "br":
            self.handle_data(" ")
        if tag not in VOID_TAGS:
            self._push(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        while self._n_open[tag]:
            if self._stack[-1].tag in BLOCK_TAGS:
                self.end_block()
            closed_tag = self._stack.pop().tag
            self._n_open[closed_tag] -= 1
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].is_hidden:
            self._pieces.append(data)
            if self._n_open["a"]:
                self._link_chars += len(" ".join(data.split()))

    def end_block(self) -> None:
        """Flush the buffered text, emitting a block if it is not blank."""
        text = " ".join("".join(self._pieces).split())
        if text:
            self.blocks.append(TextBlock(self._stack[-1].path, text, self._link_chars))
        self._pieces, self._link_chars = [], 0

    def _push(self, tag: str, attributes: dict[str, str]) -> None:
        _, block_tag, path, is_hidden = self._stack[-1]
        if tag in HEADING_TAGS and re.search("[-_]", attributes.get("id", "")):
            # Ids like "related-work" are slugs of the heading text and do not identify a region.
            del attributes["id"]
        if tag in BLOCK_TAGS:
            names = " ".join(
                attributes.get(name, "") for name in ("class", "id", "role")
            )
            names = re.sub(r"\d+|(?<=[a-z])(?=[A-Z])", "-", names).lower()
            node = TagPathNode(path, tag, tuple(names.split()))
            block_tag = tag
            path = self.paths.setdefault(node, len(self.paths))
        elif not ADVERT_CLASSES.isdisjoint(attributes.get("class", "").lower().split()):
            is_hidden = True
        if tag in SKIPPED_TAGS:
            block_tag, is_hidden = tag, True
        if "hidden" in attributes or _INVISIBLE_STYLE.search(
            attributes.get("style", "")
        ):
            is_hidden = True
        self._stack.append(_OpenElement(tag, block_tag, path, is_hidden))
        self._n_open[tag] += 1
