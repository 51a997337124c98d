"""Parse a page into an outline of block elements and text runs, each mapped to a node of the site style tree."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# Outline entry kinds, derived from the markup. PLAIN is a paragraph, heading or list item without a class or id.
TEXT, PLAIN, HEADLINE, BLOCK, ARTICLE, MAIN, BOILERPLATE = range(7)

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset("html head body".split())
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_PROSE_TAGS = frozenset(
    "blockquote caption dd dt figcaption h2 h3 h4 h5 h6 li p pre".split()
)
# Layout elements. Without a class or id, they are distinguished only by sibling order.
_LAYOUT_TAGS = frozenset("div table td th tr".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_GROUPING_TAGS = frozenset(
    """address article center details dl fieldset figure hgroup legend main ol section summary tbody tfoot thead
    ul""".split()
)
_BLOCK_TAGS = _PROSE_TAGS | _LAYOUT_TAGS | _BOILERPLATE_TAGS | _GROUPING_TAGS | {"h1"}
# ARIA roles and class or id keywords that indicate boilerplate around an article.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog discussion foot footer header masthead menu modal nav navbar navigation
    newsletter notice pagination popup promo related replies reply search share side sidebar social sponsor sponsored
    subscribe topbar widget""".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(("tbody", "tfoot"), {"td", "th", "tr", "tbody", "thead"}),
}
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SERIAL_NUMBER = re.compile(r"(?<=[-_])\d+\b|\d{3,}")


class OutlineEntry(NamedTuple):
    """An element or text run. An outline lists its entries in document order, starting at the root."""

    parent: int
    node: int
    """Hash of the host and the path of tags and names, shared by corresponding elements across a site's pages."""
    kind: int
    text: str = ""
    link_chars: int = 0


def outline(html: str, host: str) -> list[OutlineEntry]:
    """Parse HTML into an outline. As in browsers, missing end tags are implied and unmatched ones are ignored."""
    parser = _OutlineParser(host)
    parser.feed(html)
    parser.close()
    parser.end_text()
    return parser.entries


class _OpenElement(NamedTuple):
    tag: str
    entry: int
    """Index of the entry that owns this element's text: its own, or the enclosing block's for an inline element."""
    block_depth: int
    in_link: bool = False
    unseen: bool = False


class _OutlineParser(HTMLParser):
    def __init__(self, host: str):
        super().__init__(convert_charrefs=True)
        self.entries = [OutlineEntry(-1, _child_node_id(0, host), BLOCK)]
        self._open = [_OpenElement("", 0, 0)]
        self._open_tags = Counter()
        self._siblings = Counter()
        self._pieces, self._link_chars = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("br", "hr"):
            self.handle_data(" ")
        if tag in _VOID_TAGS or tag in _DOCUMENT_TAGS:
            return
        while tag in _BLOCK_TAGS and self._block().tag in (
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
        ):
            self._close(self._block().block_depth)
        attributes, parent = dict(attrs), self._open[-1]
        name = " ".join(filter(None, map(attributes.get, ("id", "class", "role"))))
        is_hidden = (
            "hidden" in attributes
            or _HIDDEN_STYLE.search(attributes.get("style") or "") is not None
        )
        kind = _classify_element(tag, name)
        entry = parent.entry
        block_depth = parent.block_depth
        if tag in _BLOCK_TAGS or (
            kind == BOILERPLATE and self._block().tag not in _PROSE_TAGS
        ):
            entry = self._add_element(tag, name, kind)
            block_depth = len(self._open)
        in_link = parent.in_link or (tag == "a" and "href" in attributes)
        self._open.append(
            _OpenElement(
                tag,
                entry,
                block_depth,
                in_link,
                parent.unseen or is_hidden or tag in _NON_CONTENT_TAGS,
            )
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            min_depth = (
                1
                if tag in _BLOCK_TAGS or tag in _NON_CONTENT_TAGS
                else self._open[-1].block_depth
            )
            for depth in range(len(self._open) - 1, min_depth - 1, -1):
                if self._open[depth].tag == tag:
                    return self._close(depth)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) * self._open[-1].in_link

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![...>`` as a comment, as browsers do. The inherited method raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def end_text(self) -> None:
        """Flush the buffered text run to the outline."""
        if text := " ".join("".join(self._pieces).split()):
            parent = self._open[-1].entry
            self.entries.append(
                OutlineEntry(
                    parent,
                    self.entries[parent].node,
                    TEXT,
                    text,
                    min(self._link_chars, len(text)),
                )
            )
        self._pieces, self._link_chars = [], 0

    def _block(self) -> _OpenElement:
        return self._open[self._open[-1].block_depth]

    def _add_element(self, tag: str, name: str, kind: int) -> int:
        self.end_text()
        parent = self._open[-1].entry
        if not name and tag in _LAYOUT_TAGS:
            self._siblings[parent, tag] += 1
            name = str(self._siblings[parent, tag])
        node = _child_node_id(
            self.entries[parent].node, f"{tag} {_SERIAL_NUMBER.sub('', name)}"
        )
        self.entries.append(OutlineEntry(parent, node, kind))
        return len(self.entries) - 1

    def _close(self, depth: int) -> None:
        if depth <= self._open[-1].block_depth:
            self.end_text()
        while len(self._open) > depth:
            self._open_tags[self._open.pop().tag] -= 1


def _child_node_id(parent_id: int, path_segment: str) -> int:
    return xxh3_64_intdigest(path_segment.encode(), parent_id) >> 1


def _classify_element(tag: str, name: str) -> int:
    words = {word.lower() for word in _NAME_WORD.findall(name)}
    if tag in ("h1", "main"):
        return HEADLINE if tag == "h1" else MAIN
    if tag in _BOILERPLATE_TAGS or words & _BOILERPLATE_WORDS:
        return BOILERPLATE
    if tag == "article":
        return ARTICLE
    return PLAIN if tag in _PROSE_TAGS and not name else BLOCK
