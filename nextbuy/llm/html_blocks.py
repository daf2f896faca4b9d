"""Parse a web page into a tree of containers and their text blocks, skipping boilerplate."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that contain text directly, and elements that contain other blocks.
PARAGRAPH_TAGS = HEADING_TAGS | set(
    "address caption dd dt figcaption li p pre summary".split()
)
BLOCK_TAGS = PARAGRAPH_TAGS | set(
    """article aside blockquote center details dialog div dl fieldset figure footer form header
    hgroup main menu nav ol section table tbody td tfoot th thead tr ul""".split()
)
# Void elements, and the subset that causes a line break.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
BREAK_TAGS = frozenset(["br", "hr"])
# Start tags that implicitly close an open element of the same kind within the nearest container.
IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "a": {"a"},
}
IMPLICITLY_CLOSED_TAGS |= {"td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr"}}
CONTAINER_TAGS = frozenset("dl menu ol table ul".split())

# Tags, ARIA roles and class or id keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer iframe label menu nav noscript object script select
    style svg template textarea title video""".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment
    comments consent cookie cookies copyright disclaimer discussion foot footer gdpr header login
    masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo
    recommended related replies reply share side sidebar signup social sponsor sponsored subscribe
    toolbar topbar widget""".split()
)
# Keywords that indicate the article, and prefixes of state classes such as "has-sidebar".
ARTICLE_WORDS = frozenset("article content entry main post story".split())
STATE_WORDS = frozenset("category has no tag with without".split())

_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NUMERIC_REFERENCE = re.compile("&#0*([0-9]{1,8})[0-9]*")
_SIBLING_SEARCH_DEPTH = 64


class Node(NamedTuple):
    """A block-level element. Nodes are indexed in document order; index 0 is the root."""

    tag: str
    parent: int
    marks_article: bool


class Block(NamedTuple):
    """A run of text directly inside a node, with its count of link characters."""

    node: int
    text: str
    link_chars: int
    suspicion: int  # Number of enclosing elements that are likely, but not certainly, boilerplate.


class _OpenElement(NamedTuple):
    tag: str
    node: int
    hidden: bool
    suspicion: int
    in_link: bool
    heads_article: bool


def parse_blocks(html: str) -> tuple[list[Node], list[Block]]:
    """Parse a page into nodes and blocks, tolerating unclosed and unmatched tags at any depth."""
    parser = _BlockParser()
    # HTMLParser raises on unknown marked sections, which browsers treat as comments, and on
    # numeric character references with thousands of digits.
    parser.feed(_NUMERIC_REFERENCE.sub(r"&#\1", html.replace("<![", "<! [")))
    parser.close()
    parser.end_block()
    return parser.nodes, parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("body", 0, False)]
        self.blocks: list[Block] = []
        self._open = [_OpenElement("", 0, False, 0, False, False)]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BREAK_TAGS and not self._open[-1].hidden:
            self.end_block()
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            return
        self._close_implied(tag)
        parent = self._open[-1]
        hidden, likely_boilerplate, marks_article = _classify_element(tag, dict(attrs))
        node = parent.node
        boilerplate_depth = parent.suspicion
        if tag in BLOCK_TAGS and not parent.hidden:
            self.end_block()
            # A heading in an article's own header is the title, so it does not count as boilerplate.
            is_title = tag in HEADING_TAGS and parent.heads_article
            node = len(self.nodes)
            boilerplate_depth = boilerplate_depth + likely_boilerplate - is_title
            self.nodes.append(Node(tag, parent.node, marks_article))
        elif likely_boilerplate and not (
            self._open_tags["pre"] or self._open_tags["code"]
        ):
            hidden = True
        in_link = parent.in_link or (
            tag == "a" and any(name == "href" for name, _ in attrs)
        )
        is_article_header = tag == "header" and self._open_tags["article"] > 0
        self._open.append(
            _OpenElement(
                tag,
                node,
                parent.hidden or hidden,
                boilerplate_depth,
                in_link,
                is_article_header,
            )
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        open_count = self._open_tags[tag]
        while open_count and self._open_tags[tag] == open_count:
            if self._open[-1].node != self._open[-2].node:
                self.end_block()
            self._open_tags[self._open.pop().tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self._open[-1].hidden:
            self._parts.append(data)
            if self._open[-1].in_link:
                self._link_chars += len(" ".join(data.split()))

    def end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                current = self._open[-1]
                self.blocks.append(
                    Block(current.node, text, self._link_chars, current.suspicion)
                )
            self._parts, self._link_chars = [], 0

    def _close_implied(self, tag: str) -> None:
        if tag in BLOCK_TAGS and (
            self._open[-1].tag == "p" or not self._open[-1].hidden
        ):
            self.handle_endtag("p")
        if tag in IMPLICITLY_CLOSED_TAGS:
            for element in reversed(self._open[-_SIBLING_SEARCH_DEPTH:]):
                if element.tag in IMPLICITLY_CLOSED_TAGS[tag]:
                    self.handle_endtag(element.tag)
                if (
                    element.tag in IMPLICITLY_CLOSED_TAGS[tag]
                    or element.tag in CONTAINER_TAGS
                ):
                    break


def _classify_element(
    tag: str, attrs: dict[str, str | None]
) -> tuple[bool, bool, bool]:
    """Return whether an element is definite boilerplate, likely boilerplate, and likely the article."""
    hidden = tag in BOILERPLATE_TAGS
    likely_boilerplate = tag in ("form", "header")
    marks_article = tag in ("article", "main")
    if attrs:
        hidden |= "hidden" in attrs or attrs.get("aria-hidden") == "true"
        hidden |= attrs.get("role") in BOILERPLATE_ROLES
        hidden |= bool(_HIDDEN_STYLE_PATTERN.search(attrs.get("style") or ""))
        for name in f"{attrs.get('class') or ''} {attrs.get('id') or ''}".split():
            words = [word.lower() for word in _NAME_WORD.findall(name)]
            if words and words[0] not in STATE_WORDS:
                likely_boilerplate |= not BOILERPLATE_WORDS.isdisjoint(words)
                marks_article |= not ARTICLE_WORDS.isdisjoint(words)
    return hidden, likely_boilerplate, marks_article and not likely_boilerplate
