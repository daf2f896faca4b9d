"""Extract the main text of web pages by scoring the tree of containers.

Each paragraph is scored on its length and comma count, and the score propagates to its nearest
ancestors with decreasing weight. Link density reduces the scores of both paragraphs and containers.
The top-scoring container is kept, along with any siblings that appear to continue its content.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from nextbuy.llm.expressions import text_or_empty
from nextbuy.llm.html_blocks import (
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    Block,
    Node,
    parse_blocks,
)

ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6)
CHARS_PER_POINT = 100
MAX_LENGTH_POINTS = 3
FULL_PARAGRAPH_CHARS = 25
ARTICLE_BONUS = 25
SIBLING_SCORE_RATIO = 0.2
MAX_PROSE_LINK_DENSITY = 0.25
MENU_LINK_DENSITY = 0.8

# Elements that structure an article's text but are never the article container themselves.
_INNER_TAGS = PARAGRAPH_TAGS | set(
    "blockquote dl figure hgroup ol tbody tfoot thead tr ul".split()
)
_MENU_CONTAINER_TAGS = frozenset("div ol section ul".split())
_COMMA = re.compile("[,،、，]")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace the `html` column with its main `text`, overwriting any existing `text` column.

    Blocks are joined with newlines in document order, with character references decoded and
    whitespace collapsed to single spaces. A null or empty page, or one without an article, yields
    an empty string. Each row is parsed independently and in full, so duplicate rows are preserved.
    """

    @arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                [extract_page_text(page.as_py()) for page in batch], pa.string()
            )

    return pages.withColumn("text", extract(text_or_empty("html"))).drop("html")


def extract_page_text(html: str) -> str:
    """Extract the main text of a single page."""
    nodes, blocks = parse_blocks(html)
    blocks = _filter_boilerplate(nodes, blocks)
    scores, link_density = _score_nodes(nodes, blocks)
    best = max(range(len(nodes)), key=scores.__getitem__)
    if not scores[best]:
        return ""

    block_counts = _sum_by_subtree(nodes, blocks, [1] * len(blocks))
    in_article = _within(
        nodes, _select_article_nodes(nodes, block_counts, best, scores, link_density)
    )
    is_menu = [
        in_article[node.parent]
        and node.tag in _MENU_CONTAINER_TAGS
        and count > 1
        and density >= MENU_LINK_DENSITY
        for node, count, density in zip(nodes, block_counts, link_density, strict=True)
    ]
    in_menu = _within(nodes, is_menu)
    return "\n".join(
        block.text
        for block in blocks
        if in_article[block.node] and not in_menu[block.node]
    )


def _select_article_nodes(
    nodes: list[Node],
    block_counts: list[int],
    best: int,
    scores: list[float],
    link_density: list[float],
) -> list[bool]:
    """Flag the top-scoring container, or its enclosing `article`, and the siblings that continue it."""
    article_index = best
    while article_index and nodes[article_index].tag != "article":
        article_index = nodes[article_index].parent
    best, min_sibling_score = article_index or best, SIBLING_SCORE_RATIO * scores[best]

    # Ascend through wrappers with no text of their own so they do not hide the container's siblings.
    is_main = nodes[best].tag == "main"
    while best and block_counts[nodes[best].parent] == block_counts[best]:
        best = nodes[best].parent
        is_main |= nodes[best].tag == "main"

    # Use each subtree's maximum score: a continuation may be nested as deeply in its own `article`
    # as the top-scoring container is.
    content_scores = [
        score - ARTICLE_BONUS * node.marks_article * (1 - density) if score else 0.0
        for node, score, density in zip(nodes, scores, link_density, strict=True)
    ]
    has_article_marker = [node.marks_article for node in nodes]
    for index in range(len(nodes) - 1, 0, -1):
        parent = nodes[index].parent
        content_scores[parent] = max(content_scores[parent], content_scores[index])
        has_article_marker[parent] |= (
            has_article_marker[index] and block_counts[index] == block_counts[parent]
        )

    def is_continuation(index: int, node: Node) -> bool:
        if is_main or not index or node.parent != nodes[best].parent:
            return False
        if node.tag in _INNER_TAGS or node.tag == "table":
            return (
                node.tag in HEADING_TAGS
                or link_density[index] <= MAX_PROSE_LINK_DENSITY
            )
        if article_index and has_article_marker[index]:
            # Teasers are also marked up as articles, so the marker alone is not sufficient.
            is_prose = link_density[index] <= MAX_PROSE_LINK_DENSITY
            return (
                is_prose
                and content_scores[index]
                >= SIBLING_SCORE_RATIO * content_scores[article_index]
            )
        return scores[index] >= min_sibling_score

    return [
        index == best or is_continuation(index, node)
        for index, node in enumerate(nodes)
    ]


def _filter_boilerplate(nodes: list[Node], blocks: list[Block]) -> list[Block]:
    """Drop the blocks inside elements that are likely boilerplate.

    A form or a wrapper with a boilerplate-like name is exempt if it contains the page's main
    article, or all of the page's text including its title.
    """
    in_article = _within(nodes, [node.marks_article for node in nodes])
    if any(in_article[block.node] for block in blocks):
        content_blocks = [
            block
            for block in blocks
            if in_article[block.node]
            or len(block.text) - block.link_chars >= FULL_PARAGRAPH_CHARS
        ]
    else:
        content_blocks = (
            blocks if any(nodes[block.node].tag == "h1" for block in blocks) else []
        )
    allowed_depth = min((block.suspicion for block in content_blocks), default=0)
    return [block for block in blocks if block.suspicion <= allowed_depth]


def _score_nodes(
    nodes: list[Node], blocks: list[Block]
) -> tuple[list[float], list[float]]:
    """Compute each node's score and link density."""
    containers = [0] * len(nodes)
    for index, node in enumerate(nodes):
        containers[index] = (
            containers[node.parent] if node.tag in _INNER_TAGS else index
        )

    raw_scores = [0.0] * len(nodes)
    for block in blocks:
        block_score = min(len(block.text) / FULL_PARAGRAPH_CHARS, 1) + len(
            _COMMA.findall(block.text)
        )
        block_score += min(len(block.text) / CHARS_PER_POINT, MAX_LENGTH_POINTS)
        block_score *= 1 - block.link_chars / len(block.text)
        ancestor = containers[block.node]
        for weight in ANCESTOR_SCORE_WEIGHTS:
            raw_scores[ancestor] += weight * block_score
            if not ancestor:
                break
            ancestor = containers[nodes[ancestor].parent]

    total_chars = _sum_by_subtree(nodes, blocks, [len(block.text) for block in blocks])
    link_chars = _sum_by_subtree(nodes, blocks, [block.link_chars for block in blocks])
    link_density = [
        linked / max(total, 1)
        for linked, total in zip(link_chars, total_chars, strict=True)
    ]
    scores = [
        (
            (raw_score + ARTICLE_BONUS * node.marks_article) * (1 - density)
            if raw_score
            else 0.0
        )
        for node, raw_score, density in zip(
            nodes, raw_scores, link_density, strict=True
        )
    ]
    return scores, link_density


def _sum_by_subtree(
    nodes: list[Node], blocks: list[Block], values: list[int]
) -> list[int]:
    """Sum the per-block values over each node's subtree."""
    totals = [0] * len(nodes)
    for block, value in zip(blocks, values, strict=True):
        totals[block.node] += value
    for index in range(len(nodes) - 1, 0, -1):
        totals[nodes[index].parent] += totals[index]
    return totals


def _within(nodes: list[Node], selected: list[bool]) -> list[bool]:
    """Flag the selected nodes and all of their descendants."""
    in_subtree = list(selected)
    for index, node in enumerate(nodes):
        in_subtree[index] |= in_subtree[node.parent]
    return in_subtree
