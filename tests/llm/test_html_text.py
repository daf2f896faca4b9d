"""Tests for main text extraction from synthetic HTML pages in various layouts."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from nextbuy.llm import queries
from nextbuy.llm.html_text import extract_main_text, extract_page_text
from tests.compare import assert_same_rows
from tests.llm.corpus import generate_prose

A, B, C, NOISE = (" ".join(generate_prose(seed, 45).split()) for seed in range(4))
LINKS = "".join(
    f"<li><a href='/{n}'>Another long headline, number {n}</a>" for n in range(20)
)
BOILERPLATE_HTML = (
    f"<header><h1>Site</h1></header><nav><ul>{LINKS}</ul></nav><aside><p>{NOISE}</p></aside>"
    f"<div class='cookie-notice'>{NOISE}</div><form><p>{NOISE}</p><input></form>"
    f"<section id='comments'>{f'<article><p>{NOISE}</p></article>' * 9}</section>"
    f"<script>if (a < b) write('<p>{NOISE}</p>')</script><style>p {{}}</style>"
    f"<!-- <p>{NOISE}</p> --><footer>{NOISE}</footer>"
)
PAGES = {
    "semantic": (
        f"{BOILERPLATE_HTML}<article><h1>T</h1><p>{A}</p><p>{B}</p></article>",
        ["T", A, B],
    ),
    "short article": (
        f"<article><h1>T</h1><p>Hi.</p></article>{BOILERPLATE_HTML}",
        ["T", "Hi."],
    ),
    "unnamed boxes": (
        f"<div><ul>{LINKS}</ul></div><div><p>{A}<p>{B}<p>{C}</div><div>All rights reserved</div>",
        [A, B, C],
    ),
    "siblings": (
        f"<div><h2>T</h2><div><div><p>{A}</p><p>{B}</p></div></div><div class=ad>{NOISE}</div>"
        f"<div><p>{C}</p></div><ul>{LINKS}</ul></div>",
        ["T", A, B, C],
    ),
    "sections of an article": (
        f"<article><header><h1>T</h1><p>By someone</p></header><div><section>{f'<p>{A}' * 30}"
        f"</section><section><p><a href=/>Link</a></section></div><ul>{LINKS}</ul></article>",
        ["T", *[A] * 30, "Link"],
    ),
    "continued in a second article": (
        f"<article><p>{A}<p>{B}</article><article><p>{C}</article>{BOILERPLATE_HTML}",
        [A, B, C],
    ),
    "continued in wrapped articles": (
        "".join(
            f"<div><article>{'<div>' * 4}<p>{part}</article></div>" for part in (A, B)
        ),
        [A, B],
    ),
    "paragraphs beside an article": (
        f"<main><h1>T</h1><article><p>{A}</article><p>{B}</p><ul>{LINKS}</ul></main><p>{NOISE}",
        ["T", A, B],
    ),
    "teasers beside an article": (
        f"<article><p>{A}<p>{B}</article><article><p>Another story in brief.</article>"
        f"<article><h2><a href=/>{NOISE}</a></h2><p>{C}</article><div>All rights reserved</div>",
        [A, B],
    ),
    "table layout": (
        f"<table><tr><td><ul>{LINKS}</ul><td>{A}<br><br>{B}</table>",
        [A, B],
    ),
    "furniture inside": (
        f"<main><p>{A}<span class='ad'>Buy</span></p><div class='shareBar'>Share</div>"
        f"<p hidden>x</p><ul><li>one<li>two</ul><blockquote><p>{B}</p></blockquote></main>",
        [A, "one", "two", B],
    ),
    "wrapped in a form": (
        f"<form><main><p>{A}</p></main>{BOILERPLATE_HTML}</form>",
        [A],
    ),
    "state in a class": (
        f"<div class='has-sidebar'><p>{A}</p>{BOILERPLATE_HTML}</div>",
        [A],
    ),
    "unclosed tags": (
        f"<article><p><b>{A}<br><p>{B}</i></div></article><footer>x",
        [A, B],
    ),
    "references": (
        "<p> caf&eacute;\n &amp;amp;\t&#x1F600; <b>bo</b>ld &lt;p&gt; </p>",
        ["café &amp; 😀 bold <p>"],
    ),
    "no article": (f"<nav>{LINKS}</nav><div class=ad>{NOISE}</div>", []),
    "very deep": ("<div><b>" * 20_000 + A, [A]),
    "very long": ("<article>" + f"<p>{A}" * 10_000, [A] * 10_000),
}


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_article_text(layout):
    page, expected_blocks = PAGES[layout]
    assert extract_page_text(page) == "\n".join(expected_blocks)


@given(
    st.lists(
        st.sampled_from([*"<>&/!-[]=\"' x,9", "<p>", "</p>", "<li", "<![", "&#", "<a "])
    )
)
def test_malformed_html_yields_normalized_text(fragments):
    text = extract_page_text("".join(fragments))
    assert all(line == " ".join(line.split()) != "" for line in text.splitlines())


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "plain"),
        (3, "<p>x"),
        (3, "<p>x"),
        (4, f"&#{'9' * 5000};"),
    ]
    pages = spark.createDataFrame(rows, "page_id long, html string").withColumn(
        "text", lit(0)
    )
    expected = [(1, ""), (2, ""), (None, "plain"), (3, "x"), (3, "x"), (4, "�")]
    assert_same_rows(extract_main_text(pages.coalesce(1)), expected)
    assert extract_main_text(pages.limit(0)).isEmpty()


def test_query_extracts_article_from_each_sample_page(spark, data_root):
    data_dir, expected = str(data_root / "sf0.01"), []
    for page in queries.read_table(spark, data_dir, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = [
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        ]
        text = "\n".join(filter(None, blocks))
        expected.append((page.page_id, page.url, text, len(text)))
    assert_same_rows(queries.main_texts(spark, data_dir), expected)
