"""Round-trip tests for template inference: embed articles in synthetic sites and check the extracted text."""

from __future__ import annotations

import html
import re

import pytest

from sharetide.llm import queries
from sharetide.llm.html_templates import _find_violations, extract_main_text
from sharetide.runtime import BROADCAST_ROWS
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, random_text
from tests.panels import settings

SCHEMA = "page_id long, url string, html string"


def article(seed: int) -> list[str]:
    return [
        random_text(seed, 5),
        *(random_text(1_000 * seed + n, 45) for n in range(1, 4 + seed % 4)),
    ]


def make_non_semantic_page(seed: int) -> str:
    """Build a page with no semantic tags or class names that identify the main content."""
    title, *paragraphs = article(seed)
    links = "".join(
        f'<li><a href="/{n}">{random_text(seed * 31 + n, 3)}</a>'
        for n in range(2 + seed % 3)
    )
    comments = "".join(
        f'<div class="k"><p>{random_text(seed * 17 + n, 12)}</p></div>'
        for n in range(seed % 3)
    )
    return f"""<body><div class="a"><ul><li>Home<li>About us</ul></div><div class="b">{random_text(9, 300)}</div>
        <div class="c"><h1>{title}</h1><div class="d"><div class="e">{random_text(seed % 3, 9)}</div>
        <p>{"<p>".join(paragraphs)}<p>Thanks for reading, and tell your friends.</p><ul>{links}</ul></div></div>
        <div class="f">{random_text(seed + 5_000, 15)}</div><div class="g">{comments}</div><div class="h">Page {seed}</div>"""


def make_semantic_page(seed: int) -> str:
    title, *paragraphs = article(seed)
    return f"""<!DOCTYPE html><html><head><title>{title}</title><script>var end = "</p>";</script></head>
        <body class="has-sidebar"><form><header><h1><a href="/">Site</a></h1></header><nav>Home</nav>
        <div id="cookieNotice">{random_text(seed, 9)}</div><article><header><h1>{title}</h1></header>
        <div class="text"><p>{"</p><div class=ad-slot>Buy now</div><p>".join(paragraphs)}</p></div>
        <section class="comments"><article><p>{random_text(seed, 900)}</p></article></section></article>
        <aside>{random_text(seed, 30)}</aside><footer>Imprint</footer></form></body></html>"""


@pytest.mark.parametrize(
    "limits", [{}, {BROADCAST_ROWS: 0, "spark.sql.autoBroadcastJoinThreshold": -1}]
)
def test_extracts_articles_from_templates(spark, limits):
    rows = [
        (n, f"https://Plain.example.org:80/{n}", make_non_semantic_page(n))
        for n in range(1, 40)
    ]
    rows += [
        (n, f"http://tagged.example.org/{n}?a=b", make_semantic_page(n))
        for n in range(40, 50)
    ]
    rows += [
        (50, "http://alone.example.org", make_semantic_page(50)),
        (51, "//plain.example.org/", make_semantic_page(51)),
    ]
    rows += [
        (
            52,
            f"http://mirror.example.org/{n}",
            make_semantic_page(52).replace("Imprint", str(n)),
        )
        for n in range(6)
    ]
    with settings(spark, limits):
        extracted = extract_main_text(documents(spark, rows, SCHEMA))
        assert_same_rows(
            extracted, [(n, url, "\n".join(article(n))) for n, url, _ in rows]
        )


def test_classes_must_be_ordered_and_nested():
    classes = [[1, 2, 3], [4, 5], [6, 7]]
    assert _find_violations(classes, [1, 4, 6, 7, 6, 7, 5, 9, 2, 4, 5, 3]) == []
    assert _find_violations(classes, [1, 5, 4, 2, 6, 7, 3]) == [4]
    assert _find_violations(classes, [1, 4, 5, 6, 2, 7, 3]) == [6]


def test_handles_edge_case_pages(spark):
    long_text = random_text(1, 300_000)
    # The malformed HTML is synthetic test data.
    cases = [
        (None, ""),
        ("", ""),
        ("<nav>only a menu</nav>", ""),
        ("just  text &amp; 1 < 2", "just text & 1 < 2"),
        (
            "<P title='a>b'>wo<B>rd</b>&nbsp;&#x41;&#66;\n&eacute;&amp;lt;<p>next</div></i>",
            "word AB é&lt;\nnext",
        ),
        (
            "<p>one<!-- <p>hidden --> two<span hidden>no</span><style>p{}</style><p>three<script>cut",
            "one two\nthree",
        ),
        (f"<p>&#{'9' * 5_000};&#{'0' * 5_000}65;<a href='cut", "�A"),
        ("<div>" * 20_000 + "deep", "deep"),
        (
            f"<article><p>{long_text}</p>{'<p>again</p>' * 5_000}</article>",
            long_text + "\nagain" * 5_000,
        ),
    ]
    rows = [
        (n, f"http://host{n}.example.org/", page) for n, (page, _) in enumerate(cases)
    ]
    expected = [
        (n, url, text) for (n, url, _), (_, text) in zip(rows, cases, strict=True)
    ]
    invalid_url_rows = [(None, None, "x"), (None, None, "x"), (3, "no url", "y")]
    assert_same_rows(
        extract_main_text(documents(spark, rows + invalid_url_rows, SCHEMA)),
        expected + invalid_url_rows,
    )
    assert extract_main_text(documents(spark, [], SCHEMA)).isEmpty()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_query_returns_article_element_text(spark, data_root, scale):
    expected = []
    for page in queries.read_table(spark, data_root / scale, "pages").collect():
        article_html = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article_html)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page.page_id, page.url, text, len(text)))
    assert_same_rows(queries.main_texts(spark, data_root / scale), expected)
