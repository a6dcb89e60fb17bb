"""Tests for HTML text extraction. All pages and reader comments are synthetic."""

from __future__ import annotations

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.helpers import assert_same_rows
from tests.llm.corpus import LONG_TEXT, generate_words, sample_rows, join_words
from tillwatch.llm import queries
from tillwatch.llm.html_text import (
    extract_main_text,
    extract_article_text,
    gaussian_smooth,
    compute_two_cluster_threshold,
)

FIRST, SECOND, CHATTER = (join_words(generate_words(seed, 40)) for seed in range(3))
BODY = f"<p>{FIRST}</p><p>Yes.</p><h2>More</h2><p>{SECOND}</p>"
ARTICLE = f"Title\n\n{FIRST}\n\nYes.\n\nMore\n\n{SECOND}"
LINKS = "<ul>" + "<li><a href='/x'>Section</a></li>" * 6 + "</ul>"

LAYOUTS = {
    "semantic": f"""<head><title>Site</title><style>p{{}}</style><script>var t="</p>";</script></head>
        <header><h1>Site</h1>{CHATTER}</header><nav>{LINKS}</nav><main><article><header><h1>Title</h1><p>By A</p>
        </header>{BODY}<div class="share-bar">Share</div><footer>Filed</footer></article></main>
        <aside>{CHATTER}</aside><footer>{CHATTER}</footer>""",
    "named": f"""<body class="has-sidebar"><div id="cookieNotice">{CHATTER}</div><div class="post with-ads">
        <h1>Title</h1><div class="ad">Buy</div><div class="text">{BODY}</div></div>
        <div id="comments">{f"<article><p>{CHATTER}</p></article>" * 9}</div><form>{CHATTER}<input></form></body>""",
    "unnamed": f"""<div>{LINKS}</div><div><b>Sale</b> <i>now</i></div><div><h1>Title</h1>{BODY}</div>
        <div><div><span>Tip</span></div>{LINKS}</div><div><small>All rights kept</small></div>""",
    "chatty": f"""<div class="a"><div class="b">{CHATTER}</div><div class="c">{LINKS}</div><div class="d"><h1>Title</h1>
        <div class="e">{BODY}</div></div><div class="f">{f"<div><p>Ann</p><p>{CHATTER}</p></div>" * 9}</div></div>""",
    "headed": f"<div><h1>Title</h1>{BODY}<div><h3>2 Kommentare</h3><p>{CHATTER}</p><p>{CHATTER}</p></div></div>",
    "parted": f"""<div><div class="a"><h1>Title</h1><p>{FIRST}</p><p>Yes.</p></div><div class="a"><h2>More</h2>
        <p>{SECOND}</p></div></div><div class="b"><p>{CHATTER}</p></div>""",
    "table": f"<table><tr><td>{LINKS}<td><h1>Title</h1>{BODY}<tr><td>Imprint</table>",
    "wrapped": f"<form><div class='sidebar-layout'><article><h1>Title</h1>{BODY}</article></div></form>",
    "in a form": f"<form>{LINKS}<div><h1>Title</h1>{BODY}</div><div class='footer'>{CHATTER}</div></form>",
    "beside a sidebar": f"""<div class="masthead"><h1>Site</h1><p>{CHATTER}</p></div><div class="content-sidebar-wrap">
        <div><h1>Title</h1>{BODY}</div><div class="sidebar"><p>{CHATTER}</p></div></div>""",
    "main only": f"<header><h1>Site</h1></header><main><header><h1>Title</h1><p>By A</p></header>{BODY}</main>",
    "anchored": f"<article><h1>Title</h1>{BODY}</article>".replace(
        "<h2>", "<h2 id='related-work'>"
    ),
    "hidden": f"<article><h1>Title</h1><p hidden>No</p><!-- no -->{BODY}<div style='display: none'>No</div></article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert extract_article_text(LAYOUTS[layout]) == ARTICLE


def test_ignores_forms_and_consent_notices_with_headings():
    assert (
        extract_article_text(f"<form><h1>Sign in</h1><p>{CHATTER}</p><input></form>")
        == ""
    )
    notice = f"<div class='consent'><h1>Privacy</h1>{f'<p>{CHATTER}</p>' * 5}</div>"
    assert (
        extract_article_text(f"{notice}<article><h1>Title</h1>{BODY}</article>")
        == ARTICLE
    )
    assert extract_article_text(f"{notice}<div><h1>Title</h1>{BODY}</div>") == ARTICLE
    assert extract_article_text(f"<div><h1>Title</h1>{BODY}</div>{notice}") == ARTICLE
    assert extract_article_text(f"<div><h2>Title</h2>{BODY}</div>{notice}") == ARTICLE


def test_decodes_entities_and_normalizes_whitespace_with_unclosed_tags():
    page = "<article><h1> A &amp;\n B </h1><p><b>One<br>two&nbsp;&#8364;<p>Th<i>re</i>e</b> on<ul><li>a<li>b</ul>End"
    assert (
        extract_article_text(page) == "A & B\n\nOne two €\n\nThree on\n\na\n\nb\n\nEnd"
    )


def test_smoothing_classifies_short_line_between_long_lines_as_content():
    smoothed = gaussian_smooth(
        np.array([1, 2, 1, 1, 1, 300, 4, 250, 1, 1, 2, 1, 1.0]), 1.0
    )
    is_content = smoothed >= compute_two_cluster_threshold(smoothed)
    assert (
        is_content[5:8].all() and not is_content[:3].any() and not is_content[10:].any()
    )


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>&/ x",
                *"<p> </p> <li> <td> </div> <a <svg> <![ <!-- <h1> <article>".split(),
            ]
        )
    )
)
def test_handles_malformed_markup(fragments):
    assert all(
        block == " ".join(block.split())
        for block in extract_article_text("".join(fragments)).split("\n\n")
    )


def test_handles_edge_cases_and_empty_input(spark):
    nested_html = "<div>" * 5000 + LONG_TEXT
    rows = [
        (1, None, None),
        (2, "u", ""),
        (2, "u", ""),
        (None, "v", "😀 plain"),
        (3, "w", nested_html),
        (4, "x", LINKS),
    ]
    pages_df = spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).withColumn("text", lit("extra"))
    expected_texts = ["", "", "", "😀 plain", LONG_TEXT, ""]
    assert_same_rows(
        extract_main_text(pages_df),
        [(*row[:2], text, len(text)) for row, text in zip(rows, expected_texts)],
    )
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_sample_page_text_matches_article_element(spark, medium_shop):
    expected = []
    for page_id, url, page in sample_rows(
        medium_shop, "pages", ["page_id", "url", "html"]
    ):
        blocks = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.page_texts(spark, medium_shop), expected)
