"""Tests for main-text extraction and boilerplate removal across page layouts. All pages are synthetic."""

import html
import math
import random
import re

import numpy as np
import pytest

from formguide.llm import extraction, queries
from formguide.llm.extraction import (
    cluster_threshold,
    content_lines,
    extract_main_text,
    main_text,
    smoothed,
)
from formguide.llm.page_lines import read_lines
from formguide.llm.tables import read_text_table
from tests.compare import assert_same_rows, collect_tuples
from tests.llm.samples import prose, table

FIRST = prose(80, 1)
SECOND = prose(50, 2)
OTHER = prose(45, 3)
ARTICLE = ["A headline", "Short start.", FIRST, "A part", "one", "two", SECOND, "End."]
HEAD = "<h1>A headline</h1>"
OPENING = f"<p>Short start.</p><p>{FIRST}</p>"
REMAINING_HTML = (
    f"<h2 id='related-work'>A part</h2><ul><li>one<li>two</ul><p>{SECOND}<p>End."
)
BODY = HEAD + OPENING + REMAINING_HTML
MENU = (
    "<ul>"
    + "".join(f"<li><a href='/{n}'>Entry {n}</a></li>" for n in range(6))
    + "</ul>"
)
READER_COMMENT = f"<div><div><a href='/u'>reader</a> <i>today</i></div><div><p>{OTHER}</p></div></div>"
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{MENU}</nav><article>{BODY}</article><aside>{OTHER}</aside>"
    f"<footer>{OTHER}</footer>",
    "named": f"<div id='cookieNotice'>{OTHER}</div><div class='post'>{BODY}</div>"
    f"<div class='comments'><p>{prose(900, 4)}</p></div>",
    "unnamed": f"<div class=a>{MENU}</div><div class=b>{BODY}</div><div class=c>{READER_COMMENT * 8}</div><div>© 2020</div>",
    "bare": f"<div>{MENU}</div><div>Accept our terms.</div><div>{BODY}</div><div>{READER_COMMENT * 3}</div><div>© 2020</div>",
    "table": f"<table><tr><td>{MENU}<td>{BODY}<td>{OTHER}<tr><td>Imprint</table>",
    "interrupted": f"<article>{HEAD}{OPENING}<div class='ad-slot'>{OTHER}</div><form>Your mail <input></form>"
    f"<p hidden>{OTHER}</p><p><a href='/x'>Read this too</a></p>{REMAINING_HTML}<section id=comments>{OTHER}</section></article>",
    "split": f"<div>{MENU}</div><div>{HEAD}<div class='text'>{OPENING}</div><div class='promo'>{OTHER}</div>"
    f"<div class='text'>{REMAINING_HTML}</div></div>",
    "headed": f"<article><header>{HEAD}<p>By someone</p></header><div>{OPENING}{REMAINING_HTML}</div></article>"
    f"<article><p>{OTHER}</p></article>",
    "wrapped": f"<form><div class='page sidebar-left'><div>{BODY}</div><div class='sidebar'>{OTHER}</div></div></form>",
    "scripted": f"<head><title>Title</title><style>p {{}}</style></head><!-- {OTHER} --><main>{HEAD}"
    f"<script>s = '</p>{OTHER}'</script><svg><text>{OTHER}</text></svg>{OPENING}{REMAINING_HTML}</main>",
    "inset": f"<div class=k>{HEAD}{OPENING}<div class=l>Buy now, pay later</div><div><h3>See also</h3>{MENU}</div>"
    f"{REMAINING_HTML}<div><h3>Readers say</h3>{READER_COMMENT * 3}</div></div>",
    "parted": f"<div>{MENU}</div><div>{HEAD}<div class=k>{OPENING}</div><div class=l>{REMAINING_HTML}</div></div>",
    "paragraphs": f"<div>{MENU}</div><div>{''.join(f'<div><div>{line}</div></div>' for line in ARTICLE)}</div>",
    "nested": f"<article>{BODY}<section><article><p>{OTHER}</p></article></section></article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert main_text(LAYOUTS[layout]).split("\n") == ARTICLE


@pytest.mark.parametrize(
    ("markup", "kept"),
    [
        *(
            (f"<section id='{name}'><p>A part.</p></section>", "A part.")
            for name in ("discussion", "related-work")
        ),
        (
            "<div id='side-effects'><h2>Side effects</h2><p>None.</p></div>",
            "Side effects\nNone.",
        ),
        (
            "<section id='navigation'><h2>Navigation</h2><p>By the stars.</p></section>",
            "Navigation\nBy the stars.",
        ),
        (f"<div class='discussion'>{OTHER}</div>", OTHER),
        (
            "<table><tr class='header'><th>City<tr><td><a href='/p'>Paris</a></table>",
            "City\nParis",
        ),
        (
            "<p>He won the <span class='search-term'>gold</span> medal.</p>",
            "He won the gold medal.",
        ),
        (
            "<p>Open the <span class='menu'>File</span> entry.</p>",
            "Open the File entry.",
        ),
        ("<h2><a href='#next'>A linked heading</a></h2>", "A linked heading"),
        (
            "<p>See <a href='/r'>the full report of the committee</a>.</p>",
            "See the full report of the committee.",
        ),
        (
            "<p><a href='/r'>The committee has reported.</a></p>",
            "The committee has reported.",
        ),
        (
            "<p>All is well.</p><p><a href='/r'>Read on...</a></p><p><a href='/s'>Buy now!</a></p>",
            "All is well.",
        ),
        (
            "<p>Source: <a href='/r'>the report of the committee</a></p>",
            "Source: the report of the committee",
        ),
        (
            "<div id='side-effects'><p>None known.</p></div><div class='social'>Post it</div>",
            "None known.",
        ),
        ("<ul><li><a href='/p'>Paris</a><li>Rome</ul>", "Paris\nRome"),
        ("<div>A short line</div>", "A short line"),
    ],
)
def test_preserves_article_content_that_resembles_boilerplate(markup, kept):
    page = f"<nav>{MENU}</nav><article>{HEAD}{OPENING}{markup}{REMAINING_HTML}</article><footer>{OTHER}</footer>"
    assert main_text(page) == "\n".join([*ARTICLE[:3], kept, *ARTICLE[3:]])


PARAGRAPHS = [prose(14, seed) for seed in range(6)]
STORY = f"<div>{''.join(f'<p>{paragraph}</p>' for paragraph in PARAGRAPHS)}</div>"
# No class, id or headline hints. Each distractor has more text than the article, in low-density or widely spaced lines.
DISTRACTORS = {
    "cluster_threshold": "".join(
        f"<p><b>Team {n}</b> <i>{n} points</i>{'<img src=s>' * 5}</p>"
        for n in range(50)
    ),
    "smoothed": "".join(
        f"{MENU}<p><i>{prose(14, seed)}</i></p>" for seed in range(10, 20)
    )
    + MENU,
}


@pytest.mark.parametrize(
    ("step", "disabled"),
    [("cluster_threshold", lambda _: 0), ("smoothed", lambda raw, _: raw)],
)
def test_layouts_without_hints_require_smoothing_and_clustering(
    monkeypatch, step, disabled
):
    page = f"<div>{DISTRACTORS[step]}</div>{STORY}"
    assert main_text(page).split("\n") == PARAGRAPHS
    monkeypatch.setattr(extraction, step, disabled)
    assert main_text(page).split("\n") != PARAGRAPHS


@pytest.mark.parametrize("layout", ["named", "interrupted", "inset"])
def test_removing_labelled_boilerplate_requires_density_threshold(monkeypatch, layout):
    monkeypatch.setattr(
        extraction, "content_lines", lambda lines, *_: np.ones(len(lines), bool)
    )
    assert main_text(LAYOUTS[layout].replace(HEAD, "")).split("\n") != ARTICLE[1:]


@pytest.mark.parametrize("seed", range(20))
def test_content_lines_match_reference_implementation(seed):
    rng = random.Random(seed)
    blocks = [
        ("<b></b>" * rng.randrange(6), prose(rng.choice([1, 2, 3, 20, 90]), i))
        for i in range(40)
    ]
    sqrt_densities = [
        math.sqrt(len(text) / (1 + tags.count("<b>"))) for tags, text in blocks
    ]
    gaussian_kernel = {
        offset: math.exp(-offset * offset / 2) for offset in range(-3, 4)
    }
    smoothed_scores = [
        sum(
            gaussian_kernel.get(j - i, 0) * value
            for j, value in enumerate(sqrt_densities)
        )
        for i in range(len(sqrt_densities))
    ]

    def sum_squared_errors(cluster):
        return sum(
            (value - (value in cluster) * sum(cluster) / len(cluster)) ** 2
            for value in smoothed_scores
        )

    content_cluster = min(
        (
            [value for value in smoothed_scores if value >= threshold]
            for threshold in smoothed_scores
        ),
        key=sum_squared_errors,
    )
    lines, _ = read_lines("".join(f"<p>{tags}{text}</p>" for tags, text in blocks))
    assert content_lines(lines, np.ones(len(lines))).tolist() == [
        value in content_cluster for value in smoothed_scores
    ]


def test_unescapes_entities_once_and_normalizes_whitespace():
    page = "<article><p>\n Fish &amp;amp;\tch<b>ip</b>s &lt;b&gt; &#x1F332; at <a href='/'>ours</a> <br>next</article>"
    assert main_text(page) == "Fish &amp; chips <b> 🌲 at ours\nnext"


def test_selects_first_region_on_tie():
    assert (
        main_text("<article>first text</article><article>other text</article>")
        == "first text"
    )


def test_smoothing_and_clustering():
    kernel = smoothed(np.eye(9)[4], 1.0)
    assert kernel.sum() == pytest.approx(1) and kernel[3] == kernel[5] == pytest.approx(
        kernel[4] * np.exp(-0.5)
    )
    assert cluster_threshold(np.array([0, 0, 0, 0, 2, 9, 11.0])) == 5


def test_handles_edge_case_pages(spread_out):
    paragraphs = [prose(30, seed) for seed in range(8000)]
    cases = [
        (1, None, None, ""),
        (2, "u", "", ""),
        (3, "u", f"<nav>{MENU}</nav><footer>{OTHER}", ""),
        (4, "u", "no markup", "no markup"),
        (5, "u", "</div></p><p>kept<![odd]><a href=", "kept"),
        (6, "u", "<div>" * 20_000 + "deep", "deep"),
        (7, "u", "<p>" + "<p>".join(paragraphs), "\n".join(paragraphs)),
        *[(None, "u", "<p>twice", "twice")] * 2,
    ]
    pages_df = table(spread_out, cases, page_id="int64", url="string", html="string")
    assert_same_rows(
        extract_main_text(pages_df),
        [(page_id, url, text) for page_id, url, _, text in cases],
    )
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_query_extracts_article_text_from_sample_pages(spark, small_tables):
    expected = []
    for page_id, url, page in collect_tuples(
        read_text_table(spark, small_tables, "pages")
    ):
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.page_main_texts(spark, small_tables), expected)
