"""Tests for main-text extraction from synthetic HTML pages in several layouts."""

import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanloom.llm import html_text
from loanloom.llm.html_text import (
    Line,
    LineBlockRule,
    content_stretches,
    extract_main_text,
    main_text,
)
from loanloom.llm.queries import page_texts
from tests.support import run_sql

LONG_PARAGRAPH = "The river rose overnight and the ferry stayed in port until the wind had dropped again on Sunday."
BOILERPLATE = "This block is long enough to pass for a paragraph, yet it is no part of the article on this page at all."
BODY = f"<h1>Flood</h1><p>{LONG_PARAGRAPH}</p><p>Short.</p><ul><li>One<li>Two</ul>"
BODY += f"<p>See <a href=/x>this</a>. {LONG_PARAGRAPH}</p><p>End.</p>"
ARTICLE = f"Flood\n{LONG_PARAGRAPH}\nShort.\nOne\nTwo\nSee this. {LONG_PARAGRAPH}\nEnd."
LINKS = (
    "<ul>"
    + "<li><a href='/a?b>c'>A rather long title of another story</a></li>" * 6
    + "</ul>"
)

LAYOUTS = {
    "semantic": (
        f"<header><h1>Site</h1>{BOILERPLATE}</header><nav>{LINKS}</nav><article>{BODY}</article><aside>{BOILERPLATE}</aside>"
    ),
    "named": (
        f"<div id=cookieBanner>{BOILERPLATE}</div><div class='page has-sidebar'><div class=content>{BODY}</div>"
        f"<div class=sidebar><p>{BOILERPLATE}</div></div><div id='comments'><h1>Replies</h1>{f'<p>{BOILERPLATE}</p>' * 9}</div>"
    ),
    "unnamed": f"<div><div>{LINKS}</div></div><div><div>{BODY}</div></div><div><div>All rights reserved.</div></div>",
    "flat": f"<div>Welcome</div><div>{LINKS}</div><div>{BODY}</div><div>All rights reserved.</div>",
    "notice": f"<div>{BOILERPLATE}</div><div>{BODY}</div><div><p>{BOILERPLATE}</p><p>{BOILERPLATE}</p></div>",
    "split": f"<div>{BOILERPLATE}</div><div>"
    + BODY.replace("</h1>", "</h1></div><div>")
    + "</div>",
    "table": f"<table><tr><td>{LINKS}</td><td>{BODY}</td><td>{BOILERPLATE}</td></tr></table><form><p>{BOILERPLATE}<input></form>",
    "teasers": f"<main><article>{BODY}</article><article><h2>Next</h2><p>{BOILERPLATE}</p></article></main>",
    "adverts": "<article>"
    + BODY.replace("<ul>", f"<div class=ad><div>{BOILERPLATE}</div></div><ul>")
    + "</article>",
    "misnamed": f"<div class='sidebar-left'><div class=sidebar>{BOILERPLATE}</div><article>{BODY}</article></div>",
    "sections": "<div>"
    + BODY.replace("<ul>", "<div><div><div><ul>")
    + f"</div></div></div></div><div>{BOILERPLATE}</div>",
    "wrapped": f"<form id=page><div class=layout-sidebar><main>{BODY}</main></div></form>",
    "headed": (
        "<article>"
        + BODY.replace(
            "<h1>Flood</h1>", "<header><h1><a href=/>Flood</a></h1></header>"
        )
        + "</article>"
    ),
    "hidden": (
        f"<script>x='</p>{BOILERPLATE}'</script><!-- <p>{BOILERPLATE} --><p hidden>{BOILERPLATE}{BODY}<p style='display: none'>{BOILERPLATE}"
    ),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert (
        main_text(
            f"<!DOCTYPE html><html><head><title>Site</title></head><body>{LAYOUTS[layout]}"
        )
        == ARTICLE
    )


def make_paragraphs(start: int, end: int) -> str:
    return "".join(f"<p>{n}. {LONG_PARAGRAPH}</p>" for n in range(start, end))


EIGHT_PARAGRAPHS = make_paragraphs(0, 8)
USER_COMMENTS = f"<div><div>Ann, 3 May</div><p>{BOILERPLATE}</p></div>" * 12
MISLEADING_LAYOUTS = {
    "sections named after their subject": (
        f"<article><h1>Flood</h1>{make_paragraphs(0, 2)}<section id=side-effects>{make_paragraphs(2, 4)}</section>"
        f"<section id=discussion>{make_paragraphs(4, 6)}</section><section id=cookies>{make_paragraphs(6, 8)}</section></article>"
    ),
    "a named span": "<h1>Flood</h1>"
    + EIGHT_PARAGRAPHS.replace(
        "the ferry", "<span class='share-price ad'>the ferry</span>"
    ),
    "a class that tells a state": f"<article class='post comments-open'><h2>Flood</h2>{EIGHT_PARAGRAPHS}</article><div>Bye</div>",
    "a form around the page": f"<div>Skip to content</div><form>{LINKS}<div><h2>Flood</h2>{EIGHT_PARAGRAPHS}</div></form>",
    "a nested picture": f"<div><h1>Flood</h1>{make_paragraphs(0, 6)}<div><div><img></div></div>{make_paragraphs(6, 8)}</div>",
    "an advert near the end": f"<p>Flood</p>{make_paragraphs(0, 7)}<div class=ad-slot>{BOILERPLATE}</div>{make_paragraphs(7, 8)}",
    "a teaser": f"<article>Read more</article><div><h2>Flood</h2>{EIGHT_PARAGRAPHS}</div>",
    "a site name": f"<div><h1>Site</h1><p>All the news</p><p>Since 1901</p></div><div><h2>Flood</h2>{EIGHT_PARAGRAPHS}</div>",
    "a box per paragraph": "<div><h1>Flood</h1>"
    + EIGHT_PARAGRAPHS.replace("p>", "div>")
    + "</div><div>Bye</div>",
    "a title above the article": f"<div><h1>Flood</h1><div class=entry-content>{EIGHT_PARAGRAPHS}</div></div><div>{BOILERPLATE}</div>",
    "a body in named parts": (
        f"<h1>Flood</h1><div class=story-lead>{make_paragraphs(0, 1)}</div><div class=story-text>{make_paragraphs(1, 7)}</div>"
        f"<div class=ad>{BOILERPLATE}</div><div class=story-text>{make_paragraphs(7, 8)}</div><div>{BOILERPLATE}</div>"
    ),
    "a named lead": f"<div><h1>Flood</h1><div class=post-lead>{make_paragraphs(0, 1)}</div>{make_paragraphs(1, 8)}</div>",
    "a title in its own box": f"<div>{LINKS}</div><div><h2>Flood</h2></div><div>{EIGHT_PARAGRAPHS}</div><div>Bye</div>",
    "signed comments": f"<div><h1>Flood</h1>{EIGHT_PARAGRAPHS}<div>{USER_COMMENTS}</div></div>",
    "unsigned comments": f"<div><h1>Flood</h1>{EIGHT_PARAGRAPHS}{f'<div><p>{BOILERPLATE}</p></div>' * 3}</div>",
    "wrapped unsigned comments": f"<div><h1>Flood</h1>{EIGHT_PARAGRAPHS}<div>{f'<div><p>{BOILERPLATE}</p></div>' * 3}</div></div>",
    "announced comments": f"<article><h1>Flood</h1>{EIGHT_PARAGRAPHS}<h3>2 Comments</h3><p>{BOILERPLATE}<p>{BOILERPLATE}</article>",
}


@pytest.mark.parametrize("layout", MISLEADING_LAYOUTS)
def test_extracts_exact_article_from_misleading_markup(layout):
    assert main_text(f"<body>{MISLEADING_LAYOUTS[layout]}") == "\n".join(
        ["Flood", *(f"{n}. {LONG_PARAGRAPH}" for n in range(8))]
    )


def test_keeps_article_of_short_lines_next_to_long_boilerplate():
    assert (
        main_text(
            f"<div>{BOILERPLATE}</div><article>{'A short line<br>' * 40}</article>"
        ).count("line")
        == 40
    )


def test_merges_sections_with_same_heading_level():
    sections = "".join(
        f"<div><h2>Part {n}</h2>{make_paragraphs(2 * n, 2 * n + 2)}</div>"
        for n in range(3)
    )
    assert (
        len(
            main_text(
                f"<body><div>{LINKS}</div><div>{sections}</div><div>Bye</div>"
            ).splitlines()
        )
        == 9
    )


def plain_line_blocks(markup: str) -> str:
    """Apply the reference line-block algorithm: split source lines at three-line length sums of 0 and keep blocks whose peak reaches 80."""
    lines = [re.sub("<a .*?</a>|<[^>]*>", "", line) for line in markup.splitlines()]
    window_sums = [sum(map(len, lines[i : i + 3])) for i in range(len(lines))]
    boundaries = [
        -1,
        *(i for i, total in enumerate(window_sums) if not total),
        len(lines),
    ]
    content_blocks = [
        lines[a + 1 : b]
        for a, b in zip(boundaries, boundaries[1:])
        if max(window_sums[a + 1 : b], default=0) >= 80
    ]
    return "\n".join(filter(None, sum(content_blocks, [])))


def bare_page(seed: int) -> str:
    """Generate a page of shuffled prose, link and short-text blocks with no classes, IDs or semantic tags."""
    rng = random.Random(seed)

    def wrap_in_divs(lines: list[str]) -> str:
        return "\n".join(["<div>", "<div>", *lines, "</div>", "</div>"])

    blocks = [
        wrap_in_divs(
            [f"<p>{LONG_PARAGRAPH[: rng.randint(1, 25)].strip()}</p>"]
            * rng.randint(1, 5)
        )
        for _ in range(3)
    ]
    blocks += [
        wrap_in_divs([f"<p><a href=/>{BOILERPLATE}</a></p>"] * rng.randint(1, 5))
        for _ in range(2)
    ]
    for _ in range(rng.randint(1, 3)):
        texts = [
            LONG_PARAGRAPH,
            *rng.choices(
                [LONG_PARAGRAPH, "Short.", "<b>More</b> and more text"],
                k=rng.randrange(9),
            ),
        ]
        blocks.append(
            wrap_in_divs([f"<p>{text}</p>" for text in rng.sample(texts, len(texts))])
        )
    return "\n".join(rng.sample(blocks, len(blocks)))


def test_extraction_relies_on_window_sums_without_semantic_markup(monkeypatch):
    pages = list(map(bare_page, range(200)))
    assert list(map(main_text, pages)) == list(map(plain_line_blocks, pages))
    monkeypatch.setattr(html_text, "content_stretches", lambda lines, rule: [lines])
    assert all(main_text(page) != plain_line_blocks(page) for page in pages)
    assert main_text(LAYOUTS["semantic"]) != ARTICLE


@pytest.mark.parametrize(
    "markup, text",
    [
        (
            "<P>a &amp;lt; b\n\t&#x1F600;&eacute; <B>bo</B>ld<BR>1 < 2 &gt; 0",
            "a &lt; b 😀é bold\n1 < 2 > 0",
        ),
        ("no markup at all", "no markup at all"),
        (f"<nav>{LINKS}</nav><footer>{BOILERPLATE}</footer>", ""),
        ("<p>kept</div></b><p class='cut", "kept"),
        ("<p>kept<script>never closed", "kept"),
        ("&#" + "9" * 5_000 + ";", "\N{REPLACEMENT CHARACTER}"),
        ("<div>" * 20_000 + "deep" + "<a " * 20_000, "deep"),
    ],
    ids=range(7),
)
def test_markup_edge_cases(markup, text):
    assert main_text(markup) == text


def test_content_stretches_keeps_dense_blocks_between_empty_windows():
    weights = [9, 0, 0, 0, 5, 200, 0, 0, 3, 0, 0, 0, 70, 0, 0, 0, 150]
    blocks = content_stretches(
        [Line("x" * weight, weight) for weight in weights], LineBlockRule()
    )
    assert [[line.weight for line in block] for block in blocks] == [
        [5, 200, 0, 0, 3],
        [150],
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            '< > </ <p> </p> <a> </a> <nav> </nav> <article> <main> </div> <!-- = " & x'.split()
        )
    )
)
def test_output_lines_are_trimmed_and_non_empty(fragments):
    assert all(
        line and line == line.strip()
        for line in main_text("".join(fragments)).splitlines()
    )


def test_extract_main_text_preserves_rows_and_does_not_truncate(frame):
    schema = "page_id long, html string, text int"
    long_page = f"<p>{LONG_PARAGRAPH}</p>" * 20_000
    rows = [(1, None, 0), (1, None, 0), (None, "", 0), (2, long_page, 0)]
    texts = [row.text for row in extract_main_text(frame(rows, schema)).collect()]
    assert texts == ["", "", "", "\n".join([LONG_PARAGRAPH] * 20_000)]
    assert extract_main_text(frame([], schema)).collect() == []
    assert (
        extract_main_text(frame([(b"<p>caf\xe9</p>",)], "html binary")).first().text
        == "caf\ufffd"
    )


def test_sample_page_texts_match_article_elements(spark, small_tables):
    expected = []
    for page_id, url, markup in run_sql(
        "SELECT page_id, url, html FROM pages ORDER BY 1", small_tables
    )[1]:
        blocks = re.split(
            "<[^>]*>", markup.partition("<article>")[2].partition("</article>")[0]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert sorted(page_texts(spark, small_tables).collect()) == expected
