"""Tests for main text extraction on synthetic page layouts and the sample pages."""

import html
import math
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from sluicebox.llm import html_text
from sluicebox.llm.html_text import (
    cluster_threshold,
    extract_main_text,
    main_text,
    smooth,
)
from sluicebox.llm.queries import page_texts
from tests.llm.corpora import make_corpus, make_random_text, read_parquet_rows
from tests.support import collect_sorted

BLOCKS = [
    make_random_text(60, seed=1),
    "Short.",
    make_random_text(150, seed=2),
    make_random_text(40, seed=3),
    "The end.",
]
ARTICLE = " ".join(["A title", *BLOCKS])
TITLE = "<h1>A title</h1>"
SUBTITLE = "<h2>A title</h2>"
PARAGRAPHS = "".join(f"<p>{block}</p>" for block in BLOCKS)
LINKS = "<ul>" + "<li><a href='/'>Some page</a></li>" * 8 + "</ul>"
OTHER_TEXT = make_random_text(400, seed=4)
COMMENT = f"<div><a href='/u'>Someone</a><p>{make_random_text(70, seed=5)}</p></div>"
TAG_FRAGMENTS = "<p> </p> <div> </div> <article> </article> <h1> <nav> <li> <td> <svg/> <script>".split()
TAG_FRAGMENTS += ["<![", "<!--", "&#", "<a href=x>", "word", " ", "<", ">"]

LAYOUTS = {
    "semantic": f"""<header>Site</header><nav>{LINKS}</nav><article>{TITLE}{PARAGRAPHS}</article>
        <aside><p>{OTHER_TEXT}</p></aside><footer>{OTHER_TEXT}</footer>""",
    "no hints": f"""<div>{LINKS}</div><div><span>We use cookies.</span> <b>OK</b></div>
        <div><div>{TITLE}{PARAGRAPHS}</div><div><h3>More</h3>{LINKS}</div></div>
        <div>(c) us</div>""",
    "table": f"""<table><tr><td>{LINKS}<td>{TITLE}{"<br><br>".join(BLOCKS)}
        <tr><td>Made in a hurry</table>""",
    "flat": f"<body><div>Home</div>{LINKS}{TITLE}{PARAGRAPHS}{LINKS}<div>Imprint</div></body>",
    "divs as paragraphs": f"{LINKS}<div>{TITLE}{PARAGRAPHS.replace('p>', 'div>')}</div>{LINKS}",
    "unclosed": f"<nav>{LINKS}<article>{TITLE}{PARAGRAPHS.replace('</p>', '<b>')}",
    "named comments": f"""<div id=post>{TITLE}<div class=text>{PARAGRAPHS}</div></div>
        <div id=readerComments><div><p>{OTHER_TEXT}</p></div></div>""",
    "unnamed comments": f"""<div class=a>{TITLE}{PARAGRAPHS}</div>
        <div class=b>{COMMENT * 9}</div>""",
    "all in a form": f"<form>{LINKS}<div class='post tag-ads'>{TITLE}{PARAGRAPHS}</div></form>",
    "wrapped": f"""<form class=has-sidebar><article><header>{TITLE}</header>
        <div class=ad-slot>Buy</div>{PARAGRAPHS}{LINKS}<p hidden>Secret</p><form>Write us</form>
        <section class=comments><article>{OTHER_TEXT}</article></section></article><p>{OTHER_TEXT}</form>""",
    "nested replies": f"""<article>{TITLE}{PARAGRAPHS}
        <article>{COMMENT}</article><article>{COMMENT}</article></article>""",
    "headline outside": f"{LINKS}{TITLE}<article>{PARAGRAPHS}</article><div>{OTHER_TEXT}</div>",
    "nested body": f"<article>{TITLE}<article>{PARAGRAPHS}</article></article>",
    "no h1, in a form": f"<form><div>{LINKS}</div><div>{SUBTITLE}{PARAGRAPHS}</div></form>",
    "no h1, unclosed": f"<header>Site<nav>{LINKS}<article>{SUBTITLE}{PARAGRAPHS}</article>",
    "no h1, beside a sidebar": f"""<div class=content-sidebar-wrap>
        <div class=content>{SUBTITLE}{PARAGRAPHS}</div><div class=sidebar><p>{OTHER_TEXT}</div></div>""",
    "no h1, open to comments": f"""<article class='post comments-open'>{SUBTITLE}{PARAGRAPHS}
        </article><div id=comments>{COMMENT * 2}</div>""",
    "no h1, long comments": f"""<div>{SUBTITLE}{PARAGRAPHS}</div>
        <div id=comments><h2>Comments</h2>{COMMENT * 9}</div>""",
}

EXTRA_TEXT = make_random_text(40, seed=6)
# Each case is (markup inserted into an article, text expected to be extracted from it).
PARTS = {
    "related work": (
        f"<section id=related-work><p>{EXTRA_TEXT}</p></section>",
        EXTRA_TEXT,
    ),
    "binary search": (
        f"<section id=binary-search><h2>How</h2><p>{EXTRA_TEXT}</section>",
        f"How {EXTRA_TEXT}",
    ),
    "short section": (
        "<section id=related-work class=level2><h2>2 Related work</h2><p>None yet.</section>",
        "2 Related work None yet.",
    ),
    "headed offer": (
        "<div id=newsletter-offer><h2>Our offer</h2><p>Join us.</div>",
        "",
    ),
    "headed notice": (
        "<div id=cookie-notice><h2>Cookie notice</h2><p>We use some.</div>",
        "",
    ),
    "code comment": (
        "<pre>x=1 <span class=hljs-comment># note</span></pre>",
        "x=1 # note",
    ),
    "only a code comment": ("<pre><i class=comment># note</i></pre>", "# note"),
    "table header": ("<table><tr class=header><th>Name</th></tr></table>", "Name"),
    "long table": (f"<table>{'<tr><td>1<td>2' * 9}</table>", " ".join("12" * 9)),
    "table after an advert": (
        "<div class=ad>Buy</div><table><tr><td>1<td>2</table>",
        "1 2",
    ),
    "linked cells": (
        f"<table>{'<tr><td><a href>1</a><td>2' * 9}</table>",
        " ".join("12" * 9),
    ),
    "linked item": ("<ul><li><a href=/>A source</a></li></ul>", "A source"),
    "mixed items": (
        "<ul><li>Plain item<li><a href=/>A source</a></ul>",
        "Plain item A source",
    ),
    "section header": (
        "<section><header><h2>Part</h2></header><p>Two</section>",
        "Part Two",
    ),
    "styled word": ("<p>Take <em class=notice>care</em></p>", "Take care"),
    "menu": (LINKS, ""),
    "advert": (
        "<div class=ad-leaderboard>Buy two for the price of one, today only</div>",
        "",
    ),
    "inline advert": ("<span class=ad>Buy <b>now</b></span>", ""),
    "loose links": ("<div><a href=/a>Share</a> <a href=/b>Print</a></div>", ""),
    "signed posts": (f"<div>{COMMENT * 3}</div>", ""),
    "comments": (f"<div class=comments-area>{COMMENT * 3}</div>", ""),
}


def make_page_with_part(part: str, ending: str = "") -> tuple[str, str]:
    markup, expected_text = PARTS[part]
    page = (
        f"<nav>{LINKS}</nav><article>{TITLE}{PARAGRAPHS}{markup}<p>{ending}</article>"
    )
    return page, " ".join(filter(None, [ARTICLE, expected_text, ending]))


def extract_article_text(page: str) -> str:
    article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    return " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    head = "<head><title>Site</title><style>p{}</style><script>x='</p><p>no'</script></head>"
    assert (
        main_text(f"<!DOCTYPE html><html>{head}<!-- <p>no -->{LAYOUTS[layout]}")
        == ARTICLE
    )


@pytest.mark.parametrize("ending", ["", "Last words."])
@pytest.mark.parametrize("part", PARTS)
def test_keeps_content_and_removes_boilerplate_within_article(part, ending):
    page, expected = make_page_with_part(part, ending)
    assert main_text(page) == expected


def test_removes_comments_with_their_heading():
    replies = (
        f"<h2>Comments</h2><article>{COMMENT}</article><article>{COMMENT}</article>"
    )
    assert main_text(f"<article>{TITLE}{PARAGRAPHS}{replies}</article>") == ARTICLE


def test_extracts_sample_pages_without_semantic_tags_or_classes(medium_dir):
    for (page,) in read_parquet_rows(medium_dir, "pages", "html"):
        plain_page = re.sub(
            r"(</?)(article|aside|footer|header|main|nav|section)\b", r"\1div", page
        )
        assert main_text(
            re.sub(' class="[^"]*"', "", plain_page)
        ) == extract_article_text(page)


def test_all_pages_require_threshold_and_links_require_smoothing(
    monkeypatch, medium_dir
):
    def get_failing_parts() -> set[str]:
        return {
            part
            for part in PARTS
            if main_text(make_page_with_part(part)[0]) != make_page_with_part(part)[1]
        }

    with monkeypatch.context() as patch:
        patch.setattr(html_text, "cluster_threshold", lambda values: 0)
        assert get_failing_parts() == set(PARTS)
        pages = [page for (page,) in read_parquet_rows(medium_dir, "pages", "html")]
        assert not any(main_text(page) == extract_article_text(page) for page in pages)
    monkeypatch.setattr(html_text, "smooth", np.copy)
    assert get_failing_parts() == {"linked item", "mixed items"}


def reference_line_selection(lengths: list[int]) -> list[bool]:
    """Return whether each line meets the density threshold, given text lengths (0 for links)."""
    densities = []
    for i in range(len(lengths)):
        kernel = {
            j: math.exp(-((j - i) ** 2) / 2)
            for j in range(len(lengths))
            if abs(j - i) <= 3
        }
        mean = sum(lengths[j] / 0.2 * weight for j, weight in kernel.items()) / sum(
            kernel.values()
        )
        densities.append(math.log(1 + mean))

    def squared_error(threshold: float) -> float:
        centroid = np.mean([value for value in densities if value >= threshold])
        return sum(
            (value - centroid * (value >= threshold)) ** 2 for value in densities
        )

    best_threshold = min(densities, key=squared_error)
    return [value >= best_threshold for value in densities]


def test_link_retention_between_paragraphs_matches_reference():
    outcomes = set()
    for rng in map(random.Random, range(200)):
        before, after = (
            [rng.randint(5, 900) for _ in range(rng.randint(1, 4))] for _ in "ba"
        )
        num_links = rng.randint(1, 8)
        keep_links = all(
            reference_line_selection(before + [0] * num_links + after)[len(before) :][
                :num_links
            ]
        )
        parts = [
            ["x" * n for n in before],
            ["<a href>link</a>"] * num_links,
            ["y" * n for n in after],
        ]
        page = "<article>" + "".join(
            f"<p>{line}</p>" for part in parts for line in part
        )
        assert (
            main_text(page).split()
            == parts[0] + ["link"] * num_links * keep_links + parts[2]
        )
        outcomes.add((num_links, keep_links))
    assert {(1, True), (4, True), (5, False), (8, False)} <= outcomes


@pytest.mark.parametrize("tag", ["aside", "footer", "nav"])
def test_boilerplate_only_page_returns_empty_text(tag):
    assert main_text(f"{LINKS}<{tag}>{SUBTITLE}<p>{OTHER_TEXT}</p></{tag}>") == ""


@pytest.mark.parametrize(
    "opening", ["<div><p>", "<blockquote>", "<section class=a><b><p>"]
)
def test_content_region_spans_thousands_of_unclosed_elements(opening):
    page = LINKS + f"{opening}{BLOCKS[3]}" * 5_000 + f"{opening}{OTHER_TEXT}"
    assert main_text(page) == " ".join([*[BLOCKS[3]] * 5_000, OTHER_TEXT])


def test_normalizes_entities_whitespace_and_inline_markup():
    page = "<p> caf&eacute; &amp;amp;\n\t<b>bo</b>ld&#33;&nbsp; <a href=x>a</a> link<br>1 < 2 </p>"
    assert main_text(page) == "café &amp; bold! a link 1 < 2"


def test_smoothing_and_cluster_threshold():
    assert smooth(np.full(2, 5.0)) == pytest.approx([5, 5])
    assert smooth(np.eye(15)[7])[6:9] == pytest.approx([0.242, 0.399, 0.242], abs=1e-3)
    assert cluster_threshold(np.array([1, 9, 2, 0, 8, 3, 12.0])) == 8


@given(st.lists(st.sampled_from(TAG_FRAGMENTS)).map("".join))
def test_malformed_html_yields_normalized_whitespace(page):
    text = main_text(page)
    assert text == " ".join(text.split())


def test_handles_edge_case_pages(spark):
    long_page = "<div>" * 5000 + "<p>a line</p>" * 20_000
    edge_case_rows = [
        (None, None),
        (1, ""),
        (2, "bare text"),
        (2, "bare text"),
        (3, LINKS),
        (4, long_page),
    ]
    pages = make_corpus(
        spark,
        [(*row, "old") for row in edge_case_rows],
        "page_id int, html string, text string",
    )
    extracted = extract_main_text(pages)
    assert extracted.columns == [name for name in pages.columns if name != "html"]
    expected_texts = [
        "",
        "",
        "bare text",
        "bare text",
        "",
        " ".join(["a line"] * 20_000),
    ]
    assert [
        text for _, text in collect_sorted(extracted.select("page_id", "text"))
    ] == expected_texts
    assert collect_sorted(extract_main_text(pages.limit(0))) == []


def test_query_extracts_articles_from_sample_pages(spark, medium_dir):
    expected = []
    for page_id, url, page in read_parquet_rows(
        medium_dir, "pages", "page_id", "url", "html"
    ):
        text = extract_article_text(page)
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted(page_texts(spark, medium_dir)) == sorted(expected)
