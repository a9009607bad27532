"""Tests for main text extraction: line parsing, alignment and page diffing. All pages are synthetic."""

import html
import random
import re
from functools import cache
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from starloom.llm import jobs
from starloom.llm.alignment import common_subsequence
from starloom.llm.html_lines import FURNITURE, parse_page
from starloom.llm.page_text import extract_main_text
from starloom.operators.numbering import BLOCK_ROWS
from tests.llm.samples import SAMPLE_DIR, make_df, random_text, read_sample_rows
from tests.support import assert_same_rows


def make_pages_df(spark, rows):
    return make_df(
        spark, {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}, rows
    )


def make_non_semantic_page(template, *lines):
    """Build a page with no semantic markup to distinguish boilerplate from main text."""
    blocks = [f"{template} top", *lines, f"{template} bottom"]
    return f"<title>{lines[0]}</title>" + "".join(
        f"<div>{block}</div>" for block in blocks
    )


@given(
    st.lists(st.integers(0, 4), max_size=25), st.lists(st.integers(0, 5), max_size=25)
)
def test_alignment_is_longest_common_subsequence(a, b):
    @cache
    def lcs_length(i, j):
        if i == len(a) or j == len(b):
            return 0
        return max(
            lcs_length(i + 1, j),
            lcs_length(i, j + 1),
            lcs_length(i + 1, j + 1) + (a[i] == b[j]),
        )

    mask_a, mask_b = common_subsequence(np.array(a), np.array(b))
    assert np.array(a)[mask_a].tolist() == np.array(b)[mask_b].tolist()
    assert mask_a.sum() == lcs_length(0, 0)


@pytest.mark.parametrize(
    "markup, expected",
    [
        (
            "<P>a <b>b</B>c\n\t d<br>e<p>&lt;p&gt; &amp;amp; &#233;",
            ["a bc d e", "<p> &amp; é"],
        ),
        ("<script>x='</p>'</script><!-- <p>no --><style>p{}</style>1 < 2", ["1 < 2"]),
        ('<p title="a>b">x <span class="ad">buy</span>y<i hidden>z</i>', ["x y"]),
        (
            "<nav><ul><li>a<li>b</nav><div>c<br><br>d</div><form>e</form><footer>f",
            ["c", "d"],
        ),
        (
            "<p>out<article><header><h1>t</h1><p>by</header><p>in<article>re</article>",
            ["t", "in"],
        ),
        (
            '<body class="sidebar"><div class="has-sidebar">a</div><div id="comments">b',
            ["a"],
        ),
        (
            '<div><a href="/">Home</a> <a href="/x">X</a></div><p>a <a href="/">b</a>',
            ["a b"],
        ),
        ("<ul><li>a<li>b</ul></div></b><table><tr><td>c<td>d", ["a", "b", "c", "d"]),
        (
            '<div class="content-sidebar-wrap"><article>a</article><div class="sidebar">b',
            ["a"],
        ),
        (
            '<div class="site nav-closed"><nav>n</nav><article><p>a</article><p>long aside',
            ["a"],
        ),
        ("<form><article>a<form>f</form></article><button>b</button></form>", ["a"]),
        ('<p>a<div id="comments"><article>a longer comment</article></div>', ["a"]),
        (
            '<article><section id="related-work"><h2 id="social">a</h2><p>b</section>',
            ["a", "b"],
        ),
        (
            '<article><p>a<div class="big share-buttons">s</div><p id="ad-slot-2">buy',
            ["a"],
        ),
        ("a &#" + "9" * 5000 + "; <p", ["a �"]),
    ],
)
def test_parse_page_classifies_lines_by_markup(markup, expected):
    assert [
        text for text, role in parse_page(markup)[1] if role != FURNITURE
    ] == expected


def test_page_diffing_handles_edge_cases(spark, as_if_large):
    many_lines = [random_text(seed, 20) for seed in range(5000)]
    article_html = (
        "<article><p>{}<p>A famous quote<div class='x'>Tell a friend</div></article>"
    )
    cases = [
        (
            1,
            "https://a.example/news/1",
            make_non_semantic_page("News", "first", "one"),
            "first\n\none",
        ),
        (
            2,
            "http://A.example:80/news/2#top",
            make_non_semantic_page("News", "second"),
            "second",
        ),
        (
            2,
            "http://A.example:80/news/2#top",
            make_non_semantic_page("News", "second"),
            "second",
        ),
        (
            3,
            "https://a.example/news/2?print",
            make_non_semantic_page("News", "second", "p"),
            "second\n\np",
        ),
        (
            4,
            "https://a.example/news/3",
            make_non_semantic_page("News", *many_lines),
            "\n\n".join(many_lines),
        ),
        (5, "https://a.example/shop/1", make_non_semantic_page("Shop", "hat"), "hat"),
        (
            None,
            "https://a.example/shop/2",
            make_non_semantic_page("Shop", "cap"),
            "cap",
        ),
        (
            6,
            "https://b.example/news/1",
            make_non_semantic_page("News", "x"),
            "News top\n\nx\n\nNews bottom",
        ),
        (
            7,
            "https://c.example/1",
            article_html.format("Rain"),
            "Rain\n\nA famous quote",
        ),
        (8, "https://c.example/2", article_html.format("Sun"), "Sun\n\nA famous quote"),
        (9, None, "<nav>menu</nav>no address", "no address"),
        (10, "not a url", "plain", "plain"),
        (11, "https://d.example/", None, ""),
        (12, "https://d.example/a", "", ""),
        (13, "https://d.example/b", "alone", "alone"),
    ]
    result_df = extract_main_text(make_pages_df(spark, cases))
    assert_same_rows(
        result_df, [(page_id, url, text) for page_id, url, _, text in cases]
    )


@pytest.mark.parametrize("variants", [3, BLOCK_ROWS + 5])
def test_removes_boilerplate_from_every_article_variant(spark, as_if_large, variants):
    def make_variant_cases(url, template):
        story = "A story that is longer than any other line"
        return [
            (
                f"{url}?utm={n}",
                make_non_semantic_page(template, story, f"at {n}"),
                f"{story}\n\nat {n}",
            )
            for n in range(variants)
        ]

    untitled_html = (
        "<nav>advert {}</nav><div>News top</div><div>brief</div><div>News bottom</div>"
    )
    cases = [
        ("//a.example/news/1", make_non_semantic_page("News", "first"), "first"),
        *make_variant_cases("//a.example/news/2", "News"),
        (
            "//a.example/other",
            make_non_semantic_page("Other", "x"),
            "Other top\n\nx\n\nOther bottom",
        ),
        *make_variant_cases("//a.example/shop/1", "Shop"),
        ("//a.example/shop/2", make_non_semantic_page("Shop", "cap"), "cap"),
        *(
            (url, markup, f"Shop top\n\n{text}\n\nShop bottom")
            for url, markup, text in make_variant_cases("//b.example/alone", "Shop")
        ),
        *(
            (f"//c.example/1?utm={n}", untitled_html.format(n), "brief")
            for n in range(variants)
        ),
        ("//c.example/2", make_non_semantic_page("News", "last"), "last"),
    ]
    result_df = extract_main_text(
        make_pages_df(spark, [(i, *case) for i, case in enumerate(cases)])
    )
    assert_same_rows(
        result_df, [(i, url, text) for i, (url, _, text) in enumerate(cases)]
    )


def test_pages_sharing_site_wide_title_are_not_treated_as_variants(spark):
    def make_page(*lines):
        blocks = [
            "Home and news",
            *lines,
            "A footer that is far longer than any of the stories",
        ]
        return "<title>The site</title>" + "".join(
            f"<div>{block}</div>" for block in blocks
        )

    stories = [f"Story number {n}" for n in range(5)]
    long_text = random_text("long", 200)
    cases = [(f"//a.example/{n}", [story]) for n, story in enumerate(stories)]
    cases += [
        (f"//b.example/read?id={n}&ref=x", [story]) for n, story in enumerate(stories)
    ]
    cases += [
        (f"//a.example/2-{suffix}", [long_text, suffix])
        for suffix in ("first", "again")
    ]
    rows = [(i, url, make_page(*lines)) for i, (url, lines) in enumerate(cases)]
    expected = [(i, url, "\n\n".join(lines)) for i, (url, lines) in enumerate(cases)]
    assert_same_rows(extract_main_text(make_pages_df(spark, rows)), expected)


def test_random_non_semantic_sites_match_reference_diff(spark):
    # Template lines keep their order, so the longest common subsequence is exactly the shared lines.
    rng = random.Random(0)
    sites = {f"h{i}.example": {} for i in range(12)}
    for i in range(300):
        (host,) = rng.choices(list(sites), [1.7**n for n in range(len(sites))])
        lines = [f"template line {n}" for n in range(12) if rng.random() < 0.6]
        lines.insert(rng.randint(0, len(lines)), f"story {i}")
        sites[host][f"/{'/'.join(rng.choices('abc', k=2))}/{i}"] = lines

    cases = [
        (None, None, None, ""),
        (None, "//empty.example/", "", ""),
        (0, None, "x", "x"),
    ]
    for host, site in sites.items():
        paths = sorted(site)
        for index, path in enumerate(paths):
            neighbours = paths[:index][-1:] + paths[index + 1 :][:1]
            nearest = max(
                neighbours,
                key=lambda other: len(commonprefix([path, other])),
                default=None,
            )
            text = "\n\n".join(
                line for line in site[path] if line not in site.get(nearest, [])
            )
            markup = "".join(f"<div>{line}</div>" for line in site[path])
            cases += [
                (len(cases), f"https://{host}{path}", markup, text)
            ] * rng.randint(1, 2)
    result_df = extract_main_text(make_pages_df(spark, cases))
    assert_same_rows(
        result_df, [(page_id, url, text) for page_id, url, _, text in cases]
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(make_pages_df(spark, [])).collect() == []


def test_page_texts_job_on_sample_data(spark):
    def extract_article_text(markup):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", markup)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    rows = [
        (*row[:2], extract_article_text(row[2]))
        for row in read_sample_rows("pages", "page_id", "url", "html")
    ]
    assert_same_rows(
        jobs.page_texts(spark, SAMPLE_DIR), [(*row, len(row[2])) for row in rows]
    )
