"""Test main-text extraction on synthetic page layouts, the sample corpus and malformed HTML."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linecycle.llm.main_text import (
    LineBlockConfig,
    find_dense_regions,
    extract_main_text,
    extract_page_text,
)
from linecycle.llm.queries import page_texts
from tests.llm.support import generate_words, read_records
from tests.support.results import collect_sorted_rows

FIRST, SECOND, NOISE = (" ".join(generate_words(seed, 60)) for seed in range(3))
ARTICLE_HTML = f"<h1>Title</h1><p>{FIRST}</p><p>Yes.</p><p>{SECOND}</p><p>End.</p>"
ARTICLE_TEXT = f"Title\n{FIRST}\nYes.\n{SECOND}\nEnd."
LINKS_HTML = "<ul>" + "<li><a href='/'>A link with a long name</a>" * 12 + "</ul>"


def test_dense_regions_span_from_density_rise_to_drop():
    line_lengths = [9, 0, 0, 0, 5, 0, 40, 45, 0, 0, 3, 0, 0, 0, 20, 0, 0, 0, 80]
    assert list(find_dense_regions(line_lengths, LineBlockConfig())) == [
        slice(2, 11),
        slice(16, 19),
    ]


@pytest.mark.parametrize(
    "page",
    [
        f"<div>Site</div><div>{LINKS_HTML}</div><div><div>{ARTICLE_HTML}</div></div><div>Share this page</div><div>© Site</div>",
        f"<div><div>{NOISE[:150]}</div></div><div><div>{ARTICLE_HTML}</div></div><div><div>{NOISE[:150]}</div></div>",
        f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<td>{LINKS_HTML}</table>",
        f"<header><h1>Site</h1>{NOISE}</header><main>{ARTICLE_HTML}<section id=comments><p>{NOISE * 9}</section></main>",
        f"<div>{NOISE * 9}</div><article>{ARTICLE_HTML}<footer>{NOISE}</footer></article><aside>{NOISE}</aside>",
        f"<div class='cookie-bar'>{NOISE}</div><div class='has-sidebar'>{ARTICLE_HTML}<div class=sidebar>{NOISE}</div></div>",
        f"<form><input value='a>b'>{LINKS_HTML}<div>{ARTICLE_HTML}</div></form><form><label>{NOISE}</label></form>",
        f"<ARTICLE>{ARTICLE_HTML.replace('<p>Yes', f'<div class=ad><div>{NOISE}</div></div><p>Yes')}<p hidden>{NOISE}",
        f"<title>{NOISE}</title><script>'</p>{NOISE}'</script><style>p {{}}</style><!-- <p>{NOISE} -->{ARTICLE_HTML}<script>x",
        f"<article><header>{ARTICLE_HTML.replace('</h1>', '</h1></header>')}</article><article>{NOISE[:99]}</article>",
    ],
)
def test_extracts_article_and_removes_boilerplate(page):
    assert extract_page_text(page) == ARTICLE_TEXT


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p> a\n\t<b>b</b>c&nbsp; <a href=x>d</a> </p><p>e<br>f", "a bc d\ne\nf"),
        ("<p>&lt;p&gt; &amp;amp; &#233;&#xE9; &copy 1 < 2", "<p> &amp; éé © 1 < 2"),
        ("<p>&#" + "0" * 5000 + "65; &#" + "9" * 5000 + ";", "A \ufffd"),
        (
            "<h2 id='related-work'>Related</h2><pre><span class='comment'># note</span></pre>",
            "Related\n# note",
        ),
        (
            f"<nav>{LINKS_HTML}</nav><div class='ad'>{NOISE}</div><article><h1>Hi</h1></article>",
            "Hi",
        ),
        (f"<nav>{LINKS_HTML}</nav><footer>{NOISE}</footer>", ""),
        ("no markup", "no markup"),
    ],
    ids=range(7),
)
def test_handles_html_entities_whitespace_and_short_pages(page, text):
    assert extract_page_text(page) == text


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/='\"&#;!- x\n",
                *"<p </p> <article> </article> <nav> <script> <!--".split(),
            ]
        )
    )
)
def test_arbitrary_markup_yields_whitespace_normalized_lines(fragments):
    text = extract_page_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


@pytest.mark.parametrize(
    "fragment",
    ["<", "<a ", '<a b="', "<div>", "</div>", "<!--", "<script ", "&#1", "<b><p>x"],
)
def test_handles_long_runs_of_malformed_html(fragment):
    assert extract_page_text(f"<article>{FIRST}</article>{fragment * 100_000}") == FIRST


def test_query_extracts_all_sample_articles(spark, sample):
    expected = []
    for page in read_records(sample, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[
            1
        ].replace("<b>", "")
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("</?(?:h1|p|br)>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_rows(page_texts(spark, sample)) == sorted(expected)


def test_text_density_finds_most_sample_articles_without_semantic_tags(sample):
    pages = [page["html"] for page in read_records(sample, "pages")]
    div_pages = [
        re.sub("<(/?)(?:nav|article|footer|div)[^>]*>", r"<\1div><\1div>", page)
        for page in pages
    ]
    assert sum(
        extract_page_text(page) == extract_page_text(div_page)
        for page, div_page in zip(pages, div_pages)
    ) >= 0.9 * len(pages)


def test_handles_null_empty_duplicate_and_long_pages_with_column_collision(frame):
    schema = "page_id bigint, html string, text int"
    pages_df = frame(
        schema,
        (1, None, 0),
        (1, None, 0),
        (2, f"<p>{FIRST}" * 10_000, 0),
        (None, "", 0),
    )
    expected = [(1, ""), (1, ""), (2, "\n".join([FIRST] * 10_000)), (None, "")]
    assert collect_sorted_rows(extract_main_text(pages_df).drop("html")) == expected
    assert collect_sorted_rows(extract_main_text(frame(schema))) == []
