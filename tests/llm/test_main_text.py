import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabwright.llm import queries
from tabwright.llm.main_text import extract_main_text, main_text
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import read_pandas, make_df

PARAGRAPHS = [generate_text(i, n_words) for i, n_words in enumerate((60, 4, 90, 45))]
BODY = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
ARTICLE = "\n\n".join(["Headline", *PARAGRAPHS])
LINKS = (
    "<ul>" + "".join(f'<li><a href="/{i}">Section {i}</a>' for i in range(8)) + "</ul>"
)
COMMENTS_HTML = "".join(
    f'<div><a href="/u">reader</a><p>{generate_text(i, 150)}</p></div>'
    for i in range(10, 16)
)

LAYOUTS = {
    "marked up": f"<header>Site</header><nav>{LINKS}</nav><article><h1>Headline</h1>{BODY}</article><footer>x</footer>",
    "plain divs": f"<div>{LINKS}</div><div><h1>Headline</h1>{BODY}</div><div>Imprint <a href=/>home</a></div>",
    "headline beside the body": f"<div>{LINKS}</div><div><h1>Headline</h1><div>{BODY}</div></div><div>{LINKS}</div>",
    "layout table": f"<table><tr><td>{LINKS}<td><h1>Headline</h1>{BODY}<td>{LINKS}</table>",
    "longer comments": f'<div><h1>Headline</h1>{BODY}</div><div id="userComments">{COMMENTS_HTML}</div>',
    "longer unmarked comments": f"<div>{LINKS}</div><div><h1>Headline</h1>{BODY}</div><div>{COMMENTS_HTML}</div>",
    "unmarked notice": f"<div>{generate_text(20, 25)}</div>{LINKS}<div><h1>Headline</h1>{BODY}</div><p>All rights reserved</p>",
    "furniture inside": (
        f"<article><header><h1>Headline</h1></header><div class='top ad'>Buy</div>{BODY}{LINKS}"
        "<aside>More</aside><form>Join<button>Go</button></form><p hidden>x</p><p style='display: none'>y</article>"
    ),
    "page inside a form": f'<form><div class="has-sidebar">{LINKS}<div><h1>Headline</h1>{BODY}</div></div></form>',
    "sections": (
        f"<div>{LINKS}</div><div><h1>Headline</h1><section><p>{PARAGRAPHS[0]}<p>{PARAGRAPHS[1]}</section>"
        f"<div>{LINKS}</div><section><p>{PARAGRAPHS[2]}<p>{PARAGRAPHS[3]}</section></div>"
    ),
    "distant parts": (
        f"<div><div class=a><h1>Headline</h1><p>{PARAGRAPHS[0]}<p>{PARAGRAPHS[1]}</div></div><div>{LINKS * 3}</div>"
        f"<div><div class=b><p>{PARAGRAPHS[2]}<p>{PARAGRAPHS[3]}</div></div>"
    ),
    "no container": f"{LINKS}<h1>Headline</h1>{BODY}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_layout(layout):
    head = '<!DOCTYPE html><html><head><title>T</title><script>"</p>"</script><style>p{}</style></head>'
    assert (
        main_text(f"{head}<body><!-- <p>note</p> -->{LAYOUTS[layout]}</body></html>")
        == ARTICLE
    )


@pytest.mark.parametrize("n_first", [1, 3, 10, 12])
def test_extracts_full_article_split_unevenly_across_containers(n_first):
    paragraphs = [generate_text(i, 50) for i in range(13)]
    first, second = (
        "<p>" + "<p>".join(part)
        for part in (paragraphs[:n_first], paragraphs[n_first:])
    )
    page = f"{LINKS}<div class=a><h1>Headline</h1>{first}</div><div>{LINKS}</div><div class=b>{second}</div>"
    assert main_text(page) == "\n\n".join(["Headline", *paragraphs])


def test_keeps_short_text_blocks_without_paragraph_tags():
    lead = generate_text(30, 25)
    ending = generate_text(31, 25)
    page = f"{LINKS}<div>{lead}</div><div><h1>Headline</h1>{BODY}</div>{LINKS}<div>{ending}</div>"
    assert main_text(page) == "\n\n".join([lead, ARTICLE, ending])


@pytest.mark.parametrize(
    "page, text",
    [
        ("<p>a &amp;amp; b&#33; &lt;p&gt; &eacute;</p>", "a &amp; b! <p> é"),
        (
            "<P><b>one\n\t two<br><P>th<i>re</i>e<br>four</p></div></b>",
            "one two\n\nthree four",
        ),
        (
            '<p title="a>b">1 < 2 and <a href=x>a link</a> in a sentence',
            "1 < 2 and a link in a sentence",
        ),
        (
            f"<div class=ad>{PARAGRAPHS[0]}</div><article><p>A.</article><footer>{PARAGRAPHS[2]}</footer>",
            "A.",
        ),
        ("only text", "only text"),
        ("<p>cut off<a href='x", "cut off"),
        (f"<nav>{LINKS}</nav><footer>Imprint</footer>", ""),
        (LINKS, ""),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000, "deep"),
        ("&#" + "9" * 5000 + ";", "�"),
    ],
    ids=lambda value: value[:20],
)
def test_parses_html_leniently(page, text):
    assert main_text(page) == text


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            re.findall(r"<[^>]*>|\w+", " ".join(LAYOUTS.values()))
            + ["<", '"', "&", " "]
        )
    )
)
def test_arbitrary_markup_yields_whitespace_normalized_blocks(fragments):
    text = main_text("".join(fragments))
    assert not text or all(
        block and block == " ".join(block.split()) for block in text.split("\n\n")
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "<p>😀"),
        (3, "<p>😀"),
        (None, f"<article>{BODY * 2000}"),
    ]
    pages = with_conflicting_columns(make_df(spark, "page_id long, html string", rows))
    actual = sorted(
        (row.n_chars, row.text) for row in extract_main_text(pages).collect()
    )
    long_text = "\n\n".join(PARAGRAPHS * 2000)
    assert actual == [
        (0, ""),
        (0, ""),
        (1, "😀"),
        (1, "😀"),
        (len(long_text), long_text),
    ]
    assert extract_main_text(pages.limit(0)).collect() == []


def test_job_extracts_text_blocks_of_each_article(spark, small_dir):
    result = (
        queries.page_texts(spark, small_dir)
        .toPandas()
        .merge(read_pandas(small_dir, "pages"))
    )
    assert len(result) == len(read_pandas(small_dir, "pages"))
    for page in result.itertuples():
        blocks = re.split(
            "<p>|<h1>", re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        )
        words = [
            html.unescape(re.sub("<[^>]*>", "", block)).split() for block in blocks
        ]
        assert page.text == "\n\n".join(" ".join(block) for block in words if block)
