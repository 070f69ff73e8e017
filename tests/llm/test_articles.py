"""Tests for article extraction. The pages and their malformed markup are synthetic."""

import html
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickrank.llm.articles import article_text, extract_articles
from clickrank.llm.plans import page_articles
from tests.llm.corpus import make_prose, table
from tests.support import rows

PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "html": pa.string(), "text": pa.string()}
)

ONE, TWO, THREE, CHATTER = (
    make_prose(seed, 40).replace(" the ", ", the ") for seed in range(4)
)
BODY = f"<p>{ONE}</p><p>{TWO}</p>"
LINKS = "".join(f'<li><a href="/{n}">{make_prose(n + 10, 8)}</a>' for n in range(12))
COMMENTS = f"<div><p>{CHATTER}</p><p>{CHATTER}</p></div>" * 6


@pytest.mark.parametrize(
    "page",
    [
        f"<header>{CHATTER}</header><nav>{LINKS}</nav><article>{BODY}</article><footer>c</footer>",
        f"<div><ul>{LINKS}</ul></div><div>{BODY}</div><div>Imprint</div>",
        f'<div class="post">{BODY}</div><div id="readerComments">{COMMENTS}</div>',
        f'<article>{BODY}<section class="comment-list">{COMMENTS}</section></article>',
        f'<article><p>{ONE}</p><div class="ad-slot">{CHATTER}</div><p>{TWO}</p></article>',
        f"<main>{BODY}<aside>{CHATTER}</aside><form><p>{CHATTER}</p></form><ul>{LINKS}</ul></main>",
        f'<div>{BODY}<p hidden>a</p><p style="display: none">b</p><!-- <p>c</p> --></div>',
        f"<div><script>a = '</p><p>b';</script><style>p > b {{}}</style>{BODY}</div>",
        f"<table><tr><td><ul>{LINKS}</ul><td>{ONE}<br>{TWO}</table>",
        f'<form><div class="sidebar-layout"><article>{BODY}</article></div></form>',
        f'<div class="part"><p>{ONE}</p></div><div>Buy now</div><div class="part">{TWO}</div>',
        f"<title>{CHATTER}</title><P><b>{ONE}<br><p><i>{TWO}</span></div>",
        "<div>" * 20_000 + BODY,
        f'<article class="tag-social">{BODY}<article class="comment">{COMMENTS}</article>',
        f"<font><article><p>{ONE}</font></p>{TWO}</article>",
        f'<p>{CHATTER}</p><form><article><h1>{ONE}</h1><h2 id="social-life">{TWO}</h2></form>',
        f"<div>{BODY}</div><div><h3>12 Comments</h3>{COMMENTS}</div>",
        f"<main><div>{BODY}</div><section><h2>Kommentare (6)</h2>{COMMENTS}</section></main>",
        f"<article>{BODY}<div><h3>Leave a reply</h3>{CHATTER}{COMMENTS}</div></article>",
        f"<div>{BODY}</div><div><h3>Comments</h3>{COMMENTS}</div>",
        f'<div>{BODY}<ol class="commentlist">{COMMENTS}</ol><p id="disqus_thread">{CHATTER}</div>',
    ],
    ids=range(21),
)
def test_extracts_article_without_boilerplate(page):
    assert article_text(page) == f"{ONE} {TWO}"


def test_preserves_all_block_types_in_document_order():
    page = f"""<div class="ad">{CHATTER}</div><article><header><h1>Title</h1></header>Lead
        <section><p>{ONE}</p><ul><li>x<li>y</ul><blockquote>{TWO}</blockquote></section>
        <p>Ok.<table><tr><td>1<td>2</table><p><a href="/">A source</a></p>
        <pre>z <span class="comment"># why</span></pre></article>"""
    assert article_text(page) == f"Title Lead {ONE} x y {TWO} Ok. 1 2 A source z # why"


def test_keeps_article_sections_titled_comments():
    page = f"<article><p>{ONE}<section><h2>Comments</h2>{TWO}</section><h2>2 comments</h2>{THREE}"
    assert article_text(page) == f"{ONE} Comments {TWO} 2 comments {THREE}"


def test_keeps_title_and_prose_adjacent_to_main_container():
    page = f"<h1>Title</h1><div>{BODY}</div><p>{THREE}</p><p>Top</p><div>{LINKS}</div>"
    assert article_text(page) == f"Title {ONE} {TWO} {THREE}"


def test_entities_are_decoded_once_and_inline_tags_add_no_whitespace():
    page = "<p> caf&eacute;\n\t&amp;lt; <b>un</b>broken&#x21; 1 < 2 &am</p>"
    assert article_text(page) == "café &lt; unbroken! 1 < 2 &am"


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <li> <td> <tr> <a> </a> <b> </b> <nav> <article> <form> <h1> "
            "</body> <script> <![ <![if]> <!-- <? < > &# &#99999999999; <div/> word".split()
        )
    )
)
def test_handles_malformed_markup(fragments):
    text = article_text("".join(fragments))
    assert text == " ".join(text.split())


def test_handles_null_empty_duplicate_and_large_pages(spark):
    large_page = f"<article>{f'<p>{ONE}' * 10_000}"
    pages = [
        (None, None),
        (1, ""),
        (2, "<nav>a</nav>"),
        (3, "b", "old"),
        (3, "b"),
        (4, large_page),
    ]
    expected = [
        (1, ""),
        (2, ""),
        (3, "b"),
        (3, "b"),
        (4, " ".join([ONE] * 10_000)),
        (None, ""),
    ]
    assert (
        rows(extract_articles(table(spark, PAGE_SCHEMA, pages)), "page_id", "text")
        == expected
    )
    assert rows(extract_articles(table(spark, PAGE_SCHEMA, []))) == []


def test_extracts_article_element_text_from_sample_pages(spark, data_root):
    def build_expected_row(page: dict) -> tuple:
        article_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())
        return page["page_id"], page["url"], text, len(text)

    pages = pq.read_table(data_root / "sf0.1/pages.parquet").to_pylist()
    assert rows(page_articles(spark, str(data_root / "sf0.1"))) == sorted(
        map(build_expected_row, pages)
    )
