"""Tests for main text extraction across a range of synthetic HTML layouts."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starloom.llm.main_text import extract_main_text, html_to_main_text
from starloom.llm.queries import page_texts
from starloom.llm.tables import CORPUS_TABLES
from tests.llm.support import generate_prose, read_stored_rows
from tests.support.compare import collect_sorted_rows
from tests.support.rows import create_df

PARAGRAPHS = [
    generate_prose(1, 60),
    "Short.",
    generate_prose(2, 90),
    generate_prose(3, 40),
    generate_prose(4, 70),
]
ARTICLE = " ".join(["The title", *PARAGRAPHS])
BOILERPLATE_TEXT = generate_prose(9, 45)


def to_html_paragraphs(paragraphs):
    return "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)


TITLE = "<h1>The title</h1>"
BODY = TITLE + to_html_paragraphs(PARAGRAPHS)
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(9))
    + "</ul>"
)

LAYOUTS = {
    "semantic tags": f"<header><h1>Site</h1><p>{BOILERPLATE_TEXT}</header><nav>{LINKS}</nav><main><article>"
    f"<header>{TITLE}</header>{to_html_paragraphs(PARAGRAPHS)}</article><aside>{BOILERPLATE_TEXT}</aside></main>"
    f"<footer>{BOILERPLATE_TEXT}</footer>",
    "nameless blocks": f"<div>{LINKS}</div><div><p>{BOILERPLATE_TEXT}</div><div><div>{BODY}</div>"
    f"<div><h3>More</h3>{LINKS}</div></div><div>{BOILERPLATE_TEXT}</div>",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<td>{LINKS}<tr><td>{BOILERPLATE_TEXT}</table>",
    "line breaks": f"<div>{LINKS}</div><div>{TITLE}{'<br><br>'.join(PARAGRAPHS)}</div><p>Bye</p>",
    "longer comments": f"<div>{BODY}</div><section id='readerComments'>"
    + f"<article>{to_html_paragraphs([BOILERPLATE_TEXT] * 9)}</article>" * 5,
    "divided by an advert": f"{LINKS}<div>{TITLE}<div>{to_html_paragraphs(PARAGRAPHS[:3])}</div>"
    f"<div class='ad-slot'>{BOILERPLATE_TEXT}</div><div>{to_html_paragraphs(PARAGRAPHS[3:])}</div></div>{LINKS}",
    "furniture within": f"<article>{BODY}<div class=share>{BOILERPLATE_TEXT}</div>{LINKS}<form><p>{BOILERPLATE_TEXT}"
    f"<button>Go</button></form><p hidden>{BOILERPLATE_TEXT}</p><script>a='</p><p>x'</script></article>",
    "form around all": f"<form><div class='has-sidebar'>{LINKS}<div>{BODY}</div></div></form>",
    "misleading names": f"<div class='comments-open sidebar-left'>{BODY}</div>"
    f"<div class=comments>{to_html_paragraphs([BOILERPLATE_TEXT] * 12)}</div>",
    "nothing closed": f"<title>Tab</title><body>{LINKS}<div>{TITLE}<p><b>{'<p>'.join(PARAGRAPHS)}",
    "deep nesting": "<div>" * 5000 + BODY,
    "furniture of several lines": f"<article>{BODY}<p class=ad>Buy<br>{BOILERPLATE_TEXT}<p hidden>Gone<br>"
    f"{BOILERPLATE_TEXT}<p class=newsletter><label>Join</label> <input name=mail> {BOILERPLATE_TEXT}</article>",
    "inline adverts": f"<article>{BODY}<span class=advert>{BOILERPLATE_TEXT}</span><ins class=ad>{BOILERPLATE_TEXT}</ins>"
    "<a class=sponsored href=/buy>Buy now</a></article>",
    "roles and labels": f"<article>{TITLE}<div aria-label='How to share a menu'>"
    f"{to_html_paragraphs(PARAGRAPHS)}</div><div role=dialog>{BOILERPLATE_TEXT}</div><div role=alert>{BOILERPLATE_TEXT}</div>"
    f"<div aria-label=Advertisement>{BOILERPLATE_TEXT}</div></article>",
    "comments known by their heading": f"<div>{BODY}</div><div><h3>Reader comments (12)</h3>"
    f"{to_html_paragraphs([BOILERPLATE_TEXT] * 12)}</div>",
    "comments within the article": f"<article>{BODY}<section><h2>2 Kommentare</h2>"
    f"<article>{BOILERPLATE_TEXT}</article><article>{BOILERPLATE_TEXT}</article></section></article>",
    "longer text beside the article": f"<article>{BODY}</article><div>{to_html_paragraphs([BOILERPLATE_TEXT] * 12)}",
    "title above the article": f"<main>{TITLE}<article>{to_html_paragraphs(PARAGRAPHS)}</article></main>",
    "title in a wrapper": f"{LINKS}<main><header>{TITLE}</header>{LINKS}"
    f"<div>{to_html_paragraphs(PARAGRAPHS)}</div></main>",
    "lead before the body": f"{LINKS}<div><p>Home</p>{TITLE}<p class=lead>{PARAGRAPHS[0]}</p>"
    f"<div class=text>{to_html_paragraphs(PARAGRAPHS[1:])}</div></div>",
    "site name before the title": f"<div><h1>Site</h1><div>{BODY}</div></div>{LINKS}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert html_to_main_text(LAYOUTS[layout]) == ARTICLE


def test_normalizes_inline_markup_entities_and_whitespace():
    page = "<p> un<b>bro</b>ken\n\t<a href=x>R&amp;D</a> &#233;&lt;p&gt;<!-- no --></p><p>a<br>b"
    assert html_to_main_text(page) == "unbroken R&D é<p> a b"


def test_uncommon_tags_and_inline_ads_do_not_split_words():
    page = "<p>un<my-mark>bro</my-mark>ken <label>wo</label>rd<span class=ad> Buy!</span>s</p>"
    assert html_to_main_text(page) == "unbroken words"


def test_preserves_article_section_about_comments():
    section = "<h2>Comments</h2><pre>x = 1 <span class=comment># one</span></pre>"
    assert (
        html_to_main_text(f"<article>{BODY}{section}</article>")
        == f"{ARTICLE} Comments x = 1 # one"
    )


def test_preserves_article_lists_tables_and_blockquotes():
    elements = f"<ul><li>one<li>two</ul><table><tr><td>a<td>b</table><blockquote>{BOILERPLATE_TEXT}</blockquote>"
    assert (
        html_to_main_text(f"{LINKS}<div>{BODY}{elements}</div>")
        == f"{ARTICLE} one two a b {BOILERPLATE_TEXT}"
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <a href> </a> <nav> <li> <svg> <br/> <![ <!-- & < x "
            "<h1> </h1> <article> </article> <main> <x-y> Comments".split(" ")
        )
        | st.text(max_size=3)
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = html_to_main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_handles_edge_case_pages(spark):
    long_page = f"{LINKS}<div>{to_html_paragraphs(PARAGRAPHS * 1000)}</div>"
    html_pages = [
        None,
        "",
        f"<nav>{BOILERPLATE_TEXT}</nav>",
        LINKS,
        "bare \U0001f436",
        long_page,
    ]
    rows = [
        {"page_id": page_id, "html": page} for page_id, page in enumerate(html_pages)
    ]
    pages_df = create_df(spark, CORPUS_TABLES["pages"], [*rows, rows[-1]]).withColumn(
        "text", F.lit(1)
    )
    expected_texts = [
        "",
        "",
        "",
        "",
        "bare \U0001f436",
        *[" ".join(PARAGRAPHS * 1000)] * 2,
    ]
    assert [row[1:] for row in collect_sorted_rows(extract_main_text(pages_df))] == [
        (None, text, len(text)) for text in expected_texts
    ]
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_extracts_stored_articles_with_and_without_semantic_tags(spark, small_dir):
    text_by_page_id = dict(
        collect_sorted_rows(page_texts(spark, small_dir), "page_id", "text")
    )
    pages = read_stored_rows(small_dir, "pages")
    non_semantic_matches = 0
    for page in pages:
        article_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        expected_text = " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article_html)).split()
        )
        assert text_by_page_id[page["page_id"]] == expected_text
        non_semantic_html = re.sub(
            '(</?)(article|nav|footer|div class="ad")>', r"\1div>", page["html"]
        )
        non_semantic_matches += html_to_main_text(non_semantic_html) == expected_text
    assert non_semantic_matches >= 0.9 * len(pages)
