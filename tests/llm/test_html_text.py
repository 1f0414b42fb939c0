"""Tests for HTML main content extraction. All pages defined here are synthetic."""

import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pledgelens.llm import html_text, queries
from pledgelens.llm.html_text import extract
from tests.llm.corpora import with_conflicting_columns, prose

RNG = random.Random(1)
TITLE = prose(RNG, 6)
BODY = [prose(RNG, count) for count in (70, 4, 55, 90, 35, 60)]
NOISE = [prose(RNG, count) for count in (8, 14, 30, 400)]
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{prose(RNG, 2)}</a>' for n in range(8))
    + "</ul>"
)


def render_paragraphs(texts):
    return "".join(f"<p>{text}</p>" for text in texts)


ARTICLE = f"<h1>{TITLE}</h1>{render_paragraphs(BODY)}"
COMMENT = f'<div><a href="/u">someone</a><p>{NOISE[2]}</p></div>'
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1>{LINKS}</header><main><article><header><h1>{TITLE}</h1>
        <span>{NOISE[0]}</span></header>{render_paragraphs(BODY)}<footer>{NOISE[0]}</footer></article>
        <section id="comments"><article><p>{NOISE[3]}</p></article></section></main><aside>{NOISE[3]}</aside>""",
    "named": f"""<div class="cookie-notice">{NOISE[2]}</div><div class="page has-sidebar"><div class="post">
        <h1>{TITLE}</h1>{render_paragraphs(BODY[:3])}<div class="adSlot">{NOISE[1]}</div>{LINKS}{render_paragraphs(BODY[3:])}
        <form><label>{NOISE[0]}</label><input></form></div><div id="sidebar">{NOISE[3]}</div></div>""",
    "anonymous": f"""<div>{LINKS}</div><div>{NOISE[1]}</div><div><div>{ARTICLE}</div><div>{COMMENT * 4}</div>
        <div><h3>{NOISE[0]}</h3>{LINKS}</div></div><div>{NOISE[1]}</div>""",
    "outweighed by comments": f"""<div><p>{NOISE[2]}</p></div><div><div><h1>{TITLE}</h1></div>
        <div>{render_paragraphs(BODY[:3])}<div>{NOISE[0]}</div>{render_paragraphs(BODY[3:])}</div></div>
        <div>{f"<div><b>Ka</b><p>{NOISE[3]}</p></div>" * 9}</div>
        <div><h3>2 responses</h3>{render_paragraphs([NOISE[3]] * 5)}</div>""",
    "table": f"<table><tr><td colspan=2>{NOISE[0]}<tr><td>{LINKS}<td>{ARTICLE}<tr><td>{NOISE[1]}</table>",
    "split": f"""<div>{LINKS}</div><div><h1>{TITLE}</h1><div class="x1">{render_paragraphs(BODY[:2])}</div>
        <div class="x2">{NOISE[0]}</div><div class="x1">{render_paragraphs(BODY[2:])}</div></div><div>{NOISE[0]}</div>""",
    "sections": f"""{LINKS}<article><h1>{TITLE}</h1><section>{render_paragraphs(BODY[:2])}</section>
        <section>{render_paragraphs(BODY[2:])}</section></article><div hidden>{NOISE[3]}</div>""",
    "line breaks": f"<div>{LINKS}</div><div><h1>{TITLE}</h1>{'<br><br>'.join(BODY)}</div><div>{NOISE[0]}</div>",
    "wrapped in a form": f'<form id="f"><div>{LINKS}</div><div>{ARTICLE}</div></form>',
    "unclosed": f"<nav>{LINKS}</nav><div><h1>{TITLE}</h2><p><b>{'<p>'.join(BODY)}</div><footer>{NOISE[2]}",
    "bare": ARTICLE,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    head = "<!DOCTYPE html><html><head><title>t</title><style>p{}</style><script>a='</p>'</script></head><body>"
    assert extract(head + LAYOUTS[layout]).split("\n") == [TITLE, *BODY]


THREADS = {
    "signed above": f"<div>{COMMENT * 6}</div>",
    "signed below": f"<div><h3>Ka lo</h3>{f'<div><p>{NOISE[3]}</p><time>today</time></div>' * 3}</div>",
    "listed": f"<ol>{f'<li><b>Ka</b><p>{NOISE[3]}</p><a href=/r>Reply</a></li>' * 4}</ol>",
    "in paragraphs": f"<div>{f'<p><a href=/u>Ka</a>: {NOISE[3]}</p>' * 5}</div>",
}


@pytest.mark.parametrize("thread", THREADS)
def test_removes_comment_thread_inside_article_or_on_page_without_headline(thread):
    assert extract(f"<div>{ARTICLE}{THREADS[thread]}</div>").split("\n") == [
        TITLE,
        *BODY,
    ]
    assert (
        extract(f"<div>{render_paragraphs(BODY)}</div>{THREADS[thread]}").split("\n")
        == BODY
    )


def test_sections_ending_in_link_are_not_treated_as_comments():
    section = f'<div>{render_paragraphs(BODY)}<div><a href="#top">Top</a></div></div>'
    page = (
        f"<article><h1>{TITLE}</h1><p>{NOISE[2]}</p><div>{section * 2}</div></article>"
    )
    assert extract(page).split("\n") == [TITLE, NOISE[2], *BODY, *BODY]


def test_keeps_sentence_with_long_link_regardless_of_tag():
    sentence = f'<div>{NOISE[0]} <a href="/x">{NOISE[2]}</a></div><div><a href="/y">{NOISE[1]}</a> Ka.</div>'
    page = f"<article><div>{BODY[0]}</div>{sentence}</article>"
    assert extract(page).split("\n") == [BODY[0], f"{NOISE[0]} {NOISE[2]}"]


def test_splits_blocks_decodes_entities_and_normalises_whitespace():
    page = f"""<article><p> a&amp;b\n\t&#233;&#x1F600;&nbsp;<i>c</i>d <a href="/">e</a><!-- f --></p><pre>g\n h</pre>
        <ul><li>i<li>j</ul><blockquote><p>{BODY[0]}</p></blockquote><table><tr><td>k<td>l</table>m &lt;p&gt;</article>"""
    assert extract(page).split("\n") == [
        "a&b é😀 cd e",
        "g h",
        "i",
        "j",
        BODY[0],
        "k",
        "l",
        "m <p>",
    ]


def test_page_truncated_inside_tag_does_not_leak_markup():
    assert extract("<p>1 < 2, and so" + ' <a href="/x' * 50_000) == "1 < 2, and so"


def test_links_reduce_composite_density():
    densities = [
        html_text.composite_density(400, chars, 4, tags, 0.2)
        for chars, tags in [(0, 0), (40, 1), (400, 4)]
    ]
    assert densities[0] > densities[1] > densities[2] == 0


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            re.findall(r"<[^>]*>", "".join(LAYOUTS.values()))
            + [*"<>&", "<![", "<!", "word"]
        )
    )
)
def test_malformed_html_yields_trimmed_lines(fragments):
    text = extract("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_extract_pages_handles_edge_cases(spark):
    paragraphs = [f"{BODY[0]} {i}" for i in range(5000)]
    rows = [
        (1, "u", None),
        (2, None, ""),
        (None, "u", f"<nav>{LINKS}</nav>"),
        *[(4, "u", "plain 😀")] * 2,
    ]
    rows += [(5, "u", "<div>" * 5000 + "deep"), (6, "u", render_paragraphs(paragraphs))]
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    actual = html_text.extract_pages(
        with_conflicting_columns(pages_df, "text", "n_chars")
    ).collect()
    expected_texts = ["", "", "", "plain 😀", "plain 😀", "deep", "\n".join(paragraphs)]
    assert list(map(tuple, actual)) == [
        (*row[:2], text, len(text)) for row, text in zip(rows, expected_texts)
    ]
    assert html_text.extract_pages(pages_df.limit(0)).collect() == []


def test_extracts_article_from_every_sample_page(spark, sample_dir):
    expected = {}
    for page in queries.table(spark, sample_dir, "pages").collect():
        blocks = re.split(
            r"<[^>]*>", re.search(r"<article>(.*)</article>", page.html, re.S)[1]
        )
        expected[page.page_id] = "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
    assert {
        row.page_id: row.text for row in queries.page_text(spark, sample_dir).collect()
    } == expected
