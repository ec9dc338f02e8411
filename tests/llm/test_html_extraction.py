"""Tests for main text extraction from HTML. All pages are synthetic, and some are deliberately malformed."""

import html
import re

import pytest

from starmart.llm.corpus import read_table
from starmart.llm.html_extraction import extract_main_text
from starmart.llm.queries import page_texts
from tests.llm.support import with_conflicting_columns, split_words
from tests.support import table

FIRST_PARAGRAPH = "The river rose overnight, the ferry stayed in port, and the market opened two hours late."
SECOND_PARAGRAPH = "By noon, however, the water had gone down again, leaving mud on every doorstep in town."
UNRELATED_PARAGRAPH = "Something else entirely, with commas, and more commas, that is long enough to score well."
LINKS = (
    "<ul>"
    + '<li><a href="/more">Another story that you might like to read, or not</a>' * 6
    + "</ul>"
)
BODY = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
TEXT = f"Flood {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"

PAGES = {
    "null": (None, ""),
    "empty": ("", ""),
    "bare text": ("just words", "just words"),
    "only clutter": (f"<nav>{LINKS}</nav><footer>{UNRELATED_PARAGRAPH}</footer>", ""),
    "semantic tags": (
        f"<header>{UNRELATED_PARAGRAPH}</header><article>{BODY}</article><aside><p>{UNRELATED_PARAGRAPH}</aside>",
        TEXT,
    ),
    "no hints at all": (
        f"<div>{LINKS}</div><div>{BODY}</div><div><p>Teasers</p>{LINKS}</div><div>2024</div>",
        TEXT,
    ),
    "table layout": (
        f"<table><tr><td>{LINKS}<td>{BODY}<tr><td>All rights reserved</table>",
        TEXT,
    ),
    "long comments": (
        f'<div>{BODY}</div><div id="userComments">{f"<article><p>{UNRELATED_PARAGRAPH}</article>" * 50}</div>',
        TEXT,
    ),
    "unmarked clutter": (
        f"<div>{UNRELATED_PARAGRAPH}</div><div>{BODY}</div><div>{f'<div><p>{UNRELATED_PARAGRAPH}</div>' * 8}</div>",
        TEXT,
    ),
    "comment heading": (
        f"<article>{BODY}<section><h3>2 Comments</h3><p>{UNRELATED_PARAGRAPH}<p>{UNRELATED_PARAGRAPH}</section></article>",
        TEXT,
    ),
    "blocks as paragraphs": (
        f"<div>{LINKS}</div><div><div>{FIRST_PARAGRAPH}</div><div>End</div></div>",
        f"{FIRST_PARAGRAPH} End",
    ),
    "a long continuation": (
        f'<div class="a">{BODY}</div><div class="b">{f"<p>{FIRST_PARAGRAPH}" * 4}</div>',
        TEXT + f" {FIRST_PARAGRAPH}" * 4,
    ),
    "clutter inside": (
        f'<article><header><h1>Flood</h1></header><p>{FIRST_PARAGRAPH}<span class="ad">Buy</span><form><p>{UNRELATED_PARAGRAPH}</form>{LINKS}'
        f'<p hidden>x<p style="display: none">y<p>{SECOND_PARAGRAPH}<!-- <p>z --><script>s = "</p><p>no"</script></article>',
        TEXT,
    ),
    "siblings": (
        f'<h1>Flood</h1><div class="t"><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div>{LINKS}<div class="t">End</div>',
        f"{TEXT} End",
    ),
    "a wrapped title": (
        f"<div><h1>Flood</h1></div><div><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div><div>{UNRELATED_PARAGRAPH}</div>",
        TEXT,
    ),
    "parts under a title": (
        f'<div><h1>Flood</h1><div class="a"><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div><div><p>End',
        f"{TEXT} End",
    ),
    "deep sections": (
        f"<article><p>Lead</p><div><div><div><div>{BODY}</article>",
        f"Lead {TEXT}",
    ),
    "wrappers that look like clutter": (
        f'<form><div class="has-sidebar">{BODY}</div></form>',
        TEXT,
    ),
    "inline markup": (
        '<p>un<b>broken</b> <a href="/" title="a>b">link</a>, next<br>line',
        "unbroken link, next line",
    ),
    "references": (
        "<p>a &amp;amp; b &lt;p&gt; &#233;&#x1F600; 1 < 2",
        "a &amp; b <p> é\U0001f600 1 < 2",
    ),
    "endless numbers": (
        f"<p>&#{'0' * 5000}233; &#{'9' * 5000}; &#00;",
        "é \ufffd \ufffd",
    ),
    "white space": ("<P>\n a \t\r\n b </P><pre> c\n d</pre>", "a b c d"),
    "misnested": (
        f"</div><b><div><p>{FIRST_PARAGRAPH}</b><p>{SECOND_PARAGRAPH}</i></div><a href='",
        f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}",
    ),
    "tie": (
        f"<article><p>{FIRST_PARAGRAPH}</article><article><p>{FIRST_PARAGRAPH.upper()}</article>",
        FIRST_PARAGRAPH,
    ),
    "very deep": ("<div>" * 20_000 + FIRST_PARAGRAPH, FIRST_PARAGRAPH),
    "very long": (
        f"<p>{FIRST_PARAGRAPH}" * 20_000,
        " ".join([FIRST_PARAGRAPH] * 20_000),
    ),
}


@pytest.fixture(scope="module")
def extracted(spark) -> list:
    pages_df = table(
        spark,
        "name string, html string",
        [(name, page_html) for name, (page_html, _) in PAGES.items()] * 2,
    )
    return (
        with_conflicting_columns(pages_df)
        .select("name", extract_main_text("html").alias("text"))
        .collect()
    )


@pytest.mark.parametrize("name", PAGES)
def test_extracts_main_text(extracted, name):
    assert [row.text for row in extracted if row.name == name] == [PAGES[name][1]] * 2


def test_empty_input(spark):
    assert (
        table(spark, "html string", []).select(extract_main_text("html")).collect()
        == []
    )


def test_extracts_article_text_from_generated_pages(spark, data_root):
    def extract_article_text(page_html: str) -> str:
        markup = re.search("<article>(.*)</article>", page_html, re.S)[1]
        return " ".join(split_words(html.unescape(re.sub("<[^>]*>", " ", markup))))

    data_dir = f"{data_root}/sf0.1"
    expected = {
        page.page_id: extract_article_text(page.html)
        for page in read_table(spark, data_dir, "pages").collect()
    }
    actual = {
        page.page_id: (page.text, page.n_chars)
        for page in page_texts(spark, data_dir).collect()
    }
    assert actual == {page_id: (text, len(text)) for page_id, text in expected.items()}
