"""Tests for main text extraction and boilerplate removal on synthetic pages."""

import html
import re

import pytest

from tapledger.llm.page_layout import PageLayout
from tapledger.llm.queries import main_texts
from tapledger.llm.site_templates import extract_main_text
from tests.llm.corpora import collect_ids, pages, make_text, read_sample_rows

STORY = "A story of some length, told in one paragraph."


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        ("<p>a &amp; b&#33; <b>bo</b>ld\n\t&lt;i&gt;", ["a & b! bold <i>"]),
        ("<p>first<br>next<p>1 < 2", ["first", "next", "1 < 2"]),
        (
            '<title>t</title><script>a="</p>"</script><!-- <p>c --><p title="a>b">x',
            ["x"],
        ),
        (
            "<ul><li>a<li>b</ul></span><table><tr><td>c<td>d<tr><td>e",
            ["a", "b", "c", "d", "e"],
        ),
        (
            "<header>h</header><nav>n</nav><p>x</p><form>f</form><aside>s</aside><footer>f",
            ["x"],
        ),
        ('<p>x<span hidden>h</span></p><p style="display: none">n', ["x"]),
        ('<p>x</p><div class="cookieBar">c</div>', ["x"]),
        (
            '<p>out</p><article><header><h1>T</h1></header><div id="ad-1">a</div><p>x',
            ["T", "x"],
        ),
        (
            f'<article><p>x</p></article><div id="comments"><article>{STORY}</article></div>',
            ["x"],
        ),
        (
            f'<form><div class="left-sidebar"><h1>T</h1><p>{STORY}</p></div></form>',
            ["T", STORY],
        ),
        (f"<div><a href=/>Home</a> | <a href=/n>News</a></div><p>{STORY}", [STORY]),
        (
            f"<div>Buy</div><div><h1>T</h1><p>{STORY}</p></div><div>Nice post</div>",
            ["T", STORY],
        ),
        ('<pre>x = 1 <span class="comment"># one</span></pre>', ["x = 1 # one"]),
        ("<div>" * 5000 + "deep" + '<a b="', ["deep"]),
        (
            '<article><h2 id="related-work">R</h2><section id="comments">c</section>',
            ["R"],
        ),
        (
            f"<div><h1>A</h1>{STORY}</div><div><h1>B</h1>{STORY}</div>",
            ["A", STORY, "B", STORY],
        ),
        (f"a &#{'9' * 5000}; b", ["a \N{REPLACEMENT CHARACTER} b"]),
        ("plain text", ["plain text"]),
        ("<nav>only a menu</nav>", []),
        ("", []),
    ],
    ids=lambda value: str(value)[:30],
)
def test_extracts_main_blocks_from_single_page(source, blocks):
    assert PageLayout(source).main_blocks() == blocks


def make_non_semantic_page(page_id: int) -> str:
    """Build a page without semantic markup. Each teaser appears on 10% of the site's pages."""
    photo_credit = "<p>Photo by the author.</p>" if page_id % 4 == 0 else ""
    return (
        f'<div data-page="{page_id}">Welcome to the site</div><div>Teaser {page_id % 10}</div>'
        f"<div><p>{make_text(page_id, 30)}</p>{photo_credit}<p>Tell your <b>friends</b></p></div>"
    )


PAGES = [
    *[(n, f"https://SITE.test/{n}", make_non_semantic_page(n)) for n in range(40)],
    *[
        (100 + n, f"https://copies.test/{n}", f"<nav>{n}</nav><p>{STORY}</p>")
        for n in range(8)
    ],
    (200, "https://lone.test/", make_non_semantic_page(1)),
    (201, None, f"<p>{STORY}"),
    (202, "https://site.test/null", None),
    (203, "https://site.test/long", "<p>many words</p>" * 20_000),
    (None, "https://site.test/", ""),
    (1, "https://SITE.test/1", make_non_semantic_page(1)),
]


@pytest.fixture(scope="module")
def texts(spark):
    result = extract_main_text(pages(spark, PAGES)).collect()
    assert collect_ids(result) == collect_ids(PAGES)
    return {row.page_id: row.text for row in result}


def test_removes_recurring_subtrees_and_keeps_infrequent_sentences(texts):
    for page_id in range(40):
        assert texts[page_id] == make_text(page_id, 30) + "\nPhoto by the author." * (
            page_id % 4 == 0
        )


def test_templates_are_detected_per_host_and_ignore_duplicate_pages(texts):
    assert texts[200].startswith("Welcome to the site")
    assert texts[100] == STORY


def test_handles_edge_case_pages_and_empty_input(spark, texts):
    assert (texts[201], texts[202], texts[None]) == (STORY, "", "")
    assert texts[203].count("many words") == 20_000
    assert extract_main_text(pages(spark)).collect() == []


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    expected = {}
    for page in read_sample_rows(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected[page["page_id"]] = (page["url"], text, len(text))
    assert {
        row[0]: row[1:4] for row in main_texts(spark, sample_dir).collect()
    } == expected
