"""Test main-text extraction on synthetic pages with various layouts."""

import html
import re
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playmart.llm import jobs
from playmart.llm.extraction import extract_main_text, extract_page_text
from playmart.sources.literals import create_arrow_dataframe
from tests.llm.support import generate_text, read_sample_rows, with_clashing_columns
from tests.support import assert_rows, get_executed_plan

FIRST, SECOND, OTHER = (generate_text(Random(seed), 60) for seed in range(3))
BODY = f"<p>{FIRST}</p><h2>Part</h2><ul><li>One<li>Two</ul><p>{SECOND}</p>"
ARTICLE = "\n".join(["Title", FIRST, "Part", "One", "Two", SECOND])
MENU = "<ul>" + '<li><a href="/">Another page of the site</a></li>' * 30 + "</ul>"

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{MENU}</nav><main><article><header><h1>Title"
    f"</h1></header><div>{BODY}</div><footer>Tags</footer></article><aside><p>{OTHER}</aside>"
    f"</main><form><p>{OTHER}</p></form><footer>{OTHER}</footer>",
    "classes": f'<div class="cookie-notice">{OTHER}</div><div class="page has-sidebar"><div '
    f'class="post tag-social"><h1>Title</h1><div class="text">{BODY}<div class="adSlot">{OTHER}'
    f'</div></div></div><div id="sidebar"><p>{OTHER}</p></div></div>',
    "long comments": f'<article><h1>Title</h1>{BODY}</article><section id="comments">'
    + f"<article><p>{OTHER}</p></article>" * 20,
    "no hints": f'<div class="a">{MENU}</div><div class="b"><h1>Title</h1>{BODY}</div>'
    '<div class="c"><p>Buy now, and save!</p></div><div class="d">© 2020, a firm.</div>',
    "table": f'<table><tr><td class="l">{MENU}<td><h1>Title</h1>{BODY}<tr><td class="z">Imprint.',
    "inside a form": f"<form><div>Log in</div><main><h1>Title</h1>{BODY}</main></form>",
    "all in one form": f"<form><nav>{MENU}</nav><div><h1>Title</h1>{BODY}</div></form>",
    "misleading wrapper": f'<div class="content-sidebar-wrap"><article class="comments-open"><h1>'
    f'Title</h1>{BODY}</article><div class="sidebar"><h1>More</h1><p>{OTHER}</p></div></div>',
    "headed comments": f'<div><h1>Title</h1>{BODY}</div><div id="comments"><h1>Replies</h1>'
    + f"<p>{OTHER}</p>" * 20,
    "linked headings": '<article><h1><a href="/this">Title</a></h1>'
    + BODY.replace(
        "<h2>Part", '<h2 id="related-part"><a href="#related-part">Part</a>'
    ),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert (
        extract_page_text(
            f"<html><head><title>Tab</title></head><body>{LAYOUTS[layout]}"
        )
        == ARTICLE
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p> a &amp;\n\tb&#233;<b>c</b><br>d </p>", "a & béc d"),
        ("<p><b>open<br><p>next</b> one", "open\nnext one"),
        ('<script>var t="<p>x</p>"</script><style>p{}</style><!-- no --><p>yes', "yes"),
        ('<p>a <a href="/">link</a> in text<span hidden>no</span>', "a link in text"),
        ("<p>&lt;p&gt; &amp;amp;", "<p> &amp;"),
        (
            '<div class="ad">Buy, buy, buy.</div><article></article><footer>End.</footer>',
            "",
        ),
        (f'<div class="ad">{OTHER}</div><article><h1>a</h1><p>b</article>', "a\nb"),
        ("plain text", "plain text"),
        ('<p>a <span class="ad">Buy!</span> <span class="comment">b</span>', "a b"),
        ('<div class="masthead"><h1>A site without content</h1></div>', ""),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=range(11),
)
def test_blocks_are_decoded_trimmed_and_free_of_markup(page, text):
    assert extract_page_text(page) == text


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from('< </ > <! <![ ]]> &# ; p li td a svg script = " \n'.split(" "))
    )
)
def test_malformed_markup_yields_normalized_text(fragments):
    text = extract_page_text("".join(fragments))
    assert text == "\n".join(" ".join(line.split()) for line in text.split("\n"))


def test_extracts_sample_articles_without_shuffle(spark, samples):
    def extract_expected_article(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            html.unescape(block).split() for block in re.split("<[^>]*>", inner_html)
        )
        return "\n".join(" ".join(words) for words in blocks if words)

    pages = read_sample_rows(samples / "sf0.01", "pages")
    expected = [
        (page["page_id"], page["url"], extract_expected_article(page["html"]))
        for page in pages
    ]
    result = jobs.page_texts(spark, str(samples / "sf0.01"))
    assert_rows(result, [(*row, len(row[-1])) for row in expected])
    assert "Exchange" not in get_executed_plan(result)


def test_preserves_edge_case_rows(spark):
    cases = [(1, None, ""), (1, "", ""), (None, "<p>a", "a"), (None, "<p>a", "a")]
    cases += [(2, f"<p>{FIRST}" * 5000, "\n".join([FIRST] * 5000))]
    rows = [(page_id, page, "stale") for page_id, page, _ in cases]
    pages = with_clashing_columns(
        create_arrow_dataframe(spark, rows, "id long, html string, text string")
    )
    extracted = extract_main_text(pages)
    assert extracted.columns == pages.columns
    assert_rows(extracted.select("id", "html", "text"), cases)
    assert extract_main_text(pages.limit(0)).collect() == []
