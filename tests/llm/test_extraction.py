"""Test main text extraction on synthetic HTML pages."""

import html
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbstone.llm.extraction import extract_main_text
from kerbstone.llm.markup import Page
from kerbstone.llm.queries import main_texts
from tests.llm.texts import generate_text, read_table_rows, table

PAGES_SCHEMA = "page_id bigint, url string, html string"
HTML_FRAGMENTS = "<p> </p> <li> </body> <nav> <article> </article> <a> <!-- < > ' = &#0; x <br>".split()


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<P>a &amp;lt; <b>b</b>c\n d<br>e<p>&#233; < 3", "a &lt; bc d\ne\né < 3"),
        (
            "<title>t</title><script>x='</p>'</script><!-- <p>no --><style>p{}</style>yes",
            "yes",
        ),
        (
            "<header>h</header><nav><li>a<li>b</nav><p title='a>b'>x</p><form>f</form><aside>s</aside>",
            "x",
        ),
        (
            "<p>out<article><header><h1>T</h1></header><div class='top ad'>buy</div><p>in</article>out",
            "T\nin",
        ),
        (
            "<main class=has-sidebar><p>a</p><section id=comments><article>no</article></section></main>",
            "a",
        ),
        (
            "<div class='shadow'>a<div hidden>no</div>b</div><div><a href=/x/>Home</a> | <a>More</a></div>",
            "a\nb",
        ),
        (
            "<ul><li class=menu>no<li>a<ul><li>b</ul></ul><table><tr><td>c<td>d</table>",
            "a\nb\nc\nd",
        ),
        (
            "<svg/><p>see <a href='x'>this</a></p></div><p>cut <a href='",
            "see this\ncut",
        ),
        ("<div>" * 20_000 + "deep", "deep"),
        (
            "<form><div class=sidebar-wrap>no<main><p>a<form>no</form></main></div></form>",
            "a",
        ),
        (None, ""),
    ],
    ids=range(11),
)
def test_extracts_text_from_single_page(markup, text):
    assert Page(markup).text() == text


@settings(max_examples=300)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_arbitrary_markup_yields_trimmed_lines(fragments):
    page = Page("".join(fragments))
    for text in (
        page.text(),
        page.text({subtree.digest for subtree in page.subtrees[:1]}),
    ):
        assert text == "\n".join(
            line.strip() for line in text.splitlines() if line.strip()
        )


def test_removes_host_boilerplate_and_keeps_duplicate_articles(spark, either_join):
    def make_page(article: str) -> str:
        return f"<div><div><p>Open daily</p><p>Call us</p></div><div>Head <b>line</b></div><p>{article}</p></div>"

    long_text = generate_text(0, 500_000)
    cases = [
        *(
            (f"https://A.test/{i}", make_page(f"story {i}"), f"story {i}")
            for i in range(8)
        ),
        *[("https://a.test/copy", make_page("copied story"), "copied story")] * 30,
        ("https://a.test/long", make_page(long_text), long_text),
        ("https://a.test/bare", make_page(""), ""),
        (
            "https://b.test/",
            make_page("alone"),
            "Open daily\nCall us\nHead line\nalone",
        ),
        *(
            (None, make_page(f"{i}"), f"Open daily\nCall us\nHead line\n{i}")
            for i in range(5)
        ),
        ("https://a.test/null", None, ""),
    ]
    result = extract_main_text(
        table(spark, [(None, url, markup) for url, markup, _ in cases], PAGES_SCHEMA)
    )
    assert Counter((row.url, row.text) for row in result.collect()) == Counter(
        (url, text) for url, _, text in cases
    )


def test_empty_table(spark):
    assert extract_main_text(table(spark, [], PAGES_SCHEMA)).collect() == []


def test_main_texts_returns_each_article(spark, medium_dir):
    actual = {
        row.page_id: (row.text, row.n_chars)
        for row in main_texts(spark, medium_dir).collect()
    }
    for page in read_table_rows(medium_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        assert actual[page["page_id"]] == (text, len(text))
