"""Tests for main text extraction, using synthetic pages with known article text."""

import html
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pixelframe.llm.extraction import extract_main_text
from pixelframe.llm.markup import Page
from pixelframe.llm.queries import extract_articles
from pixelframe.llm.tables import SCHEMAS, read_text_table
from pixelframe.sources.tables import literal_table
from tests.llm import made_up
from tests.support.compare import assert_rows_equal

LONG_TEXT = made_up.make_text(0, 150)
BOILERPLATE_HTML = (
    "<!DOCTYPE html><head><title>T</title><style>p{}</style><script>a='<p>x</p>'</script></head>"
    f"<body class='has-sidebar'><header><h1>Site</h1></header><nav><a href=/>{LONG_TEXT}</a></nav>"
    f"<div class='cookieBanner'><p>{LONG_TEXT}</div><!-- <p>old</p> -->%s<aside><p>{LONG_TEXT}</aside>"
    f"<section id=comments><article><p>{LONG_TEXT}</article></section><footer>{LONG_TEXT}"
)


def own_text(markup):
    page = Page(markup)
    return page.text_of(page.best_container())


@pytest.mark.parametrize(
    "markup, text",
    [
        ("plain  \n text", "plain text"),
        ("<p>a<b>b</b> <i>c<p>d</b>e<br>f", "ab c\nde\nf"),
        (
            "<P>1 < 2 &amp;&amp; &lt;b&gt; &#233;&#x1F600; &amp;lt;&nbsp;x",
            "1 < 2 && <b> é😀 &lt; x",
        ),
        ("<p title='a>b' data-x=\"<p>\">text</p><img alt=x>", "text"),
        (
            "<article><ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>",
            "a\nb\nc\nd\ne",
        ),
        (
            "<article><header><h1>Title</h1></header><p>a</p><footer>f</footer>",
            "Title\na",
        ),
        (
            "<article><p>a<div class='ad-slot'>buy</div><p>b<form>f<button>go</button>",
            "a\nb",
        ),
        (
            "<article><p>a <a href=x>link</a><ul><li><a href=y>m</a><li><a href=z>n</a>",
            "a link",
        ),
        (
            "<p>a<span hidden>h</span><svg><text>s</text></svg>b<p style='display: none'>h",
            "ab",
        ),
        ("<form><div class=content><p>a<p>b</div></form>", "a\nb"),
        (
            "<main><section><p>aaa<p>bb</section><section><p>cc<p>dd</section>",
            "aaa\nbb\ncc\ndd",
        ),
        ("<nav>n</nav><article></article><footer>f</footer>", ""),
        ("<p>a<script>never closed <p>b", "a"),
        ("<p>a<!-- never closed <p>b", "a"),
        ("<p>&#" + "9" * 5000 + ";", "\ufffd"),
    ],
    ids=lambda value: value[:30],
)
def test_extracts_text_from_markup(markup, text):
    assert own_text(markup) == text


def test_extracts_article_surrounded_by_longer_boilerplate():
    body = made_up.make_text(1, 40)
    article = f"<div><h1>Title</h1><div><p>{body}<p>end</div></div>"
    assert own_text(BOILERPLATE_HTML % article) == f"Title\n{body}\nend"


def test_locates_article_by_title_when_class_names_are_uninformative():
    body = made_up.make_text(1, 60)
    comments = f"<div class=c><p>{made_up.make_text(2, 25)}</div>" * 2
    page = (
        "<title>A long headline - Site</title><form><div class=sidebar-wrap><h1>Site</h1>"
        f"<div class=a><h2>A long headline</h2><p>{body}</div><div class=b>{comments}</div>"
    )
    assert own_text(page) == f"A long headline\n{body}"


def test_merges_similar_sections_and_excludes_dissimilar_siblings():
    first, second, comment = (
        made_up.make_text(n, size) for n, size in enumerate([90, 20, 60])
    )
    sections = (
        f"<div class=p><h1>T</h1><p>{first}</div><hr><div class=p><p>{second}</div>"
    )
    page = f"<main><div class=a>{sections}</div><div class=b><p>{comment}</div></main>"
    assert own_text(page) == f"T\n{first}\n{second}"


def test_selects_most_voted_path_containing_text():
    page = Page(
        "<div class=a></div><div class=b><p>b<p>b</div><div class=c><p>longer<p>c</div>"
    )
    a, b, c = (
        Page(f"<div class={name}><p>x<p>y").best_container().path for name in "abc"
    )
    texts = [
        page.text_of(page.best_container(paths)) for paths in ([a, b, c], [c, b], [a])
    ]
    assert texts == ["b\nb", "longer\nc", ""]


@pytest.mark.parametrize(
    "piece", ["<div>", "<b>", "</p>", "<a b='", "<", "<!--", "<p><i>x", "&#1"]
)
def test_parses_pathological_markup_in_linear_time(piece):
    start = time.process_time()
    own_text(piece * 40_000)
    assert time.process_time() - start < 5


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ /> div p li td a nav svg script = ' x &".split() + [" "]
        )
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = own_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_host_consensus_overrides_per_page_selection(spark, without_broadcasts):
    def make_page(n, n_words):
        article = (
            f"<div class='item-{n} wide'><p>{made_up.make_text(n, n_words)}<p>end</div>"
        )
        return f"<div class=row>{article}<div class=slim><p>{made_up.make_text(99, 30)}<p>more</div>"

    sizes = [3 if n < 6 else 300 for n in range(36)]
    rows = [
        (n, f"http://h{n % 6}.test/{n}", make_page(n, size))
        for n, size in enumerate(sizes)
    ]
    other_host = (36, "http://other.test/", make_page(36, 3))
    other_layout = (37, "http://h0.test/about", "<section><p>about<p>us</section>")
    pages_df = literal_table(spark, [*rows, other_host, other_layout], SCHEMAS["pages"])
    result_df = extract_main_text(pages_df)
    expected = [
        (n, f"{made_up.make_text(n, size)}\nend", True) for n, size in enumerate(sizes)
    ]
    expected += [
        (36, f"{made_up.make_text(99, 30)}\nmore", False),
        (37, "about\nus", False),
    ]
    assert_rows_equal(result_df.select("page_id", "text", "by_consensus"), expected)


def test_handles_edge_case_rows(spark):
    rows = [(1, None, None), (2, "http://a.test/", ""), (None, "nonsense", "<p>é😀")]
    rows += [(3, "http://b.test/", "<p>x</p>" * 50_000)] * 2
    pages_df = literal_table(spark, rows, SCHEMAS["pages"])
    result_df = extract_main_text(made_up.with_clashing_columns(pages_df))
    texts = ["", "", "é😀"] + ["\n".join("x" * 50_000)] * 2
    assert_rows_equal(
        result_df.drop("by_consensus"),
        [(*r[:2], t, len(t)) for r, t in zip(rows, texts)],
    )
    assert extract_main_text(literal_table(spark, [], SCHEMAS["pages"])).collect() == []


def test_corpus_extraction_matches_article_elements(spark, corpus):
    expected = []
    for page in read_text_table(spark, corpus, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = [
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        ]
        expected.append((page.page_id, "\n".join(filter(None, blocks))))
    assert_rows_equal(
        extract_articles(spark, corpus).select("page_id", "text"), expected
    )
