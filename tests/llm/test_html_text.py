"""Tests for HTML-to-text rendering. All pages are synthetic; many are deliberately malformed."""

import re
import time
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from listening_enrich.llm import queries
from listening_enrich.llm.html_text import extract_text, render
from tests.helpers import make_df, collect_sorted_rows, get_study_dir
from tests.llm.corpora import with_conflicting_columns

SPACING_CASES = {
    "<h1>Top</h1><p>One\n  two<p>Three<div>a</div><div>b</div>": "Top\n\nOne two\n\nThree\n\na\nb",
    "<b>un</b><i>broken </i> word<br>next<br><br>last<br>": "unbroken word\nnext\n\nlast",
    "<p><b>open<br><p>next</p></b>after": "open\n\nnext\n\nafter",
    "a</p>b</br>c<hr>d": "a\n\nb\nc\n\nd",
    "<pre>\n if x:\r\n\ty  = <b>1</b></pre>": " if x:\n\ty  = 1",
    "<blockquote><p>said<p>twice</blockquote>": "  said\n\n  twice",
    "1 < 2 &amp;&nbsp;&lt;b&gt; &#x263A; &copy &unknown;": "1 < 2 & <b> ☺ © &unknown;",
    "<div style='display:inline'>a</div>b<span style='display: block'>c</span>": "ab\nc",
    "<select><option>x<option>y</select><a title='a>b' href=/c>link</a>": "x y link",
}
VISIBILITY_CASES = {
    "<!DOCTYPE html><title>t</title><script>'</p>'</script><!-- <p>c -->shown": "shown",
    "<div hidden><p>a<div>b</div>c</div>d": "d",
    "<p hidden>a<p>b<ul><li hidden>c<li>d</ul>": "b\n\n* d",
    "<i STYLE='color:red; DISPLAY: none'>a<i>b</i>c</i>d": "d",
    "<p style='visibility:hidden'>a<b style='visibility:visible'>b</b>c": "b",
    "<style>.x,#y{display:none}@media print{p{display:none}}</style>"
    "<p class='w x'>a<p id=y>b<p>c": "c",
    "<details><summary>a</summary>b</details><details open>c</details><dialog>d</dialog>": "a\nc",
    "<template><td>a</template><svg><title/><text>b</text></svg><noscript>c</noscript>": "b",
    "a<script>never closed <p>b": "a",
    "a<p class='never closed": "a",
}
LIST_CASES = {
    "<ul><li>a<ul><li>b<li>c</ul><li>d<br>e</ul>f": "* a\n  * b\n  * c\n* d\n  e\n\nf",
    "<ol start=9><li>a<li><p>b</ol><ol reversed><li>c<li>d</ol>": "9. a\n\n10. b\n\n2. c\n1. d",
    "<dl><dt>term<dd>meaning<dt>next</dl>": "term\n  meaning\nnext",
}
TABLE_CASES = {
    "<table><caption>Pets<tr><th>Name<th>Legs<tr><td>Centipede<td>100</table>": (
        "Pets\nName       Legs\nCentipede  100"
    ),
    "<table><td rowspan=2>a<td colspan=2>wide one<td>z<tr><td>b<td>c<td>d": (
        "a  wide one  z\n   b  c      d"
    ),
    "<table><tr><td>日本<td>x<br>y<tr><td>abc<td>z</table>": "日本  x\n      y\nabc   z",
    "<table><tfoot><td>foot</tfoot>stray<tr><td>body</table>": "stray\nbody\nfoot",
    f"<table><td>menu<td><p>{'long ' * 20}<p>end</table>": f"menu\n\n{'long ' * 19}long\n\nend",
}
CASES = SPACING_CASES | VISIBILITY_CASES | LIST_CASES | TABLE_CASES

TAGS = "p div b a ul ol li table tr td th caption tbody pre h1 dl dd br select option".split()
MARKUP_STRATEGY = st.sampled_from(
    [f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")]
)


@pytest.mark.parametrize("html", CASES, ids=range(len(CASES)))
def test_renders_expected_layout(html):
    assert render(html) == CASES[html]


@settings(deadline=None, database=None, max_examples=400)
@given(st.lists(MARKUP_STRATEGY, max_size=40))
def test_malformed_html_does_not_drop_or_duplicate_words(tags):
    html = "".join(f"{tag} w{i} " for i, tag in enumerate(tags))
    assert sorted(re.findall(r"w\d+", render(html))) == sorted(
        re.findall(r"w\d+", html)
    )


@pytest.mark.parametrize(
    "piece",
    [
        "<b>x",
        "<ul><li>x",
        "<table><td>x",
        "<td colspan=999>x",
        "x<a b='",
        "x&#" + "9" * 50,
    ],
)
def test_pathological_html_has_bounded_runtime_and_output_size(piece):
    html = "<table>" + piece * 5000
    start_time = time.process_time()
    text = render(html)
    assert (
        time.process_time() - start_time < 5
        and len(text) < 100 * len(html)
        and "x" in text
    )


def test_extract_text_preserves_edge_case_rows(spark):
    long_html = "<p>" + "word " * 500_000
    rows = [
        (1, None),
        (2, ""),
        (3, "<p>a"),
        (3, "<p>a"),
        (None, "<script>"),
        (4, long_html),
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, "page_id bigint, html string, text string", rows)
    )
    texts_df = extract_text(pages_df)
    assert texts_df.columns == pages_df.drop("html").columns
    expected = [
        (None, ""),
        (1, None),
        (2, ""),
        (3, "a"),
        (3, "a"),
        (4, long_html[3:-1]),
    ]
    assert collect_sorted_rows(texts_df, "page_id", "text") == expected
    assert collect_sorted_rows(extract_text(pages_df.limit(0))) == []


def test_page_texts_preserves_all_body_words(spark):
    pages_df = spark.read.parquet(f"{get_study_dir('sf0.01')}/pages.parquet")
    texts_df = queries.page_texts(spark, get_study_dir("sf0.01")).join(
        pages_df, "page_id"
    )
    actual = collect_sorted_rows(texts_df, "html", "text")
    assert len(actual) == pages_df.count()
    for html, text in actual:
        body = re.sub(
            "<[^>]*>", " ", html.partition("<body>")[2].replace("<li>", " * ")
        )
        assert text.split() == unescape(body).split()
