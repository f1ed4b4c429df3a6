import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from scoreloom.llm.html_text import extract_text, render_html
from scoreloom.llm.jobs import page_texts
from scoreloom.sources.tables import create_local_table
from tests.llm.made_up import by_id

VISIBLE_TAGS = (
    "p div b a ul ol li table tbody tr td th caption h1 pre br dl dd blockquote".split()
)


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<title>x</title><h1>Top</h1><p>a \n b<b>c</b> d<p>e<br>f",
            "Top\n\na bc d\n\ne\nf",
        ),
        ("<div>a<div>b</div></div>c</p>d", "a\nb\nc\n\nd"),
        ("a<br><br>b</br>c", "a\n\nb\nc"),
        (
            "<ul><li>a<ol start=9><li>b<br>c<li>d</ol><li>e",
            "- a\n  9. b\n     c\n  10. d\n- e",
        ),
        ("<ol reversed><li>a<li hidden>x<li>b</ol>", "2. a\n1. b"),
        ("<dl><dt>a<dd>b<dt>c</dl><blockquote><p>d<p>e", "a\n  b\nc\n\n  d\n\n  e"),
        ("a<pre>\n b  c\n\n  d</pre>e", "a\n\n b  c\n\n  d\n\ne"),
        ("1 &lt; 2 &amp; 3 < 4 &copy &#x41;&#000000000066;", "1 < 2 & 3 < 4 © AB"),
        ("<script>a='</p>'</script><!-- <p>x --><a title='>'>b</a><!-- open", "b"),
        (
            "<p hidden>x<p>a<span style='DISPLAY: none'>x</span><template><p>x</template>b",
            "ab",
        ),
        ("<p style='visibility:hidden'>x<b style='visibility:visible'>a</b>", "a"),
        (
            "<details><summary>a</summary>x</details><details open>b</details><dialog>x",
            "a\nb",
        ),
        (
            "<style>.ad,#b{display:none} @media print{p{display:none}} p.on{display:block}</style>"
            "<p class=ad>x<p id=b>x<p>a<p class='ad on'>b",
            "a\n\nb",
        ),
        (
            "<table><caption>c<tr><th>name<th>n<tr><td>x<td>12</table>",
            "c\nname | n\nx    | 12",
        ),
        (
            "<table>stray<td>中文<td>a<tr><td>b<br>c<td>d",
            "stray\n中文 | a\nb    | d\nc",
        ),
        (
            "<table><tr><td rowspan=2>a<td>b<td>c<tr><td colspan=2>d<tr><td>long<td>e<td>f",
            "a    | b | c\n     | d\nlong | e | f",
        ),
        ("<table><td><table><td>a<td>b</table><td>c</table>d", "a | b | c\n\nd"),
        ("<svg><title/><path/><text>a</text></svg><td>b", "ab"),
        ("<b>a<p>b</b>c</p>d", "a\n\nbc\n\nd"),
        ("<a hidden>x<div><p>x</a>a</div><b><i hidden>x</b>x</i>b", "a\n\nb"),
        ("<table><tr><td>a</td></tr><table><tr><td>b</table>c", "a\n\nb\n\nc"),
        (
            "<ol type=A start=26><li>a<li>b<li type=i value=1994>c",
            "Z. a\nAA. b\nmcmxciv. c",
        ),
        ("<ul style='list-style: none'><li>a<ul><li>b", "a\n- b"),
        ("<style>nav li{display:inline}</style><nav><ul><li>a <li>b</nav>", "a b"),
        ("a<input type=submit value=b><input type=HIDDEN value=x>c", "a b c"),
        ("<style>body{display:none}</style><body hidden>a", "a"),
    ],
)
def test_layout_and_visibility(html, text):
    assert render_html(html) == text


@pytest.mark.parametrize(
    ("css", "shown"),
    [
        ("P {display: none}", "d"),
        (".x.y {display: none}", "bcd"),
        ("div p {display: none}", "cd"),
        ("div>p {display: none}", "bcd"),
        ("html body.home > * > * p {display: none}", "acd"),
        ("[lang], [data-ad='top left'] {display: none}", "ad"),
        ("[lang=fr], p:hover, div + p, :is(a, p, b) {display: none}", "abcd"),
        ("#first {display: block} div .x {display: none} p {display: none}", "ad"),
        (".x {display: none} .y {display: block}", "acd"),
        ("p {display: none !important} #first {display: block}", "d"),
        ("span {display: none}", "abcd"),
        ("<!-- span {display: none ! important} -->", "abc"),
    ],
)
def test_css_cascade_determines_visibility(css, shown):
    page = (
        "<body class=home><div><p id=first class='x y'>a<section><p class=x lang=en>b</div>"
        "<p data-ad='top left'>c</p><span style='display: inline'>d"
    )
    assert "".join(render_html(f"<style>{css}</style>{page}").split()) == shown


def test_long_selector_on_deeply_nested_page_avoids_backtracking():
    assert (
        render_html(f"<style>p {'div ' * 40}{{display:none}}</style>{'<div>' * 100}a")
        == "a"
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(["", "/"]), st.sampled_from(VISIBLE_TAGS)),
        max_size=60,
    )
)
def test_malformed_html_does_not_drop_or_duplicate_words(tags):
    html = "".join(f"<{slash}{tag}> w{n} " for n, (slash, tag) in enumerate(tags))
    assert sorted(map(int, re.findall(r"w(\d+)", render_html(html)))) == list(
        range(len(tags))
    )


@pytest.mark.parametrize(
    "opening",
    ["<b>", "<ul><li>", "<table><td>", "<blockquote>", "<td>", "<b><div></b>"],
)
def test_deep_nesting_preserves_all_text(opening):
    assert render_html(f"{opening}x " * 3000 + "&#" + "9" * 5000).count("x") == 3000


@pytest.mark.parametrize("wrapper", ["<div>", "<span>", "<font>"])
@pytest.mark.parametrize("depth", [127, 128, 5000])
def test_nesting_depth_does_not_affect_visibility_or_layout(wrapper, depth):
    page = (
        "<style>.ad b {display: none}</style><div hidden><p>unseen</p></div>"
        "<p class=ad><i><b>unseen</b></i></p><ol><li>a<ul><li>b</ul></ol><table><tr><td>12<td>34"
    )
    assert render_html(wrapper * depth + page) == "1. a\n   - b\n\n12 | 34"


def test_extract_text_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [(1, None), (2, ""), (3, "<p>a"), (3, "<p>a"), (None, "<p>word" * 50_000)]
    pages = create_local_table(spark, rows, "page_id bigint, html string").withColumn(
        "text", lit(1)
    )
    texts = [row.text for row in by_id(extract_text(pages))]
    assert texts == ["", "", "a", "a", "\n\n".join(["word"] * 50_000)]
    assert extract_text(pages.limit(0)).isEmpty()


def test_page_texts_renders_every_page_without_markup(spark, sample_dir):
    texts = [row.text for row in page_texts(spark, sample_dir).collect()]
    assert len(texts) == spark.read.parquet(f"{sample_dir}/pages.parquet").count()
    assert all(text and not re.search(r"</?\w+>|&amp;|track\(", text) for text in texts)
