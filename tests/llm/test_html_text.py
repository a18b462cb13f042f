"""Rendering rules, one small page each."""

from __future__ import annotations

import random
import time

import pytest

from arenaflow.llm import html_text
from arenaflow.llm.html_text import visible_text


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (None, ""),
        ("", ""),
        ("a  b\n c", "a b c"),
        ("<p>one<p>two", "one\n\ntwo"),
        ("<div>one</div><div>two</div>", "one\ntwo"),
        ("a<b>b</b> <i> c</i>", "ab c"),
        ("x<br>y<br><br>z", "x\ny\n\nz"),
        ("<ul><li>a<li>b<ul><li>c</ul></ul>d", "- a\n- b\n\n- c\n\nd"),
        ("<ol><li>a</li><li>b</li></ol>", "1. a\n2. b"),
        ("<head><title>t</title></head><script>var t='</p>';</script><p style='display: none'>n</p><p hidden>h</p>v", "v"),
        ("<head><title>t</title><body><p>text", "text"),
        ("<html><head>\n<meta charset=utf-8><style>p {}</style>\n<p>one<p>two", "one\n\ntwo"),
        ("<head><title>t</title> text <b>goes on</b>", "text goes on"),
        ("so <math><mi>x</mi><mo>=</mo><mn>1</mn><annotation>x=1</annotation></math> holds", "so x=1 holds"),
        ("<svg><title>t</title><defs><text>d</text></defs><text>left</text><text>right</text></svg>", "left\nright"),
        ("<i aria-hidden='true'>seen</i>", "seen"),
        ("<select><option>a<option selected>b<option>c</select>", "b"),
        ("pick <select><option disabled>a<option>b</select>now", "pick b now"),
        ("<select multiple><optgroup label=g><option>a<option hidden>b<option label=c></select>", "g\na\nc"),
        ("<table><tr>stray <td>a<td>b</table>", "stray\na | b"),
        ("<pre> a\n  b</pre>", " a\n  b"),
        ("<table><tr><th>n<th>value<tr><td>long name<td>1</table>", "n         | value\nlong name | 1"),
        ("&amp;&eacute;&#33;<!-- no -->&lt;p&gt;", "&é!<p>"),
        ("</div></p>text</b>", "text"),
        ("<div>" * 5000 + "deep", "deep"),
    ],
)
def test_visible_text(html, text):
    assert html_text.visible_text(html) == text


def test_pages_keep_their_other_columns(spark):
    pages = spark.createDataFrame([(1, None, "old"), (1, "<p>a", None), (None, "b", "")], "page_id long, html string, text string")
    assert [tuple(r) for r in html_text.extract_text(pages).collect()] == [(1, ""), (1, "a"), (None, "b")]
    assert html_text.extract_text(pages.limit(0)).columns == ["page_id", "text"]


def test_deep_pages():
    assert html_text.visible_text("<table><tr><td>a<td>b" * 2000).count("a") == 2000
    assert html_text.visible_text("<select><option>a" * 5000).count("a") == 5000
    # Tags left open, each of which could end an earlier one.
    assert html_text.visible_text("<p><b>" + "<i><div>x</p>" * 20_000).count("x") == 20_000


def test_cells_keep_their_lines():
    page = "<table><tr><td><h1>Title</h1><p>one<p>two<ul><li>a<li>b</ul><td>x<br>y<tr><td>last<td>z</table>"
    assert visible_text(page).split("\n") == ["Title | x", "      | y", "one", "", "two", "", "- a", "- b", "last  | z"]
    assert visible_text("<table><tr><td>a<td><table><tr><td>b<td>cc<tr><td>dd<td>e</table></table>") == "a | b  | cc\n  | dd | e"


def test_malformed_pages_never_fail():
    assert visible_text("a<![foo[x]]>b") == "ab"
    assert visible_text("1 < 2 <3<b>bold</b x>&#" + "9" * 5000 + ";&#xD800;") == "1 < 2 <3bold��"
    assert visible_text("a<!-- <b>no</b>") == "a" and visible_text("a<p title='b>c") == "a"
    assert visible_text("<TITLE>t</title><script>if (a</b) '<p>'</script >x<textarea><b></textarea>y") == "x<b>y"
    rng = random.Random(8)
    pieces = ["<", ">", "</", "<!", "<!--", "-->", "<?", "<![", "]]>", "&", "&#", "&#x;", "=", "'", '"', "\x00", " ", "table", "td", "tr", "select",
              "<table>", "<tr>", "<td>", "</table>", "<select>", "<option>", "<svg>", "<p>", "<head>", "<script>", "</script>", "text", "é", "/"]
    for _ in range(3000):
        visible_text("".join(rng.choices(pieces, k=rng.randrange(1, 40))))


@pytest.mark.parametrize("piece", ["<a ", "<a", "<", "<!", "<a b='", "</a ", "<p>", "<td>", "&#1", "<a b  ", "<title>", "<table><tr><td>"])
def test_time_grows_with_the_page(piece):
    times = []
    for size in (50_000, 400_000):
        start = time.process_time()
        visible_text(piece * (size // len(piece)))
        times.append(time.process_time() - start)
    assert times[1] < 30 * times[0] + 0.5
