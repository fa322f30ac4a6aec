import os
import time

import pytest

from marketmart.llm.page_text import extract_text, visible_page_text, visible_text


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("plain  &amp;\n text", "plain & text"),
    ("<p>one<p>two<br>three", "one\n\ntwo\nthree"),
    ("<div>a<div>b</div>c</div>", "a\nb\nc"),
    ("<ul><li>a<li>b<ol><li>x</li><li>y</ol></ul>", "- a\n- b\n\n  1. x\n  2. y"),
    ("<table><tr><th>id<th>name<tr><td>1<td>long name<tr><td>20<td>b</table>", "id  name\n1   long name\n20  b"),
    ("<head><title>t</title></head><body>x<script>var a='</p>';</script><span hidden>h</span>"
     "<i style='display: none'>n</i><b>y</b>", "xy"),
    ("a<!-- b --><? c ?><!d>e < f <g", "ae < f <g"),
    ("<pre>\n a\n  b</pre>c", " a\n  b\n\nc"),
    ("<p title='>'>quoted</p></div></b>", "quoted"),
    ('<body style="overflow: hidden !important"><p title="The hidden cost of tea">a<b class="flex hidden md:block">b</b>', "ab"),
    ("<head><title>T</title><meta name=a>\n<p>text", "text"), ("<html><head><style>a</style>text<p>b", "text\n\nb"),
    ("<head><script>a</script><noscript><img></noscript></head><body>b", "b"),
    ("a <svg><title>t</title><defs/><desc>d</desc><defs><text>e</text></defs><text>one</text><text>two</text></svg>", "a one two"),
    ("<math><mi>x</mi><mo>=</mo><mn>1</mn><annotation>x=1</annotation></math> b", "x=1 b"),
    ("<i data-x='display:none'>a</i><i HIDDEN=''>b</i><i style='color:red;VISIBILITY : hidden!important'>c</i>"
     "<i style='display:none;display:block'>d</i><i type=hidden>e</i><i id=x hidden>f</i>", "ade"),
    ("<p class=it's>Hello world</p><p>don't worry</p>", "Hello world\n\ndon't worry"),
    ("<a title = 'x>y' b=\"'\">one</a> <a ' x=\"y>two</a>", "one two"),
    ("<table><tr><td colspan=2>both<td>z<tr><td>1<td>2<td>3<tr><td>wide cell<td><td>c</table>",
     "both          z\n1          2  3\nwide cell     c"),
    ("<table><tr><td colspan='2'>a long heading<td>z<tr><td>1<td>2<td>3</table>", "a long heading  z\n1  2            3"),
    ("<pre>a\n<div><div>b</div></div>c<br><br>d</pre>", "a\nb\nc\n\nd"),
    ("<div><p>a</p></div>b", "a\n\nb"),
])
def test_layout(page, text):
    assert visible_text(page) == text


def test_deep_and_long_pages():
    assert visible_text("<div>" * 3000 + "x" + "</div>" * 10) == "x"
    assert visible_text("<b>word</b> " * 50000).count("word") == 50000


@pytest.mark.parametrize("part", [
    "<a ", "<a x='", '<a x="b>', "<!", "<!--", "<div>", "<p><button>", "<ul><li>x", "<table><tr><td>x", "<pre>x", "<b>", "</p",
    "<td colspan=1000>x", "<table><td colspan=1000>", "<title>", "<p><b>x", "<a =\"' ='\" "])
def test_broken_pages_take_time_in_proportion(part):
    start = time.process_time()
    visible_text(part * (1_000_000 // len(part)))
    assert time.process_time() - start < 20


def test_pages(spark, data_root):
    rows = visible_page_text(spark, os.path.join(data_root, "sf0.001")).collect()
    assert len({r.page_id for r in rows}) == len(rows) > 0
    assert all(r.text and "track(" not in r.text and "</" not in r.text for r in rows)


def test_odd_rows(spark):
    pages = spark.createDataFrame([(None, None, "<p>a", "x"), (1, "u", None, "x"), (1, "u", None, "x")],
                                  "page_id long, url string, html string, text string")
    assert sorted(map(str, (tuple(r) for r in extract_text(pages).collect()))) == [
        "(1, 'u', '')", "(1, 'u', '')", "(None, None, 'a')"]
    assert extract_text(pages.limit(0)).collect() == []
