"""Main text of made-up web pages, and the alignment against a plain table."""

import random

import pytest
from pyspark.sql import functions as F

from rightsflow.llm.page_text import common_lines, main_text, read_page


def longest(a, b):
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
    return table[-1][-1]


def is_subsequence(part, whole):
    rest = iter(whole)
    return all(x in rest for x in part)


@pytest.mark.parametrize("size,letters", [(0, 2), (12, 2), (40, 5), (700, 3), (600, 300)])
def test_common_lines(size, letters):
    random.seed(size)
    for _ in range(1 if size > 100 else 50):
        a, b = ([random.randrange(letters) for _ in range(random.randint(size // 2, size))] for _ in range(2))
        at = common_lines(a, b)
        assert at == sorted(set(at)) and len(at) == longest(a, b) and is_subsequence([a[i] for i in at], b)


MARKED = """<!DOCTYPE html><html><head><title>Title</title><style>p{{}}</style><script>var t="</p><p>no";</script></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href=/>Home</a><li>News</ul></nav><div class="cookie-notice">We use cookies</div><!-- <p>no</p> -->
<article><header><h1>Head &amp; line</h1></header><div class=ad>Buy</div><p><b>First</b> par<i>t</i><br>goes   on &copy<p>{0}<aside>Aside</aside>
<ul><li>one<li>two &lt;b&gt;</ul><div>Read more on our site</div><form><p>Sign up</p></form><footer>Tags</footer><section id="comments"><p>First!</p></section></article>
<div>Other stories</div><footer>&copy; Site</footer>"""


def texts(df):
    return {r.page_id: r.text for r in df.collect()}


def test_marked_article(spark):
    rows = [(i, f"https://Site.example/news/{i}", MARKED.format(f"Story {i} " * 9), "x") for i in range(6)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, row string").repartition(3)
    expected = {i: "\n\n".join(["Head & line", "First part goes on ©", " ".join([f"Story {i}"] * 9), "one", "two <b>"]) for i in range(6)}
    assert texts(main_text(df)) == expected


def test_unmarked_pages_lose_what_neighbours_share(spark):
    frame = "<div>Menu {0}</div><div>Home</div><div>News</div>{1}<div>All rights reserved</div>"
    story = lambda i: "".join(f"<div>Story {i}, part {p}, tells of {i * p} things.</div>" for p in range(5))
    rows = [(i, f"http://a.example/x/{i:02}?q=1", frame.format("", story(i))) for i in range(30)]
    rows += [(100 + i, f"http://copies.example/{i}", story(7)) for i in range(3)] + [(200, "http://alone.example/", frame.format("", story(1)))]
    found = texts(main_text(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(5)))
    whole = lambda i: "\n\n".join(f"Story {i}, part {p}, tells of {i * p} things." for p in range(5))
    assert all(found[i] == whole(i) for i in range(30))
    assert all(found[100 + i] == whole(7) for i in range(3)), "copies keep their text"
    assert found[200] == f"Menu\n\nHome\n\nNews\n\n{whole(1)}\n\nAll rights reserved"


def test_odd_pages(spark):
    rows = [(1, None, None), (1, None, None), (None, "http://a.example", ""), (3, "not a url", "plain &amp; text"), (4, "//a.example/long", "<article>" + "<p>word " * 50_000),
            (5, "http://a.example/x", "<div><article><p>cut &am"), (6, "http://a.example/y", "<<p>>< a</p"), (7, None, "<script>never closed <p>x</p>")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit("own"))
    out = main_text(df)
    assert out.columns == ["page_id", "url", "text", "text_"]
    found = {r.page_id: r.text_ for r in out.collect()}
    assert out.count() == len(rows) and found[1] == "" and found[None] == "" and found[3] == "plain & text" and found[5] == "cut &am"
    assert found[4] == "\n\n".join(["word"] * 50_000) and found[7] == ""
    assert main_text(df.where("false")).count() == 0
    assert read_page("<p>a<div>b</div>c") == (["a", "b", "c"], [1, 1, 1])
