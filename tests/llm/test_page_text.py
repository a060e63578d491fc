"""Main text of pages made for the test, and of landed pages against their known layout."""

from __future__ import annotations

import html
import os
import re
import time

from reviewlens.llm.page_text import Page, extract_main_text, main_text_of_pages

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header>Site</header><nav><ul><li><a href="/">Home</a></ul></nav><!-- <p>x</p> --><div class="cookie-notice">We use</div>
<article><h1>Caf&eacute; &amp; <i>tea</i></h1><p>One
  line<br>two<p>a &lt; b <b>c</p><div class='ad'>Buy</div><form>Name</form><ul><li>x<li>y</ul>
<section id=comments><p>First!</p></section></article><footer>&copy;</footer></body></html>"""


def test_article_without_its_surroundings():
    page = Page(PAGE)
    assert [t for t, inside in zip(page.texts, page.in_article) if inside] == ["Café & tea", "One line two", "a < b c", "x", "y"]


def test_names_and_forms_that_hold_the_text():
    text = "<h2 id='related-work'>Related work</h2><p>Words of the text.</p>"
    for page in ("<body class='right-sidebar'>%s", "<article class='post comments-open'>%s</article>",
                 "<div class='with-sidebar'>%s</div>", "<main id=share>%s</main>", "<div data-role='menu'>%s</div>",
                 "<form id=f><div class='nav-menu'>Home</div>%s<form>Search</form></form>",
                 "<form><article>%s</article>A long line of other words, longer than the text</form>"):
        assert Page(page % text).texts[:2] == ["Related work", "Words of the text."]
    for name in ("no-sidebar", "related-work", "entry-header", "menu-of-the-day", "main-content", "show-comments"):
        assert Page("<article>%s<div class='%s'>More</div></article>" % (text, name)).texts[2:] == ["More"]
    for name in """comments comment-list main-menu wide&#32;cookie_notice header site-header comment-body comment-text
            reader-comments user-comment primary-menu sidebar-left right-sidebar ad-container newsletter-signup gdpr""".split():
        for page in ("%s<div class='%s'>Other</div>", "<article>%s<div id='x' class='%s'><p>Other</p></div></article>"):
            assert Page(page % (text, name.replace("&#32;", " "))).texts == ["Related work", "Words of the text."]


def test_deep_pages_take_linear_time():
    times = []
    for depth in (5_000, 40_000):
        start = time.process_time()
        page = Page("<div>word " * depth)
        content, keys = page.keys()
        times.append(time.process_time() - start)
        assert len(page.texts) == len(set(keys)) == depth
        # An element's hash tells what it holds, wherever it stands.
        assert Page("<p>before</p>" + "<div>word " * 5).keys()[1][1:] == keys[:5]
    assert times[1] < 8 * 4 * times[0]


def test_site_template_goes_where_no_article_is_marked(spark):
    page = "<body><div>Welcome to our shop<p>Call us</p></div><div><p>Text number %d.</p></div><p>Same words</p>"
    rows = [(i, "https://h.example.com/%d" % i, page % i) for i in range(12)]
    rows += [(20, "https://other.example.com/", page % 20), (21, None, page % 21), (22, "https://h.example.com/", None),
             (23, "x", ""), (24, "x", "<p>open"), (25, "x", "<" * 5000 + "a='" * 5000), (26, "x", PAGE)]
    docs = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in extract_main_text(docs).collect()}
    assert len(got) == len(rows)
    assert all(got[i] == "Text number %d." % i for i in range(12))
    assert got[20] == "Welcome to our shop\n\nCall us\n\nText number 20.\n\nSame words"
    assert got[21].endswith("Same words") and got[22] == got[23] == "" and got[24] == "open"


def test_repeated_text_is_no_template(spark):
    page = "<div>Our menu</div><p>%s</p><p>%s</p>"
    rows = [(i, "https://h.example.com/%d" % i, page % ("Text %d." % i, "A common line." if i < 12 else "Line %d." % i))
            for i in range(60)]
    rows += [(i, "https://h.example.com/%d" % i, page % ("One article,", "many addresses.")) for i in range(60, 90)]
    docs = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in extract_main_text(docs).collect()}
    assert all(got[i] == "Text %d.\n\nA common line." % i for i in range(12))
    assert all(got[i] == "One article,\n\nmany addresses." for i in range(60, 90))


def test_article_beside_the_text(spark):
    text = "<div>Text %d, which is longer than what the page marks.</div>"
    teaser = "<div>Our menu</div><article>Read this</article>" + text
    marked = "<div>Our menu</div><article>Text %d.</article><div>Aside</div>"
    plain = "<div>Our menu</div>" + text
    rows = [(i, "https://h.example.com/%d" % i, (marked if i < 12 else teaser if i < 14 else plain) % i) for i in range(16)]
    docs = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in extract_main_text(docs).collect()}
    long = "Text %d, which is longer than what the page marks."
    assert all(got[i] == "Text %d." % i for i in range(12))
    assert all(got[i] == "Read this\n\n" + long % i for i in (12, 13)) and all(got[i] == long % i for i in (14, 15))


def test_landed_pages(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    raw = {r.page_id: r for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    got = main_text_of_pages(spark, folder).collect()
    assert len(got) == len(raw)
    for r in got:
        body = re.search(r"<article>(.*?)(</article>|$)", raw[r.page_id].html, re.S)[1]
        parts = [" ".join(html.unescape(re.sub("<[^>]*>", "", p.replace("<br>", " "))).split())
                 for p in re.split(r"</?(?:p|h1)>", body)]
        assert r.text == "\n\n".join(filter(None, parts)) and r.n_chars == len(r.text)


def test_empty_table(spark):
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
