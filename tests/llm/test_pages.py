"""Main text and URL verdicts on made-up pages."""

from __future__ import annotations

import time

import pytest

from rentlake.llm.main_text import extract_main_text, main_text
from rentlake.llm.url_filter import RULES, judge_urls


def test_article_without_furniture():
    page = (
        "<html><head><title>T</title></head><body><nav><a href='/'>Home, sweet</a></nav><div class='ad'>Buy, now</div>"
        "<div id='x'><p>First, part &amp; more,\n  of it<p>Second, part, here<script>var a='</p>'</script></div>"
        "<div class='comments'><p>I, too, agree, fully</p></div><footer>End</footer></body></html>"
    )
    assert main_text(page) == "First, part & more, of it\n\nSecond, part, here"
    assert main_text(None) == main_text("") == main_text("<p>") == ""


def test_text_beside_the_best_container_stays():
    # Made-up pages without <article>.
    long = [f"Sentence {k} goes on without any comma " * 9 for k in range(8)]
    body = "".join(f"<p>{text}</p>" for text in long[:6])
    menu = "<div><a href='/'>" + "More of our pages " * 9 + "</a></div>"
    page = f"<body>{menu}<div><p>A short intro.</p><div class=body>{body}</div><p>{long[6]}</p></div></body>"
    assert main_text(page).split("\n\n") == ["A short intro.", *(text.strip() for text in long[:7])]
    page = f"<body>{menu}<section>{body}</section><section><p>{long[6]}</p><p>{long[7]}</p></section></body>"
    assert main_text(page).split("\n\n") == [text.strip() for text in long]


def test_a_class_name_does_not_discard_the_article():
    text = "Words of the article, and more of them, go on here. " * 5
    note = "<div class='site-footer'><p>Made-up, small, print</p></div><div class='comment-list'><p>I, too, agree</p></div>"
    for name in ("content has-sidebar", "no-sidebar", "sidebar", "page-header widget"):
        for tag in ("article", "main", "div"):
            assert main_text(f"<body><div class='{name}'><{tag}><p>{text}</p></{tag}></div>{note}</body>") == text.strip()
    comments = f"<div class='comments'><p>{text * 3}</p></div>"
    assert main_text(f"<body><div><p>{text}</p></div>{comments}</body>") == text.strip()


FURNITURE = (
    "user-comments reader-comments comment-thread cookie-notice cookie-banner ad-slot advert-top adbox related-articles "
    "newsletter-signup social-share sidebar-right"
).split()


@pytest.mark.parametrize("name", FURNITURE)
def test_named_furniture_goes(name):
    text = "Words of the article, and more of them, go on here. " * 5
    assert main_text(f"<body><article><p>{text}</p><div class='{name}'><p>Made-up, other, text</p></div></article></body>") == text.strip()


def test_captions_titles_and_inline_text_stay():
    page = (
        "<body><header><p>Site, name</p></header><article><header><h1>Title</h1></header><p>Press <button>OK</button> if <math><mi>x</mi></math> is 1.</p>"
        "<figure><img src=a><figcaption>A caption</figcaption></figure></article></body>"
    )
    assert main_text(page).split("\n\n") == ["Title", "Press OK if x is 1.", "A caption"]


@pytest.mark.parametrize("broken", ["<a ", "<a '", '<a "x" ', "<!", "<div>", "</p><div>", "<b class='", "<p", "<script"])
def test_broken_markup_takes_linear_time(broken):
    # Made-up pages of up to a megabyte that never close what they open.
    start = time.perf_counter()
    main_text("<p>text</p>" + broken * (300_000 // len(broken)))
    assert time.perf_counter() - start < 10


def test_odd_pages(spark):
    rows = [(1, "u", None, 0), (1, "u", "", 0), (2, None, "<p>a</p>", 0), (2, None, "<p>a</p>", 0), (None, "v", "no tags &lt; here", 0)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    found = sorted(map(tuple, extract_main_text(pages).collect()), key=repr)
    none = [(1, "u", "", 0)] * 2
    assert found == sorted([*none, *[(2, None, "a", 1)] * 2, (None, "v", "no tags < here", 14)], key=repr)
    assert extract_main_text(pages.where("false")).count() == 0


def test_longest_rule_wins(spark):
    urls = ["http://WWW.example.com/en/1?x", "http://m.example.com/en/1", "http://a.com", "http://b.net/fr/#a", "odd", None, "http://b.net/de/"]
    pages = spark.createDataFrame([(k, url, 0) for k, url in enumerate(urls)], "page_id long, url string, rule int")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    found = {row.page_id: (row.rule, row.verdict) for row in judge_urls(pages, rules).collect()}
    none = (None, "allow")
    assert found == {
        0: ("www.example.com/en/", "allow"), 1: ("example.com/en/", "block"), 2: none, 3: ("net/fr/", "block"), 4: none, 5: none, 6: none,
    }
