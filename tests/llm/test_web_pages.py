"""Article extraction on hand-written pages, none of them from the generator that makes training pages."""

import time

import pytest

from flowlake.llm import html_extract
from flowlake.llm.html_tree import PageTree

LONG = ("The harbour of the small town was closed for three days after the storm, the mayor said on Monday. "
        "Fishing boats had torn loose, and two of them, among the oldest in the region, sank near the pier.")
MORE = "Repairs will take until the end of the month. Until then, ferries leave from the northern dock, as in earlier years."
MENU = '<nav><ul><li><a href="/">Home</a></li><li><a href="/news">News</a></li><li><a href="/about">About us</a></li></ul></nav>'
FOOT = "<footer><p>Copyright 2024 Harbour News. All rights reserved.</p></footer>"

#: Page and the blocks of its article. All texts are made up.
PAGES = {
    "plain article": (f"{MENU}<article><h1>Storm</h1><p>{LONG}</p><p>{MORE}</p></article>{FOOT}", ["Storm", LONG, MORE]),
    "paragraph that is one link": (f'{MENU}<article><p>{LONG}</p><p><a href="/x">Read the report of the harbour office</a></p></article>{FOOT}',
                                   [LONG, "Read the report of the harbour office"]),
    "text of links": (f'{MENU}<article><h1>Sources</h1><p><a href="/1">The harbour of the small town was closed for three days</a>, '
                      f'<a href="/2">the mayor said on Monday</a>, and more.</p><p>{MORE}</p></article>{FOOT}',
                      ["Sources", "The harbour of the small town was closed for three days, the mayor said on Monday, and more.", MORE]),
    "title in the article's header": (f"{MENU}<article><header><h1>Storm closes harbour</h1></header><p>{LONG}</p></article>{FOOT}",
                                      ["Storm closes harbour", LONG]),
    "misleading class": (f'{MENU}<article class="related-story"><h1>Storm</h1><p>{LONG}</p><p>{MORE}</p></article>{FOOT}',
                         ["Storm", LONG, MORE]),
    "caption": (f"{MENU}<article><p>{LONG}</p><figure><img src=a><figcaption>Boats at the pier.</figcaption></figure><p>{MORE}</p></article>",
                [LONG, "Boats at the pier.", MORE]),
    "main element": (f"<header><p>Harbour News</p></header>{MENU}<main><h1>Storm</h1><p>{LONG}</p></main>{FOOT}", ["Storm", LONG]),
    "named div": (f'<div id="page">{MENU}<div id="content"><h2>Storm</h2><p>{LONG}</p><p>{MORE}</p></div>{FOOT}</div>', ["Storm", LONG, MORE]),
    "sidebar": (f'<div class="content"><p>{LONG}</p><p>{MORE}</p></div><div class="sidebar"><h3>Popular</h3>'
                '<ul><li><a href="/a">Ten boats</a></li><li><a href="/b">Five piers</a></li></ul></div>', [LONG, MORE]),
    "advert inside": (f'<article><p>{LONG}</p><div class="advert"><p>Buy ropes now!</p></div><p>{MORE}</p></article>', [LONG, MORE]),
    "comments": (f'<article><p>{LONG}</p><p>{MORE}</p></article><section class="comments"><div class="comment"><p>Terrible, my boat is gone.'
                 '</p></div><div class="comment"><p>Same here.</p></div></section>', [LONG, MORE]),
    "cookie notice": (f'<div class="cookie-notice"><p>We use cookies.</p><button>Accept</button></div><article><p>{LONG}</p></article>', [LONG]),
    "sign-up form": (f'<article><h1>Storm</h1><p>{LONG}</p></article><form class="newsletter"><p>Get our letter.</p><input></form>', ["Storm", LONG]),
    "list in text": (f"{MENU}<article><p>{LONG}</p><ul><li>Rope</li><li>Anchor</li></ul><p>{MORE}</p></article>{FOOT}", [LONG, "Rope", "Anchor", MORE]),
    "references and spaces": (f"{MENU}<article><h1>Fish &amp; chips&#8212;daily</h1><p>{LONG}\n\t  Caf&eacute;<br>open</p></article>",
                              ["Fish & chips—daily", LONG + " Café open"]),
    "script and style": (f"<style>p {{}}</style><article><p>{LONG}</p><script>if (a < b) x('<p>no</p>')</script><p>{MORE}</p></article>", [LONG, MORE]),
    "open paragraphs": (f"{MENU}<article><h1>Storm</h1><p>{LONG}<p>{MORE}</article>{FOOT}", ["Storm", LONG, MORE]),
    "conditional comment": (f"<article><p>{LONG}<![if IE]></p><p>{MORE}<![foo[x]]></p></article>", [LONG, MORE]),
    "open comment": (f"<article><p>{LONG}</p></article><!-- not shown <p>x</p>", [LONG]),
    "cut tag": (f'<article><p>{LONG}</p><p>{MORE}</p></article><a href="', [LONG, MORE]),
    "declaration": (f"<?xml version='1.0'?><!DOCTYPE html><!-->{MENU}<article><p>{LONG}</p></article><!x>", [LONG]),
    "tables around all": (f"<table><tr><td>{MENU}</td><td><div class='story'><p>{LONG}</p><p>{MORE}</p></div></td></tr></table>", [LONG, MORE]),
    "no article": (f"{MENU}{FOOT}", []),
}


@pytest.fixture(scope="module")
def trees(spark):
    return html_extract.train_trees(spark)


@pytest.mark.parametrize("name", PAGES)
def test_hand_written_page(trees, name):
    page, blocks = PAGES[name]
    assert html_extract.main_text(f"<html><head><title>T</title></head><body>{page}", trees).split("\n") == (blocks or [""])


@pytest.mark.parametrize("piece", ["<a ", "</", "<!--", "<![", "<a '", '<a b="', "<", "&", "<div>", "</p><div>", "<?", "<p <p", "<script>", "<button></div>"])
@pytest.mark.parametrize("end", ["", ">", '">'])
def test_broken_markup_takes_time_in_proportion(piece, end):
    page = piece * (200_000 // len(piece)) + end
    start = time.process_time()
    PageTree(page)
    assert time.process_time() - start < 3


def test_broken_pages_do_not_stop_others(spark, trees):
    rows = [("<p>a<![>b</p>", 1), ("<![foo[x]]>", 2), (None, 3), ("", 4), (f"<article><p>{LONG}</p></article>", 5), ("<p", 6)]
    found = html_extract.extract_articles(spark.createDataFrame(rows, "html string, text int"), trees, output="article")
    texts = {r.text: r.article for r in found.collect()}
    assert len(texts) == 6 and texts[5] == LONG and texts[3] == texts[4] == texts[6] == ""
    assert html_extract.extract_articles(spark.createDataFrame([], "html string"), trees).collect() == []
