"""The main text of made-up pages, and of whole pages whose article is known."""

from __future__ import annotations

import re
from html import unescape

import pytest

from tarmac.llm.page_text import extract_text, main_text

PROSE = "The cat is on the mat and it was not a dog that sat there with us."
NOTICE = "We use cookies on this site to make it better for all of you and for us."


@pytest.mark.parametrize("html, text", [
    ("", ""),
    ("plain", "plain"),
    ("<p>a &lt; b &amp;&#233;&nbsp; c\n\td</p>", "a < b &é c d"),
    ("a < b<!-- x --><br>c<b>d</b> <unfinished", "a < b cd"),
    ("<![if IE]><p>seen</p><![endif]>", "seen"),
    (f"<h1>Title</h1><p>{PROSE}<p>Yes.<ul><li><a href=x>One</a><li><a href=y>Two</a></ul>", f"Title {PROSE} Yes."),
    (f"<div class='cookie-notice'>{NOTICE}</div><p>{PROSE}</p>", PROSE),
    (f"<p>{NOTICE}</p><article><h1>Title</h1><p>zzz qqq</p></article>", "Title zzz qqq"),
    (f"<form><header>Site</header><main><header><h1>Title</h1></header><p>{PROSE}</p><form>Name</form></main></form>", f"Title {PROSE}"),
    (f"<article><p>{PROSE}</p><section id='comments'><article><p>{PROSE}</p></article></section></article>", PROSE),
    (f"<body class='has-sidebar'><div id='siteSidebar'>{PROSE}</div><p>Short</p><script>'</p>'</script><style>p</style>", "Short"),
    (f"<nav>{PROSE}</nav><aside>{PROSE}</aside><footer>{PROSE}", ""),
])
def test_pages(html, text):
    assert main_text(html) == text


def test_broken_pages_take_linear_time():
    assert main_text("<div>" * 50_000 + "x" + "</p></i>" * 50_000 + "<b" * 50_000) == "x"


def test_articles_are_whole(spark, sf0001):
    pages = spark.read.parquet(f"{sf0001}/pages.parquet")
    found = {(r.page_id, r.text) for r in extract_text(pages).collect()}

    def article(html: str) -> str:
        inner = re.search(r"<article>(.*)</article>", html, re.S)[1]
        return " ".join(unescape(re.sub("</?b>", "", re.sub("</?(?:h1|p)>|<br>", " ", inner))).split())

    assert found == {(r.page_id, article(r.html)) for r in pages.collect()}


def test_odd_rows(spark):
    rows = [(1, "u", None, "x"), (1, "u", None, "x"), (None, None, "<p>t</p>", None), (2, "v", f"<p>{PROSE} " * 20_000, "y")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = extract_text(pages).collect()
    assert sorted((r.page_id or 0, len(r.text)) for r in got) == [(0, 1), (1, 0), (1, 0), (2, 20_000 * (len(PROSE) + 1) - 1)]
    assert extract_text(pages.limit(0)).count() == 0
