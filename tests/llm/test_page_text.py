"""Articles are found in invented pages, with whatever stands around them left out."""

from __future__ import annotations

import pytest

from martlake.llm.page_text import extract_main_text, main_text

SAID = "This invented paragraph tells the reader a good deal about nothing in particular."
ARTICLE = f"<h1>Title &amp; more</h1><p>{SAID}<p>Short.</p><p>Lines<br>break,  <i>words</i> do&shy;n&#39;t. {SAID}</p>"
TEXT = f"Title & more\n\n{SAID}\n\nShort.\n\nLines break, words do\xadn't. {SAID}"
AROUND = {
    "menu": '<nav><ul><li><a href="/">Home</a></li><li><a href="/b">Blog</a></li></ul></nav>',
    "plain menu": '<div><ul><li><a href="/">Home</a><li><a href="/b">Blog</a><li><a href="/c">Contact</a></ul></div>',
    "advert": f'<div class="top-ad">{SAID} {SAID} {SAID}</div>',
    "notice": f'<div id="cookieConsent"><p>{SAID}</p><p>{SAID}</p><button>Accept</button></div>',
    "comments": "<section class='comments'><h3>Comments</h3>" + f"<article class='comment'><p>{SAID}</p></article>" * 20 + "</section>",
    "form": f"<form><label>{SAID}</label><input><textarea>{SAID}</textarea></form>",
    "script": '<script>var t = "</p><p>"; if (a < b) {}</script><style>p { margin: 0 }</style><!-- <p>old</p> -->',
    "sidebar": f"<aside><p>{SAID}</p><p>{SAID}</p></aside>",
    "footer": f"<footer><p>&copy; {SAID}</p></footer>",
    "teaser": f"<div class='box'>{SAID}</div>",
}


@pytest.mark.parametrize("around", AROUND)
@pytest.mark.parametrize("frame", ["<article>{}</article>", "<div id='text'>{}</div>", "<main class='no-sidebar'><div>{}</div></main>"])
def test_article_without_its_surroundings(frame, around):
    page = "<!DOCTYPE html><html><head><title>T</title></head><body>{0}" + frame.format(ARTICLE) + "{0}</body></html>"
    assert main_text(page.replace("{0}", AROUND[around])) == TEXT


def test_things_inside_the_article_are_left_out():
    inner = "".join(AROUND[x] for x in ("advert", "comments", "form", "script", "sidebar"))
    assert main_text(f"<body><article>{ARTICLE}{inner}</article>") == TEXT


def test_article_in_sections():
    parts = "".join(f"<section><h2>Part {i}</h2><p>{SAID * i}</p></section>" for i in range(1, 6))
    found = main_text(f"<body>{AROUND['menu']}<div class='page'>{parts}</div>{AROUND['footer']}</body>")
    assert [b for b in found.split("\n\n") if b.startswith("Part")] == [f"Part {i}" for i in range(1, 6)]


def test_odd_pages(spark):
    deep = "<div>" * 3000 + SAID
    pages = [None, "", " \n ", SAID, "<", "<p", "</p></div>", "<script>x", "a<p>b", "&#0;&#xD800;&unknown;", deep, "<b>" * 50_000 + "x", SAID * 5000, f"<p>{AROUND['menu']}"]
    rows = [(i, None, html) for i, html in enumerate(pages)] + [(None, "u", "x"), (None, "u", "x")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'' text", "'' n_chars")
    found = extract_main_text(table).collect()
    assert len(found) == len(rows) and all(r["n_chars"] == len(r["text"]) for r in found)
    texts = {r["page_id"]: r["text"] for r in found}
    assert [texts[i] for i in (0, 1, 2, 3, 8, 10, 12, 13)] == ["", "", "", SAID, "a\n\nb", SAID, SAID * 5000, ""]
    assert extract_main_text(table.filter("false")).collect() == []
