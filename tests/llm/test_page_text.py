"""Page texts on made-up pages: exact articles, hosts without article tags, odd markup."""

from __future__ import annotations

import pytest

from keyedlog.llm import page_text

SHELL = '<html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body><nav><ul><li>Menu</li></ul></nav>%s<footer>&copy; x</footer></body></html>'


@pytest.mark.parametrize(
    ("body", "text"),
    [
        ("<div class='ad'>Buy</div><article><h1>A &amp; B</h1><p><b>Bold\n  words<br><p>next</p></article>", "A & B Bold words next"),
        ("<article><p>a<i>b</i>c</p><aside>no</aside><form><p>no</p></form><p>d</p><section class=comments><p>no</p></section></article>", "abc d"),
        ("<article><p>cut off here &am", "cut off here &am"),
        ("<article><p>one</p><!-- <p>no</p> --><p>5 < 6 &#233;</p></article><p>outside</p>", "one 5 < 6 é"),
        ("<article></article>", ""),
    ],
)
def test_articles(body, text):
    page = SHELL % body if "&am" not in body[-3:] else (SHELL % body).split("<footer>")[0]
    assert page_text.main_text(page, []) == text


def test_wrapper_aligns_pages_of_a_host():
    pages = [f"<div><p>Our site</p></div><h2>{t}</h2>{''.join(f'<p>{w}</p>' for w in t.split())}{'<ul><li>extra</li></ul>' * (t == 'b c')}<div><p>Call us</p></div>" for t in ("a x", "b c", "d e f")]
    (wrapper,) = page_text.infer_wrappers(pages)
    assert [(w["path"], w["fixed"], w["slot"], w["repeated"], w["optional"]) for w in wrapper] == [
        ("div/p", ["Our site"], False, False, False), ("h2", [], True, False, False), ("p", [], True, True, False),
        ("ul/li", ["extra"], False, False, True), ("div/p", ["Call us"], False, False, False),
    ]
    assert page_text.main_text(pages[2], [page_text.Choice(wrapper)]) == "d e f d e f"


def chosen(pages: list[str]) -> list[str]:
    choices = [page_text.Choice(wrapper) for wrapper in page_text.infer_wrappers(pages)]
    return [page_text.main_text(page, choices) for page in pages]


def test_titles_in_headers_and_names_with_another_meaning():
    pages = [
        f"<header>Site</header><article class=article><header class='article-header'><h1>T{i}</h1></header><p class=share-price>Up {i}</p>"
        f"<p class='share-buttons'>Tweet</p><div class='site-footer'>End</div></article>"
        for i in range(4)
    ]
    assert chosen(pages) == [f"T{i} Up {i}" for i in range(4)]


def test_teasers_and_nested_articles_are_left_out():
    pages = [
        f"<main><h1>T{i}</h1><article><p>{'long text ' * 9}{i}</p><article>Comment {i}</article></article><article><p>Read {i} too</p></article></main>"
        for i in range(4)
    ]
    assert chosen(pages) == [f"T{i} {'long text ' * 9}{i}" for i in range(4)]


def test_plain_menus_of_several_templates():
    """Menus without any declaration, in two kinds of pages that come mixed, and texts that stay on copies."""
    news = [f"<ul><li>Home<li>News</ul><h2>News {i}</h2><p>What happened {i}</p><div>Call us</div>" for i in range(20)]
    shop = [f"<table><tr><td>Cart<td>Help</table><section><dl><dt>Item {i}<dd>Costs {i}</dl></section><center>Ship it</center>" for i in range(20)]
    mixed = [page for pair in zip(news, shop, strict=True) for page in pair]
    assert chosen(mixed) == [text for i in range(20) for text in (f"News {i} What happened {i}", f"Item {i} Costs {i}")]
    assert chosen(["<h2>Only</h2><p>Text of a page with copies</p>"] * 5) == ["Only Text of a page with copies"] * 5


def test_order_of_merging_does_not_matter_to_texts(spark):
    """All pages of a host count, also when they are read by many tasks."""
    pages = [(i, "http://a.b/", f"<ul><li>Home<li>News</ul><h2>Title {i}</h2><p>Body {i}</p>") for i in range(300)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(40)
    assert {r.page_id: r.text for r in page_text.extract_text(table).collect()} == {i: f"Title {i} Body {i}" for i in range(300)}


def test_odd_rows(spark):
    rows = [(1, "http://a.b/x", None), (2, None, "<p>x</p>"), (2, None, "<p>x</p>"), (None, "no url", ""), (3, "http://A.b:80/", SHELL % ("<article><p>" + "w " * 50000 + "</article>"))]
    pages = spark.createDataFrame([(i, u, h, "c") for i, u, h in rows], "page_id long, url string, html string, host string")
    found = sorted((r.page_id or 0, r.url, len(r.text), r.n_chars) for r in page_text.extract_text(pages).collect() if r.url)
    assert found == [(0, "no url", 0, 0), (1, "http://a.b/x", 0, 0), (3, "http://A.b:80/", 99999, 99999)]
    assert page_text.extract_text(pages).count() == 5
    assert page_text.extract_text(pages.limit(0)).count() == 0
