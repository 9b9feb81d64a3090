"""Main text of pages built for the test."""

from __future__ import annotations

import os
import re
from html import unescape

from tesela.llm import html_text

TEXT = "Some words of an article that goes on for a while, and then on. "


def page(number, body, around="div class='story id-{0}'"):
    tag = around.split()[0]
    return (
        f"<!DOCTYPE html><html><head><title>T {number}</title><style>p{{}}</style><script>var a='<p>no</p>';</script></head><body class=home>"
        f"<header><h2>Site</h2></header><nav><ul><li><a href='/'>Start</a></li></ul></nav><div class='cookie-notice'>{TEXT * 9}</div>"
        f"<{around.format(number)}>{body}</{tag}><div id=comments><p>{TEXT * 20}</p></div><aside class=sidebar>{TEXT}</aside>"
        f"<form><p>Your mail</p><input></form><footer>All rights {TEXT}</footer></body></html>"
    )


def test_article_without_what_surrounds_it(table):
    body = f"<h1>Caf&eacute; &lt;b&gt;</h1><p>{TEXT}<b>bold</b>\n  text<br>more<p>Second&nbsp;part<div class=share-bar>Share</div><ul><li>One<li>Two</ul><!-- <p>no</p> -->"
    want = f"Café <b>\n{TEXT}bold text more\nSecond part\nOne\nTwo".replace(" \n", "\n")
    rows = [(i, f"https://user@a.example:80/{i}", page(i, body)) for i in range(4)]
    rows += [(10, "http://b.example", page(1, body, "article")), (11, None, page(1, body, "main")), (12, "nonsense", page(1, body))]
    rows += [(20, "http://a.example/x", None), (21, "http://a.example/y", ""), (22, "http://c.example", f"just text <p>{TEXT}"), (23, "http://d.example", "<nav>Menu</nav>")]
    docs = table([(*r, "x") for r in rows], "page_id long, url string, html string, path string")
    got = {r.page_id: r for r in html_text.extract_pages(docs).collect()}
    assert len(got) == len(rows)
    for i, url, _ in rows[:7]:
        assert got[i].text == want and got[i].url == url and got[i].n_chars == len(want)
    assert [got[i].text for i in (20, 21, 22, 23)] == ["", "", f"just text\n{TEXT.strip()}", ""]


def test_articles_inside_forms_and_wrappers_named_after_other_parts():
    article = f"<h1>Title</h1><p>{TEXT * 5}</p>"
    menu, side = "<div class=menu><a href='/'>Start</a> here</div>", f"<div class=sidebar><p>{TEXT}</p></div>"
    comments = f"<div id=comments><p>{TEXT * 20}</p></div>"
    layouts = [
        f"<form id=aspnetForm>{menu}<div class=x>{article}</div>{side}</form>",
        f"<form id=aspnetForm>{menu}<div class=story>{article}</div>{comments}</form>",
        f"{menu}<div class='content-sidebar-wrap'><main>{article}</main>{side}</div>",
        f"{menu}<div class='has-sidebar'><div class=x>{article}</div>{side}</div>",
        f"{menu}<article class='post category-social'>{article}</article>{comments}",
        f"{menu}<div class=x>{article}</div>{comments}",
    ]
    for body in layouts:
        page_text = f"<html><body>{body}<footer>{TEXT}</footer></body></html>"
        assert html_text.extract(page_text, None) == f"Title\n{(TEXT * 5).strip()}", body


def test_unclosed_anchors_table_layouts_and_marked_paragraphs():
    article = f"<h1>Title</h1><p>{TEXT * 5}</p>"
    side = f"<p>{TEXT}</p>"
    layouts = [
        f"<a name=top><div class=x>{article}</div>",
        f"<ul><li><a href='/'>Start</ul><div class=x>{article}</div>",
        f"<table><tr><td class=menu>{side}<td>{article}<td class=sidebar>{side}</table>",
        f"<table><tr><td class=menu><table><tr><td>{side}</td></tr></table></td><td class=x>{article}</td></tr></table>",
        f"<div class=x>{article}<p class=advert>{TEXT}<ul><li class=promo>{TEXT}</ul></div>",
    ]
    for body in layouts:
        assert html_text.extract(f"<html><body>{body}</body></html>", None) == f"Title\n{(TEXT * 5).strip()}", body


def test_a_page_with_little_text_follows_its_host(table):
    long = f"<p>{TEXT * 5}</p>"
    extra = "<div class=box-{0}><p>" + TEXT + "</p></div>"
    rows = [(i, "http://a.example", page(i, long) + extra.format(i)) for i in range(9)]
    rows.append((9, "http://a.example", page(9, "<p>Short.</p>") + extra.format(9)))
    got = {r.page_id: r.text for r in html_text.extract_pages(table(rows, "page_id long, url string, html string")).collect()}
    assert got[9] == "Short."


def test_broken_markup_ends():
    for text in ["<", "<p", "<div class='a", "<a <b <c", "</div></p>", "<!-- open", "<script>x", "<" * 5000, '<p "' * 5000]:
        html_text.extract(text, "/body")


def test_sample_pages_give_the_text_of_their_article(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    got = {r.page_id: r.text for r in html_text.page_texts(spark, data_dir).collect()}
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").collect()
    assert len(got) == len(pages)
    for r in pages:
        article = re.search("<article>(.*)</article>", r.html, re.S)[1]
        parts = [" ".join(unescape(re.sub("<[^>]*>", " ", p)).split()) for p in re.split("</?(?:h1|p)>", article)]
        assert got[r.page_id] == "\n".join(p for p in parts if p)


def test_empty_table_gives_no_rows(table):
    assert html_text.extract_pages(table([], "page_id long, url string, html string")).collect() == []
