"""Main text of pages with and without helpful markup."""

from __future__ import annotations

import time

from scrubline.llm.html_text import Page, main_text


def made_up_page(i: int, body: str) -> str:
    site = "<div class=x1><a href=/>Home</a> <a href=/all>All</a></div>"
    return f"<html><head><title>T{i}</title></head><body>{site}{body}<div class=x9><p>Made by us &copy; 2020</p></div></body></html>"


def test_recurring_subtrees_go_only_from_their_host(spark):
    rows = [(i, f"https://a.example/{i}", made_up_page(i, f"<h2>Story {i}</h2><p>Text <b>n</b>o {i}</p>")) for i in range(8)]
    rows += [(100 + i, f"https://b{i}.example/", made_up_page(i, f"<p>Alone {i}</p>")) for i in range(3)]
    # Copies of one page are one page.
    rows += [(200 + i, "http://user@C.example:80/x", made_up_page(0, "<p>Copied</p>")) for i in range(9)]
    rows += [(None, None, None), (300, None, ""), (301, "x", "plain &amp; simple"), (301, "x", "plain &amp; simple")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 as text", "2 as host")
    found = main_text(pages).collect()
    text = {r["page_id"]: r["text"] for r in found}
    assert len(found) == len(rows)
    assert [text[i] for i in range(8)] == [f"Story {i} Text no {i}" for i in range(8)]
    assert text[100] == "Home All Alone 0 Made by us © 2020"
    assert text[200] == "Home All Copied Made by us © 2020"
    assert (text[None], text[300], text[301]) == ("", "", "plain & simple")
    assert all(r["n_chars"] == len(r["text"]) for r in found)
    assert main_text(pages.limit(0)).count() == 0


def test_paragraphs_of_an_article_stay_however_often_they_recur(spark):
    page = "<nav>Menu</nav><article><h1>Title {0}</h1><p>We all say this.</p><div class=q>Follow us</div></article><p>Outside</p>"
    rows = [(i, "https://a.example/", page.format(i)) for i in range(7)]
    found = main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["text"] for r in found} == {f"Title {i} We all say this." for i in range(7)}


def test_broken_and_declared_markup():
    cases = {
        "<p><b>one<br><p>two</p>": "one two",
        "<ul><li>a<li>b</ul><table><tr><td>c<td>d</table>": "a b c d",
        "<p>a&nbsp;&lt;b&gt; <i>c</i>d</p><script>if(a<b)x</script><style>p{}</style>e": "a <b> cd e",
        "<div id='comments'>no</div><form>no</form><aside>no</aside><div class='cookie-notice'>no</div>yes": "yes",
        "<article>in<header>no</header></article>out": "in",
        "a < b > c <!-- gone": "a < b > c",
        "<p hidden>no</p><div role=navigation>no</div>yes": "yes",
        "<": "<",
    }
    for source, expected in cases.items():
        assert Page(source).text(set()) == expected, source


def test_long_broken_pages_take_no_more_than_their_share():
    began = time.process_time()
    for source in ("<" * 200_000, '<a "' * 50_000, "<div>" * 20_000 + "x", "<!--" * 50_000, "<p>x" * 50_000):
        Page(source).text(set())
    assert time.process_time() - began < 20


def test_ids_made_from_headings_delete_nothing_of_an_article():
    page = Page(
        "<article><h1>Title</h1><section id='related-work'><h2 id='social-impact'>Impact</h2><p>One.</p></section>"
        "<div class='section' id='search'><h2 id='search-algorithms'>Search</h2><p id='notice'>Two.</p></div>"
        "<div class='related-posts'>Other</div><div id='comments'>Nice</div><section class='comments'>Thanks</section></article>"
    )
    assert page.text(set()) == "Title Impact One. Search Two."


def test_names_decide_as_a_whole_on_pages_without_an_article():
    page = Page(
        "<div class='post search-result'><h2 id='social-impact'>Impact</h2><section id='related-work'><p>One.</p></section></div>"
        "<div class='cookie-banner'>We use cookies</div><div id='site-nav'>Home</div><div class='comment-list'>Nice</div>"
    )
    assert page.text(set()) == "Impact One."


def test_comments_marked_as_articles_go():
    inside = "<article><p>Story.</p><article class='comment'><p>First!</p></article></article>"
    beside = "<article class='post'><p>Story.</p></article><article class='comment' id='c1'><p>First!</p></article>"
    assert Page(inside).text(set()) == Page(beside).text(set()) == "Story."


def test_counting_decides_where_no_name_helps(spark):
    # Made-up sites whose parts carry no names: what recurs on a host goes, what only this page has stays.
    def page(host, i):
        parts = [f"<div><b>Menu of {host}</b></div>", f"<div><p>Story {host} {i}</p></div>", f"<div><i>Imprint {host}</i></div>"]
        return f"https://{host}.example/{i}", "<body>" + "".join(parts) + "</body>"

    rows = [(k, *page(host, i)) for k, (host, i) in enumerate((h, i) for h in "abc" for i in range({"a": 9, "b": 5, "c": 4}[h]))]
    found = {r["url"]: r["text"] for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for _, url, source in rows:
        host, i = url[8], url.rsplit("/", 1)[1]
        parts = [f"Menu of {host}", f"Story {host} {i}", f"Imprint {host}"]
        assert found[url] == (" ".join(parts) if host == "c" else parts[1])
