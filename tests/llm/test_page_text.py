"""Main text of pages whose markup is valid but unusual, all made up."""

import pytest

from gradelake.llm import html_text

PLAIN = "text that only this page has and that is long enough to be compared with others"


@pytest.mark.parametrize("html,text", [
    ("<article><p class='notice'>cookie<p>Main one<p>Main two</article>", "Main one\n\nMain two"),
    ("<html><head><title>t</title><meta charset=utf-8><body><article><p>Kept</article>", "Kept"),
    ("<head><title>t</title>Text ends the head<p>and more", "Text ends the head\n\nand more"),
    ("<div class='content with-sidebar'><article>Inside a wrapper</article></div>", "Inside a wrapper"),
    ("<article><section class='social-science'>A subject</section><div class='site-footer'>no</div></article>", "A subject"),
    ("<div>Home About Contact</div><article>Only this</article>", "Only this"),
    ("<div class=sidebar><article>The only article</article></div><div>menu</div>", "The only article"),
    ("<div class=related><article>teaser</article></div><main>The text</main>", "The text"),
    ("<article><ul><li class=ad>Buy<li>one<li>two</ul><table><tr><td class=ad>Buy<td>cell</table>end</article>", "one\n\ntwo\n\ncell\n\nend"),
    ("<article>a <b>bold <p>new</b> block</article>", "a bold\n\nnew block"),
    ("<article>x <span class=ad>Buy <i>now</i></span>y<br/>z &amp; &eacute;</article>", "x y z & é"),
    ("<article><nav><ul><li>menu</ul></nav>a<aside>b<p>c</aside>d</article></div></p>", "a\n\nd"),
    ("<nav>menu</nav>", ""),
])
def test_markup(html, text):
    assert "\n\n".join(html_text.page_blocks(html)[0]) == text


def test_repeated_pages_keep_their_text(spark):
    rows = [
        (1, "http://h.example/a", f"<div>{PLAIN}</div>", "x"), (2, "http://h.example/a?print", f"<div>{PLAIN}</div>", "x"),
        (3, "http://h.example/b", "<div>" + "long " * 200_000 + "</div>", "x"), (3, "http://h.example/b", "<div>" + "long " * 200_000 + "</div>", "x"),
    ]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, blocks string")
    got = sorted((r.page_id, r.text) for r in html_text.page_text(df).collect())
    long = ("long " * 200_000).strip()
    assert got == [(1, PLAIN), (2, PLAIN), (3, long), (3, long)]
    assert html_text.page_text(df.limit(0)).count() == 0


def test_text_beside_an_article_is_compared_across_the_host(spark):
    menu = "Home News Sports Weather Travel Contact About Imprint Help"
    lead = "a lead that stands above the article of this page only"
    rows = [
        (1, "http://h.example/a", f"<div>{menu}</div><div>{lead}</div><article>First</article>"),
        (2, "http://h.example/b", f"<div>{menu}</div><article>Second</article>"),
        (3, "http://h.example/c", f"<div>{menu}</div><div>{PLAIN}</div>"),
    ]
    got = html_text.page_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {1: f"{lead}\n\nFirst", 2: "Second", 3: PLAIN}
