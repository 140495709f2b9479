"""Main text of pages written by hand. All content is made up."""

import random

from furrow.llm import site_template


def text(html):
    found, _ = site_template.blocks(html)
    best = max((r for _, r, _ in found), default=0)
    return "\n".join(t for _, r, t in found if r == best)


def test_marked_pages():
    page = """<!DOCTYPE html><html lang=en><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body class="has-sidebar">
    <header>Site</header><nav><ul><li><a href="/x">x</a></ul></nav><!-- c > <p>no</p> --><div class="ad top">Buy</div>
    <article class=post><h1>Title &amp; more&#33;</h1><p><b>Bold<br>text</b>&nbsp;a\n  b<p>2 &lt; 3 <i>c</i>d</p><ul><li>one<li>two</ul>
    <div class="share-buttons">Share</div><form>f</form><table><tr><td>x<td>y</table><section id="comments"><article>Nice!</article></section></article>
    <aside>Side</aside><div role="contentinfo">Bye</div></body></html>"""
    assert text(page) == "Title & more!\nBold text a b\n2 < 3 cd\none\ntwo\nx\ny"


def test_articles_in_marked_wrappers():
    story = "<article><header><h1>T</h1></header><p>story</p><div class=share>x</div></article>"
    for wrapper in ("div class=content-sidebar-wrap", "form id=page", "div class=search-on"):
        tag = wrapper.split()[0]
        assert text(f"<p>Home</p><{wrapper}>{story}</{tag}>") == "T\nstory"
        assert text(f"<p>Home</p><{wrapper}><main>{story}</main></{tag}>") == "T\nstory"
        assert text(f"<main><{wrapper}>{story}</{tag}></main>") == "T\nstory"
        assert text(f"{story}<{wrapper}><article>teaser</article></{tag}>") == "T\nstory"
        assert text(f"<{wrapper}><p>story</p><div class=ad>x</div></{tag}>") == "story"
    assert text(f"<p>Home</p><div class=comments>{story}</div>") == "Home"


def test_odd_markup():
    assert text("") == "" and text("plain  text") == "plain text"
    assert text("a < b <") == "a < b <"
    assert text("<p>a</div></p>b<script>x") == "a\nb"
    assert text('<div class="unclosed>x</div>y') in ("x\ny", "")
    assert text("<p>" * 3000 + "deep") == "deep"
    assert text('<main>m<article>a</article></main>') == "a"
    assert text("<p " + "a='" * 20000) == ""


def test_template_branches_are_removed(spark):
    rng = random.Random(2)
    words = lambda n: " ".join(rng.choice("river stone green table under house".split()) for _ in range(n))
    made, pages = {}, []
    for i in range(60):
        made[i] = [words(12) for _ in range(rng.randrange(1, 5))]
        body = "".join(f"<p>{p}</p>" for p in made[i])
        pages.append((i, f"https://User@Site{i % 2}.example:80/{i}", f"<div class=top>Welcome to us</div><div class=c>{body}</div><div class=end>All rights</div>", 1))
    made[99] = ["Welcome to us"]
    pages += [(99, "http://alone.example", "<div class=top>Welcome to us</div>", 1), (100, None, None, 1), (None, "x", "<b>k</b>", 1)]
    made |= {100: [""], None: ["k"]}
    df = spark.createDataFrame(pages, "page_id long, url string, html string, n_chars int")
    got = {r.page_id: r for r in site_template.main_text(df).collect()}
    assert {k: r.text for k, r in got.items()} == {k: "\n".join(v) for k, v in made.items()}
    assert all(r.n_chars == len(r.text) for r in got.values())
    assert site_template.main_text(df.limit(0)).collect() == []
