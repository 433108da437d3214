"""Page wrappers on made-up sites: with and without helpful markup, broken, empty and very uneven pages."""

import random

import pytest

from dutyframe.llm import page_wrappers
from dutyframe.llm.html_tree import parse
from dutyframe.llm.page_wrappers import choose_slots, expression, extract_articles, host_wrappers, load_slots, merge, page_wrapper, read_page

WORDS = "river stone lamp quiet morning paper window seven bread cloud under garden".split()


def sentence(draw, n=12):
    return " ".join(draw.choices(WORDS, k=n)).capitalize() + "."


def semantic(draw, title, blocks):
    body = "".join(f"<p>{b}</p>" for b in blocks)
    return f"""<html><head><title>{title} | Site</title><script>if (a < b) document.write("<p>no</p>")</script></head><body class="has-sidebar">
      <header><h2>The Site</h2></header><nav><ul><li><a href=/>Home</a><li><a href=/x>More</a></ul></nav><div id="cookie-notice">We use cookies.</div>
      <main><article class="post comments-open"><h1>{title}</h1>{body}<div class="share">Share {sentence(draw, 3)}</div></article>
      <section id=comments><article class=comment><p>{sentence(draw)}</p></article></section></main>
      <aside>{sentence(draw)}</aside><form><label>Mail</label><input name=m><button>Go</button></form><footer>&copy; {sentence(draw, 4)}</footer></body></html>"""


def plain_divs(draw, title, blocks):
    """No name says what a part is; only the pages of the site together do."""
    menu = "".join(f"<div><a href='/{w}'>{w}</a></div>" for w in draw.sample(WORDS, draw.randint(2, 6)))
    extra = f"<div>{sentence(draw, 4)}</div>" if draw.random() < 0.5 else ""
    body = "".join(f"<p>{b}" for b in blocks)
    return f"<div>{menu}</div>{extra}<div><h1>{title}</h1>{body}<div>Printed on recycled paper</div></div><div>All rights reserved</div>"


def old_table(draw, title, blocks):
    cells = "<br>".join(f"<a href=x>{w}</a>" for w in draw.sample(WORDS, 3))
    return f"<TABLE><TR><TD>{cells}<TD CLASS=text><H1>{title}</H1>{'<P>'.join(blocks)}</TABLE>"


@pytest.mark.parametrize("site", [semantic, plain_divs, old_table])
def test_article_alone_is_left(site):
    draw, pages = random.Random(3), []
    for _ in range(30):
        title, blocks = sentence(draw, 5), [sentence(draw, draw.randint(8, 60)) for _ in range(draw.choice([1, 2, 2, 3, 9]))]
        pages.append((site(draw, title, blocks), "\n".join([title, *blocks])))
    whole = page_wrapper(pages[0][0])
    for html, _ in pages[1:]:
        whole = merge(whole, page_wrapper(html))
    assert whole.seen == 30
    slots = load_slots(choose_slots(whole))
    for html, text in pages:
        assert read_page(html, slots) == text


def test_alignment_finds_optional_and_repeated_parts():
    pages = ["<h1>a</h1><p>b</p>", "<h1>c</h1><div class=note>n</div><p>d</p><p>e</p>", "<h1>f</h1><p>g</p><table><tr><td>1<td>2</table>"]
    whole = page_wrapper(pages[0])
    for html in pages[1:]:
        whole = merge(whole, page_wrapper(html))
    assert expression(whole) == "<h1>(#) <div.note>(#)? <p>(#+)+ <table>(<tr>(<td>(#+)+))?"


def test_free_form_articles_become_repeated_groups():
    draw = random.Random(1)
    tags = ["p", "h2", "ul", "pre", "blockquote", "h3"]
    pages = ["<article>" + "".join(f"<{t}>{sentence(draw)}</{t}>" for t in draw.choices(tags, k=draw.randint(1, 80))) + "</article>" for _ in range(60)]
    whole = page_wrapper(pages[0])
    for html in pages[1:]:
        whole = merge(whole, page_wrapper(html))
    assert len(expression(whole)) < 1000
    slots = load_slots(choose_slots(whole))
    for html in pages:
        assert read_page(html, slots).split("\n") == [t for t, _ in parse(html)[1]]


def test_broken_markup_and_references():
    text = lambda html: [t for t, _ in parse(html)[1]]
    assert text("a&amp;b &lt;p&gt; &#233;&nbsp;&euro;&am<p>x<b>y</b>z<br>w<!-- <p>no -->") == ["a&b <p> é €&am", "xyz w"]
    assert text("1 < 2 and <p title='a>b'>q</p></div></p><li>r<li>s") == ["1 < 2 and", "q", "r", "s"]
    assert text("t<script>never closed <p>u") == ["t"] and text("") == [] and text("<p>cut <a hre") == ["cut"]
    assert text('<p>Keep <span class="ad">buy <span>now</span></span>this</p>') == ["Keep this"]
    assert len(text("<div>x" * 3000)) == 3000 and text("<p>" + "word " * 200_000) == [("word " * 200_000).strip()]


def test_pages_of_all_hosts(spark, monkeypatch):
    monkeypatch.setattr(page_wrappers, "FAN_IN", 2)
    draw, rows, texts = random.Random(8), [], {}
    for i in range(90):
        site, host = ((semantic, "HTTP://Big.example/p"), (plain_divs, "https://u@plain.example:80/"), (old_table, None))[min(i % 5, 2)]
        title, blocks = sentence(draw, 5), [sentence(draw, 30), sentence(draw, 9)]
        rows.append((i, host and f"{host}{i}", site(draw, title, blocks), "old", 1))
        texts[i] = "\n".join([title, *blocks])
    rows += [(90, "http://big.example/", None, None, 1), (91, "http://big.example/", "", None, 1), (92, "http://alone.example", "just text", None, 1), (0, *rows[0][1:])]
    texts |= {90: "", 91: "", 92: "just text"}
    pages = spark.createDataFrame(rows, "page_id int, url string, html string, text string, host int").repartition(7)
    for bound in (1 << 20, 0):
        got = extract_articles(pages, broadcast_bytes=bound).collect()
        assert sorted((r.page_id, r.text, r.n_chars) for r in got) == sorted((i, texts[i], len(texts[i])) for i in [*texts, 0])
    assert host_wrappers(pages.selectExpr("'one' AS host", "html")).select("host", "pages").collect() == [("one", 94)]
    assert extract_articles(pages.limit(0)).count() == 0
