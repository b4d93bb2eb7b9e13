"""Main text of hand-made pages, and of whole tables against their known layout."""

import html
import re

from fleetpulse.llm.html_text import extract_text, main_text, page_texts


def body(content):
    return f"<html><head><title>T</title></head><body>{content}</body></html>"


def test_frame_and_markup_go():
    page = body("""<nav><ul><li><a href=/a>Menu one</a></ul></nav><header>Site</header>
        <div class="cookie-notice">We use cookies.</div><aside>Side</aside>
        <article><h1>Title &amp; more</h1><p>First <b>bo</b>ld&nbsp;text,
        it goes on.<br>Next line<p>Second &lt;para&gt; &#233;<script>if (a<b) x="</p>";</script>
        <ul><li>Item one<li>Item two</ul><form>Name <input></form>
        <section id="comments"><p>Great post!</p></section><div class="ad">Buy now</div></article>
        <footer>&copy; us</footer>""")
    assert main_text(page) == "Title & more First bold text, it goes on. Next line Second <para> é Item one Item two"


def test_only_class_id_and_role_name_a_frame():
    page = body("""<div style="overflow: hidden" data-id="menu"><p>Some text, kept.</p></div>
        <div hidden><p>Not shown, ever.</p></div><div id='sideBar' title="x"><p>More links, here.</p></div>""")
    assert main_text(page) == "Some text, kept."


def test_paths_decide_without_an_article():
    text = "A sentence with some length, and a comma; it goes on like this for a while. " * 4
    page = body("<div><span>Home</span></div><table><tr><td>x</td><td>y</td></tr></table>" + f"<div><p>{text}</p>" * 5)
    assert main_text(page) == " ".join([text.strip()] * 5)


def test_short_blocks_of_the_content_stay():
    text = ("A sentence, with marks; and more. " * 15).strip()
    table = "<table>" + "<tr><td>12<td>ab" * 30 + "</table>"
    content = (f"<h2>Part one</h2>{f'<p>{text}</p>' * 9}<ul><li>First item without marks<li>Second item<li>Third</ul>"
               f"{table}<pre>x = 1</pre><h3>End</h3>")
    want = " ".join(["Title Part one", *[text] * 9, "First item without marks Second item Third", *["12 ab"] * 30, "x = 1 End"])
    for page in (f"<article><h1>Title</h1>{content}</article>", f"<main><h1>Title</h1>{content}</main>", f"<h1>Title</h1>{content}",
                 f"<div>Home</div><h1>Title</h1><div>{content}</div>"):
        assert main_text(body(page)) == want


def test_wrappers_named_like_a_frame():
    text = ("A sentence, with marks; and more. " * 15).strip()
    rest = "<div class=sidebar><p>More to read, here.</p></div><div id=comments><article>" + "<p>Great post, thanks!</p>" * 90 + "</article></div>"
    for start, end in (("<div class='layout has-sidebar'>", "</div>"), ("<div class=no-sidebar>", "</div>"), ("<form id=page>", "</form>"),
                       ("<div class='elementor-widget'>", "</div>"), ("<div class='sidebar layout'>", "</div>")):
        for content in (f"<article><p>{text}</p></article>", f"<main><p>{text}</p></main>", f"<p>{text}</p>"):
            assert main_text(body(f"<nav>Menu</nav>{start}{content}{rest}{end}")) == text, (start, content)
            assert main_text(body(f"{start}{content}{end}{rest}")) == text, (start, content)
    widget = f"<div class='elementor-element elementor-widget elementor-widget-text'><p>{text}</p></div>"
    assert main_text(body(widget * 5 + "<div class=elementor-widget-nav-menu>Menu</div>")) == " ".join([text] * 5)
    teaser = "<div class=related><article><p>Another article, in short.</p></article></div>"
    assert main_text(body(f"<div><p>{text}</p></div>{teaser}")) == text


PARAGRAPH = ("A sentence, with marks; and more. " * 9).strip()


def test_parts_of_an_article_named_like_a_frame():
    parts = [(f"<section id=discussion><h2>Discussion</h2><p>{PARAGRAPH}</p></section>", f"Discussion {PARAGRAPH}"),
             ("<h2 id=related-work>Related work</h2>", "Related work"), ("<h2 class=section-header>Methods</h2>", "Methods"),
             ("<p class=notice>Mind the gap.</p>", "Mind the gap."), ("<table class=header-table><tr><th>a<td>1</table>", "a 1"),
             ("<header><h1>Title</h1><p>Lead.</p></header>", "Title Lead."), (f"<div class=related-work><p>{PARAGRAPH}</p></div>", PARAGRAPH),
             ("<div class=related><ul><li><a href=x>Another story to read</a><li><a href=y>And one more</a></ul></div>", ""),
             ("<div class=share>Tweet</div><section class=comments><p>" + PARAGRAPH + "</p></section>", ""), ("<footer>By me</footer>", "")]
    for part, want in parts:
        for mark in ("article", "main"):
            page = body(f"<header>Site</header><{mark}><p>{PARAGRAPH}</p>{part}<p>{PARAGRAPH}</p></{mark}><footer>x</footer>")
            assert main_text(page) == " ".join(filter(None, [PARAGRAPH, want, PARAGRAPH])), part


def test_main_article_of_several():
    article = f"<article><p>{PARAGRAPH}</p></article>"
    comment = "<article><p>Great post, thanks for it!</p></article>"
    assert main_text(body(f"<div>{article}</div><div>{comment}{comment}</div>")) == PARAGRAPH
    assert main_text(body(f"<main><h1>Title</h1><p>Lead.</p>{article}<div>{comment}</div>More</main>")) == f"Title Lead. {PARAGRAPH}"
    assert main_text(body(f"<h1>Title</h1>{article}")) == f"Title {PARAGRAPH}"
    assert main_text(body(f"<article><h1>Title</h1>{article}{comment}</article>")) == f"Title {PARAGRAPH}"
    assert main_text(body(f"<article><h1>Title</h1><p>{PARAGRAPH}</p>{comment}</article>")) == f"Title {PARAGRAPH}"


def test_odd_pages(spark):
    pages = [None, "", "plain words", "<", "<p", "<!-- open", "</div></p>", "<p>a<p>b", "<script>x", "<a href=\"x>y",
             "<p>" * 3000 + "deep", "<article>" + "<p>long text, here.</p>" * 20_000, "\x00<p>z</p>"]
    rows = [(i, page, "x") for i, page in enumerate(pages)] + [(None, "<p>c", None), (2, "plain words", None)]
    got = extract_text(spark.createDataFrame(rows, "page_id long, html string, text string")).collect()
    text = {r.doc_id: r.text for r in got}
    assert len(got) == len(rows) and all(r.text is not None for r in got)
    assert (text[0], text[1], text[2], text[7], text[None]) == ("", "", "plain words", "a b", "c")
    assert len(text[11]) == 20_000 * 17 - 1
    assert extract_text(spark.createDataFrame([], "page_id long, html string")).count() == 0


def test_whole_table(spark, sf_dir):
    pages = {r.page_id: r.html or "" for r in spark.read.parquet(f"{sf_dir}/pages.parquet").collect()}
    got = page_texts(spark, sf_dir).collect()
    assert sorted(r.page_id for r in got) == sorted(pages)
    for r in got:
        article = re.search(r"<article>(.*)</article>", pages[r.page_id], re.DOTALL)[1]
        plain = html.unescape(re.sub(r"<.*?>", "", re.sub(r"</?(p|h1|br)>", " ", article)))
        assert r.text == " ".join(plain.split()) and r.n_chars == len(r.text)
