import html
import random

from pyspark.sql import functions as F

from tarmac.llm.page_text import main_blocks, main_text
from tests.llm.texts import prose

# A made-up page with everything that is not main text.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="home">
<header><a href="/">Site</a> Slogan of the site</header><nav><ul><li><a href="a">One</a><li><a>Two</a></ul></nav>
<div class="cookie-notice">We use cookies on this site to make it better for all of our dear readers.</div>
<article><h1>A  headline &amp;amp; more</h1><p>First <b>para</b>graph&nbsp;with
 <a title="a > b" href="x">a link</a>.<br>Next line.</p><p>Short.<p>Last &lt;one&gt; here.
<script>var t = "</p><p>no</p>";</script><!-- <p>no</p> --><form><label>Mail</label><input></form>
<section id="comments"><p>Great article, I have never read one as good as this in all my life.</p></section></article>
<aside><p>Read also this other article about something quite different from the one above.</p></aside>
<footer>&copy; Site</footer></body></html>"""


def test_only_the_article_remains():
    assert main_blocks(PAGE) == ["A headline &amp; more", "First paragraph with a link. Next line.", "Short.", "Last <one> here."]


def test_pages_without_semantic_tags():
    long = "This is a long paragraph of a page that knows no semantic tags but has a lot of words to say about it."
    page = f"<div><a>Home</a></div><div><a>News</a></div><div>{long}</div><div>{long}</div><div><a>Imprint</a></div><div><a>Help</a></div>"
    assert main_blocks(page) == [long, long]


def test_wrappers_of_the_whole_page_are_no_asides():
    start, end = PAGE.index("<header>"), PAGE.index("</body>")
    long = "This is a long paragraph of a page that knows no semantic tags but has a lot of words to say about it."
    replies = "<div id='comments'>" + "<p>Great article, I have never read one as good as this in all my life.</p>" * 9 + "</div>"
    for opened, closed in (("<form id='aspnetForm'>", "</form>"), ("<div class='has-sidebar'>", "</div>")):
        assert main_blocks(PAGE[:start] + opened + PAGE[start:end] + closed + PAGE[end:]) == main_blocks(PAGE)
        assert main_blocks(f"{opened}<div>{long}</div><div>{long}</div><div class='sidebar'>{long}</div>{closed}") == [long, long]
        # Long comments leave the wrapper with less than half of the page.
        assert main_blocks(f"{opened}<article><p>{long}</p></article>{closed}{replies}") == [long]
    assert main_blocks(f"<div>{long}</div><div>{long}</div>{replies}") == [long, long]


def test_missing_end_tags_hide_no_article():
    for tag in ("</head>", "</title>", "</body></html>"):
        page = PAGE.replace(tag, "") if tag != "</title>" else PAGE.replace("<title>T</title>", "<svg/><iframe>")
        assert main_blocks(page) == main_blocks(PAGE)
    assert main_blocks(PAGE.replace("<article>", "<svg width='1'><text>no</text></svg><article><noscript>no</noscript>")) == main_blocks(PAGE)


def test_links_beside_the_article_in_main_are_left_out():
    links = "<ul>" + "".join(f"<li><a href='{i}'>Story {i}</a></li>" for i in range(5)) + "</ul>"
    page = PAGE.replace("<article>", "<main><article>").replace("</article>", f"</article>{links}</main>")
    assert main_blocks(page) == main_blocks(PAGE)


def test_articles_come_back_from_pages_built_around_them():
    pick = random.Random(5)
    sentence = lambda: " ".join(prose(pick.randrange(10**6), pick.randrange(6, 30))).capitalize() + "."
    around = [
        "<nav><a href='/'>Home</a><a>News</a></nav>", "<aside><p>{}</p></aside>", "<div class='advert'>{}</div>",
        "<header><a href='/'>Site</a></header>", "<form><label>Mail</label></form>", "<script>{}</script>", "<svg><title>{}</title></svg>",
    ]
    for _ in range(200):
        article = [sentence() for _ in range(pick.randrange(2, 12))]
        inside = "".join(f"<p>{html.escape(p)}" + pick.choice(["", "</p>", "</p>\n", "<!-- {} -->"]) for p in article)
        before, after = ("".join(pick.sample(around, 3)).replace("{}", sentence()) for _ in range(2))
        head = pick.choice(["", "<head><meta charset='utf-8'>", "<head><title>T</title></head>", "<title>T</title>"])
        outer = pick.choice(["article", "main"])
        page = f"<html>{head}<body>{before}<{outer}>{inside}</{outer}>{after}" + pick.choice(["", "</body></html>"])
        assert main_blocks(page) == article


def test_odd_pages(spark):
    pages = [None, "", "no markup but a sentence that is long enough to count as text of its own on a page", "<p>" * 20_000, "<a title='x " * 3000, "<" * 50_000, "<svg>" * 50_000]
    table = spark.createDataFrame([(i, p) for i, p in enumerate(pages)], "page_id int, html string").withColumn("text", F.lit("clash"))
    got = [r[0] for r in table.select(main_text(table["html"])).collect()]
    assert got[:4] == ["", "", pages[2], ""] and None not in got
    assert table.limit(0).select(main_text(table["html"])).count() == 0
