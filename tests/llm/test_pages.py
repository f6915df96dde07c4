"""Main text of web pages written for these tests."""

import random
from collections import Counter

from paylens.llm.page_text import Page, extract_pages

ARTICLE = "<article><h1>Title &amp; more</h1><p>One\n  two&nbsp;<b>three</b><p>Four<br>five <ul><li>six<li>seven</ul></article>"
TEXT = "Title & more\n\nOne two three\n\nFour five\n\nsix\n\nseven"


def page(body, head="<title>no</title><style>p{}</style><script>var t='</p>';</script>"):
    return f"<!DOCTYPE html><html><head>{head}</head><body>{body}</body></html>"


def extract(spark, rows):
    df = spark.createDataFrame([(n, url, html, "x") for n, (url, html) in enumerate(rows)], "page_id long, url string, html string, host string")
    return [(r.text, r.n_chars) for r in extract_pages(df).orderBy("page_id").collect()]


def test_article_without_its_surroundings():
    around = "<nav><ul><li><a href='/'>menu</a></ul></nav><div class='ad'>buy</div>{}<aside>side</aside><footer>&copy; foot</footer>"
    assert Page().read(page(around.format(ARTICLE))) == TEXT
    inside = ARTICLE.replace("<p>Four", "<div class='ad'>buy</div><form>name <input></form><script>x</script><section id=comments><p>me too</p></section><p>Four")
    assert Page().read(page(inside)) == TEXT
    assert Page().read(page(around.format(ARTICLE.replace("article", "div")))) == TEXT


def test_broken_pages():
    assert Page().read("") == "" and Page().read("<") in ("", "<") and Page().read("plain  text") == "plain text"
    assert Page().read("<article><p>a &lt; b &#233; &bogus; <b>c") == "a < b é &bogus; c"
    assert Page().read("</p></div><p>x</article>y") == "x\n\ny"


def test_templates_of_a_site_go(spark):
    menu = "<div><span>home</span> <span>about us</span></div>"
    rows = [(f"https://Site.example/{n}", page(f"{menu}<div><p>Story {n} begins</p><p>and ends {n}</p></div>")) for n in range(6)]
    rows += [("https://other.example/1", page(f"{menu}<p>alone</p>"))] + [("https://copies.example/1", page("<p>same page</p>"))] * 9
    found = extract(spark, rows)
    assert [t for t, _ in found[:6]] == [f"Story {n} begins\n\nand ends {n}" for n in range(6)]
    assert found[6][0] == "home about us\n\nalone"
    assert found[7:] == [("same page", 9)] * 9  # copies of one page are no template


def test_templates_within_articles_go(spark):
    rows = [(f"https://site.example/{n}", page(f"<main><div>Join our club</div><p>Story {n}</p></main>")) for n in range(4)]
    assert [t for t, _ in extract(spark, rows)] == [f"Story {n}" for n in range(4)]


def test_a_story_beside_a_short_article():
    assert Page().read(page("<div><p>The long story of this page</p></div><article>Teaser</article>")) == "The long story of this page\n\nTeaser"


def test_the_menu_of_a_small_section_goes(spark):
    rows = [(f"https://site.example/{n}", page(("<div>Section menu</div>" if n < 4 else "") + f"<p>Story {n}</p>")) for n in range(60)]
    assert [t for t, _ in extract(spark, rows)] == [f"Story {n}" for n in range(60)]


def test_a_marked_layout_keeps_its_story():
    for story in ("<article><p>The story</p></article>", "<div><p>The story</p></div>"):
        body = f"<div class='content with-sidebar'>{story}<div class='sidebar'>Links</div></div>"
        assert Page().read(page(body)) == "The story"
    comments = "<ol class='comment-list'><article class='comment-body'>A long reply to this story</article></ol>"
    assert Page().read(page(f"<article>The story</article>{comments}")) == "The story"


def test_missing_values_and_long_pages(spark):
    long = "word " * 300_000
    rows = [(None, None), (None, page("<p>x</p>")), ("not a url", ""), ("http://a.example", page(f"<p>{long}</p>"))]
    assert extract(spark, rows) == [("", 0), ("x", 1), ("", 0), (long.strip(), len(long) - 1)]
    assert extract(spark, []) == []


def test_only_recurring_containers_are_templates(spark):
    # Made-up recipe pages of several hosts. All share headings, ingredients and a closing line, which stay.
    pick, rows, notices = random.Random(4), [], []
    for n in range(60):
        host, shown = f"host{pick.randrange(4)}.example", pick.sample(range(8), 2)
        notices.append((host, shown))
        boxes = [f"<div><b>Notice</b> {k}</div>" for k in shown]
        rows.append((f"https://{host}/{n}", page(f"{boxes[0]}<article><h1>Dish {n}</h1><h2>Ingredients</h2><ul><li>Salt<li>Pepper</ul>{boxes[1]}"
                                                 "<table><tr><td>Time<td>1 h</table><p>Released under a free licence.</article>")))
    pages_with = Counter((host, k) for host, shown in notices for k in shown)
    assert 1 <= min(pages_with.values()) < 3 <= max(pages_with.values())
    for n, (text, _) in enumerate(extract(spark, rows)):
        host, shown = notices[n]
        notice = [] if pages_with[host, shown[1]] >= 3 else [f"Notice {shown[1]}"]
        assert text.split("\n\n") == [f"Dish {n}", "Ingredients", "Salt", "Pepper", *notice, "Time", "1 h", "Released under a free licence."]


def test_teasers_and_pages_without_anything_else(spark):
    teaser = "<article><h3>Another story</h3><p>Read on</p></article>"
    assert Page().read(page(f"<div><h1>Title</h1><p>Long story</p></div>{teaser}")) == "Title\n\nLong story\n\nAnother story\n\nRead on"
    rows = [(f"https://site.example/{n}", page(f"<div>The same story</div><!-- {n} -->")) for n in range(5)]
    assert {t for t, _ in extract(spark, rows)} == {"The same story"}
