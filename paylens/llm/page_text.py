"""Main text of web pages, with the templates of their sites removed.

Pages of one site repeat their menus, notices and footers. The subtrees of
containers are hashed and counted per host; what recurs on several different
pages of a host is template and goes, along with elements that never hold an
article. Headings, paragraphs, list items and articles are never templates.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.llm.corpus import slices, written

# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that hold no text of the article.
ASIDE = frozenset("head title script style noscript template iframe object svg canvas audio video nav header footer aside "
                  "form button select textarea input label dialog menu".split())
# Elements that stay within a line; all others separate blocks.
INLINE = frozenset("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong "
                   "sub sup time tt u var wbr".split())
# Elements that may be a template, within an article and elsewhere.
CONTAINERS = frozenset("div section details".split())
LISTS = frozenset("ul ol dl table".split())
# Words in a class, id or role that mark what is not the article, unless they say what stands beside it (with-sidebar).
MARKS = re.compile(r"(?<!\S)(?!(?:with|has|no|without)[_-])(?:[^\s_-]+[_-]+)*(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|"
                   r"contentinfo|cookies?|footer|header|menu|nav|navbar|navigation|newsletter|notice|popup|promo\w*|related|search|share|sidebar|"
                   r"social|sponsor\w*|subscribe|widget)(?:$|[\s_-])", re.I)
COMMENTS = re.compile(r"(?:^|[\s_-])comments?(?:$|[\s_-])", re.I)
# A start tag that ends an open element of these kinds.
ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
CLOSES_P = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol "
                     "p pre section table ul".split())
BREAK = None  # between blocks
HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)"


class Page(HTMLParser):
    """Reads one page; ``template`` holds the hashes of the subtrees to delete."""

    def __init__(self, template: frozenset[int] = frozenset()):
        super().__init__(convert_charrefs=True)
        self.template = template
        self.open: list[list] = []  # tag, first piece of text, whether it goes, running hash, marks
        self.pieces: list[str | None] = []
        self.articles: list[tuple[int, int]] = []  # first and last piece (exclusive) of each article
        self.marked: list[tuple[int, int, bool]] = []  # the same of each marked element, and whether it is for comments
        self.stories: list[int] = []  # first piece of each article without a mark, also within others
        self.parts: list[tuple[int, str]] = []  # first piece of each paragraph and heading, with its tag
        self.subtrees: dict[int, None] = {}
        self.in_article = self.dropped = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        ended = ENDS.get(tag, set()) | ({"p"} if tag in CLOSES_P else set())
        if self.open and self.open[-1][0] not in INLINE and self.open[-1][0] in ended:
            self.end_from(len(self.open) - 1)
        elif ended and any(e[0] == "p" for e in self.open) and "p" in ended:
            self.end_from(max(n for n, e in enumerate(self.open) if e[0] == "p"))
        if tag not in INLINE:
            self.pieces.append(BREAK)
        elif tag == "br":
            self.pieces.append(" ")
        if tag in VOID:
            return
        values = {k: v or "" for k, v in attrs}
        marks = " ".join(values.get(k, "") for k in ("class", "id", "role"))
        hidden = "hidden" in values or values.get("aria-hidden") == "true"
        goes = tag in ASIDE or hidden
        # An article's own heading may be a <header>.
        if tag == "header" and self.in_article and not marks:
            goes = False
        if tag == "p" or re.fullmatch("h[1-6]", tag):
            self.parts.append((len(self.pieces), tag))
        self.open.append([tag, len(self.pieces), goes, blake2b(f"<{tag} {marks}>".encode(), digest_size=8), marks])
        self.dropped += goes
        self.in_article += tag in ("article", "main") and not self.dropped

    def handle_endtag(self, tag: str) -> None:
        for n in range(len(self.open) - 1, -1, -1):
            if self.open[n][0] == tag:
                self.end_from(n)
                break
        if tag not in INLINE:
            self.pieces.append(BREAK)

    def handle_data(self, data: str) -> None:
        self.pieces.append(data)
        if self.open:
            self.open[-1][3].update(data.encode("utf-8", "replace"))

    def end_from(self, first: int) -> None:
        """Ends the open elements from this one on, innermost first."""
        while len(self.open) > first:
            tag, begin, goes, hashed, marks = self.open.pop()
            name = int.from_bytes(hashed.digest(), "little", signed=True)
            if self.open:
                self.open[-1][3].update(hashed.digest())
            self.in_article -= tag in ("article", "main") and not self.dropped
            self.dropped -= goes
            repeatable = tag in CONTAINERS or (tag in LISTS and not self.in_article)
            if repeatable and not goes and not self.dropped and any(self.pieces[begin:]) and not any(s >= begin for s in self.stories):
                self.subtrees[name] = None
            if goes or name in self.template:
                del self.pieces[begin:]
                while self.parts and self.parts[-1][0] >= begin:
                    self.parts.pop()
                while self.articles and self.articles[-1][1] > begin:
                    self.articles.pop()
                while self.marked and self.marked[-1][1] > begin:
                    self.marked.pop()
                while self.stories and self.stories[-1] >= begin:
                    self.stories.pop()
            elif tag in ("article", "main"):
                if not self.in_article and not self.dropped:
                    self.articles.append((begin, len(self.pieces)))
                if not MARKS.search(marks) and any(self.pieces[begin:]):
                    self.stories.append(begin)
            elif tag not in ("html", "body") and MARKS.search(marks):
                self.marked.append((begin, len(self.pieces), bool(COMMENTS.search(marks))))

    def drop_marked(self) -> None:
        """Empties marked elements, but not those around an article; comments go wherever another article is left."""
        for begin, end, comments in self.marked:
            inside = [begin <= story < end for story in self.stories]
            if not any(inside) or (comments and not all(inside)):
                self.pieces[begin:end] = [BREAK] * (end - begin)

    def read(self, html: str) -> str:
        """The articles that the page marks, or all that is left of it where they don't hold its story.

        An article without a paragraph or heading is a teaser, and so are all of
        them if the main heading stands outside.
        """
        self.feed(html)
        self.close()
        self.end_from(0)
        everything = self.pieces.copy()
        self.drop_marked()
        parts = [(n, tag) for n, tag in self.parts if any(self.pieces[n:n + 2])]
        articles = [(begin, end) for begin, end in self.articles if any(begin <= n < end for n, _ in parts)]
        main = [any(begin <= n < end for begin, end in articles) for n, tag in parts if tag == "h1"]
        if articles and (any(main) or not main):
            found = blocks([piece for begin, end in articles for piece in (BREAK, *self.pieces[begin:end], BREAK)])
            if found:
                return found
        return blocks(self.pieces) or blocks(everything)


def main_text(html: str, template: list[int] | None) -> str:
    """The main text without the site's templates, or with them where the page has nothing else."""
    return Page(frozenset(template or ())).read(html) or (Page().read(html) if template else "")


def blocks(pieces: list[str | None]) -> str:
    """Blocks joined by two line ends, white space within a block turned into one space."""
    texts, block = [], []
    for piece in [*pieces, BREAK]:
        if piece is not BREAK:
            block.append(piece)
        elif block:
            texts.append(" ".join("".join(block).split()))
            block = []
    return "\n\n".join(t for t in texts if t)


def page_templates(pages: DataFrame, min_pages: int = 3) -> DataFrame:
    """``page`` and ``template``, the hashes of its subtrees that are on at least ``min_pages`` different pages of its host."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 4_000_000, "html"):
            rows, trees = [], []
            for n, html in enumerate(batch["html"].to_pylist()):
                page = Page()
                page.read(html)
                rows += [n] * len(page.subtrees)
                trees += page.subtrees
            at = pa.array(rows, pa.int64())
            yield pa.record_batch([batch["host"].take(at), pa.array(trees, pa.int64()), batch["page"].take(at)], ["host", "subtree", "page"])

    found = written(pages.select("host", "page", "html").mapInArrow(read, "host string, subtree long, page long").distinct(), "site-templates")
    templates = found.groupBy("host", "subtree").agg(F.count("*").alias("pages")).where(F.col("pages") >= min_pages).drop("pages")
    return (found.join(written(templates, "site-templates"), ["host", "subtree"])
            .groupBy("page").agg(F.collect_list("subtree").alias("template")))


def extract_pages(pages: DataFrame) -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars`` (code points).

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by two line ends in page order. A missing or
    empty page has an empty text. Other columns are left out; repeated rows stay
    repeated.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"),
                         F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), HOST, 1)).alias("host"))
    pages = pages.withColumn("page", F.xxhash64("host", "html"))  # the same for copies

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 4_000_000, "html"):
            texts = [main_text(h, t) for h, t in zip(batch["html"].to_pylist(), batch["template"].to_pylist(), strict=True)]
            yield pa.record_batch([batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                  ["page_id", "url", "text", "n_chars"])

    # Written first, so that the join deals out both sides itself and can split many copies of a page.
    templates = written(page_templates(pages), "site-templates")
    return (pages.join(templates, "page", "left").select("page_id", "url", "html", "template")
            .mapInArrow(read, "page_id long, url string, text string, n_chars long"))
