"""The main text of web pages, without what a site repeats around it.

1. Every page is parsed into elements.  Each element's subtree outside running
   prose is hashed, and Spark counts for every host on how many pages with
   different prose a subtree occurs.
2. A subtree on at least ``LEAST_PAGES`` such pages and ``LEAST_SHARE`` of the
   host's pages belongs to the site's template and is removed; a paragraph,
   heading or list must be on ``LEAST_PROSE_SHARE`` of them.  Copies and near
   copies of one article under several addresses count once, so they do not
   remove it.
3. A host with few pages shows no repetition.  There, as everywhere, elements
   go whose tag, role, class or id marks them as menus, headers, footers,
   sidebars, notices, adverts, forms, reader comments or code.  Where a page
   marks its article, only that is kept, and paragraphs, headings and lists in
   it stay even if they recur.  No class or id removes the article or what
   holds it, and within it only whole class names count: "category-social"
   tells what an article is about.  Elsewhere a compound name counts if its
   other words only say where the element is.

Character references are decoded, white space inside a block becomes one
space, and blocks are joined by a line break.  A NULL or empty page has an
empty text.  Broken markup is read as browsers do: missing end tags are
implied, and an unclosed comment or script runs to the end.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendstar.llm.near_duplicates import near_duplicates
from lendstar.llm.staging import staged

LEAST_PAGES = 5
LEAST_SHARE = 0.02
LEAST_PROSE_SHARE = 0.5

# A quote starts a value only behind an equals sign; elsewhere it is a character like others.
_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)>", re.S)
_ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>][^\s>]*)))?")
_WORD = re.compile(r"[a-z]+")
_RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "noframes"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
           "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u",
           "var", "wbr", "br"}
_PROSE = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "ul", "ol", "dl", "dt", "dd", "blockquote", "pre", "table",
          "tbody", "thead", "tr", "td", "th", "figure", "figcaption"} | _INLINE
# An opening tag of the first kind ends an open element of the second.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
         "th": {"td", "th"}, "option": {"option"}}
_SCOPES = {"ul", "ol", "dl", "table", "article", "body", "div", "section", "select"}
_DROPPED_TAGS = _RAW | {"head", "nav", "footer", "aside", "form", "button", "select", "menu", "dialog", "svg", "canvas",
                        "object", "audio", "video", "input", "map"}
_DROPPED_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "alertdialog",
                  "menu", "menubar", "toolbar", "form"}
_DROPPED_WORDS = {"ad", "ads", "advert", "adverts", "advertisement", "sponsor", "sponsored", "promo", "promotion", "banner",
                  "cookie", "cookies", "consent", "gdpr", "notice", "notices", "alert", "newsletter", "subscribe", "signup",
                  "login", "popup", "modal", "overlay", "sidebar", "aside", "menu", "nav", "navbar", "navigation",
                  "breadcrumb", "breadcrumbs", "pagination", "pager", "toolbar", "footer", "masthead", "topbar", "comment",
                  "comments", "disqus", "respond", "replies", "related", "recommended", "share", "sharing", "social", "widget"}
# The ids of headings and sections name their topics, except these.
_TITLED = {"h1", "h2", "h3", "h4", "h5", "h6", "section"}
_COMMENT_IDS = {"comments", "respond", "disqus_thread"}
# Words that only say where an element is or what it looks like: "site-footer" is a footer, "share-price" no way to share.
_PLACES = {"site", "page", "main", "global", "primary", "secondary", "top", "bottom", "left", "right", "upper", "lower", "inner",
           "outer", "fixed", "sticky", "mobile", "desktop", "bar", "box", "block", "wrap", "wrapper", "container", "content", "section",
           "area", "slot", "unit", "panel", "pane", "region", "row", "column", "col", "list", "item", "items", "link", "links", "button",
           "buttons", "icon", "icons", "form", "thread", "posts", "articles", "header", "us", "this", "js", "id"}
# Names that start so describe the content of an element, not its purpose.
_DESCRIBES = ("has-", "with-", "no-", "without-", "category-", "tag-")


class Page:
    """The elements of a page and its pieces of text, in order.

    ``elements`` holds [tag, attributes, parent, start, end], parents first;
    ``pieces`` holds (element, block, text).
    """

    def __init__(self, html: str):
        self.html = html
        self.elements: list[list] = [["", "", -1, 0, len(html)]]
        self.pieces: list[tuple[int, int, str]] = []
        self.open: Counter[str] = Counter()  # tags of the elements on the stack
        stack, block, at, position = [0], 0, 0, 0
        last = html.rfind(">") + 1  # no tag ends behind it
        while match := _TOKEN.search(html, position, last):
            begin, position = match.span()
            if position == last and html.startswith("<!--", begin) and not match[0].endswith("-->"):
                position = len(html)
            if begin > at:
                self.pieces.append((stack[-1], block, html[at:begin]))
            at, tag = position, (match[2] or "").lower()
            if not tag:
                continue
            block += tag not in _INLINE
            if match[1]:
                if self.open[tag]:
                    while self._close(stack, begin) != tag:
                        pass
                    self.elements[self.closed][4] = position
            elif tag == "br":
                self.pieces.append((stack[-1], block, " "))
            elif tag not in _VOID:
                self._imply_ends(stack, tag, begin)
                self.elements.append([tag, match[3], stack[-1], begin, len(html)])
                stack.append(len(self.elements) - 1)
                self.open[tag] += 1
                if tag in _RAW:
                    end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(html, position)
                    at = position = end.end() if end else len(html)
                    self._close(stack, position)
        if at < len(html):
            self.pieces.append((stack[-1], block, html[at:].partition("<!--")[0]))

    def _close(self, stack: list[int], end: int) -> str:
        self.closed = stack.pop()
        self.elements[self.closed][4] = end
        self.open[self.elements[self.closed][0]] -= 1
        return self.elements[self.closed][0]

    def _imply_ends(self, stack: list[int], tag: str, begin: int) -> None:
        ends = _ENDS.get(tag) or (set() if tag in _INLINE else {"p"})
        if not any(self.open[open_tag] for open_tag in ends):
            return
        for depth in range(len(stack) - 1, 0, -1):
            open_tag = self.elements[stack[depth]][0]
            if open_tag in ends:
                while len(stack) > depth:
                    self._close(stack, begin)
            elif open_tag in _SCOPES:
                break

    def judge(self, template: frozenset[int] | set[int] = frozenset()) -> tuple[list[bool], list[bool], list[int]]:
        """For every element: is it removed, is it within the article; and the hashes of subtrees outside prose.

        The hashes of paragraphs, headings, lists and the like are odd, all others even.
        """
        removed, article, hashes = [False], [False], []
        holders = self._article_holders()
        for i, (tag, attributes, parent, begin, end) in enumerate(self.elements[1:], 1):
            inside = article[parent]
            gone = removed[parent] or self._is_marked(tag, attributes, inside, i in holders)
            here = inside or tag in ("article", "main")
            if not gone and tag not in ("html", "body") and not here or (inside and tag not in _PROSE and not gone):
                digest = xxhash.xxh3_64_intdigest(self.html[begin:end]) - (1 << 63)
                hashes.append(digest & ~1 | (tag in _PROSE))
                gone = hashes[-1] in template
            removed.append(gone)
            article.append(here and not gone)
        return removed, article, hashes

    def _article_holders(self) -> set[int]:
        """All article and main elements, and the elements around the outermost of them."""
        within, holders = [False], set()
        for i, (tag, _, parent, _, _) in enumerate(self.elements[1:], 1):
            marks = tag in ("article", "main")
            within.append(within[parent] or marks)
            if marks:
                holders.add(i)
                while not within[parent] and parent not in holders:
                    holders.add(parent)
                    parent = max(self.elements[parent][2], 0)
        return holders

    @staticmethod
    def _is_marked(tag: str, attributes: str, inside: bool, holds_article: bool) -> bool:
        if tag in _DROPPED_TAGS or (tag == "header" and not inside):
            return True
        if not attributes or tag in ("html", "body"):
            return False
        values = {m[1].lower(): unescape(m[2] or m[3] or m[4] or "").lower() for m in _ATTRIBUTE.finditer(attributes)}
        if "hidden" in values or values.get("aria-hidden") == "true" or "display:none" in values.get("style", "").replace(" ", ""):
            return True
        if values.get("role") in _DROPPED_ROLES:
            return True
        if holds_article:
            return False
        names, own_id = values.get("class", "").split(), values.get("id", "")
        if tag not in _TITLED:
            names.append(own_id)
        elif tag == "section" and own_id in _COMMENT_IDS:
            return True
        if inside:
            return not _DROPPED_WORDS.isdisjoint(names)
        marks = _DROPPED_WORDS | {"header"}
        for name in names:
            words = set(_WORD.findall(name))
            if not words.isdisjoint(marks) and words <= marks | _PLACES and not name.startswith(_DESCRIBES):
                return True
        return False

    def text(self, template: frozenset[int] | set[int] = frozenset()) -> str:
        removed, article, _ = self.judge(template)
        kept = [p for p in self.pieces if not removed[p[0]]]
        if any(article[p[0]] and p[2].strip() for p in kept):
            kept = [p for p in kept if article[p[0]]]
        blocks: dict[int, list[str]] = {}
        for _, block, text in kept:
            blocks.setdefault(block, []).append(text)
        lines = (" ".join(unescape("".join(parts)).split()) for parts in blocks.values())
        return "\n".join(line for line in lines if line)


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prose, subtrees, exposed = [], [], []
        for html in batch.column(1).to_pylist():
            page = Page(html or "")
            text, found = page.text(), set(page.judge()[2])
            prose.append(xxhash.xxh3_64_intdigest(text) - (1 << 63))
            subtrees.append(sorted(found))
            exposed.append(text if page.text(found) != text else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(prose, pa.int64()), pa.array(subtrees, pa.list_(pa.int64())), pa.array(exposed, pa.string())],
            ["host", "prose", "subtrees", "exposed"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [Page(html or "").text(set(template or ())) for html, template
                 in zip(batch.column("html").to_pylist(), batch.column("template").to_pylist())]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
             pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])


def host_of(url) -> F.Column:
    """The host of an address in lower case; empty where there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def _stories(found: DataFrame) -> DataFrame | None:
    """(prose, story): one story for all near copies, among the pages that could lose text to a template."""
    texts = staged(found.where("exposed IS NOT NULL").select(F.col("prose").alias("doc_id"), F.col("exposed").alias("text"))
                   .dropDuplicates(["doc_id"]), "exposed-texts")
    if texts.isEmpty():
        return None
    return staged(near_duplicates(texts).where("NOT kept").select(
        F.col("doc_id").alias("prose"), F.col("component_id").alias("story")), "stories")


def site_templates(pages: DataFrame) -> DataFrame:
    """(host, template): the hashes of the subtrees that recur across many pages of each host."""
    found = staged(pages.select(host_of(F.col("url")).alias("host"), F.col("html").cast("string"))
                   .mapInArrow(_subtrees, "host string, prose long, subtrees array<long>, exposed string"), "page-subtrees")
    stories = _stories(found)

    def by_story(rows: DataFrame) -> DataFrame:
        rows = rows.distinct()
        if stories is None:
            return rows
        return rows.join(stories, "prose", "left").withColumn("prose", F.coalesce("story", "prose")).drop("story").distinct()

    sizes = by_story(found.select("host", "prose")).groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    seen = (by_story(found.select("host", "prose", F.explode("subtrees").alias("subtree")))
            .groupBy("host", "subtree").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= LEAST_PAGES))
    share = F.when(F.col("subtree").bitwiseAND(F.lit(1)) == 1, LEAST_PROSE_SHARE).otherwise(LEAST_SHARE)
    return staged(seen.join(sizes, "host").where(F.col("n") >= share * F.col("pages"))
                  .groupBy("host").agg(F.collect_list("subtree").alias("template")), "site-templates")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every row of ``pages`` (page_id, url, html)."""
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.col("html").cast("string").alias("html"))
    return (rows.withColumn("host", host_of(F.col("url"))).join(site_templates(pages), "host", "left")
            .select("page_id", "url", "html", "template")
            .mapInArrow(_texts, "page_id long, url string, text string, n_chars long"))
