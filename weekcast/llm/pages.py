"""Main text of web pages: the article, or what is left when the parts that a site repeats are cut away."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.llm.common import broadcast_if_small
from weekcast.session import cut_lineage

#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th "
    "thead title tr ul".split()
)
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold main text.
ASIDE = frozenset(
    "aside button dialog embed footer form head iframe input math menu nav noscript object script select style svg template "
    "textarea title".split()
)
#: Words in class, id or role that mark such parts.
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "header masthead menu nav navbar navigation newsletter notice pagination popup promo promotion related share sharing "
    "sidebar social sponsored subscribe toolbar widget".split()
)
#: Words that say where such a part is or how it is built. With any other word a name means something else: 'share-price'.
PLACE_WORDS = frozenset(
    "area bar block bottom box col column container content fixed form global group inner item items left link links list main "
    "outer page panel primary right row secondary section site slot sticky thread top unit widget wrap wrapper".split()
)
_NAME = re.compile(r"[a-z]+")
_HOST = re.compile(r"^\s*(?:[a-z][a-z0-9+.\-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", re.I)


def marks_aside(names: str) -> bool:
    """Whether a class, id or role names a part that isn't main text."""
    words = (set(_NAME.findall(name)) for name in names.lower().split())
    return any(w & ASIDE_WORDS and w <= ASIDE_WORDS | PLACE_WORDS for w in words)


class _Element:
    __slots__ = ("tag", "parts", "hash")

    def __init__(self, tag: str):
        self.tag, self.parts, self.hash = tag, [], 0


class _Page(HTMLParser):
    """Blocks of a page in order, each with the innermost element around it and whether it lies in the article."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [_Element("")]
        self.cut = self.main = 0
        self.marks: list[tuple[bool, bool]] = [(False, False)]
        self.text: list[str] = []
        self.blocks: list[tuple[str, _Element, bool]] = []

    def end_block(self) -> None:
        if self.text:
            text = " ".join("".join(self.text).split())
            if text:
                self.blocks.append((text, self.open[-1], self.main > 0))
            self.text = []

    def pop(self) -> None:
        e, (cut, main) = self.open.pop(), self.marks.pop()
        self.cut -= cut
        self.main -= main
        e.hash = xxhash.xxh3_64_intdigest(f"<{e.tag}>{'|'.join(e.parts)}".encode("utf-8", "surrogatepass")) >> 1
        if self.open:
            self.open[-1].parts.append(str(e.hash))

    def close_implied(self, tag: str) -> None:
        """A block ends an open paragraph, and a list item the one before it."""
        names = [e.tag for e in self.open]
        ends = "li" if tag == "li" else "head" if tag == "body" else "p"
        if ends in names:
            at = len(names) - 1 - names[::-1].index(ends)
            if ends != "li" or not {"ul", "ol"} & set(names[at:]):
                while len(self.open) > at:
                    self.pop()

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            self.end_block()
            self.close_implied(tag)
        if tag in VOID:
            if tag == "br":
                self.text.append(" ")
            return
        named = any(marks_aside(v) for k, v in attrs if k in ("class", "id", "role") and v)
        # Reader comments and links to related stories are often articles of their own.
        main = tag == "main" or tag == "article" and not named
        main = main and not self.cut
        cut = not main and tag not in ("html", "body") and (tag in ASIDE or named or tag == "header" and not self.main)
        if cut:
            self.end_block()
        self.open.append(_Element(tag))
        self.marks.append((cut, main))
        self.cut += cut
        self.main += main

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag in BLOCKS:
            self.end_block()
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag == tag:
                if self.marks[at][0]:
                    self.end_block()
                while len(self.open) > at:
                    self.pop()
                break

    def handle_data(self, data):
        if not self.cut:
            self.text.append(data)
            self.open[-1].parts.append(" ".join(data.split()))

    def parse_marked_section(self, i, report=1):
        """As in browsers, '<![' begins a comment that ends at the next '>'."""
        return self.rawdata.find(">", i) + 1 or -1


def page_blocks(html: str | None) -> list[tuple[int, str, bool]]:
    """The page's blocks of text in order: hash of the element around each, text, and whether it lies in a marked article.

    Menus, headers, footers, sidebars, notices, adverts, forms, comments and
    code are left out by element and by class, id or role.
    """
    page = _Page()
    page.feed(html or "")
    page.close()
    page.end_block()
    while page.open:
        page.pop()
    return [(e.hash, text, inside) for text, e, inside in page.blocks]


def host_of(url: str | None) -> str:
    found = _HOST.match(url or "")
    return found[1].lower() if found else ""


def _subtrees(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The elements around the text of each page, and whether the page marks an article."""
    for b in batches:
        rows = []
        for i, u, t in zip(b["id"], b["url"], b["html"]):
            blocks = page_blocks(t)
            host, marked = host_of(u), any(inside for _, _, inside in blocks)
            rows += [(i, host, h, marked) for h in {h for h, _, _ in blocks}]
        yield pd.DataFrame(rows, columns=["_id", "host", "hash", "marked"])


def extract_main_text(
    pages: DataFrame, min_pages: int = 10, page_id: str = "page_id", url: str = "url", html: str = "html"
) -> DataFrame:
    """`pages` without html but with `text`, the main text of each page, its blocks joined by line ends.

    Every element subtree that recurs on at least min_pages pages of a host is
    taken for part of the site's template and deleted. All pages of the host
    count. Only a marked article is exempt: it is given whole, even where other
    pages repeat a paragraph of it, and nothing else of its page is. A null html
    is an empty page and an empty page has the text ''. Pages without a host in
    their url count as one site; rows that share a page_id count as one page,
    and one without an id loses no recurring parts.

    A text belongs to a recurring subtree exactly when the innermost element
    around it recurs, so only those hashes are counted, without their texts.
    """
    out = "main string, hashes array<long>, texts array<string>"

    @F.pandas_udf(out)
    def parse(htmls: pd.Series) -> pd.DataFrame:
        rows = []
        for blocks in map(page_blocks, htmls):
            article = [text for _, text, inside in blocks if inside]
            rest = [] if article else blocks
            rows.append(("\n".join(article) if article else None, [h for h, _, _ in rest], [t for _, t, _ in rest]))
        return pd.DataFrame(rows, columns=["main", "hashes", "texts"])

    parsed = pages.withColumn("_page", parse(F.col(html))).drop(html)
    seen = pages.select(F.col(page_id).alias("id"), F.col(url).alias("url"), F.col(html).alias("html"))
    id_type = pages.schema[page_id].dataType.simpleString()
    seen = seen.where("id is not null").mapInPandas(_subtrees, f"_id {id_type}, host string, hash long, marked boolean")
    seen = cut_lineage(seen.groupBy("_id", "host", "hash").agg(F.min("marked").alias("marked")))
    template = seen.groupBy("host", "hash").count().where(F.col("count") >= min_pages).drop("count")
    recurring = broadcast_if_small(
        seen.where("not marked").join(template, ["host", "hash"]).groupBy("_id").agg(F.collect_set("hash").alias("_recurring"))
    )
    joined = parsed.join(recurring, F.col(page_id) == F.col("_id"), "left")
    left = F.filter(
        F.arrays_zip("_page.hashes", "_page.texts"),
        lambda b: ~F.coalesce(F.array_contains("_recurring", b["hashes"]), F.lit(False)),
    )
    text = F.coalesce("_page.main", F.array_join(F.transform(left, lambda b: b["texts"]), "\n"))
    return joined.select(*[c for c in pages.columns if c not in (html, "text")], text.alias("text"))
