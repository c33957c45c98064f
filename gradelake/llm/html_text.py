"""Main text of web pages.

Markup decides what it can: scripts, styles, menus, headers, footers, sidebars,
notices, adverts, forms and reader comments go, and text in an article or main
element stays.

In all other text, on every page, boilerplate is what a host repeats.  The token
streams of a host's pages form one suffix array, cut at ``RUN`` tokens and kept
as a distributed table: suffixes that agree on their first ``RUN`` tokens are
neighbours, and if they come from distinct pages, those tokens are boilerplate.
Covered tokens are removed and the unique runs stay; a page without any keeps its
whole text.  Beside an article, a block too short to be compared is taken for part
of a menu.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradelake.llm.storage import Stage
from gradelake.llm.words import pieces

#: Tokens that distinct pages of a host must share in a row.
RUN = 8

SKIPPED = {
    "aside", "button", "canvas", "dialog", "footer", "form", "head", "header", "iframe", "menu", "nav", "noscript", "object",
    "script", "select", "style", "svg", "template", "textarea", "title",
}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
    "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Names in class, id and role values that mark boilerplate, and words that may
#: stand beside them in a compound name such as ``site-footer``.
_NAMES = (
    r"ad|ads|advert\w*|banner|breadcrumbs?|comments?|contentinfo|cookies?|disqus|footer|menu|nav|navbar|navigation|newsletter"
    r"|notice|popup|promo|related|share|sharing|sidebar|social|sponsor\w*|subscribe"
)
_BESIDE = "area|bar|bottom|box|buttons|container|left|links|list|main|page|primary|right|secondary|section|site|top|widget|wrapper"
BOILERPLATE = re.compile(rf"(?:(?:{_BESIDE})[_-])*(?:{_NAMES})(?:[_-](?:{_NAMES}|{_BESIDE}))*", re.IGNORECASE)

_PARAGRAPH_ENDS = {
    "address", "article", "aside", "blockquote", "center", "details", "dir", "div", "dl", "fieldset", "figcaption", "figure", "footer",
    "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "main", "menu", "nav", "ol", "p", "pre", "section", "table", "ul",
}
#: Elements whose end tag may be missing: which open ones a start tag ends, and
#: the elements that it doesn't look beyond.
ENDS = {tag: ({"p"}, {"button", "td", "th", "table"}) for tag in _PARAGRAPH_ENDS} | {
    "li": ({"li", "p"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd", "p"}, {"dl"}),
    "dd": ({"dt", "dd", "p"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
IN_HEAD = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
#: How a block counts: text of an article, of an article inside an element whose
#: name marks boilerplate, or any other.
ARTICLE, DOUBTFUL, PLAIN = 2, 1, 0


class _Open(NamedTuple):
    tag: str
    skipped: bool  # boilerplate by its element
    named: bool  # boilerplate by its name
    article: bool


class _Blocks(HTMLParser):
    """Text blocks of one page in order, white space collapsed, and how each counts.
    The stack holds the open elements, without inline ones that mean nothing here."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[_Open] = []
        self.blocks: list[tuple[int, str]] = []
        self.parts: list[str] = []

    def flush(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            article, named = (any(getattr(e, k) for e in self.open) for k in ("article", "named"))
            self.blocks.append((PLAIN if not article else DOUBTFUL if named else ARTICLE, text))
        self.parts = []

    def close_from(self, at: int) -> None:
        self.flush()
        del self.open[at:]

    def close_head(self) -> None:
        if self.open and self.open[-1].tag == "head":
            self.open.pop()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in IN_HEAD:
            self.close_head()
        ended, beyond = ENDS.get(tag, ((), ()))
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at].tag in beyond:
                break
            if self.open[at].tag in ended:
                self.close_from(at)
        if tag not in INLINE:
            self.flush()
        elif tag == "br":
            self.parts.append("\n")
        if tag in VOID:
            return
        names = [n for k, v in attrs if k in ("class", "id", "role") and v for n in v.split()]
        named = tag not in ("html", "body", "article", "main") and any(map(BOILERPLATE.fullmatch, names))
        if tag not in INLINE or named:
            self.open.append(_Open(tag, tag in SKIPPED, named, tag in ("article", "main")))

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)  # HTML ignores the slash

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at].tag == tag:
                if tag in INLINE:
                    del self.open[at]
                else:
                    self.close_from(at)
                break
        else:
            if tag not in INLINE:
                self.flush()

    def handle_data(self, data: str) -> None:
        if data.strip():
            self.close_head()
        if any(e.skipped for e in self.open) or any(e.named for e in self.open) and not self.in_named_article():
            return
        self.parts.append(data)

    def in_named_article(self) -> bool:
        """Whether an article began inside the element whose name marks boilerplate."""
        last = max(i for i, e in enumerate(self.open) if e.named)
        return any(e.article for e in self.open[last:])


def page_blocks(html: str) -> tuple[list[str], list[bool]]:
    """The page's text outside boilerplate markup in blocks, and whether each is
    an article's.  A page that breaks off ends there."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.flush()
    best = max((kind for kind, _ in parser.blocks), default=PLAIN)
    kept = [(text, kind > PLAIN) for kind, text in parser.blocks if kind == best or kind == PLAIN and text.count(" ") >= RUN - 1]
    return [text for text, _ in kept], [own for _, own in kept]


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches, 2):
        parsed = [page_blocks(h or "") for h in piece.column(2).to_pylist()]
        blocks, own = pa.array([b for b, _ in parsed], pa.list_(pa.string())), pa.array([o for _, o in parsed], pa.list_(pa.bool_()))
        yield pa.RecordBatch.from_arrays([piece.column(0), piece.column(1), blocks, own], ["id", "url", "blocks", "own"])


def _host(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1))


def remove_repeated_runs(blocks: DataFrame, stage: Stage, run: int = RUN) -> DataFrame:
    """``blocks`` (id, url, blocks, own) without the tokens in runs of ``run`` or
    more tokens that several pages of a host share; a page is known by its URL.
    Blocks marked in ``own`` stay whole and aren't compared."""
    own = F.col("own")
    tokens = F.flatten(F.transform(F.filter("blocks", lambda b, i: ~own[i]), lambda b: F.split(b, " ")))
    parsed = stage.write(
        blocks.withColumn("row", F.monotonically_increasing_id()).withColumn("host", _host(F.col("url"))).withColumn("compared", F.size(tokens) >= run)
    )
    keyed = parsed.where("compared")
    # One suffix per token: its page, its place, and its first tokens.
    long = keyed.withColumn("tokens", tokens)
    heads = F.transform(F.sequence(F.lit(1), F.size("tokens") - run + 1), lambda i: F.xxhash64(F.slice("tokens", i, run)))
    suffixes = stage.write(long.select("host", "row", F.xxhash64("url").alias("page"), F.posexplode(heads).alias("place", "head")))
    shared = suffixes.groupBy("host", "head").agg(F.min("page").alias("a"), F.max("page").alias("b")).where("a != b").select("host", "head")
    covered = suffixes.join(shared, ["host", "head"]).groupBy("row").agg(F.collect_set("place").alias("places"))

    # A token is covered if a shared run begins at most run - 1 places before it.
    gone = F.array_distinct(F.flatten(F.transform("places", lambda p: F.sequence(p, p + run - 1))))
    sizes = F.transform("blocks", lambda b, i: F.when(own[i], 0).otherwise(F.size(F.split(b, " "))))
    first = lambda i: F.aggregate(F.slice(sizes, 1, i), F.lit(0), lambda s, x: s + x)
    rest = lambda b, i: F.array_join(F.filter(F.split(b, " "), lambda t, k: ~F.array_contains("gone", first(i) + k)), " ")
    left = lambda b, i: F.when(own[i], b).otherwise(rest(b, i))
    unique = F.filter(F.transform("blocks", left), lambda b: b != "")
    kept = F.when(F.col("gone").isNull() | (F.size(unique) == 0), F.col("blocks")).otherwise(unique)
    cleaned = keyed.join(covered, "row", "left").withColumn("gone", gone).select("id", "url", kept.alias("blocks"))
    return cleaned.union(parsed.where("not compared").select("id", "url", "blocks"))


def page_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """(page_id, url, text, n_chars) per row: the page's blocks joined by blank
    lines, and the number of code points.

    A null or empty page, or one without main text, gives an empty text.
    Repeated rows each keep their own result; other columns are ignored.
    """
    source = pages.select(F.col(page_id).alias("id"), F.col(url).alias("url"), F.col(html).alias("html"))
    columns = f"id {source.schema['id'].dataType.simpleString()}, url string, blocks array<string>, own array<boolean>"
    cleaned = remove_repeated_runs(source.mapInArrow(_parse, columns), Stage(pages.sparkSession, "page-text"))
    text = F.array_join("blocks", "\n\n")
    return cleaned.select(
        F.col("id").alias(page_id), F.col("url").alias(url), text.alias("text"), F.length(text).cast("long").alias("n_chars")
    )
