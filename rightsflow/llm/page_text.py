"""The main text of web pages: what neighbouring pages of a site share, and what their markup sets apart, goes.

Pages are read into lines, one for each block of text. Each page is paired with the pages before and
after it in the order of their URL paths within their host. The lines of a pair are aligned by their longest
common subsequence; shared lines are the site's frame and are deleted. Two checks follow, since a frame
may vary from page to page and articles may be repeated:

* lines in elements that never hold an article (menus, headers, footers, sidebars, forms, notices,
  adverts, comments) are deleted though no neighbour shares them; if the page marks its article, so is all outside it;
* headings, paragraphs, lists, quotes, tables and code inside a marked article stay though a neighbour shares them.

A neighbour that shares four fifths of a page's other text is a copy and tells nothing about the frame.

Only hashes of lines are shuffled to compare pages. The order is cut into blocks, so a large host is spread over
many tasks. Defined results for odd rows: null and empty pages have an empty text; pages without a URL are one
host; repeated pages each have a row; unclosed elements end with their parent.
"""

from __future__ import annotations

from collections.abc import Iterable
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rightsflow.functions.ordering import in_blocks, with_neighbours
from rightsflow.llm.text import col, free_name
from rightsflow.sources.staging import stage
from rightsflow.sources.tables import Tables

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
PROSE = frozenset("h1 h2 h3 h4 h5 h6 p li dt dd blockquote pre td th caption figcaption".split())
#: Elements, roles and words in class names and ids that set apart what is no article.
FRAME_TAGS = frozenset("nav aside footer form script style template noscript iframe svg math canvas audio video object button select textarea "
                       "dialog head menu search".split())
FRAME_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert alertdialog menu menubar toolbar".split())
FRAME_WORDS = frozenset("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
                        "footer gdpr login menu modal nav navbar navigation newsletter notice notices pagination popup promo promotion related share "
                        "sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
#: What a line stands in.
FRAME, OUTSIDE, ARTICLE, ARTICLE_PROSE = range(4)
COPY_SHARE = 0.8
LINES = T.StructType().add("texts", T.ArrayType(T.StringType())).add("places", T.ArrayType(T.IntegerType()))
#: Rows of the alignment between those that are kept.
KEPT_ROW = 256


class PageReader(HTMLParser):
    """Collects the lines of a page and what each stands in."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int]] = []
        self.texts: list[str] = []
        self.places: list[int] = []
        self.pieces: dict[int, list[str]] = {}

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE and tag != "br":
            self.end_line()
            self.close_open(tag)
        if tag == "br":
            self.handle_data(" ")
        elif tag not in VOID:
            self.open.append((tag, self.place_of(tag, dict(attrs))))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_line()
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                del self.open[at:]
                return
            if tag in INLINE and self.open[at][0] not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        self.pieces.setdefault(self.open[-1][1] if self.open else OUTSIDE, []).append(data)

    def close_open(self, tag: str) -> None:
        """A new block ends an open paragraph, a new list item the one before."""
        for at in range(len(self.open) - 1, -1, -1):
            name = self.open[at][0]
            if name == "p" or name == tag == "li":
                del self.open[at:]
                return
            if name not in INLINE:
                return

    def place_of(self, tag: str, attrs: dict[str, str | None]) -> int:
        outer = self.open[-1][1] if self.open else OUTSIDE
        words = f"{attrs.get('class') or ''} {attrs.get('id') or ''}".lower().replace("-", " ").replace("_", " ").split()
        if (outer == FRAME or tag in FRAME_TAGS or "hidden" in attrs or (attrs.get("role") or "").lower() in FRAME_ROLES
                or (tag not in ("html", "body", "article", "main") and not FRAME_WORDS.isdisjoint(words))
                or (tag == "article" and not {"comment", "comments"}.isdisjoint(words)) or (tag == "header" and outer == OUTSIDE)):
            return FRAME
        if outer == OUTSIDE:
            return ARTICLE if tag == "article" or attrs.get("itemprop") == "articleBody" else OUTSIDE
        return ARTICLE_PROSE if tag in PROSE else outer

    def end_line(self) -> None:
        for place, pieces in self.pieces.items():
            if text := " ".join("".join(pieces).split()):
                self.texts.append(text)
                self.places.append(place)
        self.pieces = {}


def read_page(html: str | None) -> tuple[list[str], list[int]]:
    """The lines of a page and what each stands in."""
    reader = PageReader()
    if isinstance(html, str):
        reader.feed(html)
        reader.close()
        reader.end_line()
    return reader.texts, reader.places


@F.pandas_udf(LINES)
def read_pages(html: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([read_page(h) for h in html], columns=["texts", "places"])


def common_lines(a: list[int], b: list[int]) -> list[int]:
    """Places in ``a`` of a longest common subsequence with ``b``.

    Each row of the alignment is a number whose zero bits mark where the subsequence grows. Some rows are kept, and
    those between them are computed again on the way back, so that long pages need little memory.
    """
    start = 0
    while start < min(len(a), len(b)) and a[start] == b[start]:
        start += 1
    end = 0
    while end < min(len(a), len(b)) - start and a[-1 - end] == b[-1 - end]:
        end += 1
    rest, other = a[start:len(a) - end], b[start:len(b) - end]
    where: dict[int, int] = {}
    for at, line in enumerate(other):
        where[line] = where.get(line, 0) | 1 << at
    full = (1 << len(other)) - 1

    def rows(row: int, lines: Iterable[int]) -> list[int]:
        out = [row]
        for line in lines:
            met = row & where.get(line, 0)
            row = ((row + met) | (row - met)) & full
            out.append(row)
        return out

    kept = [full]
    for at in range(0, len(rest), KEPT_ROW):
        kept.append(rows(kept[-1], rest[at:at + KEPT_ROW])[-1])
    found, column = [], len(other) - 1
    for block in range(len(kept) - 2, -1, -1):
        first = block * KEPT_ROW
        table = rows(kept[block], rest[first:first + KEPT_ROW])
        row = len(table) - 1
        while row and column >= 0:
            if table[row] >> column & 1:
                column -= 1
            else:
                row -= 1
                if table[row] >> column & 1:
                    found.append(start + first + row)
                    column -= 1
    return [*range(start), *reversed(found), *range(len(a) - end, len(a))]


def shared_lines(lines: list[int], sizes: list[int], places: list[int], neighbours: list) -> list[int]:
    """Places of the lines that go because a neighbour shares them, unless it is a copy of the page.

    Lines that the markup settles are aligned as well but not named.
    """
    shared: set[int] = set()
    text = sum(n for n, p in zip(sizes, places, strict=True) if p != FRAME)
    for other in neighbours:
        if other is not None and len(other):
            common = common_lines(lines, list(other))
            if sum(sizes[i] for i in common if places[i] != FRAME) < COPY_SHARE * text or not text:
                shared.update(common)
    undecided = ARTICLE if any(p >= ARTICLE for p in places) else OUTSIDE
    return sorted(i for i in shared if places[i] == undecided)


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def compare_pages(lines: pd.Series, sizes: pd.Series, places: pd.Series, before: pd.Series, after: pd.Series) -> pd.Series:
    return pd.Series([shared_lines(list(row), list(n), list(p), [b, a]) for row, n, p, b, a in zip(lines, sizes, places, before, after, strict=True)])


def main_text(pages: DataFrame, html_col: str = "html", url_col: str = "url", text_col: str = "text") -> DataFrame:
    """``pages`` with their main text in ``text_col`` instead of their markup."""
    kept = [c for c in pages.columns if c != html_col]
    url = F.coalesce(col(url_col), F.lit(""))
    address = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)([^?#]*)"
    read = stage(pages.select(F.monotonically_increasing_id().alias("row"), F.struct(*[col(c) for c in kept]).alias("page"),
                              F.lower(F.regexp_extract(url, address, 1)).alias("host"), F.regexp_extract(url, address, 2).alias("path"),
                              read_pages(col(html_col)).alias("lines")), "pages")
    order = ["host", "path", "row"]
    light = read.select(*order, F.transform("lines.texts", lambda t: F.xxhash64(t)).alias("hashes"), F.transform("lines.texts", F.length).alias("sizes"), "lines.places")
    near = with_neighbours(in_blocks(light, order, "pages_in_order"), order, F.struct("host", "hashes"), "before", "after")
    same_host = [F.when(F.col(f"{side}.host") == F.col("host"), F.col(f"{side}.hashes")) for side in ("before", "after")]
    # Written first: where few pages have such lines, Spark sees that the table is small and need not shuffle all texts.
    shared = stage(near.select("row", compare_pages("hashes", "sizes", "places", *same_host).alias("shared")).where(F.size("shared") > 0), "shared_lines")

    numbered = F.transform("lines.texts", lambda text, at: F.struct(text.alias("text"), F.get("lines.places", at).alias("place"), at.alias("at")))
    marked = F.exists("lines.places", lambda p: p >= ARTICLE)
    stays = lambda line: (line["place"] >= F.when(marked, ARTICLE).otherwise(OUTSIDE)) & ~F.coalesce(F.array_contains("shared", line["at"]), F.lit(False))
    text = F.array_join(F.transform(F.filter(numbered, stays), lambda line: line["text"]), "\n\n")
    name = free_name(pages.select(*map(col, kept)), text_col)
    return read.join(shared, "row", "left").select(*[F.col("page").getField(c).alias(c) for c in kept], text.alias(name))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page."""
    texts = main_text(Tables(spark, base_dir).pages.select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
