"""Main text of web pages, told from the site's furniture by comparison with the nearest pages."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Pages before and behind each page that it is compared with.
NEIGHBOURS = 3
#: Characters of pages that are compared in one go, and most such parts; beyond that, parts grow.
PART_CHARS, PARTS = 16_000_000, 20_000

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|noscript|template|textarea|select|button|svg|iframe|object)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']+|"[^"]*"|'[^']*')*+)>"""
    r"|<[/!?a-z][^>]*>", re.S | re.I)
_MARKS = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Elements within a line of text; any other element ends the line.
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without an end tag.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold main text, and those that do.
FURNITURE = frozenset("nav footer aside form dialog menu head".split())
MAIN = frozenset("article main".split())
#: Words in a class, id or role that mark an element as furniture.
FURNITURE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice notification popup promo promoted related "
    "reply replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())


@dataclass
class Page:
    """Lines of a page in order; `places` says whether each stands in the main part (1), in furniture (-1) or neither (0)."""

    row: tuple
    lines: list[str] = field(default_factory=list)
    places: list[int] = field(default_factory=list)


def read_page(row: tuple, html: str) -> Page:
    """Split a page into lines of text with character references decoded and white space made single."""
    page, held, at = Page(row), [], 0
    open_tags: list[tuple[str, int]] = []  # with the place that held before each

    def end_line(place: int) -> None:
        if line := " ".join(unescape("".join(held)).split()):
            page.lines.append(line)
            page.places.append(place)
        held.clear()

    place = 0
    for tag in _TAG.finditer(html):
        held.append(html[at : tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name or name in EMPTY:
            if name and name not in INLINE:
                end_line(place)
            continue
        if name not in INLINE:
            end_line(place)
        if tag[2]:
            for i in range(len(open_tags) - 1, -1, -1):
                if open_tags[i][0] == name:
                    if open_tags[i][1] != place:
                        end_line(place)
                    place = open_tags[i][1]
                    del open_tags[i:]
                    break
            continue
        if open_tags and name in ("p", "li", "body") and open_tags[-1][0] in (name, "p", "head"):
            place = open_tags.pop()[1]
        marks = {word for m in _MARKS.finditer(tag[4] or "") for word in re.split(r"[^a-z]+", "".join(filter(None, m.groups())).lower())} if tag[4] else set()
        new = place
        if name in FURNITURE or marks & FURNITURE_WORDS or place != 1 and (name == "header" or "header" in marks):
            new = -1
        elif name in MAIN and place == 0:
            new = 1
        if new != place and name in INLINE:
            end_line(place)
        open_tags.append((name, place))
        place = new
    held.append(html[at:])
    end_line(place)
    return page


def common_lines(a: list[str], b: list[str]) -> set[int]:
    """Positions in `a` of a longest common subsequence of both lists."""
    start, end = 0, 0
    while start < min(len(a), len(b)) and a[start] == b[start]:
        start += 1
    while end < min(len(a), len(b)) - start and a[-1 - end] == b[-1 - end]:
        end += 1
    found = {*range(start), *range(len(a) - end, len(a))}
    x, y = a[start : len(a) - end], b[start : len(b) - end]
    where: dict[str, int] = {}
    for i, line in enumerate(x):
        where[line] = where.get(line, 0) | 1 << i
    # A zero at bit i of row j says that line i lengthens the subsequence with the first j lines of b.
    full = (1 << len(x)) - 1
    rows = [full]
    for line in y:
        met = rows[-1] & where.get(line, 0)
        rows.append((rows[-1] + met | rows[-1] - met) & full)
    i, j = len(x), len(y)
    while i and j:
        if rows[j] >> i - 1 & 1:
            i -= 1
        elif rows[j - 1] >> i - 1 & 1:
            i, j = i - 1, j - 1
            found.add(start + i)
        else:
            j -= 1
    return found


def main_lines(page: Page, nearest: list[Page]) -> list[str]:
    """Drop what markup names as furniture and what all the nearest pages of the site have too.

    If a page has an article element, only lines within it can stay, and they all do unless there
    are `NEIGHBOURS` pages to compare it with. A line that just some of the nearest pages share may
    be quoted or repeated text. A page without a line of its own is taken
    for a copy and keeps its lines.
    """
    wanted = 1 if 1 in page.places else 0
    shared = set(range(len(page.lines))) if len(nearest) >= (NEIGHBOURS if wanted else 1) else set()
    for other in nearest:
        if not shared:
            break
        shared &= common_lines(page.lines, other.lines)
    rest = [(i, line) for i, (line, place) in enumerate(zip(page.lines, page.places)) if place == wanted]
    return [line for i, line in rest if i not in shared] or [line for _, line in rest]


def main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Extract the main text of every page.

    Pages are ordered by host, path and id, so that each stands beside those with the nearest
    addresses on its site. Lines are aligned with those of `NEIGHBOURS` pages on either side by
    their longest common subsequence. Lines shared with all of them are deleted, together with
    menus, adverts, forms and other furniture named by the markup. The order is cut into parts of
    any host, and each part also gets the pages next to it, so the result does not depend on the cuts.

    Returns one row per page: the id, the url, `text` (lines joined by a space, empty if there are
    none) and `n_chars`. Null pages count as empty; pages without a url are judged by markup alone.
    """
    url = F.col(url_column).cast("string")
    part = lambda i: F.coalesce(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)([^?#]*)", i), F.lit(""))
    html = F.coalesce(F.col(html_column).cast("string"), F.lit(""))
    address = F.concat_ws("\n", part(1), part(2), F.coalesce(F.col(id_column).cast("string"), F.lit("")))
    size = pages.agg(F.sum(F.octet_length(html).cast("long"))).first()[0] or 0
    cuts = pages.sparkSession.sparkContext.broadcast(_cuts(pages.select(address.alias("address")), min(size // PART_CHARS + 1, PARTS)))

    @F.pandas_udf("array<struct<part:int,own:boolean>>")
    def places(addresses: pd.Series) -> pd.Series:
        first, before, behind = cuts.value
        return addresses.map(lambda x: [{"part": p, "own": p == bisect_right(first, x) - 1} for p in range(bisect_left(behind, x), bisect_right(before, x))])

    rows = pages.select(F.col(id_column).alias("id"), url.alias("url"), part(1).alias("host"), html.alias("html"), address.alias("address"))
    kind = pages.schema[id_column].dataType.simpleString()
    return (rows.withColumn("place", F.explode(places("address"))).select("id", "url", "host", "html", "address", "place.part", "place.own")
            .repartition("part").sortWithinPartitions("part", "address", F.xxhash64("html"))
            .mapInArrow(_extract, f"id {kind}, url string, text string").withColumn("n_chars", F.char_length("text").cast("long"))
            .toDF(id_column, url_column, "text", "n_chars"))


def _cuts(addresses: DataFrame, parts: int) -> tuple[list[str], list[str], list[str]]:
    """Cut all addresses into parts of about equal size.

    Returns the first address of each part, and the first and last of those it needs to see, which
    include `NEIGHBOURS` more on either side. Only the addresses next to a cut reach the driver.
    """
    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, last = [], deque(maxlen=NEIGHBOURS)
        for batch in batches:
            for address in batch.column(0).to_pylist():
                (first if len(first) < NEIGHBOURS else last).append(address)
        if first:
            yield pa.RecordBatch.from_arrays([pa.array([[*first, *last]], pa.list_(pa.string()))], ["ends"])

    found = sorted(row.ends for row in addresses.repartitionByRange(parts, "address").sortWithinPartitions("address")
                   .mapInArrow(ends, "ends array<string>").collect())
    known = [address for part in found for address in part]
    first = [part[0] for part in found]
    before = [known[max(bisect_left(known, part[0]) - NEIGHBOURS, 0)] for part in found]
    behind = [known[min(bisect_right(known, part[-1]) - 1 + NEIGHBOURS, len(known) - 1)] for part in found]
    return first, before, behind


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every row of `pages`."""
    return main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of the pages that a part owns; rows arrive by part and address."""
    window: deque[Page] = deque(maxlen=2 * NEIGHBOURS + 1)
    kind = None

    def batch_of(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in done], kind), *(pa.array([r[i] for r in done], pa.string()) for i in (1, 2))], ["id", "url", "text"])

    def text(at: int) -> list[tuple]:
        """The text of the page at this place of the window, if there is one and the part owns it."""
        if at < 0 or not window[at] or not window[at].row[4]:
            return []
        page = window[at]
        near = [x for i, x in enumerate(window) if x and abs(i - at) <= NEIGHBOURS and i != at and x.row[2] and x.row[2:4] == page.row[2:4]]
        return [(*page.row[:2], " ".join(main_lines(page, near)))]

    for batch in batches:
        kind, done = batch.schema.field("id").type, []
        for key, url, host, html, part, own in zip(*(batch.column(c).to_pylist() for c in ("id", "url", "host", "html", "part", "own"))):
            window.append(read_page((key, url, host, part, own), html))
            done += text(len(window) - 1 - NEIGHBOURS)
        if done:
            yield batch_of(done)
    rest = []
    for _ in range(NEIGHBOURS):
        window.append(None)
        rest += text(len(window) - 1 - NEIGHBOURS)
    if rest:
        yield batch_of(rest)
