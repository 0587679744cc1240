"""Main text of web pages.

Differencing decides which lines are a page's own: within a host, each page is
compared with the nearest page by URL path that has other content, their lines
are aligned by longest common subsequence, and lines both pages have are the
site's, not the page's. Copies of a page say nothing about it and are passed
over.

Markup supports this. Menus, footers, adverts, forms and the like are left out
even where each page has its own. Lines of an ``article`` or ``main`` element
that holds most of the page's own text are never deleted, since articles of one
site may quote the same passage; other such elements, teasers or comments say,
are lines like all others.
"""

from __future__ import annotations

import pickle
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from html import unescape
from tempfile import SpooledTemporaryFile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg)\b.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][\w:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[!?][^>]*>", re.S | re.I)
#: Elements that hold no main text.
LEFT_OUT = {"head", "nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "select", "iframe", "object"}
#: Whole names in class, id or role that mark a part as none of the main text.
LEFT_OUT_NAMES = re.compile(
    r"(?:^|\s)(?:ad|ads|advert|advertisement|banner|breadcrumbs?|comments?|cookies?|consent|disclaimer|footer|header|menu|nav|navbar|navigation"
    r"|newsletter|notice|popup|promo|related|search|share|sharing|sidebar|social|sponsored|subscribe|toolbar|widget)(?:$|\s)",
    re.I,
)
NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
MAIN = {"article", "main"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr img".split())
SPACED = {"br", "td", "th"}
#: Share of the lines and of the characters that copies of a page have in common.
COPY = 0.9
#: Bytes of pages kept in memory until a page with other content comes.
WAITING = 1 << 26


def blocks_of(html: str) -> tuple[list[str], list[bool]]:
    """Text blocks of a page, and which of them are in an article.

    A left-out element stays if an article in it is longer than all the text
    that would be left without it.
    """
    blocks: list[tuple] = []  # text, in an article, left-out elements around it, article if it reaches through all of them
    text: list[str] = []
    around: list[list] = []  # open left-out elements: tag, depth, number, articles open around it
    inside, articles, numbers, skipping, depth, at = 0, 0, 0, "", 0, 0

    def flush():
        block = " ".join("".join(text).split())
        text.clear()
        if block:
            blocks.append((block, inside > 0, tuple(e[2] for e in around), articles if all(inside > e[3] for e in around) else 0))

    for token in TOKEN.finditer(html):
        if not skipping and token.start() > at:
            text.append(unescape(html[at : token.start()]))
        at = token.end()
        if not token[3]:
            continue
        closing, tag = token[2], token[3].lower()
        if skipping and (closing or tag not in MAIN):
            if tag == skipping:
                depth += -1 if closing else 1
                if not depth:
                    skipping = ""
            continue
        skipping = ""
        if tag in INLINE:
            if not closing and tag not in VOID and token[4] and _is_left_out(token[4]):
                skipping, depth = tag, 1
            continue
        if tag in SPACED:
            text.append(" ")
            continue
        flush()
        for place, element in enumerate(around):
            if element[0] == tag:
                element[1] += -1 if closing else 1
                if not element[1]:
                    del around[place:]
                    break
        if tag in MAIN:
            inside = max(0, inside + (-1 if closing else 1))
            articles += not closing
        elif not closing and tag not in VOID and tag not in ("html", "body") and (tag in LEFT_OUT or _is_left_out(token[4])):
            numbers += 1
            around.append([tag, 1, numbers, inside])
    if not skipping:
        text.append(unescape(html[at:]))
    flush()
    hidden: Counter = Counter()
    for block, _, elements, article in blocks:
        if elements and article:
            hidden[elements, article] += len(block)
    (kept, _), longest = max(hidden.items(), key=lambda h: h[1], default=(((), 0), 0))
    if longest <= sum(len(b[0]) for b in blocks if not b[2]):
        kept = ()
    chosen = [b for b in blocks if set(b[2]) <= set(kept)]
    return [b[0] for b in chosen], [b[1] for b in chosen]


def _is_left_out(attributes: str) -> bool:
    return bool(attributes) and any(LEFT_OUT_NAMES.search(" ".join(filter(None, m))) for m in NAMES.findall(attributes))


def shared_lines(own: list[str], near: list[str]) -> set[int]:
    """Places in ``own`` of a longest common subsequence with ``near``."""
    places = defaultdict(list)
    for i, line in enumerate(near):
        places[line].append(i)
    ends: list[int] = []  # smallest end in ``near`` of a common run of each length
    last: list[tuple] = []
    for i, line in enumerate(own):
        for j in reversed(places.get(line, ())):
            k = bisect_left(ends, j)
            link = (i, last[k - 1] if k else None)
            if k == len(ends):
                ends.append(j)
                last.append(link)
            elif j < ends[k]:
                ends[k], last[k] = j, link
    found, link = set(), last[-1] if last else None
    while link:
        found.add(link[0])
        link = link[1]
    return found


def _common_prefix(a: str, b: str) -> int:
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def are_copies(one: list[str], other: list[str]) -> bool:
    """Whether two pages have nearly all their lines in common."""
    if one == other:
        return True
    common = (Counter(one) & Counter(other)).elements()
    sizes = [len(line) for line in common]
    return len(sizes) >= COPY * max(len(one), len(other)) and sum(sizes) >= COPY * max(sum(map(len, one)), sum(map(len, other)))


def own_text(lines: list[str], in_article: list[bool], near: list[str] | None) -> tuple[str, int]:
    """Text of a page compared with the lines of another, and how many lines
    were deleted as shared. Without another page, an article with most of the
    text is taken for all of it."""
    shared = shared_lines(lines, near) if near else set()
    article = sum(len(line) for line, inside in zip(lines, in_article) if inside)
    rest = sum(len(line) for i, line in enumerate(lines) if not in_article[i] and i not in shared)
    if article > rest:
        shared = {i for i in shared if not in_article[i]}
        if not near:
            lines = [line for line, inside in zip(lines, in_article) if inside]
    return "\n".join(line for i, line in enumerate(lines) if i not in shared), len(shared)


def _texts(pages):
    """Texts of pages sorted by host and path, each compared with the nearer of
    the two pages around its run of copies."""
    before = first = last = waiting = None

    def compared(after):
        waiting.seek(0)
        for _ in range(count):
            page_id, url, host, path, lines, in_article = pickle.load(waiting)
            near = max((p for p in (before, after) if p), key=lambda p: _common_prefix(p[3], path), default=None)
            yield page_id, url, *own_text(lines, in_article, near and near[4])
        waiting.close()

    for page in pages:
        host, lines = page[2], page[4]
        if not host or not lines:
            yield page[0], page[1], *own_text(lines, page[5], None)
            continue
        same_host = first is not None and first[2] == host
        if not same_host or not are_copies(first[4], lines):
            if waiting:
                yield from compared(page if same_host else None)
            before, first = last if same_host else None, page
            waiting, count = SpooledTemporaryFile(WAITING), 0
        pickle.dump(page, waiting)
        last, count = page, count + 1
    if waiting:
        yield from compared(None)


def _extract(batches):
    import pyarrow as pa

    def parsed():
        for batch in batches:
            for page_id, url, html, host, path in zip(*(batch.column(i) for i in range(5))):
                yield page_id.as_py(), url.as_py(), host.as_py(), path.as_py() or "", *blocks_of(html.as_py() or "")

    def emit(rows):
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["page_id", "url", "text", "n_shared_lines"])

    rows, size = [], 0
    for row in _texts(parsed()):
        rows.append(row)
        size += len(row[2])
        if len(rows) == 1000 or size > 1 << 24:
            yield emit(rows)
            rows, size = [], 0
    if rows:
        yield emit(rows)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_shared_lines`` for every row of ``pages``.

    Blocks of text are joined by a line feed, white space inside a block is one
    space. A page without main text, or a null one, gives an empty text. Pages
    are sorted by host and path over all tasks, so a large host is spread; at
    the edge of a task's share a page has one neighbour instead of two, and copies
    that fill a whole share have none, so they keep all their lines. Pages without
    a URL are compared with none.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#]+)", 1))
    path = F.regexp_extract(F.coalesce("url", F.lit("")), r"^[^:]*://[^/?#]*([^?#]*)", 1)
    keyed = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), F.col("html").cast("string"), host.alias("host"), path.alias("path"))
    ordered = keyed.repartitionByRange("host", "path", "page_id").sortWithinPartitions("host", "path", "page_id")
    return ordered.mapInArrow(_extract, "page_id bigint, url string, text string, n_shared_lines bigint")
