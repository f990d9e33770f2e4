"""The main text of web pages, by what the pages of a host agree on.

Pages of one host share a template.  Each page is parsed once into blocks of
text with the path of tags and classes above them, numbers left out.  A page
votes for the lowest path that holds nearly all of its text outside links around
the one with most of it; the host's path
with most votes is used for all its pages.  A page that lacks that path keeps
its own.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrow_blocks import blocks, texts_of
from tillroll.session import written_table

#: Share of a page's text outside links that its main part holds at least.
NEARLY_ALL = 0.9
#: Elements with nothing of the article in them, and those that surround it
#: unless they hold most of the page's text outside links.
_HIDDEN = frozenset("head script style template noscript button select textarea svg canvas iframe object audio video".split())
_SURROUNDING = frozenset("nav aside footer form dialog menu".split())
_SKIPPED = _HIDDEN | _SURROUNDING
#: What can stand in a head; anything else ends it.
_IN_HEAD = frozenset("head title meta link base basefont bgsound script style template noscript".split())
#: Elements that group blocks, and the others that begin and end one.
_CONTAINERS = frozenset("body main article section div table tbody tr td ul ol dl header figure blockquote details".split())
_BREAKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd th pre address hr caption figcaption summary center option html".split())
_ARTICLE = frozenset(("article", "main"))
#: Words in a class, id or role that mark what surrounds an article.
_AROUND = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?"
    r"|disqus|footer|login|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo|related"
    r"|replies|respond|share|sharing|sidebar|signup|social|sponsored|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: Those for what readers write, which can be longer than the article.
_REPLIES = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|replies|respond)(?:$|[\s_-])", re.IGNORECASE)


class _Blocks(HTMLParser):
    """Collects (path, text, characters outside links, surroundings) of each block.

    Paths and surroundings are numbered and know only the next one above them, so
    that deeply nested pages take no longer than others of their length.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[int, str, int, int]] = []
        #: The path above each path, and its last element.  The page itself is number 0.
        self.paths: list[tuple[int, str]] = [(0, "")]
        self.numbers: dict[tuple[int, str], int] = {}
        #: The surroundings that each of them is in, and the share of the text
        #: outside links above which it is kept.  The page itself is number 0.
        self.around: list[tuple[int, float]] = [(0, 0.0)]
        #: Tag, path, whether hidden, in an article and in which surroundings, of each open element.
        self.open: list[tuple[str, int, bool, bool, int]] = [("", 0, False, False, 0)]
        self.open_tags: Counter[str] = Counter()
        self.parts: list[str] = []
        self.linked = 0
        self.in_link = False

    def end_block(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                _, path, _, _, around = self.open[-1]
                self.found.append((path, text, max(len(text) - self.linked, 0), around))
            self.parts, self.linked = [], 0

    def kept(self) -> list[tuple[int, str, int]]:
        """The blocks outside of what surrounds the article."""
        held = [0] * len(self.around)
        for *_, size, around in self.found:
            held[around] += size
        for i in range(len(held) - 1, 0, -1):
            held[self.around[i][0]] += held[i]
        skipped = [False] * len(held)
        for i, (outer, limit) in enumerate(self.around[1:], 1):
            skipped[i] = skipped[outer] or held[i] <= limit * held[0]
        return [b[:3] for b in self.found if not skipped[b[3]]]

    def handle_starttag(self, tag, attrs):
        if self.open[-1][0] == "head" and tag not in _IN_HEAD:
            self.open_tags[self.open.pop()[0]] -= 1
        if tag == "br":
            self.parts.append(" ")
        elif tag == "a":
            self.in_link = True
        elif tag in _CONTAINERS or tag in _SKIPPED:
            self.end_block()
            _, path, hidden, in_article, around = self.open[-1]
            hidden = hidden or tag in _HIDDEN
            if not hidden:
                names = dict(attrs)
                marks = " ".join(filter(None, (names.get("class"), names.get("id"), names.get("role"))))
                if tag in _SURROUNDING or tag == "header" and not in_article or tag != "body" and _AROUND.search(marks):
                    self.around.append((around, NEARLY_ALL if _REPLIES.search(marks) else 0.5))
                    around = len(self.around) - 1
                kind = re.sub(r"\d+", "#", (names.get("class") or "").strip().split(" ")[0])
                step = path, f"{tag}.{kind}" if kind else tag
                path = self.numbers.setdefault(step, len(self.paths))
                if path == len(self.paths):
                    self.paths.append(step)
                in_article = in_article or tag in _ARTICLE
            self.open.append((tag, path, hidden, in_article, around))
            self.open_tags[tag] += 1
        elif tag in _BREAKS:
            self.end_block()

    def handle_startendtag(self, tag, attrs):
        if tag == "br" or tag in _BREAKS:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag == "a":
            self.in_link = False
        elif tag in _CONTAINERS or tag in _SKIPPED:
            self.end_block()
            closed = not self.open_tags[tag]
            while not closed:
                ended = self.open.pop()[0]
                self.open_tags[ended] -= 1
                closed = ended == tag
        elif tag in _BREAKS:
            self.end_block()

    def handle_data(self, data):
        if not self.open[-1][2]:
            self.parts.append(data)
            if self.in_link:
                self.linked += len(data.strip())


class PageBlocks(NamedTuple):
    """The text blocks of a page and the paths above them.

    Paths come in depth-first order: what is below ``keys[i]`` has the numbers
    from ``i`` to ``last[i]``.  Equal paths have equal keys on all pages.
    """

    keys: list[bytes]
    last: list[int]
    #: The number of each block's path.
    at: list[int]
    texts: list[str]
    #: The path that the page votes for, and the characters outside links below it.
    own: int | None
    score: int


def _with_heading(best: int, paths: list[tuple[int, str]], texts: set[int]) -> int:
    """The article that path ``best`` is in, else the highest element around it, below
    the body, with text of its own: headline and lead often stand there."""
    found, at = best, best
    while at:
        above, name = paths[at]
        tag = name.partition(".")[0]
        if tag in _ARTICLE:
            return at
        if at in texts and tag != "body":
            found = at
        at = above
    return found


def page_blocks(html: str) -> PageBlocks:
    """The blocks of a page that aren't in what surrounds its article."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    found, paths = parser.kept(), parser.paths
    if not found:
        return PageBlocks([], [], [], [], None, 0)
    scores, held, below, depth = ([0] * len(paths) for _ in range(4))
    for path, _, size in found:
        scores[path] += 2 * size
        if paths[path][0]:
            scores[paths[path][0]] += size
        held[path] += size
        below[path] = 1
    # A path has a higher number than the one above it.
    keys = [b""] * len(paths)
    for i, (above, name) in enumerate(paths[1:], 1):
        depth[i] = depth[above] + 1
        keys[i] = blake2b(keys[above] + name.encode("utf-8", "replace"), digest_size=16).digest()
    used = {path for path, *_ in found}
    best = max(used | {paths[p][0] for p in used if paths[p][0]}, key=lambda p: (scores[p], depth[p], keys[p]))
    for i in range(len(paths) - 1, 0, -1):
        above = paths[i][0]
        held[above] += held[i]
        if below[i]:  # the paths with blocks below them, and itself
            below[above] = max(below[above], 1) + below[i]
    while best and held[best] < NEARLY_ALL * held[0]:
        best = paths[best][0]
    best = _with_heading(best, paths, {path for path, _, size in found if size})
    number, free = [0] * len(paths), [1] * len(paths)
    for i, (above, _) in enumerate(paths[1:], 1):
        if below[i]:
            number[i], free[i] = free[above], free[above] + 1
            free[above] += below[i]
    order = sorted((i for i in range(len(paths)) if below[i]), key=number.__getitem__)
    return PageBlocks(
        [keys[i] for i in order], [number[i] + below[i] - 1 for i in order],
        [number[path] for path, *_ in found], [text for _, text, _ in found], number[best], held[best],
    )


def main_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per row of ``pages``: page_id, url, text, n_chars.

    Character references are decoded, white space in a block becomes one
    space, and blocks are joined by a line break in page order.  Null or empty
    html and pages without main text give an empty text.  Pages without a url
    count as one host.
    """
    kind = dict(pages.dtypes)[id_col]
    host = F.lower(F.regexp_extract(F.coalesce(url_col, F.lit("")), r"^(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))
    source = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), host.alias("host"), F.col(html_col).alias("html"))

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "html"):
            found = [page_blocks(h) for h in texts_of(block, "html")]
            yield pa.RecordBatch.from_arrays(
                [
                    *(block.column(c) for c in ("page_id", "url", "host")),
                    pa.array([b.keys for b in found], pa.list_(pa.binary())),
                    pa.array([b.last for b in found], pa.list_(pa.int32())),
                    pa.array([b.at for b in found], pa.list_(pa.int32())),
                    pa.array([b.texts for b in found], pa.list_(pa.string())),
                    pa.array([b.own for b in found], pa.int32()),
                    pa.array([b.score for b in found], pa.int64()),
                ],
                ["page_id", "url", "host", "keys", "last", "at", "texts", "own", "score"],
            )

    table = written_table(
        source.mapInArrow(
            parsed,
            f"page_id {kind}, url string, host string, keys array<binary>, last array<int>, at array<int>,"
            " texts array<string>, own int, score long",
        ),
        "page-blocks",
    )
    votes = table.filter("own is not null").groupBy("host", F.col("keys")[F.col("own")].alias("key")).agg(
        F.count(F.lit(1)).alias("votes"), F.sum("score").alias("score")
    )
    agreed = written_table(
        votes.groupBy("host").agg(F.max_by("key", F.struct("votes", "score", "key")).alias("agreed")), "host-paths"
    )
    chosen = table.join(agreed, "host", "left")
    agreed_at = F.array_position("keys", F.col("agreed")).cast("int") - 1
    chosen = chosen.withColumn("top", F.when(agreed_at >= 0, agreed_at).otherwise(F.col("own")))
    chosen = chosen.withColumn("end", F.get("last", F.col("top")))
    kept = F.filter(F.arrays_zip("at", "texts"), lambda b: b["at"].between(F.col("top"), F.col("end")))
    text = F.coalesce(F.array_join(F.transform(kept, lambda b: b["texts"]), "\n"), F.lit(""))
    return chosen.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))
