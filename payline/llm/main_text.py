"""Extracting the article text of web pages.

A page is read as blocks of text with what the markup says of each: inside the
article, boilerplate (menus, footers, adverts, comments and so on), or open.
Both are then settled by the other pages of the host. Open text that several pages
share is boilerplate. Articles may quote each other, so in them only a passage that
nearly all articles of the host hold is one: a notice that the markup does not mark.
Pages with the same text of their own, such as a page stored twice or its print view,
count as one.

To find it, the text outside articles is read as one stream of words per page,
and every suffix of the streams is keyed by host and by its first ``RUN`` words.
That is as deep as a suffix array of the host needs to be sorted to tell which
neighbours share a run that long, and the shuffle brings those neighbours
together. Each task first joins what its own pages have in common, so a host
with a third of all pages, or a menu on all of them, adds one row per task.
Runs cross the borders of blocks, so a menu of short blocks is found too.
A notice in an article is made of whole blocks, so there only the suffixes that
begin with a block are needed, keyed by the whole block if it is longer than a run.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payline.llm.textbytes import NON_SPACE, mix, piece_hash, prefix_hash, text_slices, word_bounds

#: Words in a row that two pages must share for them to count as boilerplate.
RUN = 8
#: Share of a block's words in such runs from which these words are dropped. Below
#: it, they are taken for a quotation.
COVERED = 0.5
#: Share of a host's different articles, and least number of them, that hold a notice.
NOTICE_SHARE = 0.75
NOTICE_ARTICLES = 10

#: Elements without text of their own to show.
_UNSEEN = frozenset(("head", "script", "style", "noscript", "template", "svg", "iframe", "object", "canvas", "title"))
_BOILERPLATE = frozenset(("nav", "header", "footer", "aside", "form", "button", "select", "textarea", "menu", "dialog"))
_INLINE = frozenset(("a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "del", "dfn", "em", "font", "i", "img", "ins",
                     "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong",
                     "sub", "sup", "time", "tt", "u", "var", "wbr"))
_VOID = frozenset(("area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"))
#: Words in class, id or role that mark an element as boilerplate.
_CUES = re.compile(
    r"(?:^|[-_\s])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|alert|popup|modal|newsletter|"
    r"subscribe|sidebar|menu|nav|navbar|navigation|breadcrumbs?|footer|header|masthead|comments?|respond|replies|disqus|"
    r"share|sharing|social|related|recommended|pagination|toolbar|complementary|contentinfo|search)(?:$|[-_\s])", re.I)
#: Names of elements that hold comments, adverts or teasers of other pages, even as articles.
_FOREIGN = re.compile(
    r"(?:^|\s)(?:comments?(?:[-_](?:list|area|section|thread|wrapper|body|content|\d+))?|respond|replies|disqus\w*|"
    r"ads?|ads?[-_]\S+|advert\S*|sponsor\S*|promo\S*|related\S*|recommended\S*)(?:$|\s)", re.I)
#: Whole names that mark a part of an article as boilerplate; a longer name such as entry-header or related-work does not.
_PART = re.compile(
    r"(?:^|\s)(?:ads?|ads?[-_]\S+|advert\S*|sponsor(?:ed)?|promo|banner|cookies?|consent|notices?|popup|modal|newsletter|subscribe|sidebar|"
    r"menu|nav|navbar|navigation|breadcrumbs?|footer|comments?(?:[-_](?:list|area|section|thread|wrapper|body|content|\d+))?|respond|"
    r"replies|disqus\w*|(?:social[-_])?(?:share|sharing)|(?:related|recommended)(?:[-_](?:posts|articles|stories|links))?|pagination|"
    r"toolbar|complementary|contentinfo)(?:$|\s)", re.I)
_HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6", "hgroup", "header"))
# A quote that nothing valid follows was never closed and counts as any other
# character, so the tag ends at its next ">".
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([A-Za-z][^\s/>]*)"""
    r"""((?:[^>"']|"[^"]*"(?=[\s/>]|[\w-]+=)|'[^']*'(?=[\s/>]|[\w-]+=)|["'])*+)(?:>|\Z)""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_RAW_END = {tag: re.compile(rf"</{tag}\b[^>]*>", re.I) for tag in ("script", "style", "textarea", "title", "template")}

ARTICLE, OPEN, DROPPED = "article", "open", "boilerplate"
#: Boilerplate by the name of a wrapper or in a form around the page, where an article can still begin.
WRAPPER = "wrapper"


def blocks(page: str) -> list[tuple[str, str]]:
    """(kind, text) of every block with text, in page order."""
    out: list[tuple[str, str]] = []
    parts: list[str] = []
    inside: list[tuple[str, str]] = [("", OPEN)]
    unclosed: Counter[str] = Counter()

    def close_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text and inside[-1][1]:
            out.append((inside[-1][1], text))
        parts.clear()

    at = 0
    while at < len(page):
        m = _MARKUP.search(page, at)
        parts.append(page[at:m.start() if m else len(page)])
        if not m:
            break
        at = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        if tag == "br":
            parts.append(" ")
            continue
        names = _NAMES.findall(m[3]) if m[3] and not m[1] else ()
        begins = tag in ("article", "main") or tag not in _BOILERPLATE and any("".join(n).lower() == "main" for n in names)
        in_article = inside[-1][1] == ARTICLE
        cues = _PART if in_article else _CUES
        marked = any(cues.search("".join(n)) for n in names) and tag not in ("html", "body")
        foreign = marked and any(_FOREIGN.search("".join(n)) for n in names)
        marked = marked and (not begins or foreign and in_article) and not (in_article and (tag in _INLINE or tag in _HEADINGS))
        if tag in _INLINE and not marked and not (m[1] and unclosed[tag]):
            continue
        close_block()
        if m[1]:
            while unclosed[tag]:
                closed = inside.pop()[0]
                unclosed[closed] -= 1
                if closed == tag:
                    break
            continue
        if tag in _VOID or m[3].endswith("/"):
            continue
        if tag in _RAW_END:
            end = _RAW_END[tag].search(page, at)
            at = end.end() if end else len(page)
            continue
        while len(inside) > 1 and inside[-1][0] in ("p", "li") and tag in (inside[-1][0], "div", "article", "section"):
            unclosed[inside.pop()[0]] -= 1
        now = inside[-1][1]
        if tag in _UNSEEN:
            now = ""
        elif now and (marked or tag in _BOILERPLATE and not (tag == "header" and now == ARTICLE)):
            wrapper = now in (OPEN, WRAPPER) and not foreign and (tag == "form" or tag not in _BOILERPLATE)
            now = WRAPPER if wrapper else DROPPED
        elif now in (OPEN, WRAPPER) and begins:
            now = ARTICLE
        inside.append((tag, now))
        unclosed[tag] += 1
    close_block()
    return out


def _parsed(pages: DataFrame, key: str, url: str, page: str) -> DataFrame:
    """Blocks by page: ``id``, ``url``, ``host``, ``article``, ``open``, ``outside`` (all
    text outside the article) and ``first``, where in it each open block begins."""
    kind, url_kind = (pages.schema[c].dataType.simpleString() for c in (key, url))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [blocks(x.as_py() or "") for x in batch.column("page")]
            columns = [[[t for k, t in b if k in kinds] for b in found] for kinds in ((ARTICLE,), (OPEN,))]
            outside, first = [], []
            for page_blocks in found:
                others = [(k, t) for k, t in page_blocks if k != ARTICLE]
                outside.append(" ".join(t for _, t in others))
                begins = accumulate((t.count(" ") + 1 for _, t in others), initial=0)
                first.append([n for n, (k, _) in zip(begins, others) if k == OPEN])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("id", "url", "host")), *(pa.array(c, pa.list_(pa.string())) for c in columns),
                 pa.array(outside, pa.string()), pa.array(first, pa.list_(pa.int64()))],
                ["id", "url", "host", "article", "open", "outside", "first"])

    host = F.lower(F.coalesce(F.regexp_extract(F.col(url), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))
    return (pages.select(F.col(key).alias("id"), F.col(url).alias("url"), F.xxhash64(host).alias("host"), F.col(page).alias("page"))
            .mapInArrow(parse, f"id {kind}, url {url_kind}, host long, article array<string>, open array<string>, "
                               "outside string, first array<long>"))


def _suffixes(rows: DataFrame) -> DataFrame:
    """The page's ``id``, the key and the number of the first word of every suffix of
    at least ``RUN`` words in ``outside``, and of those ``inside`` the article that
    begin with a block. Keys are equal only within a host and a side. The empty suffix
    of each article comes as word -1, so its key counts the articles of the host."""
    kind = rows.schema["id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            articles = batch.column("article").to_pylist()
            host = batch.column("host").to_numpy().view(np.uint64)
            for inside, texts in ((False, batch.column("outside")), (True, pa.array(map(" ".join, articles), pa.string()))):
                for first, data, offsets in text_slices(texts):
                    begin, end, bounds = word_bounds(data, offsets, NON_SPACE)
                    if inside:
                        length = np.array([t.count(" ") + 1 for a in articles[first:first + len(bounds) - 1] for t in a], int)
                        starts = np.cumsum(length) - length
                        ends = starts + np.maximum(length, RUN)
                    else:
                        starts = np.arange(len(begin))
                        ends = starts + RUN
                    row = np.searchsorted(bounds, starts, "right") - 1
                    fits = ends <= bounds[row + 1]
                    row, starts, ends = row[fits], starts[fits], ends[fits]
                    keys = piece_hash(prefix_hash(data), begin[starts], end[ends - 1])
                    words = starts - bounds[row]
                    if inside:
                        whole = np.flatnonzero(np.diff(bounds))
                        row, keys = np.append(row, whole), np.append(keys, np.zeros(len(whole), np.uint64))
                        words = np.append(words, np.full(len(whole), -1))
                    keys = mix(keys + mix(host[first + row] + np.uint64(inside)))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("id").take(pa.array(first + row)), pa.array(np.full(len(row), inside)),
                         pa.array(keys.view(np.int64)), pa.array(words)], ["id", "inside", "suffix", "word"])

    return (rows.select("id", "host", "article", "outside")
            .mapInArrow(cut, f"id {kind}, inside boolean, suffix long, word long"))


def own_text(texts: list[str], first: list[int], runs: list[int]) -> str:
    """Open blocks without the words that other pages share. ``first`` is the
    number of each block's first word, ``runs`` those of the shared runs."""
    if not runs:
        return "\n".join(texts)
    covered = np.zeros(max(runs[-1] + RUN, first[-1] + texts[-1].count(" ") + 1) if texts else 0, bool)
    for word in runs if texts else ():
        covered[word:word + RUN] = True
    out = []
    for text, begin in zip(texts, first):
        words = text.split(" ")
        shared = covered[begin:begin + len(words)]
        if shared.sum() >= COVERED * len(words):
            text = " ".join(w for w, s in zip(words, shared) if not s)
        if text:
            out.append(text)
    return "\n".join(out)


def without_notices(texts: list[str], notices: list[int]) -> str:
    """Article blocks without those that lie in a notice. ``notices`` are the numbers
    of their first words. An article that would lose half of its words is a form
    letter rather than a text with notices, and stays whole."""
    found, kept = set(notices), []
    at = covered = lost = 0
    for text in texts:
        length = text.count(" ") + 1
        if at in found:
            covered = max(covered, at + max(length, RUN))
        at += length
        if at <= covered:
            lost += length
        else:
            kept.append(text)
    return "\n".join(texts if lost >= COVERED * at else kept)


def _settled(rows: DataFrame) -> DataFrame:
    """``id``, ``url`` and ``text`` of every page, given its blocks and shared ``runs``."""
    kind, url_kind = (rows.schema[c].dataType.simpleString() for c in ("id", "url"))

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = (batch.column(c).to_pylist() for c in ("article", "open", "first", "runs"))
            texts = [without_notices(article, runs or []) if article else own_text(texts, first, runs or [])
                     for article, texts, first, runs in zip(*parts)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), pa.array(texts, pa.string())], ["id", "url", "text"])

    return (rows.select("id", "url", "article", "open", "first", "runs")
            .mapInArrow(settle, f"id {kind}, url {url_kind}, text string"))


def main_text(pages: DataFrame, key: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """``key``, ``url`` and ``text`` of every page, blocks joined by line breaks.

    Character references are decoded and white space inside a block becomes one
    space. A page with an article or main element gives that element's blocks,
    less the parts of it that are boilerplate by element or by their whole name,
    and less notices: whole blocks that stand in three quarters of the host's
    different articles, ten at least. All else in it stays, also what some other
    articles repeat. Broken markup takes no longer than other markup. Without such an element, it gives the blocks that the markup
    does not mark as boilerplate, and from those that are mostly runs of words
    found on another page of the host, only the other words. Pages whose article,
    or else open text, is equal count as one page there. Null pages are empty and
    give an empty text; pages without a host are compared with each other.
    ``pages`` needs unique ids.
    """
    parsed = _parsed(pages, key, url, page)
    has_article = F.size("article") > 0
    different = parsed.withColumn("id", F.xxhash64(F.when(has_article, F.col("article")).otherwise(F.col("open"))))
    inside, outside = (F.when(F.col("inside") == side, F.col("id")) for side in (True, False))
    shared = (_suffixes(different).groupBy("suffix")
              .agg(F.min(outside).alias("a"), F.max(outside).alias("b"), F.count_distinct(inside).alias("n"))
              .where((F.col("a") < F.col("b")) | (F.col("n") >= NOTICE_ARTICLES)).select("suffix", "n"))
    own = parsed.withColumn("outside", F.when(~has_article, F.col("outside")))
    least = NOTICE_SHARE * F.coalesce("articles", F.lit(0))
    runs = (_suffixes(own).join(shared, "suffix").groupBy("id")
            .agg(F.array_sort(F.collect_list(F.struct("word", "n"))).alias("found"),
                 F.max(F.when(F.col("word") < 0, F.col("n"))).alias("articles"))
            .select("id", F.filter("found", lambda run: (run.word >= 0) & (run.n >= least)).word.alias("runs")))
    return _settled(parsed.join(runs, "id", "left")).select(F.col("id").alias(key), F.col("url").alias(url), "text")
