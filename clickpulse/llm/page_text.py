"""Main text of web pages.

Markup decides first: menus, page headers, footers, sidebars, notices, adverts, forms, comments, scripts
and styles are left out, and where a page marks its article, the rest of the article is its text, however
often other pages repeat it. Pages that mark no article are cleaned with the help of their host: the words
of its pages that lie outside marked articles are joined to one stream, suffixes of the stream are sorted,
and runs shared by different pages are boilerplate. Pages with the same text count as one page, so an
article at several addresses stays whole. What remains of a page is its text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.storage import read_table

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>""", re.S)
_MARKS = re.compile(r"""(?:^|\s)(class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
# Elements whose content is taken as it stands, up to their end tag.
_RAW = {"script", "style", "title", "textarea", "noscript", "iframe", "template", "svg", "xmp"}
_VOID = {"br", "hr", "img", "input", "meta", "link", "area", "base", "col", "embed", "source", "track", "wbr"}
_DROPPED = {"head", "nav", "footer", "aside", "form", "button", "select", "menu", "dialog", "object", "canvas"}
_INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark meta link q ruby rt s samp small"
    " source span strike strong sub sup td th time tt u var wbr br".split()
)
# Whole names in class, id or role that mark parts which are not the article. Names that merely hold such a
# word, like has-sidebar, say nothing about the element itself.
_ADVERT_NAMES = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion ad-slot ad-unit ad-container"
    " ad-wrapper ad-banner banner-ad adsbygoogle google-ad share sharing share-buttons social-share sharedaddy".split()
)
_ASIDE_NAMES = _ADVERT_NAMES | set(
    "sidebar menu nav navbar navigation breadcrumb breadcrumbs masthead footer cookie cookies consent gdpr notice notices"
    " banner popup modal newsletter subscribe social related recommended recommendations comment comments disqus widget"
    " pagination complementary contentinfo left-sidebar right-sidebar sidebar-left sidebar-right widget-area main-menu"
    " nav-menu nav-bar main-nav site-nav main-navigation site-navigation post-navigation site-header"
    " site-footer page-footer cookie-banner cookie-notice cookie-consent cookie-bar consent-banner gdpr-banner"
    " newsletter-signup newsletter-form social-links social-icons social-media related-posts related-articles"
    " related-stories related-content comment-list comments-area comments-section comment-form disqus_thread".split()
)
# Compound names of the same parts, such as reader-comments or cookie-consent-banner.
_ASIDE_COMPOUND = re.compile(
    "(?:(?:reader|user|post|article|page|site|google|top|bottom)s?[-_])?(?:comments?|cookies?|consent|gdpr|advert(?:s|isements?|ising)?|newsletter)"
    "(?:[-_]?(?:list|section|area|box|banner|wrapper|wrap|container|form|bar|block|thread|consent|notice|overlay|popup|signup))*"
)
# An element with one of these names alone, or a form, may also hold a whole page's content.
_VAGUE_NAMES = {"widget", "social", "banner", "notice", "notices", "promo", "promotion", "share", "sharing", "modal"}
_HIDDEN = re.compile(r"""(?:"[^"]*"|'[^']*'|[^"'])*?(?:\shidden(?![\w-])|\sstyle\s*=\s*["'][^"']*display\s*:\s*none)""", re.I)
# Parts of running text: their names often describe the words in them, as in highlighted code or anchors.
_TEXT_PARTS = (_INLINE - {"td", "th"}) | {"h1", "h2", "h3", "h4", "h5", "h6"}

_MOST_HOSTS = 100_000


def _region(name: str, marks: dict[str, set[str]]) -> int:
    """2 for an element that marks the article, 1 for one that marks the page's main part, else 0."""
    if name == "article" or "articlebody" in marks.get("itemprop", ()):
        return 2
    return int(name == "main" or "main" in marks.get("role", ()))


def _marks(attributes: str | None) -> dict[str, set[str]]:
    """The names in an element's class, id, role and itemprop."""
    return {k.lower(): set(v.strip("\"'").lower().split()) for k, v in _MARKS.findall(attributes)} if attributes else {}


def _is_aside(name: str, marks: dict[str, set[str]], attributes: str | None) -> bool:
    """Whether an element is hidden, or its names say that it is not part of the article."""
    if name in ("html", "body"):
        return False
    if attributes and ("hidden" in attributes.lower() or "none" in attributes.lower()) and _HIDDEN.match(attributes):
        return True
    if name in _TEXT_PARTS:
        return not _ADVERT_NAMES.isdisjoint(marks.get("class", ()))
    return any(not _ASIDE_NAMES.isdisjoint(names) or any(map(_ASIDE_COMPOUND.fullmatch, names)) for names in marks.values())


def _doubt(name: str, marks: dict[str, set[str]]) -> int:
    """How sure it is to leave an element out: 0 if it never holds the content, 2 if it may well do, else 1."""
    if name in _DROPPED - {"form"} or name == "header":
        return 0
    telling = {n for names in marks.values() for n in names if n in _ASIDE_NAMES or _ASIDE_COMPOUND.fullmatch(n)}
    return 2 if telling <= _VAGUE_NAMES else 1


def page_blocks(html: str | None) -> tuple[list[str], list[str], bool]:
    """A page's text blocks, its other text, and whether its markup says where the article is.

    An element that would be left out is kept if it holds the page's article: the only main part, or an
    article longer than all text outside. Shorter ones are readers' comments or links to other pages. On a
    page without such marks, a form or widget with more text than is left stays too, and if no text is left,
    the left-out element with most of it, unless it is a menu, header or footer.
    """
    html, kept = html or "", set()
    blocks, holders, doubts = _read_blocks(html, kept)
    while holders:
        kept |= holders
        inner, holders, _ = _read_blocks(html, kept)
        sizes: dict[int, int] = {}
        for _, text, opened in inner:
            sizes[opened] = sizes.get(opened, 0) + len(text)
        top = max((r for r, _, _ in blocks), default=0)
        outside = sum(len(t) for r, t, _ in blocks if r == top)
        found = max((r for r, _, _ in inner), default=0)
        longest = max((sizes[o] for r, _, o in inner if r == found), default=0)
        if found > top and (found == 1 or longest > outside):
            blocks, doubts = inner, {}
    while doubts and max((r for r, _, _ in blocks), default=0) <= 0:
        left = sum(len(t) for r, t, _ in blocks if r == 0)
        sizes = dict.fromkeys(doubts, 0)
        for region, text, opened in blocks:
            if region < 0:
                sizes[opened] += len(text)
        size, at = max(((size, at) for at, size in sizes.items() if doubts[at] > (left > 0)), default=(0, 0))
        if size <= left:
            break
        kept.add(at)
        blocks, _, doubts = _read_blocks(html, kept)
    top = max((r for r, _, _ in blocks), default=0)
    main = [t for r, t, _ in blocks if r == top and r >= 0]
    return main, [t for r, t, _ in blocks if r != top or r < 0], top > 0


def _read_blocks(html: str, kept: set[int]) -> tuple[list[tuple[int, str, int]], set[int], dict[int, int]]:
    """Text blocks with their region (-1 if left out) and where it opened, and the left-out elements.

    Those that hold a higher region come first, then all with the doubt about each.

    Elements are named by the position after their start tag; those in ``kept`` are not left out.
    """
    blocks: list[tuple[int, str, int]] = []
    doubts: dict[int, int] = {}
    holders: dict[int, int] = {}  # by position, the highest region inside a left-out element
    holder = 0
    words: list[str] = []
    regions: dict[int, list] = {}  # by region, the element that opened it and how deep its name is nested
    dropped, depth, position = "", 0, 0

    def close_block() -> None:
        text = " ".join(unescape("".join(words)).split())
        words.clear()
        if text:
            region = max(regions, default=0)
            blocks.append((-1, text, holder) if dropped else (region, text, regions[region][2] if region else 0))

    while True:
        tag = _TAG.search(html, position)
        words.append(html[position : tag.start() if tag else len(html)])
        if tag is None:
            break
        position = tag.end()
        closing, name, attributes = tag.group(1), (tag.group(2) or "").lower(), tag.group(3)
        if not name:
            continue
        if name in _RAW:
            stop = None if closing else re.compile(rf"</{name}\b[^>]*>", re.I).search(html, position)
            position = position if closing else stop.end() if stop else len(html)
            continue
        if name in ("br", "td", "th"):
            words.append(" ")
        elif name not in _INLINE:
            close_block()
        if name in _VOID:
            continue
        if dropped:
            # A paragraph or list item may lack its end tag, and nothing outlives the region it is in.
            cut = (dropped in ("p", "li") and name not in _INLINE) or (closing and any(name == r[0] for r in regions.values()))
            if name == dropped:
                depth += -1 if closing else 1
            if depth > 0 and not cut:
                inside = 0 if closing else _region(name, _marks(attributes))
                if inside > max(regions, default=0):
                    holders[holder] = max(inside, holders.get(holder, 0))
                continue
            close_block()
            dropped, own = "", dropped
            if closing and name == own:
                continue
        for region, opened in list(regions.items()):
            if name == opened[0]:
                opened[1] += -1 if closing else 1
                if not opened[1]:
                    close_block()
                    del regions[region]
        if closing:
            continue
        marks = _marks(attributes)
        region = _region(name, marks)
        if position not in kept and (name in _DROPPED or _is_aside(name, marks, attributes) or (name == "header" and not regions)):
            close_block()
            dropped, depth, holder = name, 1, position
            doubts[holder] = _doubt(name, marks)
            if region > max(regions, default=0):
                holders[holder] = region
        elif region and region not in regions:
            close_block()
            regions[region] = [name, 1, position]
    close_block()
    top = max((r for r, _, _ in blocks), default=0)
    return blocks, {at for at, region in holders.items() if region > top}, doubts


def repeated_runs(pages: np.ndarray, tokens: np.ndarray, least: int, same: np.ndarray | None = None) -> np.ndarray:
    """Which tokens of a stream lie in runs of ``least`` or more tokens that different pages share.

    ``same`` gives each page's number among the distinct pages; without it, every page differs from the others.

    Suffixes are ranked by their first 1, 2, 4, ... tokens until ``least`` are told apart. Equal ranks then
    mean equal runs, and longer runs are covered by the ones inside them.
    """
    n, length = len(tokens), 1
    rank = np.unique(tokens, return_inverse=True)[1].astype(np.int64)
    while length < least:
        step = min(length, least - length)
        after = np.full(n, -1, np.int64)
        after[: n - step] = rank[step:]
        rank = np.unique(rank * (n + 1) + after + 1, return_inverse=True)[1].astype(np.int64)
        length += step
    whole = np.flatnonzero(pages[: n - least + 1] == pages[least - 1 :]) if n >= least else np.empty(0, np.int64)
    first, last = np.full(n, n, np.int64), np.full(n, -1, np.int64)
    owners = pages[whole] if same is None else same[pages[whole]]
    np.minimum.at(first, rank[whole], owners)
    np.maximum.at(last, rank[whole], owners)
    shared = whole[first[rank[whole]] < last[rank[whole]]]
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, shared, 1)
    np.add.at(edges, shared + least, -1)
    return np.cumsum(edges[:-1]) > 0


class _Streams:
    """The words of a group's pages outside marked articles, as one stream."""

    def __init__(self, table: pa.Table, least: int):
        self.texts, others, self.marked = (table[c].to_pylist() for c in ("text", "other", "marked"))
        pairs = zip(self.texts, others, self.marked)
        self.words = [(other if sure else f"{text}\n\n{other}").split() for text, other, sure in pairs]
        self.least = least
        self.pages = np.repeat(np.arange(len(self.words)), [len(w) for w in self.words])
        self.numbers: dict[str, int] = {}
        self.tokens = np.array([self.numbers.setdefault(t, len(self.numbers)) for w in self.words for t in w], np.int64)
        # Pages with equal texts are one page at several addresses, whatever surrounds the text.
        self.same = np.array([xxhash.xxh3_64_intdigest(t) for t in self.texts], np.uint64)

    def runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts of the runs of ``least`` words inside a page, their distinct hashes, and each start's place there."""
        n = max(0, len(self.tokens) - self.least + 1)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, self.numbers), np.uint64, len(self.numbers))[self.tokens]
        total = np.zeros(n, np.uint64)
        for k in range(self.least):
            total = (total ^ (total >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + n]
        starts = np.flatnonzero(self.pages[:n] == self.pages[self.least - 1 :]) if n else np.empty(0, np.int64)
        return starts, *np.unique(total[starts], return_inverse=True)


def _sent_runs(key: tuple, table: pa.Table, least: int) -> pa.Table:
    """One row per bucket: the distinct runs of a large host's group, and the smallest and largest page that holds each."""
    host, part, buckets = (k.as_py() for k in key)
    rows: dict[str, list] = {"host": [], "part": [], "bucket": [], "runs": [], "first": [], "last": []}
    if buckets:
        streams = _Streams(table, least)
        starts, found, place = streams.runs()
        owners = streams.same[streams.pages[starts]]
        first, last = np.full(len(found), np.iinfo(np.uint64).max, np.uint64), np.zeros(len(found), np.uint64)
        np.minimum.at(first, place, owners)
        np.maximum.at(last, place, owners)
        bucket = found % np.uint64(buckets)
        for b in np.unique(bucket):
            own = bucket == b
            values = (host, part, int(b), found[own].tobytes(), first[own].tobytes(), last[own].tobytes())
            for column, value in zip(rows.values(), values):
                column.append(value)
    kinds = (pa.string(), pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary())
    return pa.table({name: pa.array(v, kind) for (name, v), kind in zip(rows.items(), kinds)})


def _shared_runs(sent: pa.Table) -> pa.Table:
    """For each group, which of the runs it sent different pages of the host hold."""
    runs, first, last = ([np.frombuffer(v.as_py(), np.uint64) for v in sent[c]] for c in ("runs", "first", "last"))
    values, place = np.unique(np.concatenate(runs), return_inverse=True)
    least, most = np.full(len(values), np.iinfo(np.uint64).max, np.uint64), np.zeros(len(values), np.uint64)
    np.minimum.at(least, place, np.concatenate(first))
    np.maximum.at(most, place, np.concatenate(last))
    shared = (least < most)[place]
    ends = np.cumsum([len(r) for r in runs])
    found = [r[shared[end - len(r) : end]].tobytes() for r, end in zip(runs, ends)]
    return pa.table({"host": sent["host"], "part": sent["part"], "shared": pa.array(found, pa.binary())})


def _without_boilerplate(table: pa.Table, answers: pa.Table, least: int) -> list[str]:
    """The texts of a group of one host's pages, those without a marked article cleaned of runs other pages share."""
    if all(table["marked"].to_pylist()):
        return table["text"].to_pylist()
    streams = _Streams(table, least)
    texts = streams.texts
    if answers.num_rows:
        starts, found, place = streams.runs()
        shared = np.concatenate([np.frombuffer(v.as_py(), np.uint64) for v in answers["shared"]])
        starts = starts[np.isin(found, shared)[place]]
        edges = np.zeros(len(streams.tokens) + 1, np.int64)
        np.add.at(edges, starts, 1)
        np.add.at(edges, starts + least, -1)
        common = np.cumsum(edges[:-1]) > 0
    else:
        same = np.unique(streams.same, return_inverse=True)[1]
        common = repeated_runs(streams.pages, streams.tokens, least, same)
    end = 0
    for i, stream in enumerate(streams.words):
        own, end = common[end : end + len(stream)].tolist(), end + len(stream)
        if not streams.marked[i]:
            seen, kept = iter(own), []
            for block in texts[i].split("\n\n"):
                kept.append(" ".join(w for w in block.split() if not next(seen)))
            texts[i] = "\n\n".join(filter(None, kept))
    return texts


def extract_text(
    pages: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    least_words: int = 8,
    host_pages: int = 500,
) -> DataFrame:
    """``id_col``, ``url_col``, ``text`` and ``n_chars`` of every page.

    Blocks are separated by an empty line; white space inside a block is one space. A null page, or one
    without text, has an empty text. Runs of ``least_words`` or more words shared by pages of a host are
    removed where no article is marked. Hosts are cut into groups of about ``host_pages`` pages by a hash,
    so a large host is cleaned in parallel; its groups exchange hashes of their runs, so the result does not
    depend on the cut. Pages with a null address count as one host. Repeated pages stay; only the three named
    columns are read.
    """

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [page_blocks(html.as_py()) for html in batch["html"]]
            columns = {
                "text": pa.array(["\n\n".join(main) for main, _, _ in found], pa.string()),
                "other": pa.array(["\n\n".join(other) for _, other, _ in found], pa.string()),
                "marked": pa.array([marked for _, _, marked in found], pa.bool_()),
            }
            yield pa.record_batch({"id": batch["id"], "url": batch["url"], "host": batch["host"], "part": batch["part"], "buckets": batch["buckets"], **columns})

    def cleaned(table, answers):
        texts = _without_boilerplate(table, answers, least_words)
        return pa.table(
            {"id": table["id"], "url": table["url"], "text": pa.array(texts, pa.string()), "n_chars": pa.array(map(len, texts), pa.int64())}
        )

    host = F.regexp_extract(F.lower(F.coalesce(F.col(url_col), F.lit(""))), "^(?:[a-z][a-z0-9+.-]*:)?//([^/?#]*)", 1)
    own = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), host.alias("host"))
    # Only hosts too large for one group are listed, at most _MOST_HOSTS of them, so the list can be broadcast.
    least = max(host_pages, own.count() // _MOST_HOSTS)
    sizes = own.groupBy(F.col("host").alias("of")).agg(F.count("*").alias("pages")).where(F.col("pages") > least)
    parts = F.coalesce(F.ceil(F.col("pages") / least), F.lit(1))
    dealt = own.join(F.broadcast(sizes), F.col("host") == F.col("of"), "left").withColumns(
        {
            "part": F.pmod(F.xxhash64("id", "url"), parts),
            # Runs of a large host are compared in buckets, each with the runs of about eight groups.
            "buckets": F.when(F.col("pages").isNotNull(), F.ceil(parts / 8)).otherwise(0),
        }
    )
    kind = own.schema["id"].dataType.simpleString()
    blocks = dealt.select("id", "url", "html", "host", "part", "buckets").mapInArrow(
        parsed, f"id {kind}, url string, host string, part long, buckets long, text string, other string, marked boolean"
    )
    groups = blocks.repartition("host", "part")
    sent = groups.groupBy("host", "part", "buckets").applyInArrow(
        lambda key, table: _sent_runs(key, table, least_words),
        "host string, part long, bucket long, runs binary, first binary, last binary",
    )
    answers = sent.groupBy("host", "bucket").applyInArrow(_shared_runs, "host string, part long, shared binary")
    texts = (
        groups.groupBy("host", "part")
        .cogroup(answers.groupBy("host", "part"))
        .applyInArrow(cleaned, f"id {kind}, url string, text string, n_chars long")
    )
    return texts.withColumnsRenamed({"id": id_col, "url": url_col})


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(read_table(spark, data_dir, "pages"))
