"""Main text of web pages, by deducing the template that pages of one host share.

Tokens of a page are its elements, named by their path from the body. Tokens that
occur equally often on every page of a host have the same occurrence vector and form
an equivalence class. The class of the page itself is the outermost part of the
template; other classes belong to layouts that only some pages have, and nest in it.
What lies between template tokens are slots. Each class has one main slot: the article or
main element around nearly all text outside menus, notices and the like, or without
one the innermost element outside of which all its pages read the same, though not inside.
Extraction keeps the text in the innermost main slot that a page has.

Menus, comments and the like are known by their element, or by the class of the
container around them. Headings, paragraphs and lists with such a class are only
doubtful: the template decides. If most pages of the host have the same text there,
it is part of the frame; text that varies is content.

Occurrence vectors are compared by a hash that adds up over pages, so a host may
have any number of pages without gathering them anywhere, and extraction needs only one
small row per host.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Collection, Iterable, Iterator
from html import unescape
from zlib import crc32

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Elements whose text is never part of an article.
FRAME_ELEMENTS = frozenset(
    "nav header footer aside form menu dialog button select textarea script style noscript template iframe "
    "object svg canvas audio video head title".split()
)
#: Words in class, id or role attributes that mark such parts.
FRAME_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner cookie cookies consent notice "
    "notices alert popup modal overlay sidebar menu nav navbar navigation breadcrumb breadcrumbs header masthead footer "
    "comment comments commentlist disqus respond replies share sharing social related recommended newsletter "
    "subscribe subscription signup login search widget pagination pager toolbar contentinfo complementary".split()
)
#: Those of them that mark adverts wherever they stand, even inside a line.
ADVERT_WORDS = frozenset("ad ads advert adverts advertisement advertising sponsor sponsored promo".split())
#: Elements that hold text of an article directly.
TEXT_ELEMENTS = frozenset("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tr th td caption blockquote pre figure figcaption".split())
#: How sure it is that a text belongs to the frame: not at all, by a class that contains a frame word or is one, surely.
CONTENT, HINTED, NAMED, FRAME = range(4)

#: Elements whose content is text up to their own end tag, whatever it looks like.
RAW_ELEMENTS = frozenset("script style noscript template iframe textarea title svg".split())
VOID_ELEMENTS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that may hold an article; a slot is one of them.
CONTAINERS = frozenset("body main article section div td center".split())
#: Tasks that the pages of one host are dealt to.
HOST_SHARES = 32
INLINE_ELEMENTS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub "
    "sup time tt u var wbr br".split()
)

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)(?:>|\Z)""", re.DOTALL
)
_MARKS = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
_SPLIT = re.compile(r"[^a-z]+")


class _Containers:
    """The containers of a page in page order, the page itself first; after ``settle``, ``framed`` tells frame parts."""

    def __init__(self) -> None:
        self.up, self.name, self.mark, self.chars, self.framed, self.doubt = [0], [""], [0], [0], [False], [CONTENT]

    def add(self, up: int, name: str, mark: int) -> int:
        """``mark`` is what the element's own class, id and role say."""
        doubtful = name in TEXT_ELEMENTS
        self.up.append(up)
        self.name.append(name)
        self.mark.append(CONTENT if doubtful else mark)
        self.chars.append(0)
        self.framed.append(self.framed[up] or name in FRAME_ELEMENTS or (doubtful and mark == FRAME))
        self.doubt.append(max(self.doubt[up], mark) if doubtful else self.doubt[up])
        return len(self.up) - 1

    def settle(self) -> None:
        """Containers marked by words alone are frame parts unless they hold the page's main element, its article or most of its text."""
        if not any(self.mark):
            return
        rest = range(1, len(self.up))
        marked = [False]
        for i in rest:
            marked.append(marked[self.up[i]] or self.mark[i] > 0)
        free = sum(n for n, a, b in zip(self.chars, marked, self.framed, strict=True) if not a and not b)
        for i in reversed(rest):
            if not self.framed[i]:
                self.chars[self.up[i]] += self.chars[i]
        holds = [i for i in rest if self.name[i] in ("article", "main") and self.chars[i] and not self.framed[i]]
        # Comments and teasers may be articles too, but are shorter than what the page is about.
        own = [i for i in holds if self.name[i] == "main" or not marked[i] or (self.mark[i] <= HINTED and self.chars[i] > free)]
        around = set()
        for name in ("main", "article"):
            i = max((i for i in own if self.name[i] == name), key=lambda i: self.chars[i], default=0)
            while i:
                around.add(i)
                i = self.up[i]
        kept = [False] * len(self.up)
        for i in rest:
            up = self.up[i]
            kept[i] = kept[up]
            if self.framed[i] or self.framed[up]:
                self.framed[i] = True
            elif self.mark[i]:
                share = 0.5 if self.mark[i] == HINTED and not kept[up] else 0.9
                kept[i] = i in around or (not around and self.chars[i] > share * self.chars[0])
                self.framed[i] = not kept[i]


def _mark(attributes: str) -> tuple[int, list[tuple[str, str]]]:
    """What an element's class, id and role say about it, and these attributes."""
    marks = [(k.lower(), v.strip("\"'").lower()) for k, v in _MARKS.findall(attributes)] if attributes else []
    words = {word for _, v in marks for word in v.split()}
    if not ADVERT_WORDS.isdisjoint(words):
        return FRAME, marks
    if not FRAME_WORDS.isdisjoint(words):
        return NAMED, marks
    return (HINTED if any(not FRAME_WORDS.isdisjoint(_SPLIT.split(v)) for _, v in marks) else CONTENT), marks


def blocks(html: str | None) -> Iterator[tuple[tuple[str, ...], int, str]]:
    """Opened containers and blocks of text in page order: path, how likely it is a frame part, and text ('' for a container).

    Unclosed elements end with the element around them; a page cut short anywhere is read to its end.
    """
    html = html or ""
    path: list[str] = []
    inside: list[int] = [0]
    text: list[str] = []
    containers = _Containers()
    found_blocks: list[tuple[tuple[str, ...], int, int, str]] = []
    paragraph = CONTENT
    advert, advert_depth = "", 0  # the inline element that is left out, and how many of its name are open
    at = 0

    def flush() -> None:
        whole = " ".join("".join(text).split())
        text.clear()
        if whole:
            found_blocks.append((tuple(path), inside[-1], paragraph, whole))
            if paragraph != FRAME:
                containers.chars[inside[-1]] += len(whole)

    while True:
        found = _MARKUP.search(html, at)
        if not advert:
            text.append(unescape(html[at : found.start() if found else len(html)]))
        if not found:
            break
        at = found.end()
        closing, name, attributes = found[1], (found[2] or "").lower(), found[3]
        if not name:
            continue
        if name in INLINE_ELEMENTS:
            if name == "br":
                text.append(" ")
            elif name == advert:
                advert_depth += -1 if closing else 1
                advert = advert if advert_depth else ""
            elif attributes and not advert and not closing and _mark(attributes)[0] == FRAME:
                advert, advert_depth = name, 1
            continue
        advert = ""
        flush()
        paragraph = CONTENT
        if closing:
            if any(p.split(".")[0] == name for p in path):
                while path.pop().split(".")[0] != name:
                    inside.pop()
                inside.pop()
            continue
        if name in RAW_ELEMENTS:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
            continue
        if name in VOID_ELEMENTS or attributes.endswith("/") or name == "html":
            continue
        mark, marks = _mark(attributes)
        if name == "p":  # ends with the next block, closed or not
            paragraph = mark
            continue
        kind = next((f".{v.split()[0]}" for k, v in marks if k == "class" and v.split()), "")
        path.append(name + kind)
        inside.append(containers.add(inside[-1], name, CONTENT if name == "body" else mark))
        found_blocks.append((tuple(path), inside[-1], CONTENT, ""))
    flush()
    containers.settle()
    for where, container, mark, whole in found_blocks:
        yield where, FRAME if containers.framed[container] else max(mark, containers.doubt[container]), whole


def _checksum(text: str) -> int:
    return crc32(text.encode("utf-8", "surrogatepass"))


def _tokens(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each page's containers outside frame parts: how often they occur, how much of the free text they enclose, and checksums of it and the rest.

    The page itself is the token without a name. Doubtful texts are tokens too, named by their checksum.
    """
    for frame in frames:
        rows = []
        for host, page_id, html in zip(frame["host"], frame["page_id"], frame["html"], strict=True):
            times, chars, sums, doubtful = Counter({(): 1}), defaultdict(int), defaultdict(int), set()
            for path, mark, text in blocks(html):
                if mark == FRAME:
                    continue
                if text and mark:
                    doubtful.add(f"={_checksum(text)}")
                elif text:
                    checksum = _checksum(text)
                    for depth in range(len(path) + 1):
                        chars[path[:depth]] += len(text)
                        sums[path[:depth]] += checksum
                elif path[-1].split(".")[0] in CONTAINERS:
                    times[path] += 1
            total = chars[()]
            rows += [(host, page_id, "/".join(p), n, chars[p], total, sums[p], sums[()] - sums[p]) for p, n in times.items()]
            rows += [(host, page_id, name, 1, 0, total, 0, 0) for name in doubtful]
        yield pd.DataFrame(rows, columns=["host", "page_id", "token", "times", "chars", "total", "held", "rest"])


def templates(pages: DataFrame, enclosed: float = 0.9, least_share: float = 0.05) -> DataFrame:
    """The template of every host: ``slots``, paths of main slots, innermost first, and ``frame_texts``.

    ``frame_texts`` are checksums of doubtful texts that most pages have; null for a host
    of one page, which shows no template. Classes count that ``least_share`` of the
    host's pages have, and two pages at least, so templates stay small.
    """
    schema = "host string, page_id long, token string, times long, chars long, total long, held long, rest long"
    vector = F.sum(F.xxhash64("page_id", "times").cast("decimal(38,0)"))
    varies = (F.min("held") < F.max("held")) | (F.count("*") == 1)
    tokens = pages.mapInPandas(_tokens, schema).groupBy("host", "token").agg(
        vector.alias("vector"), F.count("*").alias("pages"), F.sum("chars").alias("chars"), F.sum("total").alias("total"),
        ((F.min("rest") == F.max("rest")) & varies & ((F.count("*") > 1) | (F.max("rest") == 0))).alias("whole"),
    )
    is_text = F.col("token").startswith("=")
    inner = F.when(~is_text, F.struct(F.size(F.split("token", "/")), F.col("token")))
    most = F.when((F.col("chars") >= enclosed * F.col("total")) & (F.col("chars") > 0), inner)

    def article(token: str) -> Column:
        return F.nullif(F.regexp_extract(token, r"^(?:[^/]*/)*?(?:article|main)(?:\.[^/]*)?(?=/|$)", 0), F.lit(""))

    classes = tokens.groupBy("host", "vector").agg(
        F.max("pages").alias("pages"), F.max(F.col("token") == "").alias("outermost"),
        F.max_by("token", most).alias("most"), F.max_by("token", F.when(F.col("whole"), inner)).alias("inner"),
        F.collect_list(F.when(is_text, F.substring("token", 2, 10).cast("long"))).alias("texts"),
    )
    slot = F.coalesce(article("most"), article("inner"), "inner")
    of_host = Window.partitionBy("host")
    known = classes.withColumn("all", F.max(F.when(F.col("outermost"), F.col("pages"))).over(of_host)).filter(
        F.col("outermost") | (F.col("pages") >= F.greatest(F.lit(2), least_share * F.col("all")))
    )
    texts = F.flatten(F.collect_list(F.when((F.col("pages") > 1) & (2 * F.col("pages") > F.col("all")), F.col("texts"))))
    found = known.groupBy("host").agg(
        F.collect_set(F.when(slot != "", F.struct((-F.size(F.split(slot, "/"))).alias("depth"), slot.alias("slot")))).alias("slots"),
        F.when(F.max("all") > 1, texts).alias("frame_texts"),
    )
    return found.select("host", F.array_sort("slots")["slot"].alias("slots"), "frame_texts")


def main_text(html: str | None, slots: Iterable[str] | None, frame_texts: Collection[int] | None = None) -> str:
    """Blocks of the page's main slot, two line breaks between them.

    A page without any of ``slots`` is read by its own article or main element, and one
    without that from its whole body. Without ``frame_texts`` a doubtful text is left
    out if its class is a frame word, not if it merely contains one.
    """
    found = [
        (path, text)
        for path, mark, text in blocks(html)
        if text and (mark == CONTENT or (mark != FRAME and (mark == HINTED if frame_texts is None else _checksum(text) not in frame_texts)))
    ]
    for slot in slots if slots is not None else ():
        root = tuple(slot.split("/"))
        if inside := [text for path, text in found if path[: len(root)] == root]:
            return "\n\n".join(inside)
    inside = [text for path, text in found if any(p.split(".")[0] in ("article", "main") for p in path)]
    return "\n\n".join(inside or [text for _, text in found])


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page.

    Null pages have an empty text; pages with a null or odd url count as one host.
    Other columns are ignored.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[^/]*//([^/?#]+)", 1)), F.lit(""))
    named = pages.select(F.col("page_id").cast("long"), "url", "html", host.alias("host"))
    # A large host's pages are dealt to many tasks, each with a copy of the host's template.
    dealt = named.withColumn("share", F.pmod(F.xxhash64("page_id"), F.lit(HOST_SHARES)).cast("int"))
    copies = templates(named.select("host", "page_id", "html")).withColumn("share", F.explode(F.array(*map(F.lit, range(HOST_SHARES)))))

    def run(html: pd.Series, slots: pd.Series, frame_texts: pd.Series) -> pd.Series:
        known = (None if t is None else set(t.tolist()) for t in frame_texts)
        return pd.Series([main_text(h, s, t) for h, s, t in zip(html, slots, known, strict=True)], dtype=object)

    text = F.pandas_udf(run, "string")("html", "slots", "frame_texts")
    read = dealt.join(copies, ["host", "share"], "left").select("page_id", "url", text.alias("text"))
    return read.withColumn("n_chars", F.length("text").cast("long"))
