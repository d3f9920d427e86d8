"""Main text of web pages by inferring each host's page template.

A page becomes a stream of structural tags and text slots in which repeated
siblings are one repeated group. The streams of a host are aligned one after
another; where they differ, the differing part becomes optional. The result is
a wrapper: one regular expression without alternatives that all pages of the
host fit. Its slots are then told apart: those of the article, and those of
menus, notices and other furniture, which is known by its containers or, on
pages that mark no article, by a text that never changes.
"""

from __future__ import annotations

import html as entities
import json
import re
from collections.abc import Iterator
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadmetrics.llm.blocks import by_group
from squadmetrics.llm.scratch import written

# Elements that part blocks of text.
BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol option p pre search section select summary table tbody td "
    "tfoot th thead title tr ul".split()
)
EMPTY = frozenset("hr".split())
# An open element of the first kind ends where one of the second kind begins.
ENDED_BY = {
    "p": BLOCKS - {"button", "option", "select"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"},
    "td": {"td", "th", "tr", "tbody", "tfoot"}, "th": {"td", "th", "tr", "tbody", "tfoot"}, "tr": {"tr", "tbody", "tfoot"}, "head": {"body"},
}
ARTICLES = frozenset(["article", "main"])
FURNITURE = frozenset("head title nav footer aside button select option dialog menu search".split())
# Furniture unless a whole article lies within.
WRAPPED = frozenset("form fieldset legend".split())
# Words in a class, id or role that name furniture, and those that name the article. A name with one of the
# last words tells how an element relates to others or what state it is in (with-sidebar, menu-open).
FURNITURE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs byline comment comments complementary consent "
    "contentinfo cookie cookies copyright disclaimer discussion disqus footer gdpr login masthead menu modal nav navbar navigation "
    "newsletter notice notices notification pager pagination popup promo promoted promotion recommended related replies reply responses "
    "share sharing sidebar signup skip social sponsor sponsored subscribe tags toolbar topbar widget widgets".split()
)
COMMENT_WORDS = frozenset("comment comments discussion disqus replies reply responses".split())
ARTICLE_WORDS = frozenset("article story".split())
RELATING_WORDS = frozenset("about after and before closed disabled enabled for from has in is no not of on open to with without".split())

CONSTANT_PAGES = 5
SHAPES_AT_ONCE = 500

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg(?:\s(?:[^>\"']|\"[^\"]*\"|'[^']*')*)?/>"
    r"|<(script|style|noscript|template|svg|iframe|textarea|object|audio|video|canvas)(?=[\s/>]).*?(?:</\1\s*>|\Z)|<[!?][^>]*>?"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>?|[^<]+|<",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class _Element:
    """An open element: its tag with the words that name it, and its distinct children with the texts in their slots."""

    def __init__(self, tag: str, name: str):
        self.tag, self.name = tag, name
        self.children: dict[str, list[list[int]]] = {}

    def add(self, shape: str, slots: list[list[int]]) -> None:
        if shape in self.children:
            for mine, more in zip(self.children[shape], slots, strict=True):
                mine += more
        else:
            self.children[shape] = slots

    def closed(self) -> tuple[str, list[list[int]]]:
        return " ".join([f"<{self.name}", *self.children, ">"]), [slot for slots in self.children.values() for slot in slots]


def blocks(page: str) -> tuple[str, list[str], list[int]]:
    """A page's shape, its blocks of text in page order, and the slot of the shape that each block fills."""
    top = _Element("", "")
    stack, texts, run = [top], [], []

    def end_text() -> None:
        text = " ".join(entities.unescape("".join(run)).split())
        run.clear()
        if text:
            stack[-1].add("#", [[len(texts)]])
            texts.append(text)

    def close() -> None:
        done = stack.pop()
        stack[-1].add(*done.closed())

    for found in _TOKEN.finditer(page):
        tag = (found[3] or found[6] or "").lower()
        if not tag:
            if not found[0].startswith("<") or found[0] == "<":
                run.append(found[0])
        elif tag not in BLOCKS:
            if tag == "br":
                run.append(" ")
        elif found[2] or found[5]:
            if any(e.tag == tag for e in stack[1:]):
                end_text()
                while stack[-1].tag != tag:
                    close()
                close()
        else:
            end_text()
            while stack[-1].tag in ENDED_BY and tag in ENDED_BY[stack[-1].tag]:
                close()
            names = " ".join(a or b or c for a, b, c in _NAMES.findall(found[4] or found[7] or ""))
            words = dict.fromkeys("-".join(_WORD.findall(name)).lower() for name in names.split())
            element = _Element(tag, ".".join([tag, *filter(None, words)]))
            if tag not in EMPTY:
                stack.append(element)
    end_text()
    while len(stack) > 1:
        close()
    shape, slots = top.closed()
    filled = [0] * len(texts)
    for slot, members in enumerate(slots):
        for text in members:
            filled[text] = slot
    return shape, texts, filled


class Wrapper:
    """An alignment of shapes: ``tokens``, which of them are ``optional``, and what is known of the text in each slot.

    The text of a slot is described by its different pages and the smallest and largest
    hash among its texts, which are equal while the text never changes.
    """

    def __init__(self, tokens: list[str], optional: list[bool], slots: list[tuple[int, int, int]]):
        self.tokens, self.optional, self.slots = tokens, optional, slots

    @classmethod
    def of(cls, shape: str, slots: list) -> Wrapper:
        tokens = shape.split()
        return cls(tokens, [False] * len(tokens), [tuple(s) for s in slots])

    def dumped(self) -> str:
        return json.dumps([self.tokens, self.optional, self.slots])

    @classmethod
    def loaded(cls, text: str) -> Wrapper:
        return cls(*json.loads(text))

    def aligned(self, other: Wrapper) -> Wrapper:
        """The wrapper that fits the pages of both."""
        if self.tokens == other.tokens:
            slots = [_joined(a, b) for a, b in zip(self.slots, other.slots, strict=True)]
            return Wrapper(self.tokens, [a or b for a, b in zip(self.optional, other.optional, strict=True)], slots)
        tokens, optional, slots = [], [], []
        mine, others = iter(self.slots), iter(other.slots)
        for kind, a, b, c, d in SequenceMatcher(None, self.tokens, other.tokens, autojunk=False).get_opcodes():
            if kind == "equal":
                tokens += self.tokens[a:b]
                optional += [x or y for x, y in zip(self.optional[a:b], other.optional[c:d], strict=True)]
                slots += [_joined(next(mine), next(others)) for t in self.tokens[a:b] if t == "#"]
            else:
                tokens += self.tokens[a:b] + other.tokens[c:d]
                optional += [True] * (b - a + d - c)
                slots += [next(mine) for t in self.tokens[a:b] if t == "#"] + [next(others) for t in other.tokens[c:d] if t == "#"]
        return Wrapper(tokens, optional, slots)

    def slots_of(self, shape: str) -> list[int | None]:
        """For each slot of a page's shape, the wrapper's slot that it is aligned with."""
        tokens = shape.split()
        number = np.cumsum([t == "#" for t in self.tokens]) - 1
        places: list[int | None] = [None] * len(tokens)
        for a, b, size in SequenceMatcher(None, self.tokens, tokens, autojunk=False).get_matching_blocks():
            for k in range(size):
                places[b + k] = int(number[a + k])
        return [places[i] for i, t in enumerate(tokens) if t == "#"]


def _joined(a, b) -> tuple[int, int, int]:
    return a[0] + b[0], min(a[1], b[1]), max(a[2], b[2])


def _named(names: list[str], words: frozenset[str]) -> bool:
    return any(words.intersection(parts := name.split("-")) and not RELATING_WORDS.intersection(parts) for name in names)


def article_slots(shape: str, wrapper: Wrapper) -> list[bool]:
    """Which slots of a page's shape hold its article.

    What the names of outer containers suggest doesn't count for an article
    within them; only menus, footers, asides and comments keep theirs.
    """
    places: list[tuple[bool, bool]] = []
    stack = [(False, False, False)]
    for token in shape.split():
        if token == "#":
            inside, furniture, never = stack[-1]
            places.append((inside, furniture or never))
        elif token == ">":
            stack.pop()
        else:
            tag, *names = token[1:].split(".")
            inside, furniture, never = stack[-1]
            page = tag in ("body", "html", "")
            never = never or tag in FURNITURE or (not page and _named(names, COMMENT_WORDS))
            if (tag in ARTICLES or _named(names, ARTICLE_WORDS)) and not never:
                furniture, inside = furniture and inside, True
            elif not page:
                furniture = furniture or tag in WRAPPED or (tag == "header" and not inside) or _named(names, FURNITURE_WORDS)
            stack.append((inside, furniture, never))
    if any(inside and not furniture for inside, furniture in places):
        return [inside and not furniture for inside, furniture in places]
    known = [wrapper.slots[i] if i is not None else (0, 0, 1) for i in wrapper.slots_of(shape)]
    return [not furniture and not (pages >= CONSTANT_PAGES and least == most) for (_, furniture), (pages, least, most) in zip(places, known, strict=True)]


def article_texts(pages: DataFrame, id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``id, url, text`` for every row of ``pages``: the article's blocks in page order, one to a line.

    Character references are decoded and white space within a block becomes one
    space. Pages that are null, empty or all furniture have an empty text. Pages
    without a host share one wrapper. Other columns are ignored.
    """
    host = F.lower(F.coalesce(F.regexp_extract(F.col(url), r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))
    rows = pages.select(F.col(id).alias("id"), F.col(url).alias("url"), host.alias("host"), F.coalesce(F.col(html), F.lit("")).alias("html"))
    kind = rows.schema["id"].dataType.simpleString()

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [blocks(page.as_py()) for page in batch.column("html")]
            columns = [pa.array(c, t) for c, t in zip(zip(*found, strict=True), (pa.string(), pa.list_(pa.string()), pa.list_(pa.int32())), strict=True)] if found else []
            if columns:
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("id", "url", "host")), *columns], ["id", "url", "host", "shape", "texts", "slots"])

    read = rows.mapInArrow(parsed, f"id {kind}, url string, host string, shape string, texts array<string>, slots array<int>")
    read = read.withColumn("shape_key", F.xxhash64("shape"))
    labels = _labelled(read)
    joined = read.drop("shape").join(labels, ["host", "shape_key"], "left")
    kept = F.filter("texts", lambda _, i: F.get("article", F.get("slots", i)))
    return joined.select(F.col("id").alias(id), F.col("url").alias(url), F.coalesce(F.array_join(kept, "\n"), F.lit("")).alias("text"))


def _labelled(read: DataFrame) -> DataFrame:
    """``host, shape_key, article``: for every shape of a host which of its slots hold the article."""
    # Copies of a page say nothing about what its host repeats, so each page counts once, for one of its shapes.
    hashes = F.transform("texts", lambda t: F.xxhash64(t)).alias("hashes")
    different = read.select("host", "shape_key", F.xxhash64("texts").alias("page_key"), "shape", "slots", hashes).where(F.size("slots") > 0)
    different = written(different.dropDuplicates(["host", "shape_key", "page_key"]), "different-pages")
    counted = different.groupBy("host", "page_key").agg(F.min("shape_key").alias("counted"))
    filled = different.drop("shape").join(counted, ["host", "page_key"]).withColumn("pages", (F.col("shape_key") == F.col("counted")).cast("int"))
    filled = filled.select("host", "shape_key", "page_key", "pages", F.inline(F.arrays_zip("slots", "hashes")))
    least, most = F.min("hashes").alias("least"), F.max("hashes").alias("most")
    filled = filled.groupBy("host", "shape_key", "page_key", "slots").agg(F.max("pages").alias("pages"), least, most)
    slots = filled.groupBy("host", "shape_key", "slots").agg(F.sum("pages").alias("pages"), F.min("least").alias("least"), F.max("most").alias("most"))
    known = slots.groupBy("host", "shape_key").agg(F.array_sort(F.collect_list(F.struct("slots", "pages", "least", "most"))).alias("known"))
    shapes = different.groupBy("host", "shape_key").agg(F.first("shape").alias("shape")).join(known, ["host", "shape_key"])
    shapes = written(shapes, "page-shapes")
    wrappers = shapes.select("host", F.to_json(F.struct("shape", "known")).alias("wrapper"), F.lit(True).alias("raw"))
    while True:
        # A host with very many shapes is aligned in parts, whose wrappers are aligned again.
        parts = wrappers.groupBy("host").agg(F.ceil(F.count("*") / SHAPES_AT_ONCE).alias("parts"))
        dealt = wrappers.join(parts, "host").withColumn("part", F.pmod(F.xxhash64("wrapper"), "parts"))
        wrappers = written(by_group(dealt.select("host", "part", "wrapper", "raw"), ["host", "part"], _aligned, "host string, wrapper string, raw boolean"), "wrappers")
        if wrappers.groupBy("host").count().where("count > 1").isEmpty():
            break

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [article_slots(s.as_py(), Wrapper.loaded(w.as_py())) for s, w in zip(batch.column("shape"), batch.column("wrapper"), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("host"), batch.column("shape_key"), pa.array(found, pa.list_(pa.bool_()))], ["host", "shape_key", "article"])

    return shapes.join(wrappers, "host").select("host", "shape_key", "shape", "wrapper").mapInArrow(label, "host string, shape_key long, article array<boolean>")


def _aligned(table: pa.Table, bounds: np.ndarray) -> Iterator[pa.RecordBatch]:
    hosts, texts, raw = (table.column(c).to_pylist() for c in ("host", "wrapper", "raw"))
    merged = []
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        group = []
        for i in range(a, b):
            if raw[i]:
                found = json.loads(texts[i])
                group.append(Wrapper.of(found["shape"], [(s["pages"], s["least"], s["most"]) for s in found["known"]]))
            else:
                group.append(Wrapper.loaded(texts[i]))
        group.sort(key=lambda w: (-max((s[0] for s in w.slots), default=0), w.tokens))
        wrapper = group[0]
        for other in group[1:]:
            wrapper = wrapper.aligned(other)
        merged.append(wrapper.dumped())
    keys = [hosts[a] for a in bounds[:-1]]
    yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), pa.array(merged, pa.string()), pa.array([False] * len(keys))], ["host", "wrapper", "raw"])
