"""Licence wordings in texts by patience alignment.

A text and a wording are anchored on the words that occur once in both; the
longest run of anchors in the same order is kept, and the gaps between them are
aligned in the same way. The share of the wording's words that find a partner
is its coverage.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadmetrics.llm.license_texts import LICENSE_TEXTS
from squadmetrics.llm.words import parting, word_slices

COVERAGE = 0.9
FOUND = "array<struct<license: string, coverage: double, text: string>>"
_BETWEEN = parting(bytes(b for b in range(128) if not chr(b).isalnum()))


def aligned(text: list, wording: list) -> list[tuple[int, int]]:
    """Pairs of places with equal words, rising in both lists."""
    pairs: list[tuple[int, int]] = []
    gaps = [(0, len(text), 0, len(wording))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and text[a] == wording[c]:
            pairs.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == wording[d - 1]:
            b, d = b - 1, d - 1
            pairs.append((b, d))
        anchors = _rising(_unique_in_both(text, a, b, wording, c, d))
        if anchors:
            pairs += anchors
            ends = [(a - 1, c - 1), *anchors, (b, d)]
            gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(ends, ends[1:], strict=False) if k > i + 1 and m > j + 1]
    return sorted(pairs)


def _unique_in_both(text: list, a: int, b: int, wording: list, c: int, d: int) -> list[tuple[int, int]]:
    once_here, once_there = Counter(text[a:b]), Counter(wording[c:d])
    place = {wording[j]: j for j in range(c, d) if once_there[wording[j]] == 1}
    return [(i, place[text[i]]) for i in range(a, b) if text[i] in place and once_here[text[i]] == 1]


def _rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence that rises in the second place, by patience sorting."""
    tops: list[int] = []
    at: list[int] = []
    before: list[int] = []
    for n, (_, place) in enumerate(pairs):
        pile = bisect_left(tops, place)
        before.append(at[pile - 1] if pile else -1)
        tops[pile : pile + 1], at[pile : pile + 1] = [place], [n]
    run, n = [], at[-1] if at else -1
    while n >= 0:
        run.append(pairs[n])
        n = before[n]
    return run[::-1]


def licenses(docs: DataFrame, text: str = "text", id: str = "doc_id", wordings: dict[str, str] = LICENSE_TEXTS, coverage: float = COVERAGE) -> DataFrame:
    """``id, licenses`` for every row of ``docs``: the wordings it holds, each with its coverage and the text it covers.

    Words are letters and digits, whatever their case. Every occurrence that
    covers at least ``coverage`` of a wording is listed, in text order, unless
    it lies within one that covers more words; an occurrence may hold twice as
    many words as the wording. Texts that are null, empty or state no licence
    have an empty list. Other columns are ignored.
    """
    rows = docs.select(F.col(id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    known = {name: next(word_slices(pa.array([wording]), _BETWEEN, fold_case=True))[3].hashes for name, wording in wordings.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[list[dict]] = []
            for i, j, _, words in word_slices(batch.column("text"), _BETWEEN, fold_case=True):
                mine: list[list[tuple]] = [[] for _ in range(j - i)]
                for name, wording in known.items():
                    for t, first, last, share in _occurrences(words.hashes, words.first, wording, coverage):
                        span = words.data[words.starts[first] : words.ends[last]].tobytes().decode()
                        mine[t].append((first, last, share * len(wording), {"license": name, "coverage": share, "text": span}))
                found += [_outermost(m) for m in mine]
            kind = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("text", pa.string())]))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, kind)], ["id", "licenses"])

    found = rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, licenses {FOUND}")
    return found.withColumnRenamed("id", id)


def _outermost(found: list[tuple]) -> list[dict]:
    held = [x for x in found if not any(y[0] <= x[0] and x[1] <= y[1] and x[2] < y[2] for y in found)]
    return [told for *_, told in sorted(held, key=lambda x: (x[0], x[3]["license"]))]


def _occurrences(hashes: np.ndarray, bounds: np.ndarray, wording: np.ndarray, coverage: float) -> Iterator[tuple[int, int, int, float]]:
    """``text, first word, last word, coverage`` of a wording's occurrences in the texts between ``bounds``.

    Windows of three times the wording's length begin at every multiple of its
    length, so one holds each occurrence whole. Only windows with enough of the
    wording's words are aligned.
    """
    size = len(wording)
    needed = int(np.ceil(coverage * size - 1e-9))
    upto = np.concatenate([[0], np.cumsum(np.isin(hashes, wording))])
    template = wording.tolist()
    starts = np.concatenate([np.arange(a, max(a + 1, b), size) for a, b in zip(bounds[:-1], bounds[1:], strict=True)])
    owner = np.searchsorted(bounds, starts, "right") - 1
    ends = np.minimum(starts + 3 * size, bounds[np.minimum(owner + 1, len(bounds) - 1)])
    full = np.flatnonzero((upto[np.maximum(ends, starts)] - upto[starts]) >= needed)
    done = -1
    for k in full:
        start = max(int(starts[k]), done + 1)
        window = hashes[start : ends[k]].tolist()
        while pairs := _first_occurrence(window, template, needed):
            first, last = start + pairs[0][0], start + pairs[-1][0]
            yield int(owner[k]), first, last, len(pairs) / size
            done, window, start = last, window[pairs[-1][0] + 1 :], last + 1


def _first_occurrence(window: list, wording: list, needed: int) -> list[tuple[int, int]]:
    """The alignment of the first part of ``window`` that has the wording, or an empty list.

    Tries every place of the wording's first word before the whole window, as
    two occurrences side by side have no word that occurs once.
    """
    most = 2 * len(wording)
    for k, word in enumerate(window):
        if word == wording[0] and len(pairs := aligned(window[k : k + most], wording)) >= needed:
            return [(i + k, j) for i, j in pairs]
    pairs = _compact(aligned(window, wording), most)
    return pairs if len(pairs) >= needed else []


def _compact(pairs: list[tuple[int, int]], most: int) -> list[tuple[int, int]]:
    """The largest part of an alignment that spans at most ``most`` words of the text."""
    best, a = (0, 0), 0
    for b in range(len(pairs)):
        while pairs[b][0] - pairs[a][0] >= most:
            a += 1
        best = max(best, (b + 1 - a, -a))
    return pairs[-best[1] : -best[1] + best[0]]
