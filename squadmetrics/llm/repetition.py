"""Periodic runs of words: text that repeats itself right away, as looping generators and broken exports write it.

Squares (a stretch of words followed by its copy) are caught by levels. Once a
block of 2^k words is complete, a catcher compares it with the words appended
from 2^(k+1) - 1 to 2^(k+2) - 2 words after its start, for the periods that
its level is responsible for. Where the block comes again, comparing the words on both
sides gives the whole run, and squares of one run merge into it. Each catcher
takes its words as one array instead of word by word. It sees at most twice as
many as its block has, so a text of n words costs n log n comparisons.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from squadmetrics.llm.words import Words, joined_words, mixed, word_slices

LEAST_LENGTH = 12
# Comparisons held in memory at a time.
TOGETHER = 1 << 20

_LEFT, _RIGHT = np.uint64(0x9FB21C651E98DF25), np.uint64(0xA0761D6478BD642F)
_ADDED = "n_words long, runs array<struct<start: long, length: long, period: long>>"


def without_repetition(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with new values in ``text`` and the added columns ``n_words`` and ``runs``.

    A run is a stretch of words that no neighbouring word extends, in which
    words ``period`` apart are equal (by 64-bit hashes; no smaller period fits)
    and which is at least ``LEAST_LENGTH`` words and two periods long. ``runs``
    lists ``start, length, period``, by start and then period, in words from 0.
    Of every run the first period stays. A word goes if any run has it behind
    its first period; the others are joined by single spaces. Words are parted
    by ASCII white space. Null texts stay null and, like empty ones, have no
    words and no runs.
    """
    names = [c for c in docs.columns if c != text]
    inner = docs.select((F.struct(*names) if names else F.lit(0)).alias("row"), F.col(text).alias("text"))
    found = inner.mapInArrow(_collapsed, StructType([*inner.schema, *StructType.fromDDL(_ADDED)]))
    columns = [F.col("text").alias(text) if c == text else F.col("row").getField(c).alias(c) for c in docs.columns]
    return found.select(*columns, "n_words", "runs")


def _collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b, _, words in word_slices(batch.column("text")):
            rows = batch.slice(a, b - a)
            start, end, period = periodic_runs(words.hashes, words.first)
            text = np.searchsorted(words.first, start, "right") - 1
            change = np.zeros(len(words.hashes) + 1, np.int64)
            np.add.at(change, start + period, 1)
            np.add.at(change, end, -1)
            fields = [pa.array(start - words.first[text]), pa.array(end - start), pa.array(period)]
            offsets = np.searchsorted(text, np.arange(len(words.first)))
            runs = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
            kept = joined_words(words, np.cumsum(change[:-1]) == 0, rows.column("text").is_valid())
            yield pa.RecordBatch.from_arrays([rows.column("row"), kept, pa.array(np.diff(words.first)), runs], names=["row", "text", "n_words", "runs"])


def periodic_runs(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of the runs in texts that lie one after the other, sorted by start and period.

    Text i has the ``words`` from ``first[i]`` to ``first[i + 1]``.
    """
    sizes = np.diff(first)
    ends = np.repeat(first[1:], sizes)
    begins = np.repeat(first[:-1], sizes)
    found = []
    blocks = [words]
    # Equal stretches of a run are max(period, LEAST_LENGTH - period) words long at least, and
    # 2 * size - 1 words hold a whole aligned block. So blocks of 2 words serve the smallest periods.
    size = 2
    while len(words) and 2 * (2 * size - 1) <= max(int(sizes.max()), 6):
        blocks.append(_doubled(blocks[-1], size // 2))
        least, most = (1 if size == 2 else 2 * size - 1), 4 * size - 2
        starts = np.arange(0, len(words), size)
        starts = starts[starts + least + size <= ends[starts]]
        chains = []
        for i in range(0, len(starts), max(1, TOGETHER // most)):
            at = starts[i : i + max(1, TOGETHER // most)]
            later = at[:, None] + np.arange(least, most + 1)
            same = blocks[-1][np.minimum(later, len(words) - 1)] == blocks[-1][at][:, None]
            block, shift = np.nonzero(same & (later + size <= ends[at][:, None]))
            chains.append(_chained(at[block], at[block], shift + least, size, begins))
        if chains:
            found.append(_extended(blocks, *_chained(*map(np.concatenate, zip(*chains)), size, begins), begins, ends))
        size *= 2
    if not found:
        return (np.empty(0, np.int64),) * 3
    start, end, period = (np.concatenate(part) for part in zip(*found))
    # A run is also found with multiples of its period.
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[new], end[new], period[new]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def _doubled(blocks: np.ndarray, size: int) -> np.ndarray:
    """Hashes of twice as many words from every place; those that pass the end are not compared."""
    behind = np.zeros_like(blocks)
    behind[: max(0, len(blocks) - size)] = blocks[size:]
    return mixed(blocks * _LEFT + mixed(behind) * _RIGHT)


def _chained(first: np.ndarray, last: np.ndarray, period: np.ndarray, size: int, begins: np.ndarray):
    """Neighbouring blocks of one text that come again after the same period, as one chain from block to block."""
    order = np.lexsort((first, period))
    first, last, period = first[order], last[order], period[order]
    new = np.ones(len(order), bool)
    new[1:] = (period[1:] != period[:-1]) | (first[1:] != last[:-1] + size) | (begins[first[1:]] != begins[first[:-1]])
    heads = np.flatnonzero(new)
    return first[heads], last[np.append(heads[1:], len(order)) - 1] if len(heads) else last, period[heads]


def _extended(blocks: list[np.ndarray], first: np.ndarray, last: np.ndarray, period: np.ndarray, begins: np.ndarray, ends: np.ndarray):
    """The runs around chains of blocks; less than a block can be missing on either side."""
    least, most = begins[first], ends[first]
    left, right = first.copy(), last + (1 << len(blocks) - 1)
    for level in reversed(range(len(blocks) - 1)):
        size, block = 1 << level, blocks[level]
        going = np.flatnonzero(right + period + size <= most)
        going = going[block[right[going]] == block[right[going] + period[going]]]
        right[going] += size
        going = np.flatnonzero(left - size >= least)
        going = going[block[left[going] - size] == block[left[going] - size + period[going]]]
        left[going] -= size
    end = right + period
    runs = end - left >= np.maximum(LEAST_LENGTH, 2 * period)
    return left[runs], end[runs], period[runs]
