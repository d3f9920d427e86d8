"""Removal of passages that already stand earlier in the corpus.

Every window of ``WINDOW`` consecutive words is judged: if the same words also
start earlier, the words of the window go. Windows are compared through
compressed full-text indexes. To keep an index small and complete, texts are
cut into runs of windows that share their smallest word group (the one with the
least hash), and all runs with one such group go to one index. Equal windows
share it, so no other index can hold them. Runs whose group stands nowhere else
have no repeat and stay behind.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from squadmetrics.llm.blocks import by_group
from squadmetrics.llm.fm_index import FMIndex
from squadmetrics.llm.scratch import written
from squadmetrics.llm.words import Words, joined_words, mixed, word_slices

WINDOW = 20
# Words of the groups that route windows, and the most windows of a run.
GROUP_WORDS = 4
RUN_WINDOWS = 24
# Bits of the table that says which groups may stand more than once: 32 MB at any corpus size.
TABLE_BITS = 1 << 28
# Windows around a group that starts more runs than this are routed by all their words.
COMMON_RUNS = 100_000

_PLACES = np.random.default_rng(13).integers(1, 1 << 63, GROUP_WORDS, dtype=np.uint64) | np.uint64(1)
_STEP = np.uint64(0xC2B2AE3D27D4EB4F)
_BACK = np.uint64(pow(int(_STEP), -1, 1 << 64))


def without_repeated_passages(docs: DataFrame, text: str = "text", id: str = "doc_id", window: int = WINDOW) -> DataFrame:
    """``docs`` with new values in ``text`` and the added columns ``n_words`` and ``n_removed``.

    Words are parted by ASCII white space and compared exactly (by 64-bit
    hashes). Earlier means a smaller ``id`` (nulls last; then the hash of the
    text), or an earlier start in the same text. Windows are judged on the texts
    as given. The words that stay are joined by single spaces, in texts that lose
    nothing too; null texts stay null and count no words. Rows equal in id and
    text are one document and come out alike. Other columns are copied.
    """
    spans = repeated_passages(docs, text, id, window)
    of = spans.groupBy(F.col("id").alias("_id"), F.col("text_key").alias("_text_key")).agg(
        F.collect_list(F.struct("start", "end")).alias("_spans")
    )
    joined = docs.join(of, F.col(id).eqNullSafe(F.col("_id")) & (F.xxhash64(text) == F.col("_text_key")), "left")
    names = [c for c in docs.columns if c != text]
    inner = joined.select(F.struct(*names).alias("row"), F.col(text).alias("text"), F.col("_spans").alias("spans"))
    schema = StructType([*inner.select("row", "text").schema, *StructType.fromDDL("n_words long, n_removed long")])
    result = inner.mapInArrow(_kept_words, schema)
    columns = [F.col("text").alias(text) if c == text else F.col("row").getField(c).alias(c) for c in docs.columns]
    return result.select(*columns, "n_words", "n_removed")


def repeated_passages(docs: DataFrame, text: str = "text", id: str = "doc_id", window: int = WINDOW) -> DataFrame:
    """``id, text_key, start, end``: stretches of words (from 0, end excluded) whose windows all start earlier too.

    Stretches may overlap. ``text_key`` is the hash of the text.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id).alias("id"), F.xxhash64(text).alias("text_key"), F.col(text).alias("text"))

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, _, words in word_slices(batch.column("text")):
                keys, counts = np.unique(_Windows(words, window).group_places(), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], names=["key", "n"])

    counted = rows.select("text").mapInArrow(groups, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).where("n > 1")
    counted = written(counted, "repeated-word-groups")
    bit = F.col("key").bitwiseAND(F.lit(TABLE_BITS - 1))
    table = counted.groupBy(F.shiftright(bit, 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(key & 63 as int))")).alias("bits")).toArrow()
    bits = np.zeros(TABLE_BITS // 64, np.uint64)
    bits[table["at"].to_numpy()] = table["bits"].to_numpy().view(np.uint64)
    common = np.sort(counted.where(F.col("n") > COMMON_RUNS).select("key").toArrow()["key"].to_numpy().view(np.uint64))
    shared = spark.sparkContext.broadcast((bits, common))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, _, words in word_slices(batch.column("text")):
                yield from _runs(batch.slice(a, b - a), words, window, *shared.value)

    id_type = rows.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, text_key long, start int, n_windows int, key long, words string"
    found = written(rows.mapInArrow(runs, schema), "word-runs")

    def search(table: pa.Table, _) -> Iterator[pa.RecordBatch]:
        yield from _repeats(table, window)

    end = (F.col("start") + F.col("n_windows") + (window - 1)).alias("end")
    known = found.where("words is null").select("id", "text_key", "start", end)
    order = ["key", F.col("id").asc_nulls_last(), "text_key", "start"]
    return known.unionByName(by_group(found.where("words is not null"), ["key"], search, f"id {id_type}, text_key long, start int, end int", order))


class _Windows:
    """The windows of some texts, each with the hash of its smallest word group."""

    def __init__(self, words: Words, window: int):
        n = len(words.hashes)
        self.words, self.window, self.reach = words, window, window - GROUP_WORDS + 1
        grams = np.zeros(n, np.uint64)
        reach = max(0, n - GROUP_WORDS + 1)
        for k in range(GROUP_WORDS):
            grams[:reach] += words.hashes[k : k + reach] * _PLACES[k]
        self.grams = mixed(grams)
        inside = np.repeat(words.first[1:], np.diff(words.first)) - np.arange(n) >= window
        self.starts = np.flatnonzero(inside)
        self.keys = np.zeros(n, np.uint64)
        if len(self.starts):
            least = _sliding(np.minimum, self.grams, self.reach)
            self.keys[self.starts] = least[self.starts]

    def group_places(self) -> np.ndarray:
        """The smallest groups, once for every place where one stands."""
        if not len(self.starts):
            return np.empty(0, np.uint64)
        padded = np.concatenate([np.zeros(self.reach - 1, np.uint64), self.keys])
        return self.grams[(_sliding(np.maximum, padded, self.reach) == self.grams) & (self.grams > 0)]


def _sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` over each ``width`` neighbours, from every place that has so many."""
    done, out = 1, values
    while 2 * done <= width:
        out = pick(out[:-done], out[done:])
        done *= 2
    return out if done == width else pick(out[: len(values) - width + 1], out[width - done :])


def _runs(rows: pa.RecordBatch, words: Words, window: int, bits: np.ndarray, common: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Runs of windows that may stand elsewhere; those that stand earlier in ``rows`` come without their words."""
    found = _Windows(words, window)
    at = found.starts
    keys = found.keys[at]
    maybe = (bits[(keys & np.uint64(TABLE_BITS - 1)) >> np.uint64(6)] >> (keys & np.uint64(63))) & np.uint64(1) > 0
    at, keys = at[maybe], keys[maybe]
    if not len(at):
        return
    sums = np.zeros(len(words.hashes) + 1, np.uint64)
    powers = np.full(len(words.hashes) + 1, _STEP, np.uint64)
    powers[0] = 1
    np.cumprod(powers, out=powers)
    np.cumsum(words.hashes * powers[:-1], out=sums[1:])
    back = np.full(len(powers), _BACK, np.uint64)
    back[0] = 1
    np.cumprod(back, out=back)
    if len(common):
        often = common[np.minimum(np.searchsorted(common, keys), len(common) - 1)] == keys
        keys[often] = mixed((sums[at[often] + window] - sums[at[often]]) * back[at[often]])

    text = np.searchsorted(words.first, at, "right") - 1
    new = np.ones(len(at), bool)
    new[1:] = (at[1:] != at[:-1] + 1) | (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])
    begins = np.flatnonzero(new)
    begins = np.flatnonzero((np.arange(len(at)) - np.repeat(begins, np.diff(np.append(begins, len(at))))) % RUN_WINDOWS == 0)
    n_windows = np.diff(np.append(begins, len(at)))
    first, text, keys = at[begins], text[begins], keys[begins]
    last = first + n_windows + window - 1

    # Of runs with the same words only the earliest is sent; the others are known to stand earlier.
    ranks = _ranks(rows)[text]
    start = first - words.first[text]
    same_words = mixed((sums[last] - sums[first]) * back[first]) ^ n_windows.astype(np.uint64)
    order = np.lexsort((start, ranks, keys, same_words))
    head = np.ones(len(order), bool)
    head[1:] = (same_words[order[1:]] != same_words[order[:-1]]) | (keys[order[1:]] != keys[order[:-1]])
    leader = order[np.maximum.accumulate(np.where(head, np.arange(len(order)), 0))]
    twin = ~head & (ranks[order] == ranks[leader]) & (start[order] == start[leader])
    sent = np.zeros(len(order), bool)
    sent[order[head]] = True
    out = np.sort(order[~twin])
    ids, text_keys = rows.column("id").take(pa.array(text[out])), rows.column("text_key").take(pa.array(text[out]))
    yield pa.RecordBatch.from_arrays(
        [
            ids,
            text_keys,
            pa.array(start[out].astype(np.int32)),
            pa.array(n_windows[out].astype(np.int32)),
            pa.array(keys[out].view(np.int64)),
            _pieces(words.data, words.starts[first[out]], words.ends[last[out] - 1], sent[out]),
        ],
        names=["id", "text_key", "start", "n_windows", "key", "words"],
    )


def _ranks(rows: pa.RecordBatch) -> np.ndarray:
    """The order of ``rows`` by id and text; equal rows share a place."""
    order = pc.sort_indices(rows.select(["id", "text_key"]), sort_keys=[("id", "ascending"), ("text_key", "ascending")]).to_numpy()
    ids = rows.column("id").dictionary_encode("encode").indices.to_numpy()[order]
    texts = rows.column("text_key").to_numpy()[order]
    new = np.zeros(len(order), np.int64)
    new[1:] = (ids[1:] != ids[:-1]) | (texts[1:] != texts[:-1])
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(new)
    return ranks


def _pieces(data: np.ndarray, begins: np.ndarray, ends: np.ndarray, wanted: np.ndarray) -> pa.Array:
    """The stretches of ``data`` as strings, null where not wanted."""
    sizes = np.where(wanted, ends - begins, 0)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    copied = data[np.repeat(begins - offsets[:-1], sizes) + np.arange(offsets[-1])]
    valid = pa.py_buffer(np.packbits(wanted, bitorder="little"))
    return pa.Array.from_buffers(pa.string(), len(sizes), [valid, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(copied)])


def _repeats(table: pa.Table, window: int) -> Iterator[pa.RecordBatch]:
    """The stretches of the runs in ``table``, sorted by place, whose windows start earlier in it."""
    ids = pc.dictionary_encode(table.column("id"), "encode").combine_chunks()
    ids = (ids.chunk(0) if isinstance(ids, pa.ChunkedArray) else ids).indices.to_numpy()
    places = np.stack([ids, *(table.column(c).to_numpy() for c in ("key", "text_key", "start"))])
    # Rows that stand twice in the corpus are one document.
    table = table.take(pa.array(np.flatnonzero(np.append(True, (places[:, 1:] != places[:, :-1]).any(0)))))
    slices = [(words.hashes, np.diff(words.first)) for _, _, _, words in word_slices(table.column("words"))]
    hashes, sizes = (np.concatenate(part) for part in zip(*slices))
    first = np.concatenate([[0], np.cumsum(sizes)])
    _, codes = np.unique(hashes, return_inverse=True)
    earliest = FMIndex(codes + 1, first, window).first_places()
    repeated = np.flatnonzero((earliest >= 0) & (earliest < np.arange(len(earliest))))
    if not len(repeated):
        return
    run = np.searchsorted(first, repeated, "right") - 1
    new = np.ones(len(repeated), bool)
    new[1:] = (repeated[1:] != repeated[:-1] + 1) | (run[1:] != run[:-1])
    begins = np.flatnonzero(new)
    ends = np.append(begins[1:], len(repeated)) - 1
    rows = pa.array(run[begins])
    start = table.column("start").to_numpy()[run[begins]] + repeated[begins] - first[run[begins]]
    columns = [table.column(c).take(rows).combine_chunks() for c in ("id", "text_key")]
    end = start + repeated[ends] - repeated[begins] + window
    columns += [pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32))]
    yield pa.RecordBatch.from_arrays(columns, names=["id", "text_key", "start", "end"])


def _kept_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b, _, words in word_slices(batch.column("text")):
            rows = batch.slice(a, b - a)
            spans = rows.column("spans")
            change = np.zeros(len(words.hashes) + 1, np.int64)
            flat = spans.flatten()
            if len(flat):
                base = np.repeat(words.first[:-1], pc.fill_null(pc.list_value_length(spans), 0).to_numpy())
                np.add.at(change, base + flat.field("start").to_numpy(), 1)
                np.add.at(change, base + flat.field("end").to_numpy(), -1)
            kept = np.cumsum(change[:-1]) == 0
            counts = np.concatenate([[0], np.cumsum(kept)])[words.first]
            n_words, n_kept = np.diff(words.first), np.diff(counts)
            text = joined_words(words, kept, rows.column("text").is_valid())
            yield pa.RecordBatch.from_arrays(
                [rows.column("row"), text, pa.array(n_words), pa.array(n_words - n_kept)], names=["row", "text", "n_words", "n_removed"]
            )
