"""Toxic passages by maximum-scoring segments.

Labelled texts give every word and word stem a log-odds score between toxic
and clean texts, smoothed by a Dirichlet prior that follows the whole corpus.
One linear scan over a text finds all passages whose total score cannot be
raised by changing their ends. How surprising a passage would be in clean text
follows from the extreme-value distribution of such totals, and the surprise
of a text's significant passages is turned into a probability.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadmetrics.llm.scratch import written
from squadmetrics.llm.words import BETWEEN_LETTERS, Words, word_slices

# Labelled texts to learn from at most, chosen by a hash of their ids.
LABELLED = 50_000
# A stem has to occur in this many toxic texts, with a log-odds so many
# standard deviations above zero.
LEAST_TEXTS = 3
DEVIATIONS = 3.0
# The weight of the corpus prior, as a share of the labelled texts.
PRIOR = 0.1
NEUTRAL = -0.25
SIGNIFICANT = 0.05
THRESHOLD = 0.3
STEMS = (4, 5, 6, 7, 8)
PASSAGES = "array<struct<text: string, score: double, surprise: double>>"


class Scores:
    """Log-odds by hashed stem; words without a scored stem count ``NEUTRAL``."""

    def __init__(self, stems: np.ndarray, odds: np.ndarray, decay: float):
        self.odds, self.decay, self.find = odds, decay, _finder(stems)

    def of(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """The scored words of a slice and their scores: the highest among a word's stems."""
        best = np.full(len(words.hashes), -np.inf)
        for stems in _stems(words):
            at, found = self.find(stems)
            best[at] = np.maximum(best[at], self.odds[found])
        scored = np.flatnonzero(best > -np.inf)
        return scored, best[scored]


def _stems(words: Words) -> list[np.ndarray]:
    return [*words.beginnings(*STEMS), words.hashes]


def _distinct(values: np.ndarray) -> np.ndarray:
    """The different integers in order; ``np.unique`` hashes them, which takes many times as long as sorting."""
    values = np.sort(values, axis=None)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def _finder(known: np.ndarray) -> Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """A function from hashes to the places of those that are in sorted ``known``, and where they are there."""
    bits = np.zeros(1 << 22, bool)
    bits[known >> np.uint64(42)] = True

    def find(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.flatnonzero(bits[hashes >> np.uint64(42)])
        at = at[np.argsort(hashes[at])]  # near hashes are found near each other, which is faster
        place = np.searchsorted(known, hashes[at])
        right = known[np.minimum(place, len(known) - 1)] == hashes[at] if len(known) else np.zeros(len(at), bool)
        return at[right], place[right]

    return find


def passages(places: np.ndarray, scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring passages ``(first, last, total)`` of a text with positive ``scores`` at some word ``places``.

    Each open passage knows the total before it and after it, and the nearest
    earlier one that began lower; a new word joins that one if this raises the
    total, so every passage is looked at a bounded number of times.
    """
    open_: list[tuple[int, int, float, float, int]] = []
    total, last = 0.0, -1
    for place, score in zip(places.tolist(), scores.tolist(), strict=True):
        total += NEUTRAL * (place - last - 1)
        first, before = place, total
        total += score
        last = place
        lower = len(open_) - 1
        while True:
            while lower >= 0 and open_[lower][2] >= before:
                lower = open_[lower][4]
            if lower < 0 or open_[lower][3] >= total:
                break
            first, _, before, _, earlier = open_[lower]
            del open_[lower:]
            lower = earlier
        open_.append((first, place, before, total, lower))
    return [(first, end, after - before) for first, end, before, after, _ in open_]


class Model:
    """Scores of stems, and the ``weights`` that turn a text's surprise into a probability."""

    def __init__(self, scores: Scores, weights: tuple[float, float]):
        self.scores, self.weights = scores, weights

    def probability(self, surprise: Column) -> Column:
        return 1 / (1 + F.exp(-(F.lit(self.weights[0]) + F.lit(self.weights[1]) * F.log1p(surprise))))


def fit(docs: DataFrame, labels: DataFrame, text: str = "text", id: str = "doc_id", toxic: str = "toxic") -> Model:
    """Learn from the rows of ``docs`` that ``labels`` marks 0 or 1.

    Null labels are ignored, an id with several labels is toxic if one says so,
    and equal texts count once. Word frequencies for the prior come from all of
    ``docs``. Without a toxic label no word is scored.
    """
    marked = labels.where(f"{toxic} is not null and {id} is not null").groupBy(F.col(id).alias("id")).agg(F.max(toxic).alias("toxic"))
    marked = marked.orderBy(F.xxhash64("id", F.lit(31)), "id").limit(LABELLED)
    every = docs.select(F.col(id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    known = every.join(F.broadcast(marked), "id").groupBy(F.xxhash64("text").alias("key")).agg(F.max("toxic").alias("toxic"), F.first("text").alias("text"))
    known = written(known.select("toxic", "text"), "labelled-texts")
    toxic_texts, clean_texts = known.where("toxic = 1"), known.where("toxic = 0")

    often = toxic_texts.mapInArrow(_stem_texts, "stem long, texts long").groupBy("stem").agg(F.sum("texts").alias("texts")).where(F.col("texts") >= LEAST_TEXTS)
    found = often.toArrow()
    order = np.argsort(stems := found.column("stem").to_numpy().view(np.uint64))
    stems, in_toxic = stems[order], found.column("texts").to_numpy()[order]
    (in_clean, clean_words), (in_all, all_words) = _counted(clean_texts, stems), _counted(every, stems)
    toxic_words = _counted(toxic_texts, stems[:0])[1]

    labelled = toxic_words + clean_words
    prior = PRIOR * labelled * (in_all + 1) / (all_words + 1)
    weight = PRIOR * labelled
    odds = np.log((in_toxic + prior) / (toxic_words + weight - in_toxic - prior + 1)) - np.log((in_clean + prior) / (clean_words + weight - in_clean - prior + 1))
    telling = odds > DEVIATIONS * np.sqrt(1 / (in_toxic + prior) + 1 / (in_clean + prior))
    scores = Scores(stems[telling], odds[telling], _decay(odds[telling], (in_clean[telling] + 0.5 / max(1, telling.sum())) / (clean_words + 1)))
    surprise = F.round(F.log1p("surprise"), 1)
    told = scored_passages(known, Model(scores, (0.0, 0.0)), keep=["toxic"]).groupBy(surprise.alias("x"), "toxic").count().collect()
    return Model(scores, _logistic([(row["x"], row["toxic"], row["count"]) for row in told]))


def _stem_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts each stem occurs, per slice."""
    for batch in batches:
        for i, j, _, words in word_slices(batch.column("text"), BETWEEN_LETTERS, fold_case=True):
            stems = np.stack(_stems(words), 1)
            each = [_distinct(stems[words.first[t] : words.first[t + 1]]) for t in range(j - i)]
            stem, texts = np.unique(np.concatenate(each), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(stem.view(np.int64)), pa.array(texts, pa.int64())], ["stem", "texts"])


def _stem_counts(words: Words, find: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]], known: int) -> tuple[np.ndarray, int]:
    """In how many texts of a slice each of the ``known`` stems occurs, and the distinct words of its texts together.

    Each different word of the slice is looked up once, however often it is used.
    """
    owner = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    _, first, word = np.unique(words.hashes, return_index=True, return_inverse=True)
    text, word = np.divmod(_distinct(owner * len(first) + word), max(1, len(first)))
    different = Words(words.data, words.sums, words.starts[first], words.ends[first], words.first)
    hits = []
    for at, found in map(find, _stems(different)) if known else ():
        places = np.full(len(first), -1)
        places[at] = found
        places = places[word]
        hits.append((text * known + places)[places >= 0])
    counts = np.bincount(_distinct(np.concatenate(hits)) % known, minlength=known) if known else np.zeros(0, np.int64)
    return counts, len(text)


def _counted(texts: DataFrame, stems: np.ndarray) -> tuple[np.ndarray, int]:
    """In how many ``texts`` each of the ``stems`` occurs, and the distinct words of all texts together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, counts, total = _finder(stems), np.zeros(len(stems), np.int64), 0
        for batch in batches:
            for _, _, _, words in word_slices(batch.column("text"), BETWEEN_LETTERS, fold_case=True):
                found, distinct = _stem_counts(words, find, len(stems))
                counts += found
                total += distinct
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(seen, -1)), pa.array(np.append(counts[seen], total))], ["place", "texts"])

    found = texts.select("text").mapInArrow(run, "place long, texts long").groupBy("place").agg(F.sum("texts").alias("texts")).toArrow()
    counts = np.zeros(len(stems) + 1, np.int64)
    counts[found.column("place").to_numpy()] = found.column("texts").to_numpy()
    return counts[:-1], int(counts[-1])


def _decay(odds: np.ndarray, shares: np.ndarray) -> float:
    """The rate at which high totals thin out in clean text, where ``shares`` of the words score ``odds``.

    It is the positive root of E[exp(rate * score)] = 1. Where clean texts have
    no scored word, the shares stand for half an occurrence of all together.
    """
    low, high = 1e-3, 50.0
    for _ in range(60):
        rate = (low + high) / 2
        mean = float((shares * np.exp(np.minimum(rate * odds, 500))).sum() + (1 - min(shares.sum(), 0.9)) * math.exp(rate * NEUTRAL))
        low, high = (rate, high) if mean < 1 else (low, rate)
    return low


def _logistic(rows: list[tuple[float, int, int]]) -> tuple[float, float]:
    """Intercept and slope of a logistic regression on counted rows; a weak penalty keeps both finite."""
    x, y, n = (np.array(c, float) for c in zip(*rows, strict=True)) if rows else (np.zeros(1), np.zeros(1), np.ones(1))
    design, weights = np.stack([np.ones_like(x), x], 1), np.array([-2.0, 1.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        gradient = design.T @ (n * (y - p)) - 0.1 * weights
        curvature = (design * (n * p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2)
        weights = weights + np.clip(np.linalg.solve(curvature, gradient), -2, 2)
    return float(weights[0]), float(max(weights[1], 0.0))


def scored_passages(docs: DataFrame, model: Model, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of every row of ``docs`` with its significant ``passages`` and their ``surprise``.

    A passage is significant when clean text of that length has one like it
    with a probability below ``SIGNIFICANT``. The surprise of a text is the sum
    of its passages' negative log-probabilities; null, empty and clean texts
    have no passages and a surprise of 0.
    """
    keep = keep or []
    sent = keep if text in keep else [*keep, text]
    rows = docs.select(*[F.col(c).alias(f"c{i}") for i, c in enumerate(sent)])
    kinds = [f"c{i} {docs.schema[c].dataType.simpleString()}" for i, c in enumerate(keep)]
    source = f"c{sent.index(text)}"
    scores = model.scores

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, surprises = [], []
            for i, j, _, words in word_slices(batch.column(source), BETWEEN_LETTERS, fold_case=True):
                scored, values = scores.of(words)
                bounds = np.searchsorted(scored, words.first)
                for t in range(j - i):
                    a, b = bounds[t], bounds[t + 1]
                    start, length = words.first[t], max(1, words.first[t + 1] - words.first[t])
                    mine = []
                    for first, last, total in passages(scored[a:b] - start, values[a:b]) if b > a else ():
                        surprise = scores.decay * total - math.log(length)
                        if surprise > -math.log(SIGNIFICANT):
                            span = words.data[words.starts[start + first] : words.ends[start + last]]
                            mine.append({"text": span.tobytes().decode(), "score": total, "surprise": surprise})
                    found.append(mine)
                    surprises.append(sum(p["surprise"] for p in mine))
            kind = pa.list_(pa.struct([("text", pa.string()), ("score", pa.float64()), ("surprise", pa.float64())]))
            made = [pa.array(found, kind), pa.array(surprises, pa.float64())]
            kept = batch.select([f"c{i}" for i in range(len(keep))])
            yield pa.RecordBatch.from_arrays([*kept.columns, *made], [*kept.schema.names, "passages", "surprise"])

    told = rows.mapInArrow(run, ", ".join([*kinds, f"passages {PASSAGES}", "surprise double"]))
    return told.select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(keep)], "passages", "surprise")


def scored(docs: DataFrame, model: Model, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``scored_passages`` with ``score``, the probability that a text is toxic, and ``predicted``, 1 from ``THRESHOLD`` on."""
    found = scored_passages(docs, model, text, keep).withColumn("score", model.probability(F.col("surprise")))
    return found.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
