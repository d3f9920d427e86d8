"""Removal of repeated passages against a direct search over all windows, on texts made up for the tests."""

import random
import re

import numpy as np

from squadmetrics.llm import passage_dedup
from squadmetrics.llm.fm_index import FMIndex

SCHEMA = "doc_id long, text string, id string, start int, spans int, row string, n_words_before int"


def _rows(spark, docs):
    return spark.createDataFrame([(i, t, "c", 1, 2, "r", 3) for i, t in docs], SCHEMA)


def _expected(docs, window):
    """For every document the words that stay, found with a dictionary of all windows."""
    words = {d: re.findall(r"[^\x20\x09-\x0D]+", d[1] or "") for d in set(docs)}
    seen, kept = set(), {}
    for doc in sorted(words, key=lambda d: (d[0] is None, d[0])):
        w, gone = words[doc], set()
        for i in range(len(w) - window + 1):
            if (key := tuple(w[i : i + window])) in seen:
                gone.update(range(i, i + window))
            seen.add(key)
        kept[doc] = (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))
    return kept


def _made(rng):
    passages = [[f"p{rng.randrange(400)}" for _ in range(rng.randrange(15, 90))] for _ in range(12)]
    docs = []
    for i in range(150):
        words = []
        for _ in range(rng.randrange(5)):
            words += [f"w{rng.randrange(3000)}é" for _ in range(rng.randrange(40))]
            passage = rng.choice(passages)
            cut = rng.randrange(len(passage))
            words += rng.choice([passage, passage[cut:], passage[:cut], []])
        docs.append((rng.randrange(10**6) * 1000 + i, rng.choice([" ", "\n", " \t", "  "]).join(words)))
    return docs


def test_first_places_match_a_direct_search():
    rng = np.random.default_rng(1)
    for _ in range(200):
        length, sizes = int(rng.integers(2, 9)), rng.integers(1, 25, int(rng.integers(1, 8)))
        first = np.concatenate([[0], np.cumsum(sizes)])
        words = rng.integers(1, int(rng.integers(2, 6)), first[-1])
        seen, expected = {}, np.full(len(words), -1)
        for a, b in zip(first, first[1:]):
            for i in range(a, b - length + 1):
                expected[i] = seen.setdefault(tuple(words[i : i + length]), i)
        assert (FMIndex(words, first, length).first_places() == expected).all()


def _check(spark, docs, window=20):
    expected = _expected(docs, window)
    found = passage_dedup.without_repeated_passages(_rows(spark, docs).repartition(5), window=window)
    assert found.columns == [*SCHEMA.replace(",", "").split()[::2], "n_words", "n_removed"]
    rows = found.collect()
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in rows) == sorted((i is None, i or 0) for i, _ in docs)
    by_result = sorted(((r.doc_id is None, r.doc_id or 0), r.n_words, r.n_removed, r.text or "", r.text is None) for r in rows)
    assert by_result == sorted(((i is None, i or 0), *expected[i, t], t is None) for i, t in docs)


def test_repeated_windows_go(spark):
    docs = _made(random.Random(4))
    line = " ".join(f"l{i}" for i in range(21))
    odd = [(1, None), (2, ""), (3, " \n "), (4, "one two"), (5, "a b " * 11), (6, "x " * 5000), (7, line), (8, line + " " + line), (9, "a b " * 10)]
    _check(spark, docs + odd)
    _check(spark, [*docs[:20], *docs[:3], (None, docs[0][1]), (10**12, docs[5][1]), *odd[:5]], window=8)


def test_groups_that_stand_in_many_runs_are_split(spark, monkeypatch):
    monkeypatch.setattr(passage_dedup, "COMMON_RUNS", 3)
    _check(spark, _made(random.Random(5)))


def test_no_rows(spark):
    assert passage_dedup.without_repeated_passages(_rows(spark, [])).count() == 0
