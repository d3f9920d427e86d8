"""Periodic runs against a direct search over all periods, on texts made up for the tests."""

import random
import time

from squadmetrics.llm import repetition

SCHEMA = "doc_id long, text string, runs_before int, row string, period int"


def _direct(words):
    runs = {}
    for p in range(1, len(words) // 2 + 1):
        start = None
        for i in range(len(words) - p + 1):
            if i < len(words) - p and words[i] == words[i + p]:
                start = i if start is None else start
            elif start is not None:
                if i + p - start >= max(12, 2 * p):
                    runs.setdefault((start, i + p - start), p)
                start = None
    return sorted((s, n, p) for (s, n), p in runs.items())


def _made(rng):
    words = []
    for _ in range(rng.randrange(6)):
        unit = [rng.choice("abcdé") for _ in range(rng.randrange(1, 40))]
        n = rng.randrange(1, 6 * len(unit) + 2)
        words += (unit * 7)[:n] + [f"w{rng.randrange(50)}" for _ in range(rng.randrange(10))]
    return words


def test_runs_match_a_direct_search(spark):
    rng = random.Random(3)
    texts = [rng.choice([" ", "\n\t"]).join(_made(rng)) for _ in range(400)]
    texts += ["".join(rng.choice("ab ") for _ in range(300)) for _ in range(50)]
    texts += [None, "", " \n", "a", "a " * 11, "a " * 12, "a b " * 6, "a b " * 6 + "a", "a " * 12 + "b " * 12, "a " * 700]
    rows = [(i, t, 1, "r", 2) for i, t in enumerate(texts)]
    found = repetition.without_repetition(spark.createDataFrame([*rows, *rows[:5]], SCHEMA).repartition(4))
    assert found.columns == ["doc_id", "text", "runs_before", "row", "period", "n_words", "runs"]
    collected = found.collect()
    assert len(collected) == len(rows) + 5
    for r in collected:
        words = (texts[r.doc_id] or "").split()
        expected = _direct(words)
        assert [tuple(x) for x in r.runs] == expected, texts[r.doc_id]
        gone = {i for s, n, p in expected for i in range(s + p, s + n)}
        assert r.n_words == len(words)
        assert r.text == (None if texts[r.doc_id] is None else " ".join(w for i, w in enumerate(words) if i not in gone))


def test_long_texts_take_seconds(spark):
    rng = random.Random(4)
    unit = [f"w{i}" for i in range(70_000)]
    texts = ["a " * 200_000, " ".join(unit * 3), " ".join(rng.choice("ab") for _ in range(200_000))]
    began = time.monotonic()
    found = repetition.without_repetition(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert time.monotonic() - began < 60
    by_id = {r.doc_id: r for r in found}
    assert [tuple(x) for x in by_id[0].runs] == [(0, 200_000, 1)] and by_id[0].text == "a"
    assert [tuple(x) for x in by_id[1].runs] == [(0, 210_000, 70_000)] and by_id[1].text == " ".join(unit)


def test_no_rows(spark):
    assert repetition.without_repetition(spark.createDataFrame([], SCHEMA)).count() == 0
