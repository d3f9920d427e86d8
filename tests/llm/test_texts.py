"""Near-duplicate texts, repeated lines and toxic passages on texts made up for the tests."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from squadmetrics.llm import line_dedup, ngram_join, scratch, toxicity

SCHEMA = "doc_id long, text string, id string, size int, key int, line string, class int"
ODD = [(900, None), (901, ""), (902, " \n "), (903, "one two"), (904, "one two"), (None, "three four five"), (905, "x " * 30000)]


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "c", 1, 2, "l", 3) for i, t in rows], SCHEMA)


def _words(rng, n):
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


def _made(rng):
    rows = []
    for i in range(60):
        words = _words(rng, rng.randrange(5, 120))
        for _ in range(rng.choice([1, 1, 2, 6])):
            changed = list(words)
            for _ in range(rng.choice([0, 0, 1, 2, 5])):
                changed[rng.randrange(len(changed))] = "changed"
            rows.append((len(rows), " ".join(changed)))
    return rows + ODD


def test_near_duplicates_match_all_pairs(spark):
    rows = _made(random.Random(2))
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if (w := (t or "").split()) else set() for _, t in rows]
    linked = [[j for j in range(len(rows)) if j != i and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])] for i in range(len(rows))]
    component = list(range(len(rows)))
    for _ in rows:
        component = [min([component[i], *(component[j] for j in linked[i])]) for i in range(len(rows))]
    expected = Counter((rows[i][0], rows[component[i]][0], len(linked[i]), component[i] == i) for i in range(len(rows)))
    found = ngram_join.near_duplicates(_docs(spark, rows), recall=0.99999).collect()
    assert Counter((r.doc_id, r.class_id, r.n_links, r.kept) for r in found) == expected
    stay = ngram_join.without_near_duplicates(_docs(spark, rows + rows[:3])).collect()
    assert Counter(r.doc_id for r in stay) == Counter(rows[i][0] for i in range(len(rows)) if component[i] == i)


def test_large_buckets_are_split(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BUCKET_ROWS", 5)
    words = _words(random.Random(3), 200)
    rows = [(i, " ".join([*words[: i % 7], f"n{i}", *words[i % 7 :]])) for i in range(60)]
    found = ngram_join.near_duplicates(_docs(spark, rows)).collect()
    assert {(r.class_id, r.n_links) for r in found} == {(0, 59)}


def test_links_count_once_when_a_block_is_empty(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_SHINGLES", 100)
    rng = random.Random(7)
    rows = []
    for i in range(12):
        words = _words(rng, 90)
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join([*words, "more"]))]
    found = ngram_join.near_duplicates(_docs(spark, rows)).collect()
    assert [r.n_links for r in found] == [1] * 24


def test_lines_stay_once(spark):
    long = " ".join(f"word{i}" for i in range(60))
    rows = [(1, f"Hello, World!\nonly here\n\n{long}"), (2, f"hello world\n{long} more\nnew"), (3, "new"), (3, "new"), (4, "hello world\nhello world"), (5, "***\n***"), *ODD]
    found = line_dedup.without_repeated_lines(_docs(spark, rows))
    assert found.columns == [*_docs(spark, []).columns, "n_lines", "n_removed"]
    texts = [r.text for r in found.collect()]
    assert len(texts) == len(rows)
    lines = Counter(line_dedup_key(x) for t in texts if t for x in t.split("\n"))
    assert lines["hello world"] == 1 and lines["only here"] == 1 and lines["one two"] == 1
    assert lines[long] + lines[f"{long} more"] == 1
    assert Counter(texts)["***\n***"] == 1 and Counter(texts)[None] == 1
    assert line_dedup.without_repeated_lines(_docs(spark, [])).count() == 0


def test_a_text_of_very_many_equal_lines_ends_soon(spark):
    found = line_dedup.without_repeated_lines(_docs(spark, [(1, "same line\n" * 100_000), (2, "other")])).collect()
    assert {(r.doc_id, r.text.strip(), r.n_removed) for r in found} == {(1, "same line", 99_999), (2, "other", 0)}


@pytest.mark.parametrize("fewest", [8, 80])
def test_lines_with_scattered_edits_are_found(spark, fewest):
    rng = random.Random(6)
    pairs = []
    for n in range(400):
        line = " ".join("".join(rng.choices("etaoinshrdlucm", k=rng.randrange(2, 9))) for _ in range(fewest + n % 33))
        other = list(line)
        for at in rng.sample(range(len(line)), len(line) // 10 if n % 2 else 1):
            other[at] = rng.choice("bfgjkpqvwxyz")
        pairs.append((line, "".join(other)))
    rows = [(2 * n + k, line) for n, pair in enumerate(pairs) for k, line in enumerate(pair)]
    found = Counter(r.doc_id // 2 for r in line_dedup.without_repeated_lines(_docs(spark, rows)).where("n_removed = 1").collect())
    assert max(found.values()) == 1
    assert sum(n % 2 == 0 for n in found) == 200
    assert sum(n % 2 for n in found) >= 200 * (line_dedup.RECALL - 0.05)


def test_rows_of_numbers_are_compared_with_each_other(spark):
    rows = []
    for d in range(8):
        rows += [(len(rows) + k, f"{d} " * n + end) for k, (n, end) in enumerate([(9, "17"), (9, "18"), (3, ""), (30, "")])]
    found = {r.doc_id: r.n_removed for r in line_dedup.without_repeated_lines(_docs(spark, rows)).collect()}
    assert all(found[i] + found[i + 1] == 1 and found[i + 2] == found[i + 3] == 0 for i in range(0, len(rows), 4))


def test_similar_lines_are_found_among_many_with_the_same_stretches(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices("etaoinshrdlucm", k=5)) for _ in range(12)]
    rows = []
    for n in range(200):
        line = rng.choices(words, k=27)
        # Every third word gets a typo made up for the test, so a stretch is never followed by the same text.
        other = [w[:2] + rng.choice("bfgjkpqvwxyz") + w[3:] if at % 3 == 2 else w for at, w in enumerate(line)]
        rows += [(2 * n, " ".join(line)), (2 * n + 1, " ".join(other) if n % 2 else " ".join(rng.choices(words, k=27)))]
    found = Counter(r.doc_id // 2 for r in line_dedup.without_repeated_lines(_docs(spark, rows)).where("n_removed = 1").collect())
    assert max(found.values()) == 1 and all(n % 2 for n in found)
    assert len(found) >= 85


def test_lines_with_only_a_common_phrase_in_common_are_compared(spark):
    rng = random.Random(10)
    phrases = spark.createDataFrame([("".join(rng.choices("etaoinshrdlucm", k=9)),) for _ in range(3000)], "phrase string")
    # Its hash is so small that every line is listed under it.
    phrase = phrases.orderBy(F.xxhash64("phrase")).first().phrase
    rows = []
    for n in range(100):
        blocks = ["".join(rng.choices("etaoinshrdlucm", k=8)) for _ in range(8)]
        # Made up for the test: after the phrase, every ninth character differs.
        rows += [(2 * n + k, phrase + "".join(rng.choice(edits) + block for block in blocks)) for k, edits in enumerate(["bfgjk", "pqvwx"])]
    found = Counter(r.doc_id // 2 for r in line_dedup.without_repeated_lines(_docs(spark, rows)).where("n_removed = 1").collect())
    assert found == Counter(range(100))


def test_lines_that_share_nothing_leave_little_on_disk(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(scratch, "checkpoint_dir", lambda _: str(tmp_path))
    rng = random.Random(12)
    rows = [(n, " ".join("".join(rng.choices("etaoinshrdlucm", k=5)) for _ in range(50))) for n in range(5000)]
    assert line_dedup.without_repeated_lines(_docs(spark, rows)).where("n_removed > 0").count() == 0
    left = sum(p.stat().st_size for p in tmp_path.rglob("*.parquet"))
    assert left < sum(len(text) for _, text in rows) / 2


def line_dedup_key(line):
    return " ".join("".join(c if c.isalnum() else " " for c in line.lower()).split())


def _brute_passages(places, scores, length):
    """All maximal passages by their definition: recursively, the highest-scoring span, then what lies beside it."""
    value = [toxicity.NEUTRAL] * length
    for p, s in zip(places, scores, strict=True):
        value[p] = s

    def split(a, b):
        spans = [(sum(value[i:j]), i - j, i, j) for i in range(a, b) for j in range(i + 1, b + 1)]
        if not spans or max(spans)[0] <= 0:
            return []
        _, _, i, j = max(spans, key=lambda s: (round(s[0], 9), s[1]))
        return [*split(a, i), (i, j - 1), *split(j, b)]

    return split(0, length)


def test_passages_match_their_definition():
    import numpy as np

    rng = random.Random(4)
    for _ in range(200):
        length = rng.randrange(1, 30)
        places = sorted(rng.sample(range(length), rng.randrange(0, length + 1)))
        scores = [rng.uniform(0.1, 2) for _ in places]
        found = [(a, b) for a, b, _ in toxicity.passages(np.array(places, int), np.array(scores, float))]
        assert found == _brute_passages(places, scores, length)


def test_stems_count_once_in_a_text_and_words_are_looked_up_once():
    import re

    import numpy as np
    import pyarrow as pa

    from squadmetrics.llm.words import BETWEEN_LETTERS, word_slices

    def slice_of(texts):
        return next(word_slices(pa.array(texts, pa.string()), BETWEEN_LETTERS, fold_case=True))[3]

    def stems_of(text):
        words = re.findall(r"[^\W\d_]+", (text or "").lower())
        return {word[:n] for word in words for n in (*toxicity.STEMS, len(word))}, len(set(words))

    texts = [None, "", "...", "Alphabet alphabets, ALPHA x", "alpha beta " * 500, "ação Ações açãozinha", "alpha beta", "alpha beta"]
    wanted = sorted({"alph", "alpha", "alphabet", "x", "beta", "ação", "açõe", "ações", "absent"}, key=lambda stem: int(slice_of([stem]).hashes[0]))
    find, looked_up = toxicity._finder(np.array([slice_of([stem]).hashes[0] for stem in wanted])), []
    counts, total = toxicity._stem_counts(slice_of(texts), lambda hashes: looked_up.append(len(hashes)) or find(hashes), len(wanted))
    told = [stems_of(text) for text in texts]
    assert dict(zip(wanted, counts.tolist(), strict=True)) == {stem: sum(stem in stems for stems, _ in told) for stem in wanted}
    assert total == sum(n for _, n in told)
    assert max(looked_up) == len({"alphabet", "alphabets", "alpha", "x", "beta", "ação", "ações", "açãozinha"})
    assert toxicity._stem_counts(slice_of([None, ""]), find, len(wanted))[0].sum() == 0


def test_toxic_texts_are_told_apart(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(_words(rng, 60) + (["Vileword", "vilewords"] if i % 4 == 0 else []))) for i in range(200)]
    docs = _docs(spark, rows + ODD)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(100)] + [(150, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    found = {r.doc_id: r for r in toxicity.scored(docs, model, keep=["doc_id"]).collect()}
    assert all(found[i].predicted == int(i < 200 and i % 4 == 0) for i in found if i is not None)
    assert found[104].passages[0].text == "Vileword vilewords" and 0 <= found[900].score < 0.3
    nothing = toxicity.fit(docs, labels.where("false"))
    assert toxicity.scored(docs, nothing, keep=["doc_id"]).where("predicted = 1").count() == 0
    assert toxicity.scored(_docs(spark, []), toxicity.fit(_docs(spark, []), labels)).count() == 0
