"""Alignments against the longest common subsequence, and licence lines in texts made up for the tests."""

from hypothesis import given
from hypothesis import strategies as st

from squadmetrics.llm import license_scan
from squadmetrics.llm.license_texts import LICENSE_TEXTS


def _longest_common(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        last = 0
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], last + 1 if x == y else max(row[j], row[j - 1])
    return row[-1]


@given(st.text("abcdefgh", max_size=12), st.text("abcdefgh", max_size=12))
def test_alignments_rise_and_match(a, b):
    pairs = license_scan.aligned(list(a), list(b))
    assert all(a[i] == b[j] for i, j in pairs)
    assert all(i < k and j < m for (i, j), (k, m) in zip(pairs, pairs[1:], strict=False))
    assert len(pairs) <= _longest_common(a, b)
    if len(set(a)) == len(a) and len(set(b)) == len(b):
        assert len(pairs) == _longest_common(a, b)


def test_licences_are_found(spark):
    mit = LICENSE_TEXTS["MIT"]
    rows = [
        (1, "Some words. Released under the MIT license! Released under the MIT License."), (2, "the " * 500 + mit.replace("hereby", "now") + " end" * 50), (3, None), (4, ""),
        (5, "released the licence"), (6, "x " * 30000 + "Licensed under the Apache License, Version 2.0."), (6, "LICENSED UNDER CC BY-NC 4.0"), (None, "Licensed under CC BY-SA 4.0"),
    ]
    frame = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], "doc_id long, text string, licenses string, id string")
    found = license_scan.licenses(frame).collect()
    names = sorted((str(r.doc_id), [x.license for x in r.licenses]) for r in found)
    assert names == [
        ("1", ["MIT notice", "MIT notice"]), ("2", ["MIT"]), ("3", []), ("4", []), ("5", []), ("6", ["Apache-2.0 notice"]), ("6", ["CC-BY-NC-4.0 notice"]), ("None", ["CC-BY-SA-4.0 notice"]),
    ]
    assert license_scan.licenses(frame.where("false")).count() == 0
