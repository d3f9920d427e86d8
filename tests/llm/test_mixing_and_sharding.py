"""Targets and shard maps against plain versions on made-up documents."""

import zlib
from collections import Counter, defaultdict

import pytest

from squadmetrics.llm import mixing, sharding

SCHEMA = "doc_id long, text string, source string, size string, key string, copies int, shard int"


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, s, "clash", "clash", 9, 9) for i, t, s in rows], SCHEMA)


def _made():
    rows = [(i, " ".join(["w"] * (1 + i * 37 % 90)), f"s{i % 7}") for i in range(900)]
    rows += [(1000 + i, "a\tb\nc", None) for i in range(40)] + [(2000, None, "s1"), (2001, "", ""), (2001, "", ""), (None, "x y", "s2"), (2002, "z " * 5000, "s0")]
    return rows


def _targets(sizes):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    capped = set()
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in capped)
        total = sum(weight[s] for s in order if s not in capped)
        shares = {s: 3 * sizes[s] if s in capped else left * weight[s] / total for s in order}
        over = {s for s in order if s not in capped and shares[s] > 3 * sizes[s]}
        if not over:
            return shares
        capped |= over


def test_mix_meets_the_targets(spark):
    rows = _made()
    docs = _docs(spark, rows)
    found = mixing.mixed(docs).collect()
    assert len(found) == len(rows)
    sizes = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    targets = _targets(sizes)
    taken, seen = defaultdict(int), {(r.doc_id, r.size): r for r in found}
    for i, text, source in rows:
        row = seen[i, len((text or "").split())]
        assert row.source_size == sizes[source] and row.target == pytest.approx(targets[source])
        assert row.taken == row.copies * row.size <= 3 * row.size
        taken[source] += row.taken
    for source, target in targets.items():
        assert abs(taken[source] - target) <= max(3, 0.02 * target)
    assert sorted(map(str, mixing.mixed(docs).collect())) == sorted(map(str, found))
    copies = Counter((r.doc_id, r.size) for r in found for _ in range(r.copies))
    assert Counter((r.doc_id, len((r.text or "").split())) for r in mixing.mix(docs).collect()) == copies


def test_no_document_left_out_fits(spark):
    rows = [(i, "w " * (100 if i else 100_000), source) for source in "abcdef" for i in range(1000)]
    rows = [(i + 1000 * ord(source), text, source) for i, text, source in rows]
    source_of = {i: source for i, _, source in rows}
    found = defaultdict(list)
    for r in mixing.mixed(_docs(spark, rows)).collect():
        found[source_of[r.doc_id]].append(r)
    for taken in found.values():
        fewest = min(r.copies for r in taken)
        left_out = min((r.size for r in taken if r.copies == fewest), default=0)
        assert -1 <= taken[0].target - sum(r.taken for r in taken) < left_out


def test_rates_solve_the_dual(spark):
    rows = spark.createDataFrame([(10, 30.0), (10, 1e-6), (10, 10.0), (0, 0.0), (7, 0.0)], "size long, target double")
    for row in rows.select("*", mixing.rate(rows["size"], rows.target).alias("rate")).collect():
        assert row.rate == pytest.approx(row.target / row["size"] if row["size"] else 0)


def test_shards_are_even_and_numbered(spark):
    rows = _made()
    found = sharding.sharded(_docs(spark, rows), 8).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in found) == Counter((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, _ in rows)
    totals, slots, places = Counter(), defaultdict(list), defaultdict(set)
    for r in found:
        totals[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        places[r.text_crc32].add(r.shard)
    assert set(totals) == set(range(8)) and max(totals.values()) < 1.35 * min(totals.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(p) == 1 for p in places.values())


def test_a_dominant_text_is_spread(spark):
    found = sharding.sharded(_docs(spark, [(i, "same", "s") for i in range(800)]), 8).collect()
    assert max(Counter(r.shard for r in found).values()) < 130


def test_rebalancing_moves_few_slots(spark, scratch):
    sizes = spark.range(64).selectExpr("cast(id as int) virtual_slot", "100 + id bytes")
    first = sharding.first_map(sizes, 4, slots=64)
    sharding.save_map(first, f"{scratch}/maps")
    grown = sharding.rebalanced(sharding.saved_map(spark, f"{scratch}/maps"), sizes, 5)
    sharding.save_map(grown, f"{scratch}/maps")
    before = {r.virtual_slot: r.shard for r in sharding.saved_map(spark, f"{scratch}/maps", 1).collect()}
    after = {r.virtual_slot: (r.shard, r.bytes) for r in sharding.saved_map(spark, f"{scratch}/maps").collect()}
    totals = Counter()
    for shard, size in after.values():
        totals[shard] += size
    assert len(totals) == 5 and max(totals.values()) < 1.15 * min(totals.values())
    assert sum(before[s] != after[s][0] for s in before) <= 16
    assert {r.version for r in grown.collect()} == {2}


def test_empty_tables(spark):
    assert mixing.mixed(_docs(spark, [])).count() == sharding.sharded(_docs(spark, []), 8).count() == mixing.mix(_docs(spark, [])).count() == 0
