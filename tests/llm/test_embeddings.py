"""Near-duplicate vectors and nearest neighbours against comparing every pair."""

import numpy as np
import pytest

from squadmetrics.llm import embedding_dedup, multi_index

SCHEMA = "vec_id long, embedding array<float>, id string, key int, score int"


def _made(count=400, dimension=16):
    """Random vectors, some close to others, equal ones, and ones that cannot be compared."""
    random = np.random.default_rng(1)
    vectors = random.standard_normal((count, dimension)).astype(np.float32)
    for i in range(0, count, 5):
        vectors[i + 1] = vectors[i] + random.uniform(0, 0.5) * random.standard_normal(dimension)
    vectors[50:90] = vectors[7] + 0.1 * random.standard_normal((40, dimension))
    vectors[100:130] = vectors[9]
    rows = [(i, v.tolist(), "x", 1, 2) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * dimension, [float("nan")] * dimension, [float("inf")] + [1.0] * (dimension - 1), [None] + [1.0] * (dimension - 1), [1.0, 2.0]]
    return vectors.astype(float), rows + [(count + i, v, None, None, None) for i, v in enumerate(odd)]


def test_near_duplicates_match_all_pairs(spark):
    vectors, rows = _made()
    found = {r.vec_id: r for r in embedding_dedup.near_duplicates(spark.createDataFrame(rows, SCHEMA), recall=0.99999).collect()}
    assert len(found) == len(rows)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    component = np.arange(len(unit))
    for _ in unit:
        component = np.minimum(component, np.where(linked, component[None, :], len(unit)).min(1))
    for i in range(len(unit)):
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (linked[i].sum(), component[i], component[i] == i)
    for i in range(len(unit), len(rows)):
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True)


def test_nearest_reaches_its_recall(spark):
    vectors, rows = _made()
    frame = spark.createDataFrame(rows + rows[:3], SCHEMA)
    found = multi_index.nearest(frame, frame.vec_id % 20 == 0, k=7).collect()
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    hits = 0
    for query in range(0, len(vectors), 20):
        mine = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == list(range(1, 8))
        assert all(abs(r.score - scores[query, r.vec_id]) < 1e-9 for r in mine)
        order = [(-r.score, r.vec_id) for r in mine]
        assert order == sorted(order)
        hits += len({r.vec_id for r in mine} & set(np.lexsort((np.arange(len(vectors)), -scores[query]))[:7].tolist()))
    assert hits / (7 * len(vectors) / 20) >= 0.9


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 0.0], None, None, None)], [(20, [1.0, 0.0], None, None, None), (2, [1.0, 1.0], None, None, None)]])
def test_tables_with_few_rows(spark, rows):
    frame = spark.createDataFrame(rows, SCHEMA)
    assert embedding_dedup.near_duplicates(frame).count() == len(rows)
    assert multi_index.nearest(frame, frame.vec_id % 20 == 0).count() == (1 if len(rows) == 2 else 0)


def test_few_of_many_cells_are_visited_and_still_give_k_neighbours(spark, monkeypatch):
    monkeypatch.setattr(multi_index, "ENTRIES_PER_CELL", 40)
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(40, 16))
    vectors = centres[np.arange(4000) % 40] + 0.2 * rng.normal(size=(4000, 16))
    # A small group far from all others.
    vectors = np.concatenate([vectors, 30 * np.eye(16)[0] + 0.1 * rng.normal(size=(10, 16))])
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    visited = []
    visits = multi_index.Index.visits
    monkeypatch.setattr(multi_index.Index, "visits", lambda self, a, b: (visited.append((self.depth, len(self.entries))), visits(self, a, b))[1])
    found = multi_index.nearest(table, table.vec_id % 10 == 0).collect()
    by_query = {}
    for r in found:
        by_query.setdefault(r.query_id, set()).add(r.vec_id)
    assert {len(v) for v in by_query.values()} == {20} and len(by_query) == 401
    hits = 0
    for q, near in by_query.items():
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        hits += len(near & set(np.argsort(-scores)[:20].tolist()))
    assert hits >= 0.9 * 20 * len(by_query)
    assert max(cells for _, cells in visited) >= 30
