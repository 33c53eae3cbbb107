"""Nearest neighbours against comparing every query with every vector, on made-up vectors with odd rows."""

from __future__ import annotations

import os

import numpy as np
import pytest

from keelson.llm import neighbours
from keelson.llm.neighbours import ClusterTree, best_matches, nearest_neighbours
from tests.conftest import data_root

SCHEMA = "vec_id long, embedding array<float>, label int, leaf string, id int"


def brute(rows: list[tuple], k: int) -> dict[int, list[tuple[int, float]]]:
    sound = {i: np.array(v, dtype=np.float64) for i, v in rows
             if i is not None and v and None not in v and np.isfinite(v).all() and any(v) and len(v) == len(rows[0][1])}
    ids = np.array(sorted(sound))
    points = np.array([sound[i] / np.linalg.norm(sound[i]) for i in ids])
    out = {}
    for i in ids[ids % 50 == 0]:
        near = np.round(points @ points[np.searchsorted(ids, i)], 12)
        near[ids == i] = -9
        order = np.lexsort((ids, -near))[:min(k, len(ids) - 1)]
        out[int(i)] = [(int(ids[j]), float(near[j])) for j in order]
    return out


def answers(df) -> dict[int, list[tuple[int, float]]]:
    out: dict[int, list] = {}
    for r in sorted(df.collect(), key=lambda r: (r["query_id"], r["rank"])):
        out.setdefault(r["query_id"], []).append((r["vec_id"], round(r["score"], 12)))
        assert r["rank"] == len(out[r["query_id"]])
    return out


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up vectors in clusters, a third of them equal, with nulls, zeros and other unusable ones."""
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 8))
    made = [(i, (centres[i % 12] + 0.3 * rng.normal(size=8)).astype(np.float32).tolist()) for i in range(2000)]
    made += [(i, [1.0, 2.0, 0.0, 0.0, 0.0, 0.0, 0.0, 1.0]) for i in range(2000, 3000)]
    return made + [(3000, None), (3050, [0.0] * 8), (3100, [float("nan")] * 8), (3150, [1.0, None] * 4), (3200, [float("inf")] * 8),
                   (3250, [1.0]), (3300, []), (None, made[0][1])]


@pytest.mark.parametrize("limit", [1 << 14, 300])
def test_neighbours_match_brute_force(spark, rows, monkeypatch, limit):
    monkeypatch.setattr(neighbours, "GROUP_VECTORS", limit)
    monkeypatch.setattr(neighbours, "GROUP_QUERIES", limit // 20)
    df = spark.createDataFrame([(i, v, 1, "clash", 2) for i, v in rows], SCHEMA).repartition(5)
    got, want = answers(nearest_neighbours(df, "vec_id % 50 = 0", recall=1.0)), brute(rows, 5)
    assert got.keys() == want.keys()
    share = np.mean([len(set(got[i]) & set(want[i])) / 5 for i in want])
    assert share >= 0.97
    assert got[2000] == want[2000]  # ties of equal vectors go to the smallest ids


def test_recall_on_given_embeddings(spark, sf001):
    df = spark.read.parquet(os.path.join(data_root(), "sf0.1", "embeddings.parquet"))
    got = answers(nearest_neighbours(df, "vec_id % 50 = 0"))
    want = brute([(r["vec_id"], r["embedding"]) for r in df.collect()], 5)
    assert got.keys() == want.keys()
    assert np.mean([len({i for i, _ in got[q]} & {i for i, _ in want[q]}) / 5 for q in want]) >= 0.9


def test_few_or_no_vectors(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (50, [0.0, 2.0])], "vec_id long, embedding array<float>")
    assert {q: [i for i, _ in found] for q, found in answers(nearest_neighbours(df, "vec_id % 50 = 0")).items()} == {0: [1, 50], 50: [1, 0]}
    assert nearest_neighbours(df.limit(0), "true").collect() == []
    assert nearest_neighbours(df, "false").collect() == []
    assert nearest_neighbours(df.where("vec_id = 0"), "true").collect() == []


def test_tree_visits_every_leaf_once():
    points = np.random.default_rng(1).normal(size=(500, 4))
    tree = ClusterTree(points, 10)
    homes = set(tree.leaves_of(points).tolist())
    order = tree.visit(points[0])
    assert len(order) == len(set(order)) and homes <= set(order) and len(homes) > 20


def test_groups_of_leaves_are_bounded(monkeypatch):
    monkeypatch.setattr(neighbours, "GROUP_VECTORS", 10)
    assert neighbours.group_leaves({3: 4, 5: 6, 6: 1, 8: 25, 9: 2}) == {3: (0, 1), 5: (0, 1), 6: (1, 1), 8: (2, 3), 9: (5, 1)}


def test_best_matches_keeps_all_but_the_query():
    vectors = np.array([[1.0, 0.0]] * 20 + [[1.0, 0.1]])
    found = best_matches(np.array([3]), vectors[:1], np.arange(21), vectors, 5).to_pydict()
    assert found["id"] == [0, 1, 2, 4, 5]
