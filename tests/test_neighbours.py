"""Neighbour searches against all pairs, on random vectors with crowds and copies."""

import numpy as np
import pytest

from stockpulse.operators import neighbours
from stockpulse.operators.components import component_roots

DIMS = ["x", "y", "z"]


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(4)
    spread = rng.normal(0, 3, (500, 3))
    crowd = rng.normal(1, 0.05, (1500, 3))
    bridge = np.stack([np.linspace(-4, 4, 12), np.full(12, 6.0), np.zeros(12)], 1)
    return np.concatenate([spread, crowd, bridge, np.repeat(spread[:3], 40, axis=0)])


@pytest.fixture(scope="module")
def frame(spark, vectors):
    return spark.createDataFrame([(i, *map(float, v)) for i, v in enumerate(vectors)], "id long, x double, y double, z double").checkpoint()


@pytest.fixture(params=[1000, 60])
def small_leaves(request, monkeypatch):
    monkeypatch.setattr(neighbours, "LEAF", request.param)


def test_kth_distances_equal_all_pairs(frame, vectors, small_leaves, monkeypatch):
    got = {(r.x, r.y, r.z): r.kth for r in neighbours.kth_distances(frame, DIMS, 5).collect()}
    for v in vectors:
        assert got[tuple(v)] == pytest.approx(np.sort(np.sqrt(((vectors - v) ** 2).sum(axis=1)))[4], abs=1e-12)
    few = neighbours.kth_distances(frame.filter("id < 4"), DIMS, 5).collect()
    assert len(few) == 4 and all(r.kth is None for r in few)
    assert neighbours.kth_distances(frame.limit(0), DIMS, 5).count() == 0


def test_most_leaves_never_meet(frame, monkeypatch):
    monkeypatch.setattr(neighbours, "LEAF", 60)
    distinct = frame.dropDuplicates(DIMS)
    parts = neighbours.leaves(distinct, DIMS, ["id"])
    count = parts.count()
    met = neighbours.meetings(parts, 3, lambda row, x: np.full(len(x), 0.01)).count()
    assert count >= 16 and count <= met < count * count / 2


@pytest.mark.parametrize("eps", [0.03, 0.5, 0.8])
def test_linked_cells_connect_what_all_pairs_connect(frame, vectors, small_leaves, eps):
    close = np.sqrt(((vectors[:, None] - vectors[None]) ** 2).sum(axis=2)) <= eps
    expected = neighbours.forest(*np.nonzero(close), len(close))
    members, links = neighbours.linked_cells(frame, DIMS, "id", eps)
    roots = {r.node: r.root for r in component_roots(links).collect()}
    got = {r.id: roots.get(r.cell, r.cell) for r in members.collect()}
    assert [got[i] for i in range(len(vectors))] == expected.tolist()
    if eps == 0.5:
        assert len({r.cell for r in members.collect()}) < 600  # the crowd is a few nodes
