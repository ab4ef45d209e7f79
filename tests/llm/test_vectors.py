"""Near-duplicate vectors against all pairs, on vectors made up for the tests."""

import numpy as np

from cohortlens.llm import vectors as module
from cohortlens.llm.vectors import near_vectors


def test_links_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(700, 24))
    near = np.repeat(base[:40], rng.integers(1, 40, 40), axis=0)
    points = np.r_[base, near + rng.normal(size=near.shape) * 0.13, base[:5], np.repeat(base[5:6], 50, axis=0) * 3]
    points = points.astype(np.float32)
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] + [1.0] * 23, [float("inf")] + [1.0] * 23, [1.0]]
    rows += [(len(points) + i, v) for i, v in enumerate(odd)]
    got = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    unit = points.astype(np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    link = unit @ unit.T >= 0.95
    truth = link.sum(axis=1) - 1
    found = np.array([got[i].n_links for i in range(len(points))])
    assert (found <= truth).all() and found.sum() >= 0.99 * truth.sum()
    group = np.arange(len(points))
    for _ in range(len(points)):
        new = np.where(link, group[None, :], len(points)).min(axis=1)
        if (new == group).all():
            break
        group = new
    assert np.mean([got[i].component_id == g for i, g in enumerate(group)]) > 0.99
    for i in range(len(points), len(rows)):
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True)


def test_no_task_holds_more_than_a_shard_and_a_block(spark, monkeypatch):
    look_up = module.matches

    def bounded(graph, exact, queries, own, least):
        assert len(exact) <= 150 and len(queries) <= 150
        return look_up(graph, exact, queries, own, least)

    monkeypatch.setattr(module, "matches", bounded)
    points = np.random.default_rng(4).normal(size=(800, 8))
    points[400:] = points[:400] * 2 + 0.001
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in near_vectors(table, least=0.9999, shard_rows=100, shards=2).collect()}
    assert all(got[i].component_id == got[i + 400].component_id == i and got[i].n_links == 1 for i in range(400))


def test_beams_widen_where_matches_are_rare():
    """A search that finds little but the query itself must not pass the audit."""
    points = np.random.default_rng(5).normal(size=(1000, 16))
    points[1] = points[0] + 0.01
    points /= np.linalg.norm(points, axis=1, keepdims=True)

    class Poor(module.Graph):
        def search(self, queries, beam):
            similar = queries @ self.points.T
            near = np.argsort(-similar, axis=1)[:, :beam]
            value = np.take_along_axis(similar, near, 1)
            return np.where((value > 0.9999) | (beam > 100), near, -1), value

    query, node = module.matches(Poor(points, [np.zeros((1000, 1), int)]), points, points, np.arange(1000), 0.95)
    assert {(0, 1), (1, 0)} <= set(zip(query.tolist(), node.tolist())) and (query != node).all()


def test_empty_table(spark):
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).collect() == []
