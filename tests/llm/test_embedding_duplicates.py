"""Near-equal embeddings against all pairs, over several shards."""

import numpy as np
import pytest

from ledgerflow.llm import embedding_duplicates
from ledgerflow.llm.small_world import SmallWorld, turned_away


def vectors():
    rng = np.random.default_rng(8)
    near = rng.normal(size=(3, 24))
    groups = [near[i] + rng.normal(size=(n, 24)) * s for i, (n, s) in enumerate([(150, .1), (40, .25), (2, .05)])]
    chain = [np.r_[np.cos(a), np.sin(a), np.zeros(22)] for a in np.arange(0, 3, .4)]  # only neighbours are similar
    return np.concatenate([rng.normal(size=(600, 24)), *groups, chain, np.repeat(rng.normal(size=(1, 24)), 30, 0)]).astype(np.float32)


@pytest.mark.parametrize("shard_vectors", [8192, 150])
def test_links_and_groups_equal_all_pairs(spark, monkeypatch, shard_vectors):
    monkeypatch.setattr(embedding_duplicates, "SHARD_VECTORS", shard_vectors)
    x = vectors()
    ids = np.random.default_rng(1).permutation(len(x)) * 3
    odd = [(9001, None), (9002, [0.0] * 24), (9003, [float("nan")] * 24), (9004, [None, 1.0]), (9005, []), (None, x[0].tolist())]
    rows = [(int(i), v.tolist(), 1) for i, v in zip(ids, x)] + [(i, v, 1) for i, v in odd]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, links int").repartition(6)
    found = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in embedding_duplicates.link_near_vectors(table).collect()}
    assert len(found) == len(rows)

    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    group = ids.copy()
    for _ in range(20):
        group = np.where(linked, group, group.max()).min(1)
    want = {int(i): (int(n) - 1, int(g), i == g) for i, n, g in zip(ids, linked.sum(1), group)}
    for i, _ in odd:
        assert found.pop(i) == (0, i, True)
    exact = sum(found[i] == want[i] for i in want)
    assert sum(found[i][0] for i in want) >= 0.99 * sum(n for n, _, _ in want.values()) and exact >= 0.97 * len(want)
    assert all(found[i][0] <= want[i][0] for i in want)


def test_vectors_visit_few_cells_and_near_ones_meet():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(20_000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = turned_away(x[:2000], 0.9, rng)
    shares = []
    for count in (20, 80):
        centres = embedding_duplicates.fit_centres(x, count, 0.9)
        visits = [s >= s.max(1, keepdims=True) - centres.margin for s in map(centres.scores, (x[:2000], near))]
        homes = [centres.scores(v).argmax(1) for v in (x[:2000], near)]
        row = np.arange(2000)
        assert (visits[0][row, homes[1]] | visits[1][row, homes[0]]).mean() >= 0.99
        shares.append(visits[0].mean())
    assert shares[1] < 0.6 * shares[0] < 0.2


def test_audit_widens_the_beam_until_probes_are_found():
    x = np.random.default_rng(4).normal(size=(3000, 128))
    graph = SmallWorld(x / np.linalg.norm(x, axis=1, keepdims=True))
    easy, hard = graph.audited_beam(0.9), graph.audited_beam(0.4)
    assert 16 <= easy < hard


def test_empty_tables_and_repeated_rows(spark):
    schema = "vec_id long, embedding array<double>"
    assert embedding_duplicates.link_near_vectors(spark.createDataFrame([], schema)).count() == 0
    rows = embedding_duplicates.link_near_vectors(spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [2e-200, 4e-200])], schema)).collect()
    assert sorted(map(tuple, rows)) == [(1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False)]
