"""k-means for many k at once, against plain NumPy, on points made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from roamrank.operators import embedding
from roamrank.operators import segment_sizes as SZ
from roamrank.operators import segments as SG


@pytest.fixture(scope="module")
def planted() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(4)
    middles = np.array([[0, 0, 0], [8, 0, 0], [0, 9, 0], [0, 0, 7]])
    return {f"P{i:02}": middles[i % 4] + rng.normal(0, 0.5, 3) for i in range(48)}


def _table(spark, points):
    return spark.createDataFrame([(code, *map(float, x)) for code, x in points.items()], "area_code string, a double, b double, c double")


def test_every_partition_is_converged_and_worth_what_it_says(spark, planted):
    points = _table(spark, planted)
    found = SZ.partitions(points, range(2, 7)).cache()
    worth = {r.k: r for r in SZ.sweep(points, found).collect()}
    codes, x = list(planted), np.array(list(planted.values()))
    apart = np.sqrt(((x[:, None] - x[None]) ** 2).sum(2))
    for k in range(2, 7):
        cluster = {r.area_code: r.cluster for r in found.where(f"k = {k}").collect()}
        c = np.array([cluster[code] for code in codes])
        firsts = [int(np.argmax(c == j)) for j in range(k)]
        assert set(c) == set(range(k)) and firsts == sorted(firsts)
        means = np.array([x[c == j].mean(0) for j in range(k)])
        gaps = ((x[:, None] - means[None]) ** 2).sum(2)
        assert (gaps.argmin(1) == c).all()
        assert worth[k].inertia == pytest.approx(gaps.min(1).sum())
        values = []
        for i in range(len(x)):
            own = (c == c[i]) & (np.arange(len(x)) != i)
            b = min(apart[i, c == j].mean() for j in range(k) if j != c[i])
            values.append((b - apart[i, own].mean()) / max(b, apart[i, own].mean()) if own.any() else 0.0)
        assert worth[k].silhouette == pytest.approx(np.mean(values))
    assert [r.k for r in SG.select_k(SZ.sweep(points, found)).where("chosen").collect()] == [4]
    elbow = SG.elbow_k(SZ.sweep(points, found)).first()
    bends = {k: abs(worth[k - 1].inertia - 2 * worth[k].inertia + worth[k + 1].inertia) for k in range(3, 6)}
    assert elbow.elbow_k == max(bends, key=bends.get) and elbow.chosen_k == 4


def test_repeated_single_and_missing_points(spark):
    # three different places for up to five clusters
    repeated = {f"P{i}": np.array([i % 3, 0, 0]) for i in range(9)}
    rows = SZ.partitions(_table(spark, repeated), [3, 5]).collect()
    assert all(r.d2 == 0 and r.cluster == int(r.area_code[1]) % 3 for r in rows) and len(rows) == 18
    one = _table(spark, {"A": np.zeros(3)})
    assert [tuple(r) for r in SZ.sweep(one, SZ.partitions(one, [4])).collect()] == [(4, 0.0, 0.0)]
    assert SZ.partitions(one.where("false"), [4]).count() == 0


def test_clusters_are_merged_where_it_costs_least():
    centres = np.array([[0.0], [1.0], [10.0], [14.0]])
    found = SZ.merged_centres(centres, np.array([1.0, 3.0, 1.0, 1.0]), [2, 3, 6])
    assert found == {6: [[0.0], [1.0], [10.0], [14.0]], 3: [[0.75], [10.0], [14.0]], 2: [[0.75], [12.0]]}


def test_neighbours_of_all_blocks_are_compared(spark, planted, monkeypatch):
    monkeypatch.setattr(embedding, "BLOCK_POINTS", 10)
    points = planted | {"TWIN": planted["P00"], "TWIN2": planted["P00"]}
    want = {}
    for a, x in points.items():
        near = sorted((float(np.sqrt(((y - x) ** 2).sum())), b) for b, y in points.items() if b != a)
        want[a] = [b for _, b in near[:4]]
    got: dict[str, list[str]] = {}
    for r in embedding.nearest_neighbours(_table(spark, points), 4).orderBy("a", "d", "b").collect():
        got.setdefault(r.a, []).append(r.b)
    assert got == want
